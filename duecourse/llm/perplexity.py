"""Score documents with a fitted Pitman-Yor model of any size.

Each block of texts sends lookup requests for its distinct words and bigrams to the model shards, then computes its
scores from the responses. Even a very frequent word or bigram is requested only once per block, and nothing is
broadcast. When the corpus is much larger than the model, each shard's requests are split across several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from duecourse.llm.batches import build_list_array, find_run_offsets
from duecourse.llm.bigrams import TokenBlock, assign_shards, iter_text_blocks
from duecourse.llm.documents import select_id_and_text
from duecourse.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageType,
    run_superstep,
    pack,
    checkpoint_messages,
    unpack,
)
from duecourse.llm.pitman_yor import MODEL_BIGRAMS, PitmanYorModel
from duecourse.storage.scratch import materialize, new_folder
from duecourse.storage.shipping import ship_package

BLOCK_SCHEMA = (
    "task int, number int, doc_ids array<long>, lexicon binary, tokens binary"
)
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
UNIGRAM_PSEUDO_COUNT = 0.5

WORD_REQUESTS = MessageType.of("word_questions", key="u8")
BIGRAM_REQUESTS = MessageType.of("pair_questions", key="u8")
BIGRAM_RESPONSES = MessageType.of("pair_answers", weight="f4")


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_index, rows in enumerate(iter_text_blocks(batches)):
        block = TokenBlock.of(rows["text"])
        yield pa.record_batch(
            {
                "task": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "number": pa.array([block_index], pa.int32()),
                "doc_ids": build_list_array(
                    rows["doc_id"].combine_chunks(), [0, len(rows)]
                ),
                "lexicon": [pack(block.lexicon)],
                "tokens": [pack(block.tokens)],
            }
        )


def _decode_block(row: pa.RecordBatch | pa.Table) -> TokenBlock:
    return TokenBlock(
        unpack(row["lexicon"][0].as_buffer(), np.uint64),
        unpack(row["tokens"][0].as_buffer(), np.int32),
    )


def _lookup_records(records: np.ndarray, requests: np.ndarray) -> np.ndarray:
    """Look up each requested key in ``records``, returning a zero-filled record for missing keys."""
    padded = np.append(records, np.zeros(1, records.dtype))
    indices = np.searchsorted(records["key"], requests["key"])
    return padded.take(
        np.where(padded["key"][indices] == requests["key"], indices, len(records))
    )


def _map_values_to_tokens(block: TokenBlock, bigram_values: np.ndarray) -> np.ndarray:
    """Map per-bigram values, given in ascending key order, to the corresponding tokens."""
    keys = block.token_keys()
    order = np.argsort(keys)
    keys.sort()
    values = np.empty(len(keys))
    values[order] = np.repeat(bigram_values, np.diff(find_run_offsets(keys)))
    return values


@dataclass(frozen=True)
class _ScoringSteps:
    """Lookup and scoring steps. Requests are sorted by key, so responses arrive in that order and can omit the keys."""

    model: PitmanYorModel

    @property
    def word_answers(self) -> MessageType:
        return MessageType.of(
            "word_answers",
            count="i8",
            seatings=self.model.sampler.model_words.dtype["seatings"],
        )

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(position, 1)
            for batch in batches
            for position in range(len(batch))
        ):
            block = _decode_block(row)
            sender = row["to"][0].as_py()
            keys = np.sort(block.token_keys())
            keys = keys[find_run_offsets(keys)[:-1]]
            yield WORD_REQUESTS.send(
                sender, assign_shards(block.lexicon, self.model.shards), block.lexicon
            )
            yield BIGRAM_REQUESTS.send(
                sender, assign_shards(keys, self.model.shards), keys
            )

    def answer(self, shard: int, requests: pa.Table) -> Iterator[pa.RecordBatch]:
        model = self.model
        bigrams = _lookup_records(
            MODEL_BIGRAMS.load(model.folder, shard), BIGRAM_REQUESTS.read(requests)
        )
        yield BIGRAM_RESPONSES.send(
            shard, BIGRAM_REQUESTS.senders(requests), bigrams["weight"]
        )
        words = _lookup_records(
            model.sampler.model_words.load(model.folder, shard),
            WORD_REQUESTS.read(requests),
        )
        yield self.word_answers.send(
            shard, WORD_REQUESTS.senders(requests), words["count"], words["seatings"]
        )

    def _probabilities(
        self, block: TokenBlock, words: np.ndarray, bigram_weights: np.ndarray
    ) -> np.ndarray:
        """Return each token's predictive probability, averaged over the retained samples of the seating arrangement."""
        model = self.model
        sampler = self.model.sampler
        weights = _map_values_to_tokens(block, bigram_weights)
        contexts = np.roll(block.tokens, 1)
        samples = zip(
            words["seatings"].T,
            model.parent_customers,
            model.parent_tables,
            strict=True,
        )
        for seating, customers, tables in samples:
            uniform = (sampler.parent_strength + sampler.parent_discount * tables) / (
                model.words + 1
            )
            parent_probs = (
                seating["customers"]
                - sampler.parent_discount * seating["parent_tables"]
                + uniform
            )
            parent_probs /= (sampler.parent_strength + customers) * sampler.samples
            weights += (sampler.strength + sampler.discount * seating["tables"])[
                contexts
            ] * parent_probs[block.tokens]
        weights /= (sampler.strength + words["count"])[contexts]
        return weights

    def score(self, row: pa.Table, responses: pa.Table) -> pa.Table:
        block = _decode_block(row)
        words = self.word_answers.read(responses)
        pa.default_memory_pool().release_unused()
        probabilities = self._probabilities(
            block, words, BIGRAM_RESPONSES.read(responses)["weight"]
        )
        vocab_size = self.model.words + 1
        starts = block.text_starts
        unigram_probs = (words["count"] + UNIGRAM_PSEUDO_COUNT) / (
            self.model.tokens + UNIGRAM_PSEUDO_COUNT * vocab_size
        )
        return pa.table(
            {
                "doc_id": row["doc_ids"][0].values,
                "n_tokens": np.diff(starts, append=len(block.tokens)),
                "n_known": np.add.reduceat(
                    (words["count"] > 0)[block.tokens], starts, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10(unigram_probs)[block.tokens], starts
                ),
                "score": np.add.reduceat(np.log10(probabilities), starts),
            }
        )


def score_documents(documents: DataFrame, model: PitmanYorModel) -> DataFrame:
    """Return doc_id, n_tokens, n_known (tokens seen in training), base_score, score and perplexity for each row.

    ``score`` is the text's log10 probability under the model. ``base_score`` is its log10 probability under a unigram
    model of the same corpus with add-half smoothing. A null or empty text is scored as a single end token. Null and
    duplicate ids pass through.
    """
    spark = documents.sparkSession
    steps = _ScoringSteps(model)
    ship_package(spark)
    blocks = materialize(
        select_id_and_text(documents).mapInArrow(_encode_blocks, BLOCK_SCHEMA),
        "token-blocks",
    )
    block_count, max_block_index = blocks.agg(
        count("*"), zeroifnull(F.max("number"))
    ).first()
    blocks = blocks.withColumn(
        "to", col("task") * (max_block_index + 1) + col("number")
    )
    requests = blocks.drop("doc_ids").mapInArrow(steps.ask, MESSAGE_SCHEMA)
    responses = run_superstep(
        steps.answer, model.shards, requests, copies=max(1, block_count // model.shards)
    )
    responses = checkpoint_messages(responses, new_folder(spark, "answers"))
    cogrouped = blocks.groupBy("to").cogroup(responses.groupBy("to"))
    scores = cogrouped.applyInArrow(
        lambda row, block_responses: steps.score(row, block_responses), SCORE_SCHEMA
    )
    return scores.withColumn("perplexity", F.pow(10, -col("score") / col("n_tokens")))
