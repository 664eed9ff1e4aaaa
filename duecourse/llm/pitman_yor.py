"""Distributed Gibbs sampling for a hierarchical Pitman-Yor bigram model, trained on all input documents.

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the tokens
that follow it and whose dishes are the distinct words. Each table contributes one customer to a parent restaurant
shared by all contexts. The parent's base distribution is uniform over the vocabulary plus one unknown word (Teh,
"A hierarchical Bayesian language model based on Pitman-Yor processes").

Bigrams and words are hash-partitioned separately, so a frequent context cannot skew a single task. Each sweep
alternates between the two partitionings. Word shards resample the parent's table counts, then draw a parent weight
for each word and a gamma variable for each context. Conditional on those, the table counts of all bigrams are
independent, so bigram shards resample them in parallel. A singleton bigram always has one table and is not resampled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from duecourse.llm.batches import find_run_offsets
from duecourse.llm.bigrams import (
    TokenBlock,
    assign_shards,
    hash_bigrams,
    iter_text_blocks,
)
from duecourse.llm.documents import sanitize_text
from duecourse.llm.files import MANIFEST, create_empty_folder
from duecourse.llm.parcels import (
    MESSAGE_SCHEMA,
    MessageType,
    run_superstep,
    filter_by_type,
    checkpoint_messages,
    sum_fields,
)
from duecourse.llm.seating import sample_table_counts
from duecourse.storage.paths import SharedPath
from duecourse.storage.scratch import temporary_folder
from duecourse.storage.shipping import ship_package

MIN_SHARDS = 8
TEXT_BYTES_PER_SHARD = 7 << 20

# Sent from text blocks to bigram shards.
BIGRAM_COUNTS = MessageType.of("pair_counts", context="u8", word="u8", count="i4")
# Bigram shard state. A repeated bigram stores its two words as indices into that shard's NEIGHBOURS.
SINGLETON_BIGRAMS = MessageType.of("single_pairs", key="u8")
REPEATED_BIGRAMS = MessageType.of(
    "repeated_pairs", context="i4", word="i4", customers="i8"
)
NEIGHBOURS = MessageType.of("neighbours", word="u8")
BIGRAM_TABLES = MessageType.of("pair_tables", tables="i8")
# Sent from bigram shards to word shards: each word's table count as a context and its customer count in the parent.
INITIAL_WORD_COUNTS = MessageType.of(
    "census", word="u8", count="i8", tables="i4", customers="i4"
)
SEATING_COUNTS = MessageType.of("tallies", word="u8", tables="i8", customers="i8")
# Sent in reply to each SEATING_COUNTS record.
WEIGHTS = MessageType.of("weights", opening="f4", dish="f4")
# Word shard state. The table and customer counts in VOCABULARY cover singleton bigrams only.
VOCABULARY = MessageType.of(
    "vocabulary", word="u8", count="i8", tables="i8", customers="i8"
)
WORD_SEATING = MessageType.of(
    "word_seating", tables="i8", customers="i8", parent_tables="i8"
)
# Summed over all shards.
CORPUS_TOTALS = MessageType.of("corpus_totals", tokens="i8", words="i8")
PARENT_TOTALS = MessageType.of(
    "parent_totals", customers="i8", tables="i8", weight="f8"
)
MODEL_TOTALS = MessageType.of("model_totals", pairs="i8")
# The fitted model: each bigram's count minus its mean table discount, along with ``SamplerSettings.model_words``.
MODEL_BIGRAMS = MessageType.of("model_pairs", key="u8", weight="f4")


@dataclass(frozen=True)
class SamplerSettings:
    """Prior hyperparameters for both levels, and the number of burn-in and retained sweeps."""

    discount: float = 0.75
    strength: float = 10.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.discount < 1 and 0 < self.parent_discount < 1):
            raise ValueError("discounts must lie between 0 and 1")
        if min(self.strength, self.parent_strength, self.burn_in, self.samples) <= 0:
            raise ValueError("strengths, burn_in and samples must be positive")

    @property
    def kept_sweeps(self) -> range:
        return range(self.burn_in, self.burn_in + self.samples)

    @property
    def model_words(self) -> MessageType:
        return MessageType.of(
            "model_words",
            key="u8",
            count="i8",
            seatings=(WORD_SEATING.dtype, (self.samples,)),
        )


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model stored in ``folder``. Parent customer and table counts have one entry per retained sample."""

    folder: str
    sampler: SamplerSettings
    shards: int
    tokens: int
    words: int
    pairs: int
    parent_customers: list[float]
    parent_tables: list[float]

    @staticmethod
    def open(spark: SparkSession, folder: str) -> PitmanYorModel:
        path = SharedPath(spark, folder).qualified()
        manifest = (path / MANIFEST).read_json()
        return PitmanYorModel(
            **manifest
            | {"folder": path.uri, "sampler": SamplerSettings(**manifest["sampler"])}
        )


def _sum_by_index(indices: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(indices, values, size).astype(np.int64)


def _distinct_words(
    contexts: np.ndarray, words: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct word keys, and each bigram's context and word indices into those keys."""
    encoded = pa.array(np.concatenate([contexts, words])).dictionary_encode()
    keys, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return keys, *np.split(inverse.astype(np.int32)[encoded.indices.to_numpy()], 2)


def _merged(bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context, word and total count of each distinct bigram, sorted by bigram key."""
    keys = hash_bigrams(bigrams["context"], bigrams["word"])
    order = np.argsort(keys)
    starts = find_run_offsets(keys[order])[:-1]
    distinct = bigrams[order[starts]]
    return (
        distinct["context"],
        distinct["word"],
        np.add.reduceat(bigrams["count"][order], starts, dtype=np.int64),
    )


@dataclass(frozen=True)
class _TrainingSteps:
    """Per-shard message handlers for training. RNGs are seeded per sweep and shard, so retries are deterministic."""

    sampler: SamplerSettings
    shards: int
    state: str

    def _count_block(self, block: pa.Table) -> pa.RecordBatch:
        contexts, words, counts = TokenBlock.of(block["text"]).counted_pairs()
        target_shards = assign_shards(hash_bigrams(contexts, words), self.shards)
        order = np.argsort(
            target_shards.astype(np.min_scalar_type(self.shards)), kind="stable"
        )
        for column in (target_shards, contexts, words, counts):
            column[:] = column[order]
        return BIGRAM_COUNTS.send(0, target_shards, contexts, words, counts)

    def count_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(self._count_block, iter_text_blocks(batches))

    def _census(
        self, shard: int, contexts: np.ndarray, words: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        keys, context_idx, word_idx = _distinct_words(contexts, words)
        singletons = _sum_by_index(context_idx, counts == 1, len(keys)), _sum_by_index(
            word_idx, counts == 1, len(keys)
        )
        return INITIAL_WORD_COUNTS.send(
            shard,
            assign_shards(keys, self.shards),
            keys,
            _sum_by_index(word_idx, counts, len(keys)),
            *singletons,
        )

    def merge_pairs(self, shard: int, messages: pa.Table) -> Iterator[pa.RecordBatch]:
        contexts, words, counts = _merged(BIGRAM_COUNTS.read(messages))
        pa.default_memory_pool().release_unused()
        yield self._census(shard, contexts, words, counts)

        is_singleton = counts == 1
        keys, context_idx, word_idx = _distinct_words(
            contexts[~is_singleton], words[~is_singleton]
        )
        SINGLETON_BIGRAMS.save(
            self.state, shard, hash_bigrams(contexts[is_singleton], words[is_singleton])
        )
        NEIGHBOURS.save(self.state, shard, keys)
        REPEATED_BIGRAMS.save(
            self.state, shard, context_idx, word_idx, counts[~is_singleton]
        )
        yield self._tally(shard, keys, context_idx, word_idx, np.ones(len(word_idx)))

    def _tally(
        self,
        shard: int,
        keys: np.ndarray,
        context_idx: np.ndarray,
        word_idx: np.ndarray,
        tables: np.ndarray,
    ) -> pa.RecordBatch:
        sums = _sum_by_index(context_idx, tables, len(keys)), _sum_by_index(
            word_idx, tables, len(keys)
        )
        return SEATING_COUNTS.send(shard, assign_shards(keys, self.shards), keys, *sums)

    def merge_words(self, shard: int, messages: pa.Table) -> Iterator[pa.RecordBatch]:
        word_counts = INITIAL_WORD_COUNTS.read(messages)
        keys, word_idx = np.unique(word_counts["word"], return_inverse=True)
        sums = (
            _sum_by_index(word_idx, word_counts[field], len(keys))
            for field in ("count", "tables", "customers")
        )
        VOCABULARY.save(self.state, shard, keys, *sums)
        yield CORPUS_TOTALS.send(
            shard, shard, [word_counts["count"].sum()], [len(keys)]
        )

    def seat_parent(
        self, sweep: int, new_table_weight: float, shard: int, messages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        sampler = self.sampler
        rng = np.random.default_rng([self.sampler.seed, sweep, shard, 1])
        vocabulary = VOCABULARY.load(self.state, shard)
        seating_counts = SEATING_COUNTS.read(messages)
        word_idx = np.searchsorted(vocabulary["word"], seating_counts["word"])
        size = len(vocabulary)
        tables = vocabulary["tables"] + _sum_by_index(
            word_idx, seating_counts["tables"], size
        )
        customers = vocabulary["customers"] + _sum_by_index(
            word_idx, seating_counts["customers"], size
        )
        parent_tables = sample_table_counts(
            customers, np.full(size, new_table_weight), sampler.parent_discount, rng
        )

        word_weights = (
            rng.gamma(customers - sampler.parent_discount * parent_tables)
            + new_table_weight
        )
        context_weights = sampler.discount * rng.gamma(
            sampler.strength / sampler.discount + tables
        )
        yield WEIGHTS.send(
            shard,
            SEATING_COUNTS.senders(messages),
            context_weights[word_idx],
            word_weights[word_idx],
        )
        yield PARENT_TOTALS.send(
            shard, shard, [customers.sum()], [parent_tables.sum()], [word_weights.sum()]
        )
        if sweep in sampler.kept_sweeps:
            WORD_SEATING.save(
                self.state, shard, tables, customers, parent_tables, version=sweep
            )

    def seat_contexts(
        self, sweep: int, total_weight: float, shard: int, messages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([self.sampler.seed, sweep, shard, 2])
        bigrams = REPEATED_BIGRAMS.load(self.state, shard)
        weights = WEIGHTS.read(messages)
        new_table_weights = (
            weights["opening"][bigrams["context"]]
            / np.float64(total_weight)
            * weights["dish"][bigrams["word"]]
        )
        tables = sample_table_counts(
            bigrams["customers"], new_table_weights, self.sampler.discount, rng
        )
        if sweep in self.sampler.kept_sweeps:
            BIGRAM_TABLES.save(self.state, shard, tables, version=sweep)
        yield self._tally(
            shard,
            NEIGHBOURS.load(self.state, shard)["word"],
            bigrams["context"],
            bigrams["word"],
            tables,
        )

    def save_model(
        self, folder: str, shard: int, messages: pa.Table
    ) -> Iterator[pa.RecordBatch]:
        sampler, state = self.sampler, self.state
        singletons, bigrams, shard_words = (
            kind.load(state, shard)
            for kind in (SINGLETON_BIGRAMS, REPEATED_BIGRAMS, NEIGHBOURS)
        )
        tables = np.mean(
            [
                BIGRAM_TABLES.load(state, shard, sweep)["tables"]
                for sweep in sampler.kept_sweeps
            ],
            axis=0,
        )
        repeated_keys = hash_bigrams(
            shard_words["word"][bigrams["context"]],
            shard_words["word"][bigrams["word"]],
        )
        keys = np.append(singletons["key"], repeated_keys)
        weights = np.append(
            np.full(len(singletons), 1 - sampler.discount),
            bigrams["customers"] - sampler.discount * tables,
        )
        order = np.argsort(keys, kind="stable")
        MODEL_BIGRAMS.save(folder, shard, keys[order], weights[order])

        vocabulary = VOCABULARY.load(state, shard)
        seatings = np.column_stack(
            [WORD_SEATING.load(state, shard, sweep) for sweep in sampler.kept_sweeps]
        )
        sampler.model_words.save(
            folder, shard, vocabulary["word"], vocabulary["count"], seatings
        )
        yield MODEL_TOTALS.send(shard, shard, [len(keys)])


def _run_chain(
    steps: _TrainingSteps, counts_df: DataFrame, vocab_size: int, scratch: SharedPath
) -> tuple[list[float], list[float]]:
    """Run all Gibbs sweeps and return the parent's customer and table counts for each retained sweep.

    The chain starts with one table per dish in every restaurant, which corresponds to Kneser-Ney smoothing.
    """
    sampler = steps.sampler
    rng = np.random.default_rng(steps.sampler.seed)
    tables = vocab_size
    customer_samples = []
    table_samples = []
    for sweep in range(sampler.kept_sweeps.stop):
        shape = sampler.parent_strength / sampler.parent_discount + tables
        new_table_weight = sampler.parent_discount * rng.gamma(shape) / (vocab_size + 1)
        parent_df = run_superstep(
            partial(steps.seat_parent, sweep, new_table_weight), steps.shards, counts_df
        )
        parent_df = checkpoint_messages(parent_df, scratch / f"sweep-{sweep}")
        customers, tables, weight = sum_fields(parent_df, PARENT_TOTALS)
        if sweep in sampler.kept_sweeps:
            customer_samples.append(customers)
            table_samples.append(tables)
        resample_contexts = partial(
            steps.seat_contexts, sweep + 1, weight + new_table_weight
        )
        counts_df = run_superstep(
            resample_contexts, steps.shards, filter_by_type(parent_df, WEIGHTS)
        )
    return customer_samples, table_samples


def fit_pitman_yor(
    documents: DataFrame, folder: str, sampler: SamplerSettings = SamplerSettings()
) -> PitmanYorModel:
    """Fit a model on the text of all rows and save it to a new ``folder``.

    Ids are ignored and rows are not deduplicated. Null or empty text counts as one end token. With empty input, the
    model contains only the unknown word. The same texts and seed produce the same model on any cluster.
    """
    spark = documents.sparkSession
    texts_df = documents.select(sanitize_text())
    ship_package(spark)
    model_path = create_empty_folder(spark, folder)
    shards = max(
        MIN_SHARDS,
        (texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0)
        // TEXT_BYTES_PER_SHARD,
    )

    with temporary_folder(spark, "gibbs") as scratch:
        steps = _TrainingSteps(
            sampler, shards, create_empty_folder(spark, (scratch / "state").uri).uri
        )
        bigrams_df = texts_df.mapInArrow(steps.count_pairs, MESSAGE_SCHEMA)
        counts_df = checkpoint_messages(
            run_superstep(steps.merge_pairs, shards, bigrams_df), scratch / "pairs"
        )
        corpus_totals_df = checkpoint_messages(
            run_superstep(
                steps.merge_words,
                shards,
                filter_by_type(counts_df, INITIAL_WORD_COUNTS),
            ),
            scratch / "words",
        )
        n_tokens, vocab_size = map(int, sum_fields(corpus_totals_df, CORPUS_TOTALS))
        parent_samples = _run_chain(
            steps, filter_by_type(counts_df, SEATING_COUNTS), vocab_size, scratch
        )
        model_totals_df = checkpoint_messages(
            run_superstep(
                partial(steps.save_model, model_path.uri), shards, corpus_totals_df
            ),
            scratch / "saved",
        )
        (n_bigrams,) = sum_fields(model_totals_df, MODEL_TOTALS)

    model = PitmanYorModel(
        model_path.uri,
        sampler,
        shards,
        n_tokens,
        vocab_size,
        int(n_bigrams),
        *parent_samples,
    )
    (model_path / MANIFEST).write_json(asdict(model))
    return model
