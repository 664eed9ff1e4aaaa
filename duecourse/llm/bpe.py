"""Encode and decode a corpus with a byte-level BPE tokenizer. Both operations are map-only, with no shuffle.

Output matches the tokenizers library without added start or end tokens, truncation or padding. A special token's
literal text is encoded as that token. Rows are processed independently, so null and duplicate ids pass through.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from duecourse.llm.batches import iter_row_chunks, slices
from duecourse.llm.bpe_model import BytePairModel
from duecourse.llm.documents import document_id, select_id_and_text
from duecourse.llm.words import (
    TextEncoder,
    get_ids_sql_type,
    pack_ids,
    broadcast_tokenizer,
)

ENCODE_BYTES = 2 << 20
DECODE_TOKENS = 1 << 20


@lru_cache(1)
def _load_tokenizer(spec_json: str) -> tuple[BytePairModel, TextEncoder]:
    """Build the tokenizer once per Python worker, so all tasks on that worker share its word cache."""
    model = BytePairModel(json.loads(spec_json))
    return model, TextEncoder(
        model.encode_words, [content.decode() for content in model.specials]
    )


def encode(
    documents_df: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row and return doc_id, n_tokens and token_ids. Null or empty text produces no tokens.

    ``packed`` returns the ids as little-endian 32-bit integers in a binary value instead of an array. ``round_trip``
    adds a ``decoded`` column with the decoded text, without sending the ids to Python a second time.
    """
    spec_broadcast = broadcast_tokenizer(documents_df.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, encode_texts = _load_tokenizer(spec_broadcast.value)
        for chunk in iter_row_chunks(batches, ENCODE_BYTES):
            token_ids = encode_texts(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": token_ids.value_lengths().cast(pa.int64()),
                "token_ids": pack_ids(token_ids) if packed else token_ids,
            }
            yield pa.record_batch(
                columns | {"decoded": model.decode(token_ids)}
                if round_trip
                else columns
            )

    schema = f"doc_id long, n_tokens long, token_ids {get_ids_sql_type(packed)}"
    return select_id_and_text(documents_df).mapInArrow(
        encode_batches, f"{schema}, decoded string" if round_trip else schema
    )


def decode(encoded_df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Decode each row's ``token_ids`` array and return doc_id and text.

    Special tokens decode to their literal text. A null array produces empty text, and null or unknown ids are skipped.
    """
    spec_broadcast = broadcast_tokenizer(encoded_df.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, _ = _load_tokenizer(spec_broadcast.value)
        for batch in batches:
            for rows in slices(
                batch["token_ids"].value_lengths().fill_null(0).to_numpy(),
                DECODE_TOKENS,
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][rows],
                        "text": model.decode(batch["token_ids"][rows]),
                    }
                )

    token_ids_df = encoded_df.select(
        document_id(), col("token_ids").cast("array<bigint>").alias("token_ids")
    )
    return token_ids_df.mapInArrow(decode_batches, "doc_id long, text string")
