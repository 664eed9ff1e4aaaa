"""Small test corpora. All texts, insults and personal data in this directory are synthetic."""

from __future__ import annotations

import os
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from duecourse.llm.words import DEFAULT_TOKENIZER

SYLLABLES = (
    "ka",
    "ro",
    "mi",
    "sel",
    "tan",
    "vu",
    "é",
    "ne",
    "qui",
    "or",
    "ba",
    "lun",
    "ph",
    "ze",
)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "key",
    "kept",
    "score",
    "matches",
    "fingerprint",
    "group",
    "block",
    "a.`b",
)

type Row = tuple[int | None, str | None]


def generate_text(rng: Random, num_words: int) -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) + rng.choice(
            [*[""] * 12, ",", "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


EDGE_CASE_ROWS: list[Row] = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "one"),
    (6, "two words"),
    (7, "It's ÄÖ, İ ß 😀 中文 x y\x00z\x1c<|endoftext|>  \n"),
    (8, "a row that is there twice"),
    (8, "a row that is there twice"),
    (9, "one id with two texts"),
    (9, "and here is the other of them"),
    (None, "a text without an id"),
    (None, "two words"),
    (None, None),
    (-(2**63), "x" * 20_000),
    (2**63 - 1, generate_text(Random(0), 150_000)),
]


def make_documents_table(rows: Iterable[Row]) -> pa.Table:
    ids, texts = zip(*rows, strict=True) if (rows := list(rows)) else ((), ())
    extra_columns = {
        name: pa.array([name] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    return pa.table(
        {
            **extra_columns,
            "doc_id": pa.array(ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
        }
    )


def documents(
    spark: SparkSession, rows: Iterable[Row], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with CONFLICTING_COLUMNS added."""
    return spark.createDataFrame(make_documents_table(rows)).repartition(partitions)


def write_corpus(
    data_dir: Path,
    rows: Sequence[Row],
    labels: Sequence[tuple] = (),
    items: Sequence[Row] = (),
) -> str:
    """Write the corpus tables as Parquet and return the directory. `rows` populates both documents and pages."""

    def make_table(values: Sequence[tuple], **types: pa.DataType) -> pa.Table:
        return pa.Table.from_pylist(
            [dict(zip(types, row, strict=False)) for row in values], pa.schema(types)
        )

    tables = {
        "documents": make_documents_table(rows),
        "pages": make_table(
            rows, page_id=pa.int64(), html=pa.string(), url=pa.string()
        ),
        "labels": make_table(labels, doc_id=pa.int64(), toxic=pa.int32()),
        "benchmark": make_table(items, item_id=pa.int64(), text=pa.string()),
    }
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def read_rows(
    data_dir: str, table: str = "documents", columns: Sequence[str] = ("doc_id", "text")
) -> list[tuple]:
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def read_texts(data_dir: str) -> list[tuple[int | None, str]]:
    return [(doc_id, text or "") for doc_id, text in read_rows(data_dir)]


def tokenizer_path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_TOKENIZER)


@cache
def load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path())


def reference_token_ids(text: str | None) -> list[int]:
    return load_reference_tokenizer().encode(text or "", add_special_tokens=False).ids
