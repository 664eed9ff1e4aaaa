"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, decontamination and tokenization.

Each stage takes the Spark session, the output of the previous stage, and the source table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from duecourse.llm import bpe
from duecourse.llm.decontamination import drop_contaminated
from duecourse.llm.exact_dedup import drop_exact_duplicates
from duecourse.llm.queries import read_corpus_table
from duecourse.llm.simhash import drop_near_duplicates
from duecourse.llm.toxicity import drop_toxic, fit_toxicity
from duecourse.storage.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled source documents and drop the documents it flags."""
    return drop_toxic(
        docs,
        fit_toxicity(
            read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
        ),
    )


def remove_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by SimHash fingerprint and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each document, returning doc_id, n_tokens, token_ids and the SHA-256 hash of the decoded text."""
    encoded = bpe.encode(docs, round_trip=True)
    return encoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_duplicates),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output in shared scratch storage."""
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
