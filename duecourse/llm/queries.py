"""Predefined corpus jobs. Each runs one operator over a full table in ``data_dir`` and returns one row per input
row, with counts and hashes in place of large outputs so that runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from duecourse.llm import bpe
from duecourse.llm.decontamination import find_benchmark_matches
from duecourse.llm.documents import document_id, sanitize_text
from duecourse.llm.exact_dedup import mark_exact_duplicates
from duecourse.llm.perplexity import score_documents
from duecourse.llm.pii import BASE_RECOGNIZERS, detect_pii
from duecourse.llm.pitman_yor import fit_pitman_yor
from duecourse.llm.sharding import shuffle_into_shards
from duecourse.llm.simhash import find_near_duplicate_components
from duecourse.llm.token_files import read_token_files, write_token_files
from duecourse.llm.toxicity import THRESHOLD, fit_toxicity, score_toxicity
from duecourse.llm.warc import read_warc, write_warc
from duecourse.sources.tables import Sources
from duecourse.storage.scratch import new_folder

FOLDS = 5
END_OF_DOCUMENT = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return Sources(spark, data_dir).as_stored(name)


def in_fold(fold: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of five deterministic folds. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(fold)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the emails, IP addresses, card numbers and phone numbers in each document, and list all its PII spans.

    ``spans`` is a comma-separated list of kind:start:end. ``base_sha256`` hashes that list for the four counted kinds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    return detect_pii(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        coalesce(array_max("spans.score"), lit(0.0)).alias("top_score"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. Training excludes the ``held_out`` fold's labels, for measuring accuracy."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(0)
    model = fit_toxicity(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, then read the archives back and summarize each record."""
    folder = archive_dir or new_folder(spark, "warc").uri
    write_warc(read_corpus_table(spark, data_dir, "pages"), folder)
    content_length = col("http_headers")["content-length"].cast("long")
    payload_bytes = when(col("record_type") == "revisit", content_length).otherwise(
        length("payload")
    )
    return read_warc(spark, folder).select(
        col("headers")["page-id"].cast("long").alias("page_id"),
        payload_bytes.alias("payload_bytes"),
        substring_index(col("headers")["warc-payload-digest"], ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        col("headers")["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Write the tokenized corpus to compressed binary files, then read them back and summarize each document."""
    folder = token_dir or new_folder(spark, "token-files").uri
    write_token_files(read_corpus_table(spark, data_dir), folder, END_OF_DOCUMENT)
    tokens_df = read_token_files(spark, folder, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case. The largest id in each group is marked as the one to keep."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir))


def shard_assignment(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """Randomly assign documents to shards with equal row counts. ``size`` is the text length in bytes plus one.

    ``law`` is the balancing criterion. ``grown_shard`` is null because adding a shard requires reassigning all rows.
    """
    metadata_df = read_corpus_table(spark, data_dir).select(
        document_id(),
        (octet_length(sanitize_text()).cast("long") + 1).alias("size"),
        crc32(sanitize_text().cast("binary")).alias("text_crc32"),
    )
    return shuffle_into_shards(metadata_df, shards, key=["doc_id"]).select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by SimHash of three-word shingles, linking fingerprints within Hamming distance 3."""
    components = find_near_duplicate_components(
        read_corpus_table(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each document's probability and perplexity under a model trained on all but the ``held_out`` fold."""
    documents = read_corpus_table(spark, data_dir)
    held_out = in_fold(1)
    model = fit_pitman_yor(
        documents.filter(~held_out),
        model_dir or new_folder(spark, "language-model").uri,
    )
    return score_documents(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document, with match counts and the closest item by edit distance."""
    matches_df = find_benchmark_matches(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    closest = array_min(
        transform("matches", lambda match: struct(match["edits"], match["item_id"]))
    )
    return matches_df.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size(array_distinct("matches.item_id")).cast("long").alias("n_items"),
        size("matches").cast("long").alias("n_passages"),
        closest["item_id"].alias("closest_item"),
        closest["edits"].alias("fewest_edits"),
    )


def tokenizer_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document with the byte-level BPE tokenizer, and hash both results."""
    return bpe.encode(
        read_corpus_table(spark, data_dir), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
