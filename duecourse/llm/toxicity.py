"""Score documents for toxicity with a string-kernel SVM trained on labelled sentences.

Labels are per document, so Spark first derives sentence labels from them. The SVM is fitted to a bounded sample of
those sentences, and logistic regression converts a document's highest word margins into a probability. Scoring is a
map-only operation over whole texts, with a model of at most a few megabytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    arrow_udf,
    bool_or,
    broadcast,
    col,
    count,
    count_if,
    desc,
    every,
    exp,
    explode,
    lit,
    lower,
    regexp_extract_all,
    row_number,
    xxhash64,
    zip_with,
)

from duecourse.llm.batches import BatchMemoizer, build_list_array, iter_text_chunks
from duecourse.llm.documents import document_id, select_id_and_text, sanitize_text
from duecourse.llm.sentence_svm import SentenceSvm, WordSvmModel, tokenize_words
from duecourse.operators.rows import union_all
from duecourse.operators.sampling import sample_exactly
from duecourse.storage.scratch import materialize
from duecourse.storage.shipping import ship_package

THRESHOLD = 0.5
SEED = 0
SCORE_BYTES = 2 << 20
# Match to the end of a sentence or line. If neither is within 300 characters, split at whitespace or at the limit.
SENTENCE = r"\S[^\n]{0,300}?(?:[.!?](?=\s)|(?=\n)|\z)|\S[^\n]{0,300}(?=\s)|\S{1,301}"
# Number of a toxic document's most discriminative words used to select the sentences that inherit its label.
MIN_TOXIC_WORDS = 2
TOP_MARGIN_FRACTION = 0.01
NUM_POOLED_MARGINS = 3


@dataclass(frozen=True)
class TrainingLimits:
    """Maximum number of labelled documents and sentences to sample per class for training."""

    toxic_documents: int = 3_000
    clean_documents: int = 9_000
    toxic_sentences: int = 8_000
    clean_sentences: int = 60_000


@dataclass(frozen=True)
class ToxicityModel:
    """A word-level SVM, plus the intercept and coefficients that map a text's pooled margins to log-odds."""

    margins: WordSvmModel
    calibration: tuple[float, ...]

    def score(self, spark: SparkSession) -> Column:
        """Return a column with the probability that each row's text is toxic."""
        intercept, *coefs = self.calibration
        terms = zip_with(
            _pooled_margins_column(spark, self.margins),
            lit(coefs),
            lambda x, coef: x * coef,
        )
        return F.round(
            1
            / (
                1 + exp(-aggregate(terms, lit(intercept), lambda acc, term: acc + term))
            ),
            6,
        )


def pool_margins(margins: np.ndarray) -> list[float]:
    """Return the two highest word margins and the mean of the top 1%. Missing words are padded as clean (-1)."""
    top_k = np.sort(np.append(margins, [-1, -1]))[::-1][
        : max(2, int(TOP_MARGIN_FRACTION * len(margins)))
    ].clip(-1, 1)
    return [top_k[0], top_k[1], top_k.mean()]


def _pooled_margins_column(spark: SparkSession, svm_model: WordSvmModel) -> Column:
    ship_package(spark)
    model_broadcast = spark.sparkContext.broadcast(svm_model)

    @arrow_udf("array<double>")
    def pooled_margins(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute_margins = BatchMemoizer(
            lambda words: pa.array(model_broadcast.value(words))
        )
        for texts in iter_text_chunks(batches, SCORE_BYTES):
            words, offsets = tokenize_words(texts)
            margins = compute_margins(words).to_numpy()
            pooled = np.array(
                [
                    pool_margins(margins[start:stop])
                    for start, stop in pairwise(offsets)
                ],
                np.float64,
            )
            yield build_list_array(
                pooled.ravel(), NUM_POOLED_MARGINS * np.arange(len(texts) + 1)
            )

    return pooled_margins(sanitize_text())


def _sample_each_class(
    df: DataFrame, key: str, num_toxic: int, num_clean: int
) -> DataFrame:
    sizes = {"toxic": num_toxic, "NOT toxic": num_clean}
    return union_all(
        sample_exactly(df.filter(predicate), key, size, SEED)
        for predicate, size in sizes.items()
    )


def label_sentences(labelled_df: DataFrame) -> DataFrame:
    """Derive distinct labelled sentences (text, toxic) from distinct labelled documents (text, toxic).

    All sentences of a clean document are clean. Most sentences of a toxic document are also harmless, so only those
    with its most discriminative words, the words most specific to toxic documents, are labelled toxic.
    """

    def explode_words(text_col: str) -> Column:
        return explode(
            array_distinct(
                regexp_extract_all(lower(text_col), lit(r"[\p{L}\p{N}]+"), 0)
            )
        )

    by_word = labelled_df.select("toxic", explode_words("text").alias("word")).groupBy(
        "word"
    )
    word_scores_df = by_word.agg(
        (count_if("toxic") / (count("*") + 3)).alias("share")
    ).filter("share > 0")
    sentence = explode(regexp_extract_all("text", lit(SENTENCE), 0)).alias("text")
    sentences = labelled_df.withColumn("document", xxhash64("text")).select(
        "document", "toxic", sentence
    )
    candidates_df = sentences.filter("toxic").select(
        "document", "text", explode_words("text").alias("word")
    )
    examples_df = candidates_df.groupBy("document", "word").agg(
        F.min("text").alias("text")
    )
    rank = row_number().over(
        Window.partitionBy("document").orderBy(desc("share"), "word")
    )
    toxic_df = (
        examples_df.join(word_scores_df, "word")
        .withColumn("rank", rank)
        .filter(col("rank") <= MIN_TOXIC_WORDS)
    )
    df = toxic_df.select("text", lit(True).alias("toxic")).union(
        sentences.filter("NOT toxic").select("text", "toxic")
    )
    return df.groupBy("text").agg(every("toxic").alias("toxic"))


def _fit_calibration(pooled: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a ridge logistic regression. A synthetic empty, clean text keeps the fit well defined for any labels."""
    features = np.column_stack(
        [np.ones(len(pooled) + 1), np.vstack([pooled, pool_margins(np.zeros(0))])]
    )
    targets = np.append(is_toxic, False)
    weights = np.zeros(1 + NUM_POOLED_MARGINS)
    for _ in range(25):
        probabilities = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - targets) + weights
        )
    return tuple(weights.round(4).tolist())


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: TrainingLimits = TrainingLimits(),
    estimator: SentenceSvm = SentenceSvm(),
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic), ignoring other labels and null ids.

    Identical texts are deduplicated and treated as toxic if any of their labels is toxic. Sampling is hash-based, so
    the model does not depend on partitioning or row order. Without toxic examples, it classifies nothing as toxic.
    """
    spark = documents.sparkSession
    parsed_df = labels.select(
        document_id(), col("toxic").try_cast("int").alias("label")
    ).dropna()
    valid_df = (
        parsed_df.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("label") == 1).alias("toxic"))
    )
    matched_df = materialize(
        valid_df.join(documents.select(document_id()), "doc_id", "left_semi"),
        "known-labels",
    )
    sampled_labels_df = _sample_each_class(
        matched_df, "doc_id", limits.toxic_documents, limits.clean_documents
    )
    labelled_df = (
        select_id_and_text(documents)
        .join(broadcast(sampled_labels_df), "doc_id")
        .groupBy("text")
    )
    labelled_df = materialize(
        labelled_df.agg(bool_or("toxic").alias("toxic")), "labelled-documents"
    )

    sentences = materialize(label_sentences(labelled_df), "labelled-sentences")
    sample = _sample_each_class(
        sentences, "text", limits.toxic_sentences, limits.clean_sentences
    )
    sample = sample.toArrow().sort_by("text")
    svm_model = estimator.fit(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy()
    )

    scored = labelled_df.select(
        _pooled_margins_column(spark, svm_model).alias("pooled"), "toxic"
    ).toArrow()
    pooled = np.array(scored["pooled"].to_pylist()).reshape(-1, NUM_POOLED_MARGINS)
    return ToxicityModel(
        svm_model, _fit_calibration(pooled, scored["toxic"].to_numpy())
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return doc_id and a toxicity ``score`` (0 to 1) for each row, based only on its text.

    Null texts, empty texts and texts with no words are scored as clean. Null and duplicate ids are preserved.
    """
    return documents.select(
        document_id(), model.score(documents.sparkSession).alias("score")
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, with all their columns."""
    return documents.filter(model.score(documents.sparkSession) < threshold)
