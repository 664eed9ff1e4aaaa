"""Test the string kernel against a reference and the classifier on held-out labels. The insults are test data."""

import math
import zlib
from collections import Counter
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duecourse.llm import queries
from duecourse.llm.sentence_svm import nystrom_map, tokenize_words, solve_svm
from duecourse.llm.string_kernel import SubsequenceKernel
from duecourse.llm.toxicity import (
    TrainingLimits,
    drop_toxic,
    fit_toxicity,
    label_sentences,
    score_toxicity,
)
from duecourse.sources.tables import inline_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    read_rows,
    read_texts,
    write_corpus,
)
from tests.support import assert_rows_equal

INSULTS = ("dimwit", "blockhead", "nincompoop")
WORDS = [
    "a",
    "ab",
    "aaaa",
    "dimwit",
    "dimxwit",
    "timid",
    "banana",
    "éénmaal",
    "abcdefghijklmnopqrst",
]


def reference_kernel(left, right, decay):
    def compute_features(word):
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            weights[tuple(padded[index] for index in indices)] += decay ** (
                indices[-1] - indices[0]
            )
        return {
            key: weight / math.hypot(*weights.values())
            for key, weight in weights.items()
        }

    left, right = compute_features(left), compute_features(right)
    return sum(weight * right.get(key, 0) for key, weight in left.items())


def generate_text_with_words(rng, words):
    return " ".join(
        [
            *(f"{generate_text(rng, 25)} {word}" for word in words),
            generate_text(rng, 25),
        ]
    )


def make_labelled_rows(count):
    rng = Random(14)
    texts = [
        generate_text_with_words(
            rng, rng.choices(INSULTS, k=2) if n % 4 == 0 else ["", ""]
        )
        for n in range(count)
    ]
    return list(enumerate(texts)), [
        (doc_id, int(doc_id % 4 == 0)) for doc_id in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = make_labelled_rows(400)
    return fit_toxicity(
        documents(spark, rows), inline_table(spark, labels, "doc_id long, toxic int")
    )


def test_kernel_matches_brute_force_reference():
    words = pa.array(WORDS)
    kernel = SubsequenceKernel.for_words(words, 0.6)
    expected = np.array(
        [[reference_kernel(left, right, 0.6) for right in WORDS[:6]] for left in WORDS]
    )
    assert kernel.matrix(words, words[:6], block=4) == pytest.approx(expected, abs=1e-5)
    coefficients = np.linspace(-1, 2, 6)
    primal_weights = kernel.fold(words[:6], coefficients)
    assert kernel.evaluate(words, primal_weights) == pytest.approx(
        expected @ coefficients, abs=1e-5
    )


def test_nystrom_features_reproduce_kernel_against_landmarks():
    words = pa.array(WORDS)
    landmarks = pa.array([*WORDS[:6], WORDS[0]])
    kernel = SubsequenceKernel.for_words(words, 0.7)
    features = kernel.matrix(words, landmarks) @ nystrom_map(
        kernel.matrix(landmarks, landmarks)
    )
    assert features @ features[:6].T == pytest.approx(
        kernel.matrix(words, words[:6]), abs=1e-4
    )


def test_svm_solver_finds_maximum_margin():
    features = np.array([[0.0, 5], [2, 0], [2, 1], [4, 0], [4, 1], [9, 3]])
    labels = np.repeat([-1.0, 1], 3)
    weights, bias = solve_svm(features, labels, np.full(6, 1e4))
    assert [*weights, bias] == pytest.approx([1, 0, -3], abs=0.01)


def test_tokenizer_handles_punctuation_spaced_letters_and_long_words():
    texts = [
        "Dim-Wit, a b",
        "c d",
        "",
        "so d i m w i t. Über",
        "?!",
        "0123456789" * 3 + "x",
    ]
    words, offsets = tokenize_words(pa.array(texts))
    assert [
        words[start:stop].to_pylist() for start, stop in zip(offsets, offsets[1:])
    ] == [
        ["dimwit", "a", "b"],
        ["c", "d"],
        [],
        ["so", "dimwit", "über"],
        [],
        ["0123456789" * 2, "0123456789" * 2, "0123456789x"],
    ]


def test_only_sentences_with_toxic_terms_are_labelled_toxic(spark):
    rows = [
        ("Good day. You dimwit!\nNice weather. Such a blockhead", True),
        ("You blockhead. Such a dimwit. Good weather.", True),
        ("Good day. Such a nice day for you. Nice weather.", False),
    ]
    toxic = ["You dimwit!", "Such a blockhead", "You blockhead.", "Such a dimwit."]
    clean = ["Good day.", "Such a nice day for you.", "Nice weather."]
    sentences_df = label_sentences(
        inline_table(spark, rows, "text string, toxic boolean")
    )
    assert_rows_equal(sentences_df, [(text, text in toxic) for text in toxic + clean])


def test_detects_obfuscated_insults_unseen_in_training(spark, model):
    rng = Random(15)
    obfuscated = [
        "DIMWIT",
        "d.i.m.w.i.t",
        "b l o c k h e a d",
        "dimmwiit",
        "block7head",
        "ninxcomxpoop",
        "blokhead",
    ]
    texts = [generate_text_with_words(rng, [word, word]) for word in obfuscated]
    texts += [
        generate_text(rng, 30_000) + " dimwit blockhead",
        *(generate_text(rng, 80) for _ in range(200)),
    ]
    scores = dict(score_toxicity(documents(spark, enumerate(texts)), model).collect())
    assert [doc_id for doc_id in range(len(texts)) if scores[doc_id] >= 0.5] == list(
        range(len(obfuscated) + 1)
    )


def test_only_toxic_rows_are_dropped(spark, model):
    docs_df = documents(
        spark,
        [*EDGE_CASE_ROWS, (None, "dimwit, you dimwit"), (8, "Blockhead! Nincompoop!")],
    )
    assert_rows_equal(drop_toxic(docs_df, model), documents(spark, EDGE_CASE_ROWS))


def test_model_is_independent_of_partitioning_even_with_sampling(spark):
    rows, labels = make_labelled_rows(200)
    labels, limits = inline_table(
        spark, labels, "doc_id long, toxic int"
    ), TrainingLimits(20, 50, 30, 200)
    first, second = (
        fit_toxicity(documents(spark, rows, partitions), labels, limits)
        for partitions in (1, 5)
    )
    assert (
        first.calibration == second.calibration
        and (first.margins.weights == second.margins.weights).all()
    )


def test_held_out_f1_score_meets_threshold(spark, generated_corpus):
    labels = dict(read_rows(generated_corpus, "labels", ["doc_id", "toxic"]))
    scored_rows = queries.toxicity_scores(spark, generated_corpus).collect()
    expected_split = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, _ in read_texts(generated_corpus)
    ]
    assert_rows_equal([row[:2] for row in scored_rows], expected_split)
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= 0.8
    )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows, labels = make_labelled_rows(200)
    masked_labels = [
        (doc_id, toxic * (zlib.crc32(b"%d" % doc_id) % 5 == 0))
        for doc_id, toxic in labels
    ]
    scored_rows = queries.toxicity_scores(
        spark, write_corpus(tmp_path, rows, masked_labels)
    ).collect()
    assert (
        any(toxic for _, toxic in masked_labels)
        and len({row.score for row in scored_rows}) == 1
    )
    assert not any(row.predicted for row in scored_rows)


def test_scoring_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    scored_df = queries.toxicity_scores(spark, odd_corpus).selectExpr(
        "doc_id", "score BETWEEN 0 AND 1"
    )
    assert_rows_equal(scored_df, [(doc_id, True) for doc_id, _ in EDGE_CASE_ROWS])
    assert queries.toxicity_scores(spark, empty_corpus).isEmpty()
