"""Tests for benchmark decontamination, using brute-force alignment as the reference."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from duecourse.llm import qgram_search, queries
from duecourse.llm.batches import flatten_code_points
from duecourse.llm.decontamination import (
    SWEEP_BYTES,
    MatchRule,
    drop_contaminated,
    find_benchmark_matches,
)
from duecourse.llm.qgram_search import PassageIndex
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


def to_code_points(text):
    return np.array(list(map(ord, text)), np.uint32)


def substring_edit_distance(passage, text):
    """Return the minimum edit distance from `passage` to any substring of `text` by full dynamic programming."""
    code_points = to_code_points(text)
    positions = np.arange(len(text) + 1)
    costs = np.zeros_like(positions)
    for code_point in map(ord, passage):
        costs = np.append(
            costs[0] + 1,
            np.minimum(costs[:-1] + (code_points != code_point), costs[1:] + 1),
        )
        costs = np.minimum.accumulate(costs - positions) + positions
    return costs.min()


def apply_random_edits(rng, text, num_edits, alphabet):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def items(spark, rows):
    return inline_table(spark, list(rows), "item_id long, text string")


@pytest.mark.parametrize(
    ("alphabet", "q", "hits_at_once"),
    [("ab", 3, 2000), ("abcdé", 4, 50), ("abcd", 6, 1 << 20)],
)
def test_qgram_search_matches_full_alignment(monkeypatch, alphabet, q, hits_at_once):
    monkeypatch.setattr(qgram_search, "HITS_AT_ONCE", hits_at_once)
    rng, rule = Random(q), MatchRule(60, 12, 0.16, q)

    def make_noise(min_length, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(min_length, max_length)))

    passages = [make_noise(12, 60) for _ in range(12)]
    variants = [
        apply_random_edits(rng, passage, rng.randint(0, 11), alphabet)
        for passage in passages * 12
    ]
    texts = [
        "",
        *variants[:48],
        *(make_noise(0, 40) + variant + make_noise(0, 40) for variant in variants[48:]),
    ]
    texts += [
        half
        for passage in passages
        for half in (passage[: len(passage) // 2], passage[len(passage) // 2 :])
    ]
    max_edits = [rule.budget(len(passage)) for passage in passages]
    matches = PassageIndex(list(map(to_code_points, passages)), max_edits, q).search(
        *flatten_code_points(pa.array(texts))
    )
    distances = [
        (t, p, substring_edit_distance(passages[p], texts[t]))
        for t in range(len(texts))
        for p in range(len(passages))
    ]
    expected = [(t, p, edits) for t, p, edits in distances if edits <= max_edits[p]]
    assert list(zip(*matches[:3], strict=True)) == expected
    assert any(edits == max_edits[p] for _, p, edits in expected)


def test_qgram_filter_prunes_most_candidates():
    rng = Random(12)
    index = PassageIndex(
        [to_code_points(generate_text(rng, 30)[:100]) for _ in range(200)],
        [8] * 200,
        10,
    )
    candidates, _ = index.candidate_bands(to_code_points(generate_text(rng, 50_000)))
    assert len(candidates) < 200


def test_flags_only_contaminated_documents(spark, generated_corpus):
    benchmark = [text for (text,) in read_rows(generated_corpus, "benchmark", ["text"])]
    expected = [
        (doc_id, any(item in text for item in benchmark))
        for doc_id, text in read_texts(generated_corpus)
    ]
    assert_rows_equal(
        queries.benchmark_overlap(spark, generated_corpus).select(
            "doc_id", "contaminated"
        ),
        expected,
    )
    assert any(contaminated for _, contaminated in expected)


def test_matching_tolerates_case_punctuation_edits_and_partial_copies(spark):
    rng = Random(13)
    short_item = "Which planet of the made-up system has the most moons?"
    long_item = generate_text(rng, 120)
    texts = [
        "😀...  WHICH planet,\nof the made up system -- has the most moons!!! More text.",
        "Which planet of the made-up sistem has the most moon",
        generate_text(rng, 300) + long_item[333:413] + generate_text(rng, 300),
        long_item[333:383],
        "Which planet has the most moons?",
    ]
    benchmark_df = items(spark, [(7, short_item), (8, long_item)])
    matches = dict(
        find_benchmark_matches(
            documents(spark, enumerate(texts)), benchmark_df
        ).collect()
    )
    assert matches[0] == [(7, 0, 0, texts[0].index("!!!"))] and matches[1] == [
        (7, 0, 2, len(texts[1]))
    ]
    assert {(match.item_id, match.edits) for match in matches[2]} >= {(8, 0)}
    assert matches[3] == matches[4] == []


def test_matches_are_independent_of_benchmark_block_size(spark, generated_corpus):
    corpus_df, benchmark_df = (
        queries.read_corpus_table(spark, generated_corpus, name)
        for name in ("documents", "benchmark")
    )
    multi_block_df = find_benchmark_matches(
        corpus_df, benchmark_df, MatchRule(block_passages=200)
    )
    assert_rows_equal(multi_block_df, find_benchmark_matches(corpus_df, benchmark_df))


def test_multi_block_search_does_not_materialize_large_corpus(spark, tmp_path):
    rng = Random(14)
    item_texts = [generate_text(rng, 12) for _ in range(9)]
    texts = [
        "filler " * 40_000 + (item_texts[doc_id % 9] if doc_id % 2 else "")
        for doc_id in range(80)
    ]
    corpus_df = queries.read_corpus_table(
        spark, write_corpus(tmp_path, list(enumerate(texts)))
    )
    matches_df = find_benchmark_matches(
        corpus_df, items(spark, enumerate(item_texts)), MatchRule(block_passages=8)
    )
    assert (
        sum(map(len, texts)) > SWEEP_BYTES
        and matches_df.inputFiles() == corpus_df.inputFiles()
    )
    matched_items_df = matches_df.selectExpr(
        "doc_id", "explode(array_distinct(matches.item_id))"
    )
    assert_rows_equal(
        matched_items_df, [(doc_id, doc_id % 9) for doc_id in range(1, 80, 2)]
    )


def test_handles_edge_cases_in_corpus_and_benchmark(spark, odd_corpus, empty_corpus):
    report_df = queries.benchmark_overlap(spark, odd_corpus).select(
        "doc_id", "n_items", "n_passages", "closest_item"
    )
    clean_rows = [(doc_id, 0, 0, None) for doc_id, _ in EDGE_CASE_ROWS[:-2]]
    assert_rows_equal(
        report_df, [*clean_rows, (-(2**63), 1, 2, 4), (2**63 - 1, 1, 5, None)]
    )
    corpus_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = queries.read_corpus_table(spark, odd_corpus, "benchmark")
    assert_rows_equal(
        drop_contaminated(corpus_df, benchmark_df),
        documents(spark, EDGE_CASE_ROWS[:-2]),
    )
    assert_rows_equal(drop_contaminated(corpus_df, items(spark, [])), corpus_df)
    assert queries.benchmark_overlap(spark, empty_corpus).isEmpty()
