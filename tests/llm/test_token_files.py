"""Tests for grammar compression and for writing and reading token files."""

import zlib
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecourse.llm import queries
from duecourse.llm.grammar import MAX_SHARD_TOKENS, MAX_TOKEN_ID, Grammar, compress
from duecourse.llm.token_files import TokenCorpus, read_token_files, write_token_files
from duecourse.session import session_defaults
from tests.llm.corpus import documents, reference_token_ids, generate_text, read_texts
from tests.support import assert_rows_equal

NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_stored_tokens_match_reference_tokenizer_in_doc_id_order(spark, corpus_dir):
    expected, start = [], 0
    for doc_id, text in sorted(
        read_texts(corpus_dir),
        key=lambda row: (row[0] is not None, row[0], row[1].encode()),
    ):
        ids = [*reference_token_ids(text), 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    assert_rows_equal(queries.stored_token_ids(spark, corpus_dir), expected)


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), max_size=60),
    st.integers(1, 9),
    st.data(),
)
def test_compression_round_trips_any_token_range(phrase, repeats, data):
    ids = np.array(phrase * repeats, np.int32)
    grammar = Grammar.from_bytes(compress(ids).to_bytes())
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand().tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_more_frequent_overlapping_pair_is_replaced_first():
    ids = [token for end in range(10, 15) for token in (1, 2, 3, end, 2, 3, end + 10)]
    grammar = compress(np.array(ids))
    assert grammar.rules.tolist() == [[2, 3], [1, grammar.first_rule]]
    assert grammar.rule_lengths.tolist() == [2, 3]


def test_repetitive_shards_have_high_compression_ratio():
    passage = np.random.default_rng(6).integers(0, 50_000, 1024)
    for ids in (np.full(MAX_SHARD_TOKENS, MAX_TOKEN_ID - 1), np.tile(passage, 1024)):
        compressed = compress(ids).to_bytes()
        assert (
            len(compressed) < 10_000
            and (Grammar.from_bytes(compressed).expand() == ids).all()
        )
    with pytest.raises(ValueError, match="at most"):
        compress(np.array([MAX_TOKEN_ID]))


def test_token_files_are_smaller_than_uint16_encoding(
    spark, generated_corpus, tmp_path
):
    token_count = (
        queries.stored_token_ids(spark, generated_corpus, str(tmp_path))
        .groupBy()
        .sum("n_tokens")
        .first()[0]
    )
    assert (
        sum(path.stat().st_size for path in tmp_path.glob("*.bin"))
        < 0.65 * 2 * token_count
    )


def test_file_count_scales_with_corpus_size_beyond_shuffle_partitions(spark, tmp_path):
    text = "word " * 200
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(120)])
    write_token_files(docs_df, str(tmp_path), end_id=2, file_text_bytes=10_500)
    assert len(list(tmp_path.glob("*.bin"))) == 12
    ids = [*reference_token_ids(text), 2]
    stored_rows = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(stored_rows) == [
        (doc_id, doc_id * len(ids), len(ids), ids) for doc_id in range(120)
    ]


def test_range_reads_span_shards_and_files_and_detect_corruption(spark, tmp_path):
    rng = Random(7)
    texts = [generate_text(rng, rng.randint(0, 200)) for _ in range(80)]
    with session_defaults(spark, NO_COALESCE_SETTINGS):
        write_token_files(
            documents(spark, enumerate(texts)),
            str(tmp_path),
            end_id=50256,
            shard_tokens=300,
        )
    expected = [[*reference_token_ids(text), 50256] for text in texts]
    stored_rows = read_token_files(spark, str(tmp_path)).orderBy("start").collect()
    assert [row.token_ids for row in stored_rows] == expected and len(
        list(tmp_path.glob("*.bin"))
    ) == 8

    corpus = TokenCorpus(str(tmp_path))
    all_ids = [token for ids in expected for token in ids]
    assert all(
        corpus.read(row.start, row.start + row.n_tokens).tolist() == row.token_ids
        for row in stored_rows
    )
    for start in range(0, len(corpus) + 500, 397):
        assert (
            corpus.read(start, start + 1000).tolist() == all_ids[start : start + 1000]
        )

    first_file = min(tmp_path.glob("*.bin"))
    first_file.write_bytes(b"\xff" * 20 + first_file.read_bytes()[20:])
    assert TokenCorpus(str(tmp_path)).read(300, 400).tolist() == all_ids[300:400]
    with pytest.raises(ValueError, match="damaged"):
        TokenCorpus(str(tmp_path)).read(0, 1)
