"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import json
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duecourse.llm import bpe, queries
from duecourse.llm.bpe_model import BytePairModel
from duecourse.llm.words import BYTE_TO_UNICODE, TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    read_texts,
    tokenizer_path,
)
from tests.support import assert_rows_equal

FRAGMENTS = [
    *"'  \n\tsrelvdtmS1.!é  \x1c\x85́😀²",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
    "aaa",
]


@pytest.fixture(scope="module")
def model():
    return BytePairModel(json.loads(Path(tokenizer_path()).read_text()))


def test_round_trip_matches_reference(spark, corpus_dir):
    expected = []
    for doc_id, text in read_texts(corpus_dir):
        ids = reference_token_ids(text)
        payloads = (
            np.array(ids, "<u4").tobytes(),
            load_reference_tokenizer().decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert_rows_equal(queries.tokenizer_round_trip(spark, corpus_dir), expected)


def test_encoding_random_fragments_matches_reference(model):
    rng = Random(3)
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(20_000)
    ]
    encoded = TextEncoder(model.encode_words, ["<|endoftext|>"])(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference_token_ids, texts))


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(), min_size=1))
def test_encoding_arbitrary_text_matches_reference_and_round_trips(model, texts):
    encoded = TextEncoder(model.encode_words, [])(pa.array(texts))
    assert encoded.to_pylist() == list(map(reference_token_ids, texts))
    assert model.decode(encoded).to_pylist() == texts


def test_token_pair_is_compatible_iff_exact_merge_preserves_it(model):
    vocabulary = load_reference_tokenizer().get_vocab()
    run_tokens = [
        token
        for text, token in vocabulary.items()
        if len(set(text)) == 1 and text[0] in "a0-.="
    ]
    pairs = np.array(
        [
            *np.random.default_rng(4).integers(0, 3000, (20_000, 2)),
            *product(run_tokens, run_tokens),
        ]
    )
    unicode_to_byte = {char: byte for byte, char in BYTE_TO_UNICODE.items()}
    token_bytes = {
        token: text.translate(unicode_to_byte).encode("latin-1")
        for text, token in vocabulary.items()
    }
    expected = [
        model.merge_exactly(token_bytes[left] + token_bytes[right]) == [left, right]
        for left, right in pairs
    ]
    assert (
        model.compatible(*pairs.T).tolist() == expected
        and 0.5 < np.mean(expected) < 0.99
    )


def test_only_incorrect_proposals_fall_back_to_exact_merge(model, generated_corpus):
    words = sorted(
        {
            b" " + word
            for _, text in read_texts(generated_corpus)[:100]
            for word in text.encode().split()
        }
    )
    tokens, offsets = model.propose(pa.array(words))
    proposals = np.split(tokens, offsets[1:-1])
    mismatches = [
        i
        for i, word in enumerate(words)
        if proposals[i].tolist() != model.merge_exactly(word)
    ]
    assert model.failing_words(tokens, offsets).tolist() == mismatches and 0 < len(
        mismatches
    ) < len(words)


def test_token_ids_decode_to_original_text(spark):
    encoded_df = bpe.encode(documents(spark, EDGE_CASE_ROWS), tokenizer_path())
    assert_rows_equal(
        bpe.decode(encoded_df),
        [(doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS],
    )


def test_decoding_edge_case_ids_matches_reference(spark):
    rng = Random(5)
    id_lists = [
        [],
        [50256, 99_999, 15],
        *([rng.randrange(256) for _ in range(6)] for _ in range(500)),
    ]
    rows = [*enumerate(id_lists), (None, None), (-1, [None, -5, 15])]
    expected = [
        (n, load_reference_tokenizer().decode(ids, skip_special_tokens=False))
        for n, ids in enumerate(id_lists)
    ]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "doc_id long, token_ids array<int>")
    )
    assert_rows_equal(decoded_df, [*expected, (None, ""), (-1, "0")])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            documents(spark, []),
            str(Path(tokenizer_path()).with_name("word_bpe_49k.json")),
        )
