"""Dataset fixtures for comparing each corpus job with its reference implementation."""

from __future__ import annotations

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, write_corpus


@pytest.fixture(scope="session")
def generated_corpus(shop_dir: str) -> str:
    """Return the path to about 1,000 generated documents with duplicates, PII, labels and benchmark passages."""
    return shop_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    labels = [
        (4, 0),
        (6, 0),
        (7, 1),
        (7, 0),
        (8, None),
        (9, 7),
        (None, 1),
        (1, 1),
        (404, 1),
    ]
    benchmark_items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, EDGE_CASE_ROWS[-1][1][-120:]),
        (4, "x" * 50),
        (4, "x" * 50),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), EDGE_CASE_ROWS, labels, benchmark_items
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.fixture(params=["generated", "odd", "empty"])
def corpus_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_corpus")
