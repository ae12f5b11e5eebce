"""Fixtures for the input directories used to test every corpus query."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    """Write a corpus with nulls, empty and long texts, ties, duplicates and column name conflicts."""
    return corpus.write_corpus(
        tmp_path_factory.mktemp("odd"),
        corpus.CONFLICTING_COLUMNS,
        documents=corpus.EDGE_CASE_DOCUMENTS,
        benchmark=corpus.EDGE_CASE_BENCHMARK,
        pages=corpus.EDGE_CASE_PAGES,
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return corpus.write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    """Parametrize over the sample, edge-case (auto-broadcast disabled) and empty corpora."""
    if request.param == "odd_corpus":
        request.getfixturevalue("nothing_is_small")
    return request.getfixturevalue(request.param)
