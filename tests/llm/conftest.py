"""Shared input fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.samples import make_edge_case_rows


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    columns = pq.read_table(f"{sample_dir}/documents.parquet").to_pydict()
    return list(zip(columns["doc_id"], columns["text"], strict=True))


@pytest.fixture(params=["sample", "awkward", "empty"])
def rows(request) -> list[tuple]:
    """Provide each dataset's (id, text) rows. Edge-case rows use the large-table code paths."""
    if request.param == "sample":
        return request.getfixturevalue("sample_rows")
    if request.param == "empty":
        return []
    request.getfixturevalue("without_broadcasts")
    return make_edge_case_rows()


@pytest.fixture
def without_broadcasts(as_if_large, monkeypatch) -> None:
    monkeypatch.setattr("caseledger.llm.corpus.MAX_BROADCAST_KEYS", -1)
