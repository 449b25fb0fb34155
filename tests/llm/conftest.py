"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.conftest import get_dataset_path


@pytest.fixture(scope="session")
def sample_documents(sample_tables) -> list[dict]:
    return pq.read_table(f"{sample_tables}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_labels(sample_tables) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{sample_tables}/labels.parquet").to_pylist()
    }


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def plain_or_odd_tables(request) -> str:
    """Return the path to the smallest dataset or its variant with nulls, duplicate rows and duplicate keys."""
    if not os.path.isdir(dataset_path := get_dataset_path(request.param)):
        pytest.skip("the sample tables have no odd copy")
    return dataset_path
