"""Fixtures for the corpus operator tests."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    """Load 1,000 synthetic documents in four languages, with duplicate texts and lines."""
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
