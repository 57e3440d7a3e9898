"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample):
    """The (doc_id, text) tuples of 1,000 documents, including duplicates, low-quality text and secrets."""
    table = pq.read_table(f"{sample.data_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
