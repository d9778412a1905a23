import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def small_texts(small_data):
    """Return the `(doc_id, text)` pairs from the smallest sample dataset."""
    table = pq.read_table(f"{small_data}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
