import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def sample(corpus_dir):
    """Return the sample documents sorted by `doc_id`, each with its `quality` label or None."""
    labels = pq.read_table(f"{corpus_dir}/labels.parquet")
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet")
        .join(labels, "doc_id")
        .sort_by("doc_id")
        .to_pylist()
    )
