from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def documents(frame: Callable) -> Callable:
    """Return a factory that builds a documents DataFrame from texts, with ids starting at 0."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture(scope="session")
def sample_texts(sample: Path) -> dict[int, str]:
    rows = pq.read_table(sample / "documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}
