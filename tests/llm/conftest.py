"""Fixtures for the corpus operators."""

import os
from pathlib import Path

import pytest

from warnpanel.operators import joins


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    """Return the directory of a generated 1,000-document corpus."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture
def as_on_a_cluster(spark, monkeypatch):
    """Simulate cluster-scale execution with no broadcast joins and many Arrow batches per task."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
