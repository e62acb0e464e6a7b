"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import INDICATORS, generate_edge_case_rows
from tests.tables import Tables
from warnpanel.session import RECOMMENDED_SETTINGS

_SETTINGS = RECOMMENDED_SETTINGS | {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tests run many short queries, so the optimising JIT compiler is not worth its overhead.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with a large UTC offset and daylight saving to expose time zone-dependent results.
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]").config(map=_SETTINGS).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the root directory of the generated datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the edge-case dataset with two files per table and return its directory."""
    tables = Tables(tmp_path_factory.mktemp("awkward"))
    for name, rows in generate_edge_case_rows().items():
        tables.add(name, rows[::2], INDICATORS)
        tables.add(name, rows[1::2], INDICATORS)
    return tables.dir


@pytest.fixture
def tables(tmp_path) -> Tables:
    """Provide an empty data directory for the test to populate."""
    return Tables(tmp_path / "data")


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")
