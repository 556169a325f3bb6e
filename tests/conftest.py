"""Shared fixtures for the Spark session and input tables."""

from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from rankcast.operators.ordered import HOT_GROUP_ROWS
from rankcast.session import build_session
from tests import odd_tables
from tests.helpers import get_data_dir, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "3g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset to expose dates that depend on the time zone.
            "spark.sql.session.timeZone": "Pacific/Kiritimati",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a directory of small tables with nulls, duplicates, malformed values and skewed keys."""
    data_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write_all_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the directory of the shared tables at the smallest scale factor."""
    return get_data_dir("sf0.001")


@pytest.fixture(params=["sample", "odd"])
def folder(request) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def tiny_slices(spark):
    """Lower the skew threshold so that groups of a few rows are split into many slices."""
    overrides = {
        HOT_GROUP_ROWS: "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def stored_sizes(monkeypatch) -> list[int]:
    """Record the uncompressed size in bytes of each Parquet table written during a test."""
    original_write = DataFrameWriter.parquet
    sizes = []

    def write_and_record_size(writer, path):
        original_write(writer, path)
        sizes.append(pq.read_table(urlparse(path).path).nbytes)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record_size)
    return sizes
