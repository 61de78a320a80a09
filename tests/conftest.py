"""Shared fixtures: a local Spark session and test data directories."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from wattahead.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a one-hour DST gap on 10 November 2019, which must not affect results.
            "spark.sql.session.timeZone": "Pacific/Fiji",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample data for six markets with two months of readings."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Edge-case data: a few small markets with every kind of dirty row."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), **odd_tables.generate_table_rows()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """An empty version of every table."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory, odd_dir) -> str:
    """The union of the smallest sample tables and the edge-case tables."""
    mixed_path = tmp_path_factory.mktemp("mixed")
    sample_path = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    for path in Path(odd_dir).iterdir():
        edge_cases = pq.read_table(path)
        sample = pq.read_table(
            sample_path / path.name, columns=edge_cases.column_names
        ).cast(edge_cases.schema)
        pq.write_table(pa.concat_tables([sample, edge_cases]), mixed_path / path.name)
    return str(mixed_path)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
