"""Shared pytest fixtures."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from rowsieve.session import local_session
from tests.odd_tables import write_empty_tables, write_edge_case_tables
from tests.support import paths_for_large_data, setting

# Each Hypothesis example runs Spark jobs, so use a few examples with many values each.
settings.register_profile(
    "spark",
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    checkpoint_dir = str(tmp_path_factory.mktemp("shared"))
    session = local_session(4, settings={"spark.checkpoint.dir": checkpoint_dir})
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample feeds at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(
    spark: SparkSession, sample_data: Path, tmp_path_factory: pytest.TempPathFactory
) -> Path:
    """Create a data folder of small tables with edge-case values."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(
        folder, catalog=sample_data / "sf0.001" / "rule_catalog.parquet"
    )
    return folder


@pytest.fixture(scope="session")
def empty_data(odd_data: Path, tmp_path_factory: pytest.TempPathFactory) -> Path:
    """Create a data folder in which every table except the rule catalog is empty."""
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(folder, catalog=odd_data / "rule_catalog.parquet")
    return folder


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(setting(spark, key, value))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    with paths_for_large_data(spark):
        yield
