"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.dirty_feeds import write_feeds
from vaultmart.session import build_session, get_local_settings
from vaultmart.sources.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = SparkSession.getActiveSession() or build_session(
        {
            **get_local_settings(cores="*", memory="6g"),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with DST to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture(scope="session")
def samples() -> Path:
    """Root directory of the sample tables at scale factors sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def dirty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("dirty"), rows_per_feed=1200)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("empty"), rows_per_feed=0)


@pytest.fixture(scope="session")
def data_dirs(sample_dir, dirty_dir, empty_dir) -> list[str]:
    """Directories of the realistic, edge-case and empty feeds."""
    return [sample_dir, dirty_dir, empty_dir]
