"""Test session configuration, the shared checkpoint directory and concurrent execution."""

from threading import Barrier

import pytest

from vaultmart.session import (
    checkpointed,
    scratch_folder,
    get_checkpoint_folder,
    run_concurrently,
)
from vaultmart.sources.warehouse import Warehouse


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert scratch_folder(spark).path.startswith(checkpoint_dir)
    assert checkpointed(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_explicit_settings_override_defaults(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "America/New_York"
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


def test_missing_settings_are_applied_to_existing_session(spark):
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
    Warehouse.scratch(spark)
    assert "RocksDB" in spark.conf.get("spark.sql.streaming.stateStore.providerClass")


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(spark)


def test_tasks_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(3, timeout=60)

    def square(number: int) -> int:
        barrier.wait()
        return number**2

    assert run_concurrently(spark, square, [3, 1, 2]) == [9, 1, 4]
