"""Spark session setup, the shared checkpoint folder, and concurrent job execution."""

import os
import tempfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vaultmart.sources.folders import Folder, ManagedFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Settings that must be applied before the session starts.
STARTUP_SETTINGS = {
    # A run has hundreds of stages, which later runs repeat. The default cache holds 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# Defaults that the cluster configuration or `spark-submit` can override.
DEFAULT_SETTINGS = {
    # Optimize skewed joins even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join to avoid sorting when every partition of one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let AQE coalesce small partitions of cached batches too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A task keeps one file open per year, instead of sorting its rows by year first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Streams have no watermark, so keep their unbounded state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by `settings`."""
    builder = SparkSession.builder.appName("vaultmart")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark, {"spark.sql.session.timeZone": "UTC", **DEFAULT_SETTINGS})
    return spark


def apply_defaults(
    spark: SparkSession, defaults: Mapping[str, str] = DEFAULT_SETTINGS
) -> None:
    """Apply the defaults that the library's jobs rely on, without overriding explicit settings."""
    for name, value in defaults.items():
        spark.conf.set(name, spark.conf.get(name, value))


def get_local_settings(cores: int | str, memory: str) -> dict[str, str]:
    """Return local-mode settings, tuned for runs with many short tasks."""
    java_options = [
        "-XX:+UseParallelGC",
        "-XX:ReservedCodeCacheSize=512m",
        "-XX:+UseTransparentHugePages",
        f"-Xms{memory}",
    ]
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": " ".join(java_options),
        "spark.sql.shuffle.partitions": str(os.cpu_count() if cores == "*" else cores),
        # Each aggregation and sort in each task zeroes a memory page, up to 64 MB by default.
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting for jobs started inside the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the folder named by `spark.checkpoint.dir`, which every executor can reach.

    Only a local session, where there is one machine, may leave the setting out. It gets a
    temporary folder that lasts until the application ends.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if path is None:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="vaultmart-")
        ManagedFolder(spark, path).remove_at_exit()
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(path)
    return Folder(spark, path)


def scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a temporary folder under the checkpoint folder, deleted on application exit."""
    folder = get_checkpoint_folder(spark).make_own("vaultmart")
    folder.remove_at_exit()
    return folder


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so that they survive executor loss."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` in memory or on disk until the context exits. Lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Call `func` on a few items, one thread each, so that their Spark jobs share the cluster.

    All calls run to completion before the first failure, if any, is raised.
    """
    items = list(items)
    if len(items) < 2:
        return [func(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]
