"""File stream sources and helpers for running streaming jobs on the available data."""

import re
from collections.abc import Callable
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from vaultmart.session import scratch_folder
from vaultmart.sources.feeds import input_path, read_declared
from vaultmart.sources.folders import Folder
from vaultmart.sources.tables import Table, schema_ddl
from vaultmart.sources.warehouse import Warehouse

# A streaming job takes a warehouse and one stream per input table, and returns an unstarted writer.
StreamJob = Callable[..., DataStreamWriter]

# Approximate micro-batch size limit when processing a backlog.
MAX_BATCH_BYTES = 64 * 2**30


def read_file_stream(folder: Folder, table: Table, pattern: str = "*") -> DataFrame:
    """Stream the Parquet files in `folder` that match the glob `pattern`, regardless of age."""
    reader = folder.spark.readStream.schema(schema_ddl(table.columns))
    options = {"maxBytesPerTrigger": MAX_BATCH_BYTES, "maxFileAge": "36500d"}
    return reader.options(**options).parquet(folder.path, pathGlobFilter=pattern)


def run_available_now(job: DataStreamWriter) -> None:
    """Resume a job from its checkpoint, process all available data, and stop."""
    job.trigger(availableNow=True).start().awaitTermination()


def replay(job: StreamJob, warehouse: Warehouse, data_dir: str, *tables: Table) -> None:
    """Replay entire input tables through a streaming job, restarting it once.

    The first run processes one file per table, and the second processes the remaining files.
    """
    folders = {
        table: _ensure_multi_file_folder(warehouse.spark, data_dir, table)
        for table in tables
    }
    initial_streams = (
        read_file_stream(folder, table, _single_file_glob(folder))
        for table, folder in folders.items()
    )
    run_available_now(job(warehouse, *initial_streams))
    run_available_now(
        job(
            warehouse,
            *(read_file_stream(folder, table) for table, folder in folders.items())
        )
    )


def _ensure_multi_file_folder(
    spark: SparkSession, data_dir: str, table: Table
) -> Folder:
    """Return the table's input folder, or a temporary split copy if it is a single file."""
    folder = Folder(spark, input_path(data_dir, table))
    if len(_first_two_data_files(folder)) < 2:
        folder = scratch_folder(spark)
        df = read_declared(spark, data_dir, table)
        records_per_file = (df.count() + 1) // 2
        df.write.mode("append").option("maxRecordsPerFile", records_per_file).parquet(
            folder.path
        )
    return folder


def _first_two_data_files(folder: Folder) -> list[str]:
    names = (name for name in folder.some_entries() if not name.startswith(("_", ".")))
    return list(islice(names, 2))


def _single_file_glob(folder: Folder) -> str:
    """Return a glob for one data file, replacing potential metacharacters with `?`."""
    return re.sub(r"[^\w.-]", "?", _first_two_data_files(folder)[0])
