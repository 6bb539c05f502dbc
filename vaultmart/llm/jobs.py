"""Shared Spark helpers for the corpus operators: work tables, sampling and Arrow UDFs."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from vaultmart.operators.joins import join_on
from vaultmart.session import apply_defaults, checkpointed, scratch_folder, setting
from vaultmart.sources.folders import ManagedFolder

# Ids may be null or duplicated, so the join key also includes the text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
# Bytes of text that NumPy processes at a time. A longer text gets its own slice.
SLICE_BYTES = 1 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(col_name: str = "text") -> Column:
    """Return the column as a string, replacing null with "" and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(col_name).cast("string")), lit("")).alias(
        col_name
    )


def document_key() -> list[Column]:
    """Build the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    doc_id = col("doc_id").cast("long").alias("doc_id")
    return [doc_id, xxhash64(sanitize_text()).alias("text_hash")]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Return `DOCUMENT_KEY` and the original `row`, nested in a struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join `docs` with `rejected` on the document key, preserving all columns."""
    rejected_keys = rejected.select(*DOCUMENT_KEY).distinct()
    return join_on(
        to_keyed_rows(docs), rejected_keys, DOCUMENT_KEY, "left_anti"
    ).select("row.*")


def once(expr: Column) -> Column:
    """Wrap `expr` so downstream filters and lambdas reuse its value instead of recomputing it."""
    return explode(array(expr))


def bounded_sample(rows: DataFrame, key: Column, size: int) -> DataFrame:
    """Sample at most `size` rows by the hash of `key`, without sorting the full input."""
    hash_fraction = pmod(xxhash64(key, lit("sample")), lit(1 << 40)) / (1 << 40)
    row_count = rows.count()
    if row_count <= size:
        return rows
    return (
        rows.filter(hash_fraction < 1.2 * (size + 100) / row_count)
        .orderBy(hash_fraction, *rows.columns)
        .limit(size)
    )


@contextmanager
def work_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a DataFrame to shared storage and reads it back.

    These tables survive executor loss, so their upstream shuffle files are cleaned up
    immediately. The tables are deleted when the context exits.
    """
    folder = scratch_folder(spark)
    try:
        yield lambda rows: stored(rows, folder.make_own("table"))
    finally:
        folder.remove()


def stored(rows: DataFrame, folder: ManagedFolder) -> DataFrame:
    """Write rows as Parquet to an empty folder, clean up shuffle files, and read the rows back."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(folder.path, mode="append", compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


def checkpoint_result(rows: DataFrame) -> DataFrame:
    """Checkpoint a result that must outlive the work tables it was derived from."""
    with setting(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return checkpointed(rows)


def iter_slices(texts: pa.Array | pa.ChunkedArray, size: int) -> Iterator[slice]:
    """Split a batch of texts into slices of about `size` bytes (token ids for list arrays)."""
    length_func = (
        pc.list_value_length if pa.types.is_list(texts.type) else pc.binary_length
    )
    lengths = length_func(texts).fill_null(0).to_numpy()
    slice_ids = (np.cumsum(lengths) - lengths) // size
    bounds = [*np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist(), len(texts)]
    return map(slice, bounds, bounds[1:])


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    size: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies `func` to slices of a text column and any other columns."""
    _prepare_python_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = iter_slices(columns[0], size)
        return pa.concat_arrays(
            [func(*(column[chunk] for column in columns)) for chunk in chunks]
        )

    return arrow_udf(apply, return_type)


def map_slices(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Map each slice of about `size` bytes of `text` to any number of rows using `func`."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                func(batch[chunk]) for chunk in iter_slices(batch["text"], size)
            )

    return map_batches(rows, apply, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[pa.RecordBatch]],
    schema: str,
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Repartition by the bigint column `key` and apply `func` to complete groups.

    Small groups are batched into calls of about `size` bytes of `text`. The caller must bound
    the size of each group.
    """

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            for chunk in iter_slices(batch["text"], size):
                table = pa.Table.from_batches([*pending_batches, batch[chunk]])
                keys = table[key].to_numpy()
                last_group_start = int(np.searchsorted(keys, keys[-1]))
                if last_group_start:
                    yield from func(table[:last_group_start])
                pending_batches = table[last_group_start:].to_batches()
        if pending_batches:
            yield from func(pa.Table.from_batches(pending_batches))

    return map_batches(rows.repartition(key).sortWithinPartitions(key), apply, schema)


def map_batches(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Call `mapInArrow` with this library available on the executors."""
    _prepare_python_workers(rows.sparkSession)
    return rows.mapInArrow(func, schema)


def map_each_group(
    rows: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Call `applyInArrow` with this library available. The caller must bound the group size."""
    _prepare_python_workers(rows.sparkSession)
    return rows.groupBy(key).applyInArrow(lambda group: func(group), schema)


def _prepare_python_workers(spark: SparkSession) -> None:
    # Keep batches small: each is copied several times in transit and processed in slices anyway.
    apply_defaults(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "8000000"})
    _distribute_library(spark.sparkContext)


@cache
def _distribute_library(sc: SparkContext) -> None:
    """Zip this library and ship it to the executors, unless it was loaded from an archive."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    folder = scratch_folder(SparkSession.active())
    sc.addPyFile(folder.put(f"{folder.name}.zip", buffer.getvalue()))
