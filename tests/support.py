"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vaultmart.session import run_concurrently
from vaultmart.sources.feeds import Feed
from vaultmart.sources.tables import Table, schema_ddl
from vaultmart.sources.warehouse import Warehouse

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,2)": pa.decimal128(20, 2),
}


def create_arrow_table(
    columns: Mapping[str, str], rows: Iterable[Sequence | Mapping]
) -> pa.Table:
    """Build an Arrow table from tuples or dicts, filling missing columns with nulls."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def create_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(columns, rows), schema_ddl(columns))


def create_staged_df(
    spark: SparkSession, feed: Feed, *rows: Sequence | Mapping
) -> DataFrame:
    return create_df(spark, feed.staged_columns, rows)


def write_table(
    output_dir: Path, table: Table, rows: Iterable, name: str | None = None
) -> None:
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table.columns, rows),
        output_dir / f"{name or table.name}.parquet",
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort rows as tuples, nulls first."""
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples."""
    return sort_rows(df.select(*(columns or df.columns)).collect())


def run_duckdb_query(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over a directory's Parquet tables and return column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.sql(sql)
        return list(result.columns), result.fetchall()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match, ignoring order. Only floats are compared with a tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    expected_columns, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.columns == expected_columns, f"{df.columns} are not {expected_columns}"
    assert_same_rows(df.collect(), expected_rows)


def assert_query_matches_sql(
    spark: SparkSession, query: Callable, sql: str, data_dirs: Sequence[str]
) -> None:
    """Compare a query with its reference SQL on each data directory concurrently."""
    run_concurrently(
        spark,
        lambda data_dir: assert_matches_sql(query(spark, data_dir), data_dir, sql),
        data_dirs,
    )


def fetch_duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def list_data_files(
    warehouse: Warehouse, table: Table | None = None, year: int | None = None
) -> set:
    """Return Parquet file paths. Each write uses new file names, so equal sets mean no rewrite."""
    directory = Path(warehouse.folder.path.removeprefix("file:"))
    if table:
        directory /= (
            table.name if year is None else f"{table.name}/{table.partition_by}={year}"
        )
    return set(directory.rglob("part-*.parquet"))


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9)
    return actual == expected and type(actual) is type(expected)
