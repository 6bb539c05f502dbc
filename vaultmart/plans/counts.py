"""Table row counts for run audit reports."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from vaultmart.functions.totals import total
from vaultmart.operators.joins import union_all
from vaultmart.session import checkpointed
from vaultmart.sources.sql_text import literal
from vaultmart.sources.tables import YEAR, Table
from vaultmart.sources.warehouse import Warehouse


def build_report_spine(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Build a report's required rows as the Cartesian product of small lists of values."""
    spine = spark.range(1, numPartitions=1).select()
    for name, values in dimensions.items():
        spine = spine.withColumn(name, explode(lit(list(values))))
    return spine


def count_rows(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Return the stored `row_count` per `table_name` and year (null if there is no year column)."""

    def read_table_years(table: Table) -> DataFrame:
        year_expr = YEAR if YEAR in table.columns else "CAST(NULL AS int)"
        df = warehouse.read_batches(table)
        return df.selectExpr(
            f"{literal(table.name)} AS table_name", f"{year_expr} AS {YEAR}"
        )

    combined = union_all(map(read_table_years, tables))
    return combined.groupBy("table_name", YEAR).agg(count("*").alias("row_count"))


def snapshot_row_counts(warehouse: Warehouse, tables: Iterable[Table]) -> DataFrame:
    """Checkpoint the result of `count_rows` so that later loads do not change it."""
    return checkpointed(count_rows(warehouse, tables))


def compare_counts(spine: DataFrame, counts: Mapping[str, DataFrame]) -> DataFrame:
    """Sum each `count_rows` result by the `spine` columns into a named column; 0 if absent."""
    keys: Sequence[str] = spine.columns
    count_dfs = [
        df.select(*keys, col("row_count").alias(name)) for name, df in counts.items()
    ]
    return (
        union_all([spine, *count_dfs])
        .groupBy(*keys)
        .agg(*(total(n).alias(n) for n in counts))
    )
