"""Route a stream of raw lines from all feeds to the lake, recording audit counts per file."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when
from pyspark.sql.streaming import DataStreamWriter

from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.functions.periods import Years
from vaultmart.lake.late import append_delivery
from vaultmart.quality.staging import rejection_reason
from vaultmart.session import cached, run_concurrently
from vaultmart.sources.delimited import LATE_LINES, parse_feed_lines, staged_time
from vaultmart.sources.feeds import FEEDS, Feed
from vaultmart.sources.tables import YEAR, Table
from vaultmart.sources.warehouse import Warehouse
from vaultmart.streaming.sinks import build_batch_writer

REJECTED_LINES = Table("rejected_lines", {**LATE_LINES.columns, "reason": "string"})
# Line counts per micro-batch, file and target year. Rejected lines have a null year.
ROUTED_LINES = Table(
    "routed_lines",
    {"feed": "string", "file_name": "string", YEAR: "int", "lines": "bigint"},
)


def route_lines(
    warehouse: Warehouse, lines: DataFrame, years: Years | None = None
) -> DataStreamWriter:
    """Append valid lines for `years` (all by default) to the lake and quarantine the rest."""

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        def write_target(target: Feed | Table) -> None:
            if isinstance(target, Feed):
                typed_df = target.loadable(parse_feed_lines(incoming_df, target), years)
                append_delivery(warehouse, target, typed_df, batch_name)
            else:
                warehouse.append(target, audit_dfs[target], batch_name)

        with cached(batch_df) as incoming_df:
            outcomes_df = _with_routing_outcome(incoming_df, years)
            grouped_by_file = outcomes_df.groupBy("feed", "file_name", YEAR)
            audit_dfs = {
                REJECTED_LINES: outcomes_df.filter(col("reason").isNotNull()),
                ROUTED_LINES: grouped_by_file.agg(count("*").alias("lines")),
            }
            run_concurrently(warehouse.spark, write_target, [*FEEDS, *audit_dfs])

    return build_batch_writer(lines, warehouse, "feed_lines", write_batch)


def summarize_file_loads(warehouse: Warehouse) -> DataFrame:
    """Return total, loaded and rejected line counts and the year range for each processed file."""
    grouped_by_file = warehouse.read(ROUTED_LINES).groupBy("feed", "file_name")
    loaded_count = F.sum(when(col(YEAR).isNotNull(), col("lines")).otherwise(0))
    return grouped_by_file.agg(
        F.sum("lines").alias("line_count"),
        loaded_count.alias("loaded_lines"),
        (F.sum("lines") - loaded_count).alias("rejected_lines"),
        F.min(YEAR).alias("first_year"),
        F.max(YEAR).alias("last_year"),
    )


def _with_routing_outcome(lines: DataFrame, years: Years | None) -> DataFrame:
    """Tag each line with either its rejection `reason` or its target year partition."""
    raw_time = col("raw_time")
    reason = _by_feed(
        lambda feed: rejection_reason(feed, raw_time, years), unknown="unknown_feed"
    )
    year = _by_feed(lambda feed: F.year(feed.time_field.cast.convert(raw_time)))
    return (
        lines.withColumn("raw_time", prevent_inlining(_by_feed(staged_time)))
        .withColumn("reason", reason)
        .withColumn(YEAR, when(col("reason").isNull(), year))
    )


def _by_feed(
    build_expr: Callable[[Feed], Column], unknown: str | None = None
) -> Column:
    """Build a CASE expression on the `feed` column, defaulting to `unknown`."""
    case_expr = lit(unknown)
    for feed in FEEDS:
        case_expr = when(col("feed") == feed.name, build_expr(feed)).otherwise(
            case_expr
        )
    return case_expr
