"""Staging schemas and type casts for the four raw feeds."""

from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, year

from vaultmart.functions.casts import (
    BIGINT,
    EPOCH_MILLIS,
    INT,
    MONEY,
    PERIOD,
    TIME,
    Cast,
)
from vaultmart.functions.evaluation import prevent_inlining
from vaultmart.functions.periods import HISTORY_YEARS
from vaultmart.sources.tables import YEAR, Table, schema_ddl


@dataclass(frozen=True)
class Field:
    """A staging column. Without a cast, it passes through to the typed table unchanged."""

    name: str
    cast: Cast | None = None
    staged_type: str = "string"
    renamed: str | None = None

    @property
    def typed_name(self) -> str:
        return self.renamed or self.name

    @property
    def type(self) -> str:
        return self.cast.type if self.cast else self.staged_type

    def typed(self) -> Column:
        column = col(self.name)
        return self.cast.convert(column).alias(self.typed_name) if self.cast else column


@dataclass(frozen=True)
class Feed:
    """A raw feed. The field named by `dated_by` determines each row's partition year."""

    name: str
    fields: tuple[Field, ...]
    dated_by: str

    @property
    def staging_table(self) -> Table:
        return Table(f"stg_{self.name}", self.staged_columns)

    @property
    def staged_columns(self) -> dict[str, str]:
        return {field.name: field.staged_type for field in self.fields}

    @property
    def typed_columns(self) -> dict[str, str]:
        return {field.typed_name: field.type for field in self.fields}

    @property
    def time_field(self) -> Field:
        return next(field for field in self.fields if field.name == self.dated_by)

    def typed(
        self, staged: DataFrame, years: Collection[int] | None = None
    ) -> DataFrame:
        """Cast staged rows, add the year column and filter to `years` (None keeps all rows).

        Columns outside the feed's schema are passed through.
        """
        time_field = self.time_field
        extra_columns = [
            name for name in staged.columns if name not in self.staged_columns
        ]
        columns = (
            col("_time").alias(f.typed_name) if f is time_field else f.typed()
            for f in self.fields
        )
        return self.dated(staged, years).select(*columns, *extra_columns, YEAR)

    def loadable(
        self, staged: DataFrame, years: Collection[int] | None = None
    ) -> DataFrame:
        """Like `typed`, but drop rows without a valid timestamp even when `years` is None."""
        return self.typed(staged, years).filter(col(YEAR).isNotNull())

    def dated(self, staged: DataFrame, years: Collection[int] | None) -> DataFrame:
        """Like `typed`, but leave staging columns uncast and add the parsed time as `_time`."""
        time_field = self.time_field
        if years:
            staged = staged.filter(
                time_field.cast.may_lie_in(col(time_field.name), min(years), max(years))
            )
        df = staged.withColumn("_time", prevent_inlining(time_field.typed()))
        df = df.withColumn(YEAR, year("_time"))
        return df if years is None else df.filter(col(YEAR).isin(*years))


BILLING = Feed(
    "billing",
    (
        Field("user_id", staged_type="bigint"),
        Field("billing_period", PERIOD),
        Field("service"),
        Field("tariff"),
        Field("amount", MONEY),
        Field("created_at", TIME),
    ),
    dated_by="created_at",
)
ISSUE = Feed(
    "issue",
    (
        Field("user_id", BIGINT),
        Field("start_time", TIME),
        Field("end_time", TIME),
        Field("title"),
        Field("description"),
        Field("service"),
    ),
    dated_by="end_time",
)
PAYMENT = Feed(
    "payment",
    (
        Field("user_id", staged_type="bigint"),
        Field("pay_doc_type"),
        Field("pay_doc_num", INT),
        Field("account"),
        Field("phone"),
        Field("billing_period", PERIOD),
        Field("pay_date", TIME),
        Field("amount", MONEY),
    ),
    dated_by="pay_date",
)
TRAFFIC = Feed(
    "traffic",
    (
        Field("user_id", staged_type="bigint"),
        Field("event_millis", EPOCH_MILLIS, renamed="event_ts"),
        Field("device_id"),
        Field("device_ip_addr"),
        Field("bytes_sent", INT),
        Field("bytes_received", INT),
    ),
    dated_by="event_millis",
)
FEEDS = (BILLING, ISSUE, PAYMENT, TRAFFIC)

Staging = Mapping[Feed, DataFrame]


def input_path(data_dir: str, table: Table) -> str:
    """Return the path of an input table, either a single Parquet file or a folder of them."""
    return f"{data_dir.rstrip('/')}/{table.name}.parquet"


def read_declared(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(schema_ddl(table.columns)).parquet(
        input_path(data_dir, table)
    )


def read_staged(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's raw staging table."""
    return read_declared(spark, data_dir, feed.staging_table)


def read_staging(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> Staging:
    """Read the staging tables of the given feeds."""
    return {feed: read_staged(spark, data_dir, feed) for feed in feeds}


def read_typed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Return a feed's typed rows for the years covered by the built-in queries."""
    return feed.typed(read_staged(spark, data_dir, feed), HISTORY_YEARS)
