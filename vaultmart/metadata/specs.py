"""Load specifications: the target tables, load order and SQL statements of each layer."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    lit,
    replace,
    row_number,
    when,
)

from vaultmart.sources.feeds import read_declared
from vaultmart.sources.tables import Table

# Layer groups in execution order. Layers within a group do not read each other's tables.
INDEPENDENT_LAYERS = (
    ["ods"],
    ["hub", "link", "satellite"],
    ["dmtmp"],
    ["dmdim"],
    ["dmfct"],
)
LAYERS = tuple(layer for group in INDEPENDENT_LAYERS for layer in group)
# Layers that are loaded without a load date.
UNDATED_LAYERS = ("hub", "link", "dmdim")

# Placeholders for the schema and the load date in a stored statement.
SCHEMA_PLACEHOLDER = "{0}"
DATE_PLACEHOLDER = "{1}"

SPEC_TABLE = Table(
    "f_meta_tables",
    {
        "tbl_id": "bigint",
        "tbl_name": "string",
        "tbl_type_id": "bigint",
        "tbl_fill_query": "string",
        "tbl_del_query": "string",
    },
)
LAYER_TABLE = Table("f_meta_type", {"type_id": "bigint", "type_name": "string"})


class Spec(NamedTuple):
    """Load specification for one table. Without a delete statement, the load is append-only."""

    tbl_id: int
    tbl_name: str | None
    layer: str
    delete_sql: str | None
    fill_sql: str | None


class SpecError(RuntimeError):
    """Raised when a spec fails to execute. Earlier specs remain committed."""

    def __init__(self, spec: Spec, reason: str, statement: str | None = None):
        context = f"spec {spec.tbl_id} ({spec.tbl_name}, layer {spec.layer})"
        super().__init__(
            f"{context} {reason}" + (f": {statement}" if statement else "")
        )
        self.spec = spec


class InvalidSpecError(SpecError):
    """Raised when a spec fails validation, before it modifies any data."""


def read_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read load specs from the metadata tables `f_meta_tables` and `f_meta_type`."""
    return join_specs_to_layers(
        read_declared(spark, data_dir, SPEC_TABLE),
        read_declared(spark, data_dir, LAYER_TABLE),
    )


def join_specs_to_layers(tables: DataFrame, layers: DataFrame) -> DataFrame:
    """Return the specs that belong to a named layer, with the columns of `Spec`."""
    named_layers = layers.filter(col("type_name").isNotNull())
    return tables.join(named_layers, col("tbl_type_id") == col("type_id")).select(
        "tbl_id",
        "tbl_name",
        col("type_name").alias("layer"),
        col("tbl_del_query").alias("delete_sql"),
        col("tbl_fill_query").alias("fill_sql"),
    )


def collect_ordered_specs(
    specs: DataFrame, layers: Sequence[str] = LAYERS
) -> list[Spec]:
    """Collect the specs for `layers` (one per warehouse table), sorted by layer and id."""
    rows = specs.filter(col("layer").isin(*layers)).select(*Spec._fields).collect()
    return sorted(
        map(Spec._make, rows), key=lambda spec: (layers.index(spec.layer), spec.tbl_id)
    )


def build_load_plan(specs: DataFrame, schema: str, load_date: str) -> DataFrame:
    """Return the rendered SQL statements for each layer without executing them.

    A spec is invalid if it has no `fill_sql` or uses the date placeholder in an undated layer.
    `status` is 'error' for a layer's first invalid spec, 'skipped' after it and otherwise 'run'.
    """

    def render_sql(template_col: str) -> Column:
        with_schema = replace(template_col, lit(SCHEMA_PLACEHOLDER), lit(schema))
        with_date = replace(with_schema, lit(DATE_PLACEHOLDER), lit(load_date))
        return when(col("layer").isin(*UNDATED_LAYERS), with_schema).otherwise(
            with_date
        )

    has_fill_sql = col("fill_sql").isNotNull()
    is_invalid = ~has_fill_sql | concat_ws(" ", "delete_sql", "fill_sql").contains(
        DATE_PLACEHOLDER
    )
    layer_window = Window.partitionBy("layer").orderBy("tbl_id")
    has_prior_error = bool_or(is_invalid).over(
        layer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    statements = {
        "delete_sql": when(has_fill_sql, render_sql("delete_sql")),
        "fill_sql": render_sql("fill_sql"),
    }
    return specs.withColumns(statements).select(
        "tbl_id",
        "tbl_name",
        "layer",
        row_number().over(layer_window).alias("step_no"),
        *statements,
        when(has_prior_error, "skipped")
        .when(is_invalid, "error")
        .otherwise("run")
        .alias("status"),
    )
