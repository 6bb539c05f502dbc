"""Reconciliation of row counts and amounts between typed payments and payment facts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from vaultmart.functions.periods import Years
from vaultmart.functions.totals import money_total, total
from vaultmart.lake.tables import TYPED_TABLES
from vaultmart.marts.star import PAYMENT_FACTS
from vaultmart.operators.joins import union_all
from vaultmart.plans.counts import build_report_spine
from vaultmart.sources.feeds import PAYMENT
from vaultmart.sources.tables import YEAR
from vaultmart.sources.warehouse import Warehouse
from vaultmart.vault.payments import PAYMENT_COLUMNS, PAYMENT_VAULT


def reconcile_payments(
    lake: Warehouse, warehouse: Warehouse, years: Years
) -> DataFrame:
    """Compare lake payments with warehouse facts plus dropped duplicates, per year.

    Duplicates are counted from the hashed payments rather than derived as the difference, so
    `balanced` is false wherever a load lost or double-counted data.
    """
    duplicates_df = (
        warehouse.read(PAYMENT_VAULT.hashed_table, years)
        .groupBy(YEAR, *PAYMENT_COLUMNS)
        .agg((count("*") - 1).alias("surplus"))
        .filter(col("surplus") > 0)
    )
    layers = {
        "ods": lake.read(TYPED_TABLES[PAYMENT], years).select(YEAR, lit(1), "amount"),
        "fact": warehouse.read(PAYMENT_FACTS, years).select(
            YEAR, "payment_count", "total_amount"
        ),
        "repeat": duplicates_df.select(YEAR, "surplus", col("amount") * col("surplus")),
    }
    layer_dfs = [
        df.toDF(YEAR, f"{name}_rows", f"{name}_amount") for name, df in layers.items()
    ]
    agg_exprs = [
        agg_func(f"{name}_{measure}").alias(f"{name}_{measure}")
        for name in layers
        for measure, agg_func in (("rows", total), ("amount", money_total))
    ]
    counts_match = col("ods_rows") == col("fact_rows") + col("repeat_rows")
    amounts_match = col("ods_amount") == col("fact_amount") + col("repeat_amount")
    return (
        union_all([build_report_spine(lake.spark, period_year=years), *layer_dfs])
        .groupBy(YEAR)
        .agg(*agg_exprs)
        .withColumn("balanced", counts_match & amounts_match)
    )
