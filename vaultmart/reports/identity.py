"""Subscriber identity reports: phone number history and links through shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, count, explode, lit

from vaultmart.functions.casts import is_blank, to_label
from vaultmart.operators.graph import find_connected_components, find_nearest_sources
from vaultmart.operators.joins import join_on, union_all
from vaultmart.operators.ordered import build_validity_intervals


def get_phone_observations(payments_df: DataFrame) -> DataFrame:
    """Extract normalised phone numbers from typed payments that have a user ID and a phone."""
    valid_df = payments_df.filter(col("user_id").isNotNull() & ~is_blank("phone"))
    return valid_df.select("user_id", "pay_date", to_label("phone").alias("phone"))


def build_phone_history(payments_df: DataFrame) -> DataFrame:
    """Build phone number validity intervals per subscriber from typed payments."""
    return build_validity_intervals(
        get_phone_observations(payments_df), ["user_id"], "pay_date", "phone"
    )


def extract_identifiers(payments_df: DataFrame, traffic_df: DataFrame) -> DataFrame:
    """Return edges from subscribers (`node`) to their accounts, phones and devices (`item`).

    Each item is prefixed with its identifier type so equal values of different types do not match.
    """

    def build_edges(df: DataFrame, *id_columns: str) -> DataFrame:
        items = [concat(lit(f"{column}:"), to_label(column)) for column in id_columns]
        distinct_df = (
            df.filter(col("user_id").isNotNull())
            .select("user_id", *id_columns)
            .distinct()
        )
        return distinct_df.select(
            col("user_id").alias("node"), explode(array(*items)).alias("item")
        )

    return union_all(
        [
            build_edges(payments_df, "account", "phone"),
            build_edges(traffic_df, "device_id"),
        ]
    )


def find_identity_groups(identifiers_df: DataFrame) -> DataFrame:
    """Group subscribers into connected components based on shared identifiers."""
    members_df = find_connected_components(identifiers_df).toDF("user_id", "group_id")
    group_sizes_df = members_df.groupBy("group_id").agg(count("*").alias("group_size"))
    return join_on(members_df, group_sizes_df, ["group_id"])


def compute_debtor_distances(
    identifiers_df: DataFrame, debtors_df: DataFrame
) -> DataFrame:
    """Find each subscriber's nearest debtor and hop count in the shared-identifier graph."""
    distances_df = find_nearest_sources(
        identifiers_df, debtors_df.select(col("user_id").alias("node"))
    )
    return distances_df.select("node", "hops", "source").toDF(
        "user_id", "hops", "nearest_debtor"
    )
