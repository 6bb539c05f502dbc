"""Sum aggregates. Totals return zero instead of null for empty or all-null input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY_TOTAL_TYPE = "decimal(38,2)"


def total(value: Column | str) -> Column:
    """Sum the non-null integers; zero if there are none."""
    return coalesce(F.sum(value), lit(0))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts at full precision; null if there are none."""
    amount = col(amount) if isinstance(amount, str) else amount
    return F.sum(amount.cast(MONEY_TOTAL_TYPE))


def money_total(amount: Column | str) -> Column:
    """Sum the non-null amounts at full precision; zero if there are none."""
    return coalesce(money_sum(amount), lit(0).cast(MONEY_TOTAL_TYPE))
