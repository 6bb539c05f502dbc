"""Control over how often Spark evaluates an expression."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def prevent_inlining(column: Column | str) -> Column:
    """Wrap a `withColumn` expression so that it is evaluated only once per row.

    Spark inlines a projected expression into every filter that references it, but it cannot
    inline the output of `explode`.
    """
    return explode(array(column))
