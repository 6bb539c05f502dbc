"""Helpers for the few catalog statements that have no DataFrame API equivalent."""

import json
import re

from pyspark.sql import SparkSession


def validate_identifier(name: str) -> str:
    """Return `name` if it is safe to use in SQL and paths; otherwise raise ValueError."""
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_]*", name):
        raise ValueError(
            f"{name!r} must consist of letters, digits and inner underscores"
        )
    return name


def literal(value: object) -> str:
    """Format a value as an escaped Spark SQL string literal, or None as NULL."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def describe_table(spark: SparkSession, table: str) -> dict:
    """Return a table's catalog metadata, such as its location and partition columns."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table} AS JSON").collect()[0][0])
