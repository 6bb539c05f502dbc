"""Lenient casts for staged string columns: invalid values become null instead of raising.

Spark's built-in casts accept more formats than the feeds allow (exponents, zone suffixes, bare
years), so each cast validates the format first. Leading and trailing spaces are ignored.
Results do not depend on the session's ANSI mode or time zone.
"""

from calendar import timegm
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    ltrim,
    replace,
    substring_index,
    trim,
    upper,
    when,
)

from vaultmart.functions.periods import from_epoch_seconds, integer_divide

# An optional sign, ASCII digits, and an optional fractional part.
NUMBER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
# yyyy-MM-dd, optionally followed by HH:mm:ss with up to six fractional digits.
TIMESTAMP_PATTERN = r"\A *+[0-9]{4}-[0-9]{2}-[0-9]{2}(?: [0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)? *+\z"
# A number of up to 14 digits, which covers epoch milliseconds into the year 5138.
MILLIS_PATTERN = r"\A *+[+-]?0*[0-9]{1,14}+(?:\.[0-9]++)? *+\z"

MONEY_TYPE = "decimal(20,2)"


@dataclass(frozen=True)
class Cast:
    """A conversion for staged strings and its resulting Spark type."""

    type: str
    convert: Callable[[Column], Column]
    layout: str | None = None

    def can_read(self, text: Column) -> Column:
        """Check that `text` matches the `layout` regex or, if unset, casts to a non-null value."""
        if self.layout is None:
            return self.convert(text).isNotNull()
        return text.isNotNull() & text.rlike(self.layout)


@dataclass(frozen=True, kw_only=True)
class TimeCast(Cast):
    """A timestamp cast with a cheap year-range prefilter that has no false negatives.

    The prefilter only compares strings, so it can be pushed down to Parquet readers and databases.
    """

    may_lie_in: Callable[[Column, int, int], Column]


def to_int(text: Column) -> Column:
    """Cast to int, truncating toward zero; null on 32-bit overflow."""
    return _cast_integer_part(text, NUMBER_PATTERN, "int")


def to_bigint(text: Column) -> Column:
    """Cast to bigint, truncating toward zero; null on 64-bit overflow."""
    return _cast_integer_part(text, NUMBER_PATTERN, "bigint")


def to_period(text: Column) -> Column:
    """Remove dashes and cast to int: '2013-05' becomes 201305."""
    return to_int(replace(text, lit("-")))


def to_money(text: Column) -> Column:
    """Cast to a two-place decimal, rounding half away from zero; null on overflow."""
    return when(text.rlike(NUMBER_PATTERN), text.try_cast(MONEY_TYPE))


def to_time(text: Column) -> Column:
    """Parse a valid date or timestamp. Year zero is rejected, although Spark accepts it."""
    is_valid = text.rlike(TIMESTAMP_PATTERN) & ~ltrim(text).startswith("0000")
    return when(is_valid, text.try_cast("timestamp_ntz"))


def millis_to_time(text: Column) -> Column:
    """Convert epoch milliseconds to a UTC timestamp, truncated to whole seconds."""
    return from_epoch_seconds(
        integer_divide(_cast_integer_part(text, MILLIS_PATTERN, "bigint"), 1000)
    )


def to_label(text: Column | str) -> Column:
    """Normalize a string for comparison: trim, uppercase, and convert blanks to null."""
    return when(~is_blank(text), upper(trim(text)))


def is_blank(text: Column | str) -> Column:
    """Check whether a string is empty or only spaces; null for null input."""
    return trim(text) == ""


def _prefilter_time_by_years(text: Column, first_year: int, last_year: int) -> Column:
    return text.startswith(" ") | text.between(f"{first_year:04}", f"{last_year:04}-99")


def _prefilter_millis_by_years(text: Column, first_year: int, last_year: int) -> Column:
    """Prefilter epoch milliseconds by year range using string comparisons.

    Equal-length numbers sort the same way as strings. Spaces, signs and zeros sort before '1'.
    """
    start, end = (
        f"{timegm((year, 1, 1, 0, 0, 0))}000" for year in (first_year, last_year + 1)
    )
    if first_year <= 1970 or len(start) != len(end):
        return lit(True)
    return (text < "1") | text.between(start, end)


def _cast_integer_part(text: Column, pattern: str, type_name: str) -> Column:
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast(type_name))


INT = Cast("int", to_int)
BIGINT = Cast("bigint", to_bigint)
PERIOD = Cast("int", to_period)
MONEY = Cast(MONEY_TYPE, to_money)
TIME = TimeCast("timestamp_ntz", to_time, may_lie_in=_prefilter_time_by_years)
EPOCH_MILLIS = TimeCast(
    "timestamp_ntz",
    millis_to_time,
    NUMBER_PATTERN,
    may_lie_in=_prefilter_millis_by_years,
)
