"""Load dates and calendar arithmetic.

All timestamps are `timestamp_ntz`, and nothing here depends on the session time zone.
"""

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, expr, hour, lit, make_date, month

LoadDate = date | datetime | str
Years = Sequence[int]

# Years covered by the built-in queries. Each has one scheduled run, dated 1 January.
HISTORY_YEARS = tuple(range(2012, 2021))
FIRST_DAY = date(HISTORY_YEARS[0], 1, 1)
LAST_DAY = date(HISTORY_YEARS[-1], 12, 31)

SECONDS_PER_DAY = 86400


def wall_clock(load_date: LoadDate) -> datetime:
    """Parse a date, datetime or ISO string as a naive datetime, ignoring any zone offset."""
    return datetime.fromisoformat(str(load_date)).replace(tzinfo=None)


def get_load_years(load_dates: Iterable[LoadDate]) -> tuple[int, ...]:
    """Return the distinct years of the load dates in ascending order."""
    return tuple(sorted({wall_clock(load_date).year for load_date in load_dates}))


def get_load_dates(years: Iterable[int]) -> list[date]:
    """Return the dates of the scheduled runs for `years`."""
    return [date(year, 1, 1) for year in years]


def year_start(year: Column) -> Column:
    """Return midnight on 1 January of `year`."""
    return make_date(year, lit(1), lit(1)).cast("timestamp_ntz")


def year_month(timestamp: Column) -> Column:
    """Return the month of `timestamp` as a yyyyMM integer."""
    return F.year(timestamp) * 100 + month(timestamp)


def is_year_month(period: Column) -> Column:
    """Check whether `period` is a valid yyyyMM value: six digits ending in 01 to 12."""
    return period.between(100000, 999999) & (period % 100).between(1, 12)


def year_of_period(period: Column) -> Column:
    """Extract the year from a yyyyMM period."""
    return integer_divide(period, 100).cast("int")


def months_between(start: Column, end: Column) -> Column:
    """Return the number of calendar months from `start` to `end`, both yyyyMM periods."""
    return (year_of_period(end) - year_of_period(start)) * 12 + end % 100 - start % 100


def integer_divide(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to whole seconds since the Unix epoch."""
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the Unix epoch to a timestamp."""
    return _epoch() + seconds.cast("interval second")


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour.

    `date_trunc` would shift hours that fall in a daylight saving gap in the session time zone.
    """
    return timestamp.cast("date").cast("timestamp_ntz") + hour(timestamp).cast(
        "interval hour"
    )


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
