"""Helpers for date keys, the ``YYYY-MM-DD`` strings that partition the history.

A date is *valid* if it is a real calendar date in exactly that format. Anything else, such as
``2020-1-1`` or a padded string, does not match any run date.
"""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Partition value for rows without a valid date. It sorts after every date key.
UNDATED = "undated"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Date formats treated as unambiguous, each paired with a replacement that yields year-month-day.
_DATE_FORMAT_PATTERNS = (
    (r"(?s)\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?:[ T].*)?\z", "$1-$2-$3"),
    (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"),
    (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
)


class InvalidDateError(ValueError):
    """Raised when a run date or date range is invalid."""


def date_key(day: str | date) -> str:
    """Validate a run date and return it as ``YYYY-MM-DD``."""
    date_str = day.isoformat() if isinstance(day, date) else day
    if not is_date_key(date_str):
        raise InvalidDateError(f"{day!r} is not a calendar day written as YYYY-MM-DD")
    return date_str


def is_date_key(date_str: str) -> bool:
    """Return whether the string is a calendar date in ``YYYY-MM-DD`` format."""
    try:
        return date.fromisoformat(date_str).isoformat() == date_str
    except (TypeError, ValueError):
        return False


def shift_day(day: str | date, days: int) -> str:
    """Return the date key ``days`` after ``day``, or before it if negative."""
    return (date.fromisoformat(date_key(day)) + timedelta(days)).isoformat()


def days_between(start_date: str | date, end_date: str | date) -> list[str]:
    """Return the date keys from ``start_date`` to ``end_date``, inclusive."""
    start = date.fromisoformat(date_key(start_date))
    end = date.fromisoformat(date_key(end_date))
    if start > end:
        raise InvalidDateError(f"The range starts on {start}, after its end on {end}")
    return [
        (start + timedelta(offset)).isoformat()
        for offset in range((end - start).days + 1)
    ]


def make_dates_df(spark: SparkSession, days: Collection[str]) -> DataFrame:
    """Create a DataFrame with the given date keys in a ``purchase_date`` column."""
    date_keys = F.array_remove(F.split(F.lit(",".join(days)), ","), "")
    return spark.range(1, numPartitions=1).select(
        F.explode(date_keys).alias("purchase_date")
    )


def as_date(column: str = "purchase_date") -> Column:
    """Parse a valid date string, returning null for anything else.

    Spark's cast validates the digits and the calendar date, but also accepts padding, short fields and a time of day.
    Checking the length, the dashes and the last character rejects those much faster than a regex would.
    """
    col_sql = f"`{column}`"
    return F.expr(f"""CASE WHEN octet_length({col_sql}) = 10 AND {col_sql} >= '0001'
                  AND substr({col_sql}, 5, 1) = '-' AND substr({col_sql}, 8, 1) = '-'
                  AND contains('0123456789', substr({col_sql}, 10, 1))
            THEN try_cast({col_sql} AS DATE) END""")


def is_valid_date(column: str = "purchase_date") -> Column:
    """Return whether the column holds a valid date. The result is never null."""
    return as_date(column).isNotNull()


def day_or_undated(column: str = "purchase_date") -> Column:
    """Return the date string if valid, else ``UNDATED``. This keeps the cardinality bounded."""
    return F.when(is_valid_date(column), F.col(column)).otherwise(UNDATED)


def normalize_date(column: str = "purchase_date") -> Column:
    """Normalize a loosely formatted date to a date key, or return null if it cannot be parsed."""
    text = F.trim(column)
    reformatted = F.coalesce(
        *(
            F.when(text.rlike(pattern), F.regexp_replace(text, pattern, repl))
            for pattern, repl in _DATE_FORMAT_PATTERNS
        )
    )
    parsed_date = reformatted.try_cast("date")
    return F.when(F.year(parsed_date) >= 1, parsed_date.cast("string"))


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date key of a timestamp column, regardless of the session time zone."""
    epoch_days = F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY)
    return F.date_from_unix_date(epoch_days.cast("int")).cast("string")


def utc_hour(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the UTC hour, regardless of the session time zone."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )
