"""Date parsing and timestamp conversions that do not depend on the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    dayofmonth,
    hour,
    lit,
    lpad,
    month,
    regexp_replace,
    timestamp_add,
    when,
)

from starloom.functions.text import PADDING_PATTERN

# Years have exactly four digits and start at 0001.
MONTH_DAY_YEAR = r"([0-9]{1,2})/([0-9]{1,2})/(?!0000)([0-9]{4})"
ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

EPOCH = datetime(1970, 1, 1)


@cache
def parse_feed_date(column: str) -> Column:
    """Parse month/day/year, ignoring padding. Return null for other formats and invalid dates."""
    # The second alternative matches any other string in full, giving "--", which casts to null.
    pattern = rf"(?s)\A(?:{PADDING_PATTERN}{MONTH_DAY_YEAR}{PADDING_PATTERN}\z|.+)"
    return regexp_replace(column, pattern, "$3-$1-$2").try_cast("date")


@cache
def parse_iso_date(column: str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Return null for anything else."""
    text = col(column)
    return when(text.rlike(ISO_DATE), text.try_cast("date"))


def format_feed_date(day: Column) -> Column:
    """Format a date in the feed's month/day/year format, such as ``5/4/2023``."""
    year = lpad(F.year(day).cast("string"), 4, "0")
    parts = month(day).cast("string"), dayofmonth(day).cast("string"), year
    return when(day.isNotNull(), concat_ws("/", *parts))


def to_date_key(day: Column) -> Column:
    """Convert a date to a sortable ``yyyyMMdd`` integer key."""
    return F.year(day) * 10_000 + month(day) * 100 + dayofmonth(day)


def date_literal(day: date | None) -> Column:
    """Build a nullable date literal from a string, since ``lit`` fails on years before 1000."""
    return lit(day and day.isoformat()).cast("date")


def utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a UTC ``timestamp_ntz`` literal. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds between two ``timestamp_ntz`` values.

    Avoids ``timestamp_diff``, which would apply daylight saving time.
    """
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("long")


def epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz``, interpreted as UTC, to microseconds since the Unix epoch."""
    return micros_between(utc_timestamp_literal(EPOCH), col(column))


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return timestamp_add("MICROSECOND", micros, utc_timestamp_literal(EPOCH))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which uses the session time zone."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )
