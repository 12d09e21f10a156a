"""Date and time expressions. All use UTC regardless of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column, reusable

HOUR = 3600
DAY = 24 * HOUR
RUN_INTERVAL = 2 * HOUR

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
_FIRST_EPOCH = -62_135_596_800
_LAST_EPOCH = 253_402_300_799
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def as_utc(dt: datetime) -> datetime:
    """Convert a Python datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def month_start(dt: datetime) -> datetime:
    """Truncate ``dt`` to the start of its UTC month."""
    return as_utc(dt).replace(day=1, hour=0, minute=0, second=0, microsecond=0)


@reusable
def epoch_to_timestamp(seconds: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; null if outside the SQL timestamp range."""
    seconds = as_column(seconds)
    return F.when(
        seconds.between(_FIRST_EPOCH, _LAST_EPOCH), F.timestamp_seconds(seconds)
    )


@reusable
def parse_timestamp(text: ColumnOrName) -> Column:
    """Parse a UTC timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``; null for any other input."""
    text = as_column(text)
    since_epoch = text.try_cast("timestamp_ntz") - F.expr("timestamp_ntz '1970-01-01'")
    return F.when(
        text.rlike(_TIMESTAMP_PATTERN), F.timestamp_seconds(since_epoch.cast("long"))
    )


@reusable
def time_difference(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return ``first`` minus ``second`` in whole seconds."""
    return F.unix_seconds(first) - F.unix_seconds(second)


@reusable
def floor_to(seconds: ColumnOrName, step: int) -> Column:
    """Round epoch ``seconds`` down to a multiple of ``step``."""
    seconds = as_column(seconds)
    return seconds - F.pmod(seconds, step)


@reusable
def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


@reusable
def month_label(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.substring(as_column(date).cast("string"), 1, 7)


@reusable
def month_name(date: ColumnOrName) -> Column:
    """Return the full English name of a date's month."""
    return F.date_format(date, "MMMM")


@reusable
def minute_stamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as zero-padded ``yyyyMMddHHmm``, so values are unique per minute and sort chronologically."""
    minutes = F.floor(F.pmod(F.unix_seconds(timestamp), DAY) / 60)
    day = F.date_format(utc_date(timestamp), "yyyyMMdd")
    return F.format_string("%s%02d%02d", day, F.floor(minutes / 60), minutes % 60)


def date_partition_columns(timestamp: ColumnOrName) -> dict[str, Column]:
    """Derive the ``year``, ``month`` and ``day`` partition columns from a timestamp."""
    date = utc_date(timestamp)
    return {"year": F.year(date), "month": F.month(date), "day": F.dayofmonth(date)}
