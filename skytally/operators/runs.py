"""Lateness checks and filters for the collector's ingestion runs, which occur every two hours."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import reusable
from skytally.functions.times import HOUR, RUN_INTERVAL

# Maximum delay, in seconds, between a report's event time and its ingestion for the streaming jobs to count it.
ALLOWED_LATENESS = 6 * HOUR


@reusable
def is_late() -> Column:
    """Check whether the report is more than one run interval old at ingestion."""
    return F.col("time") < F.unix_seconds("run_at") - RUN_INTERVAL


@reusable
def is_timely() -> Column:
    """Check whether the event time is present, not in the future and within the allowed lateness. Never null."""
    ingested_at = F.unix_seconds("run_at")
    return F.isnotnull("time") & F.col("time").between(
        ingested_at - ALLOWED_LATENESS, ingested_at
    )


def _run_time_range(df: DataFrame) -> tuple[int, int]:
    """Return the half-open range of ``run_at`` in epoch microseconds, or ``(0, 0)`` if there are no rows."""
    first, last = df.agg(
        F.unix_micros(F.min("run_at")), F.unix_micros(F.max("run_at"))
    ).first()
    return (0, 0) if first is None else (first, last + 1)


def _runs_between(start: int, end: int) -> Column:
    return F.expr(
        f"run_at >= timestamp_micros({start}) and run_at < timestamp_micros({end})"
    )


def run_range_filter(batch_df: DataFrame) -> Column:
    """Return a ``run_at`` predicate covering a batch. It is pushed down to the scan to skip other runs' files."""
    return _runs_between(*_run_time_range(batch_df))


def run_slice_filters(df: DataFrame, num_slices: int) -> list[Column]:
    """Return predicates that split ``df`` into ``num_slices`` equal time ranges of whole runs, oldest first."""
    start, end = _run_time_range(df)
    boundaries = [
        start + (end - start) * index // num_slices for index in range(num_slices + 1)
    ]
    return [_runs_between(*bounds) for bounds in pairwise(boundaries)]
