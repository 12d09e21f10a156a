"""Incrementally maintained aggregates of the history's loads, which avoid a full-month scan on every run."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import as_utc
from skytally.operators.answers import aggregate_flights
from skytally.operators.clean import clean_flights
from skytally.plans.reporting import month_to_date
from skytally.sources.history import read_history, get_versioned_chunks
from skytally.sources.tables import literal_table
from skytally.sources.versioned import VersionedTable

_DAILY_AGGREGATES_SCHEMA = (
    "stamp string, airlines string, manufacturer string, origin_continent string, destination_continent string, "
    "row_count bigint, airborne_count bigint, distance_sum double, distance_count bigint, "
    "longest struct<negated_seconds: bigint, flightid: string>"
)


def _refresh_prior_day_aggregates(
    history: DataFrame, table: VersionedTable, as_of: datetime
) -> DataFrame:
    """Refresh ``table`` from new or changed files and return the aggregates for the month's days before ``as_of``."""
    chunks, chunk_col = get_versioned_chunks(history)
    chunks = [chunk for chunk in chunks if chunk.day < as_of.day]
    segment_base = int(f"{as_of:%Y%m}00")
    is_current = F.col("stamp").isin([chunk.stamp for chunk in chunks])

    def read_aggregates(days: set[int]) -> DataFrame:
        return table.read(segment_base + day for day in days).filter(is_current)

    all_days = {chunk.day for chunk in chunks}
    aggregated_versions = {
        row.stamp
        for row in read_aggregates(all_days).select("stamp").distinct().collect()
    }
    if missing := [chunk for chunk in chunks if chunk.stamp not in aggregated_versions]:
        stale_days = {chunk.day for chunk in missing}
        rows = history.filter(
            F.col("day").isin(stale_days)
            & chunk_col.isin([chunk.name for chunk in missing])
        )
        versions = literal_table(
            table.spark, missing, "day int, piece string, stamp string"
        )
        updates = aggregate_flights(
            clean_flights(rows.withColumn("piece", chunk_col)), ["piece"], rescan=True
        )
        updates = (
            updates.join(versions, "piece")
            .withColumn("segment", segment_base + F.col("day"))
            .drop("piece", "day")
        )
        table.replace_segments(read_aggregates(stale_days).unionByName(updates))
    return read_aggregates(all_days).drop("stamp", "segment")


def month_tally(spark: SparkSession, history_root: str, as_of: datetime) -> DataFrame:
    """Return aggregates of the history from the start of the UTC month through ``as_of``.

    Only the day of ``as_of`` is scanned in full. For prior days, a chunk is read only if it has no stored aggregate
    for its current file version: late-arriving, retried or backfilled loads, and newly compacted days.
    """
    as_of = as_utc(as_of)
    history = read_history(spark, history_root, (as_of.year, as_of.month))
    prior_days = _refresh_prior_day_aggregates(
        history,
        VersionedTable(
            spark, f"{history_root}/_tallies/days", _DAILY_AGGREGATES_SCHEMA
        ),
        as_of,
    )
    return prior_days.unionByName(
        aggregate_flights(
            month_to_date(history.filter(F.col("day") == as_of.day), as_of), rescan=True
        )
    )
