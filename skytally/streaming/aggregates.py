"""Streaming aggregations. Each uses partial aggregation before the shuffle, so a skewed key cannot overload a task.

Aggregations whose state does not grow with traffic volume use Spark's state store. The others partition their tables
by event-time bucket, and each batch reads only the buckets that it can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.times import HOUR, RUN_INTERVAL
from skytally.operators.answers import (
    compute_answers_from_aggregates,
    aggregate_flights,
)
from skytally.operators.clean import clean_flights, is_airborne, with_month
from skytally.operators.runs import is_late, is_timely
from skytally.operators.zones import join_zones
from skytally.sources import files
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize_and_measure
from skytally.streaming.runner import (
    make_idempotent_handler,
    run,
    event_time_watermark,
    time_bucket,
    untimely_writer,
)

_WINDOW_COUNT_COLUMNS = ("position_count", "airborne_count", "late_count")
_SESSION_SCHEMA = "id string, first_seen timestamp, last_seen timestamp, position_count bigint, airborne_count bigint"
_REPORTS_SCHEMA = f"{schemas.to_ddl(schemas.REPORT_FIELDS)}, slot bigint, batch bigint"


def _position_counts() -> list[Column]:
    return [
        F.count("*").alias("position_count"),
        F.sum(F.when(is_airborne(), 1).otherwise(0)).alias("airborne_count"),
    ]


def _answers_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/answers", f"month string, {schemas.ANSWERS}")


def month_answers(snapshots: DataFrame, root: str, every: str | None = None) -> None:
    """Incrementally update each month's five answers as snapshot rows arrive, regardless of lateness.

    The state holds monthly aggregates, which do not grow with traffic volume, so snapshots are never reprocessed.
    """
    table = _answers_table(snapshots.sparkSession, root)

    def write_answers(aggregates: DataFrame, batch_id: int) -> None:
        table.replace(compute_answers_from_aggregates(aggregates, ["month"]), batch_id)

    aggregates = aggregate_flights(with_month(clean_flights(snapshots)), ["month"])
    writer = aggregates.writeStream.outputMode("complete").foreachBatch(
        make_idempotent_handler(table, write_answers)
    )
    run(snapshots.sparkSession, root, {"answers": writer}, every)


def read_month_answers(spark: SparkSession, root: str) -> DataFrame:
    """Read the answers for every month as of the latest batch."""
    return _answers_table(spark, root).rows()


def _windows_table(spark: SparkSession, root: str) -> VersionedTable:
    counts_ddl = schemas.to_ddl(dict.fromkeys(_WINDOW_COUNT_COLUMNS, "bigint"))
    return VersionedTable(
        spark,
        f"{root}/windows",
        f"zonename string, window_start timestamp, {counts_ddl}",
    )


def zone_windows(
    positions: DataFrame, zones: DataFrame, root: str, every: str | None = None
) -> None:
    """Count timely positions per zone and two-hour event-time window. Each batch appends the windows it updated."""
    table = _windows_table(positions.sparkSession, root)
    counts = (
        join_zones(positions.filter(is_timely()), zones)
        .groupBy(
            "zonename", F.window(F.timestamp_seconds("time"), f"{RUN_INTERVAL} seconds")
        )
        .agg(*_position_counts(), F.count_if(is_late()).alias("late_count"))
        .select(
            "zonename",
            F.col("window.start").alias("window_start"),
            *_WINDOW_COUNT_COLUMNS,
        )
    )
    writer = counts.writeStream.outputMode("update").foreachBatch(
        make_idempotent_handler(table, table.append)
    )
    run(
        positions.sparkSession,
        root,
        {"windows": writer, "untimely": untimely_writer(positions, root)},
        every,
    )


def read_zone_windows(spark: SparkSession, root: str) -> DataFrame:
    """Read the current counts for each window. Counts never decrease, so the maximum is the latest value."""
    updates = _windows_table(spark, root).read().groupBy("zonename", "window_start")
    return updates.agg(*(F.max(name).alias(name) for name in _WINDOW_COUNT_COLUMNS))


def dedupe_positions(positions: DataFrame, root: str, every: str | None = None) -> None:
    """Deduplicate timely reports, writing each one in the first batch that contains it."""
    spark = positions.sparkSession
    path = f"{root}/reports"
    report = F.struct(*schemas.REPORT_COLUMNS).alias("report")

    def append_new_reports(batch: DataFrame, batch_id: int) -> None:
        incoming, metrics = materialize_and_measure(
            batch.distinct(), "reports", slots=F.collect_set(time_bucket("time"))
        )
        existing = files.read_partitions_by_value(
            spark, path, "slot", metrics["slots"], _REPORTS_SCHEMA
        )
        new_reports = incoming.select(report).join(
            existing.filter(F.col("batch") < batch_id).select(report),
            "report",
            "left_anti",
        )
        output = new_reports.select(
            "report.*",
            time_bucket("report.time").alias("slot"),
            F.lit(batch_id).alias("batch"),
        )
        files.replace_partitions(output, path, ["slot", "batch"])

    writer = (
        positions.filter(is_timely())
        .select(*schemas.REPORT_COLUMNS)
        .writeStream.foreachBatch(append_new_reports)
    )
    run(
        spark,
        root,
        {"reports": writer, "untimely": untimely_writer(positions, root)},
        every,
    )


def read_unique_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read the deduplicated reports written by ``dedupe_positions``."""
    return files.read_parquet(spark, f"{root}/reports", _REPORTS_SCHEMA).select(
        *schemas.REPORT_COLUMNS
    )


def _sessions_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark, f"{root}/sessions", f"{_SESSION_SCHEMA}, run_at timestamp"
    )


def _session_aggregates() -> list[Column]:
    sums = (F.sum(name).alias(name) for name in ("position_count", "airborne_count"))
    latest_times = (F.max(name).alias(name) for name in ("last_seen", "run_at"))
    return [F.min("first_seen").alias("first_seen"), *latest_times, *sums]


def tracking_sessions(
    positions: DataFrame, root: str, max_gap: int = 3 * HOUR, every: str | None = None
) -> None:
    """Sessionize each flight's timely reports, splitting on gaps longer than ``max_gap`` seconds.

    The table holds both open and closed sessions, segmented by end time. Each batch overwrites the segments whose
    sessions end late enough for it to extend them.
    """
    table = _sessions_table(positions.sparkSession, root)
    start = F.unix_seconds("first_seen")
    end = F.unix_seconds("last_seen")

    def merge_sessions(batch: DataFrame, batch_id: int) -> None:
        # Reports less than max_gap apart always share a session, so pre-aggregate them before shuffling by flight.
        partial_sessions = (
            batch.groupBy("id", F.floor(start / max_gap).alias("piece"))
            .agg(*_session_aggregates())
            .drop("piece")
        )
        partial_sessions, metrics = materialize_and_measure(
            partial_sessions,
            "session-pieces",
            first=F.min(time_bucket(start - max_gap)),
        )
        affected_segments = [
            segment
            for segment in table.segments()
            if metrics["first"] is not None and segment >= metrics["first"]
        ]
        session_window = F.session_window(
            "first_seen", F.make_interval(secs=end - start + max_gap)
        )
        unmerged_sessions = (
            table.read(affected_segments).drop("segment").unionByName(partial_sessions)
        )
        sessions = (
            unmerged_sessions.groupBy("id", session_window)
            .agg(*_session_aggregates())
            .drop("session_window")
        )
        table.replace_segments(
            sessions.withColumn("segment", time_bucket(end)),
            batch_id,
            also=affected_segments,
        )

    single_report_sessions = positions.filter(is_timely()).select(
        "id",
        "run_at",
        *(
            F.timestamp_seconds("time").alias(name)
            for name in ("first_seen", "last_seen")
        ),
        F.lit(1).alias("position_count"),
        F.when(is_airborne(), 1).otherwise(0).alias("airborne_count"),
    )
    writer = single_report_sessions.writeStream.foreachBatch(
        make_idempotent_handler(table, merge_sessions)
    )
    run(
        positions.sparkSession,
        root,
        {"sessions": writer, "untimely": untimely_writer(positions, root)},
        every,
    )


def read_tracking_sessions(
    spark: SparkSession, root: str, include_open: bool = True, max_gap: int = 3 * HOUR
) -> DataFrame:
    """Read the current sessions. A session is open while a report from a future run could still extend it."""
    sessions = _sessions_table(spark, root).rows()
    if not include_open:
        sessions = sessions.filter(
            F.unix_seconds("last_seen") + max_gap < event_time_watermark(sessions)
        )
    return sessions.drop("run_at")
