"""Detect takeoffs and landings in a stream of out-of-order position reports.

The table holds each flight's states and events, segmented by event time. Each batch recomputes the segments from its
earliest report onward. Spark's state store tracks which segments contain each flight, so the last state before a long
gap can be read from a single segment without scanning the rest of the history.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.runs import is_timely
from skytally.operators.sequences import with_previous
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize_and_measure
from skytally.streaming.runner import (
    make_idempotent_handler,
    run,
    event_time_watermark,
    time_bucket,
    untimely_writer,
)

_STATE_COLUMNS = ("id", "time", "on_ground", "run_at")


def _states_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "id string, time bigint, on_ground int, run_at timestamp, event string, previous_time bigint"
    return VersionedTable(spark, f"{root}/events", schema)


def _with_events(reports: DataFrame) -> DataFrame:
    """Deduplicate to one state per flight and time, then label state transitions as takeoffs or landings."""
    states = reports.groupBy("id", "time").agg(
        F.min("on_ground").alias("on_ground"), F.max("run_at").alias("run_at")
    )
    on_ground_delta = F.col("on_ground") - F.col("previous.on_ground")
    return with_previous(states, ["id"], ["time"], carry=["on_ground"]).select(
        *_STATE_COLUMNS,
        F.when(on_ground_delta > 0, "landing")
        .when(on_ground_delta < 0, "takeoff")
        .alias("event"),
        F.col("previous.time").alias("previous_time"),
        time_bucket("time").alias("segment"),
    )


def _update_states(table: VersionedTable, batch: DataFrame, batch_id: int) -> None:
    batch, metrics = materialize_and_measure(
        batch, "ground-reports", first=F.min(time_bucket("time"))
    )
    if (first_segment := metrics["first"]) is None:
        return
    reports = batch.filter(F.isnull("slots"))
    flights = batch.filter(F.isnotnull("slots"))
    previous_segment = F.array_max(
        F.filter("slots", lambda segment: segment < first_segment)
    )
    (lookback_segments,) = flights.agg(F.collect_set(previous_segment)).first()
    existing = table.read(
        segment for segment in table.segments() if segment >= first_segment
    )

    flight_history = existing.unionByName(table.read(lookback_segments)).join(
        flights, "id", "left_semi"
    )
    updated = _with_events(
        flight_history.select(*_STATE_COLUMNS).union(reports.select(*_STATE_COLUMNS))
    ).filter(F.col("segment") >= first_segment)
    table.replace_segments(
        updated.unionByName(existing.join(flights, "id", "left_anti")), batch_id
    )


def takeoffs_and_landings(
    positions: DataFrame, root: str, every: str | None = None
) -> None:
    """Record an event whenever a flight's ``on_ground`` flag changes, in event-time order.

    Only timely reports are used. If reports with the same timestamp conflict, the airborne one takes precedence.
    """
    table = _states_table(positions.sparkSession, root)
    reports = positions.filter(is_timely() & F.col("on_ground").isin(0, 1)).select(
        *_STATE_COLUMNS
    )
    segment_index = reports.groupBy("id").agg(
        F.collect_set(time_bucket("time")).alias("slots")
    )
    combined_stream = reports.unionByName(segment_index, allowMissingColumns=True)
    writer = combined_stream.writeStream.outputMode("update").foreachBatch(
        make_idempotent_handler(table, partial(_update_states, table))
    )
    run(
        positions.sparkSession,
        root,
        {"events": writer, "untimely": untimely_writer(positions, root)},
        every,
    )


def read_ground_events(
    spark: SparkSession, root: str, include_provisional: bool = True
) -> DataFrame:
    """Read the detected events. Those in the last six hours are provisional, as a future run may revise them."""
    states = _states_table(spark, root).rows()
    events = states.filter(F.isnotnull("event"))
    if not include_provisional:
        events = events.filter(F.col("time") < event_time_watermark(states))
    return events.select("id", "time", "event", "previous_time")
