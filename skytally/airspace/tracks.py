"""Flight track analysis based on consecutive position reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import HERE, CoordinateColumns, great_circle_km, is_located
from skytally.functions.times import DAY, HOUR, epoch_to_timestamp
from skytally.operators.sequences import with_previous

POINT_COLUMNS = ("time", "latitude", "longitude")


def build_track_legs(positions: DataFrame) -> DataFrame:
    """Return each flight's distinct timestamped points, with ``gap_seconds`` and ``leg_km`` from any previous point."""
    points = (
        positions.filter(F.isnotnull("time") & is_located())
        .select("id", *POINT_COLUMNS)
        .distinct()
    )
    return with_previous(points, ["id"], POINT_COLUMNS).select(
        "id",
        *POINT_COLUMNS,
        F.try_subtract("time", "previous.time").alias("gap_seconds"),
        great_circle_km(CoordinateColumns("previous."), HERE).alias("leg_km"),
    )


def flight_tracks(positions: DataFrame) -> DataFrame:
    """Summarize each flight's point count, time span, observed track length and longest reporting gap."""
    return (
        build_track_legs(positions)
        .groupBy("id")
        .agg(
            F.count("*").alias("point_count"),
            epoch_to_timestamp(F.min("time")).alias("first_seen"),
            epoch_to_timestamp(F.max("time")).alias("last_seen"),
            F.coalesce(F.sum("leg_km"), F.lit(0.0)).alias("track_km"),
            F.max("gap_seconds").alias("max_gap_seconds"),
        )
    )


def position_jumps(
    positions: DataFrame, max_speed_kmh: float = 1300.0, tolerance_km: float = 50.0
) -> DataFrame:
    """Find points unreachable from the flight's previous point at ``max_speed_kmh``, allowing for ``tolerance_km``."""
    reachable_km = F.col("gap_seconds") * max_speed_kmh / HOUR + tolerance_km
    return (
        build_track_legs(positions)
        .filter(F.col("leg_km") > reachable_km)
        .withColumnRenamed("leg_km", "jump_km")
    )


def zone_transitions(flights: DataFrame) -> DataFrame:
    """Count transitions from each zone in a flight's previous observation to each newly entered zone."""
    observations = (
        flights.filter(F.isnotnull("time"))
        .groupBy("flightid", F.unix_seconds("time").alias("second"))
        .agg(F.collect_set("zonename").alias("zones"))
    )
    return (
        with_previous(observations, ["flightid"], ["second"], carry=["zones"])
        .withColumn("to_zone", F.explode(F.array_except("zones", "previous.zones")))
        .withColumn("from_zone", F.explode("previous.zones"))
        .groupBy("from_zone", "to_zone")
        .agg(
            F.count("*").alias("crossing_count"),
            F.count_distinct("flightid").alias("flight_count"),
            F.avg(F.col("second") - F.col("previous.second")).alias("mean_gap_seconds"),
        )
    )


def run_to_run_changes(positions: DataFrame) -> DataFrame:
    """Count new, continuing and returning flights per run, and those that disappeared since the previous run."""
    last_seen = F.lag("run_at").over(Window.partitionBy("id").orderBy("run_at"))
    flight_runs = (
        positions.select("id", "run_at")
        .distinct()
        .select("run_at", last_seen.alias("last_seen"))
    )
    runs = (
        flight_runs.groupBy("run_at", "last_seen")
        .agg(F.count("*").alias("flights"))
        .groupBy("run_at")
        .agg(
            F.sum("flights").alias("flight_count"),
            F.sum(F.when(F.isnull("last_seen"), F.col("flights")).otherwise(0)).alias(
                "new_count"
            ),
            F.max(F.struct("last_seen", "flights")).alias("most_recent"),
        )
        .withColumn("second", F.unix_seconds("run_at"))
    )
    # Only the group with the latest last_seen can have appeared in the previous run.
    in_previous_run = F.col("most_recent.last_seen") == F.col("previous.run_at")
    continued_count = F.when(in_previous_run, F.col("most_recent.flights")).otherwise(0)
    return with_previous(
        runs, [], ["second", "run_at"], carry=["flight_count"], piece_seconds=7 * DAY
    ).select(
        "run_at",
        "flight_count",
        "new_count",
        continued_count.alias("continued_count"),
        (F.col("flight_count") - F.col("new_count") - continued_count).alias(
            "returned_count"
        ),
        F.coalesce(F.col("previous.flight_count") - continued_count, F.lit(0)).alias(
            "gone_count"
        ),
    )
