"""Data quality checks for the raw feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import is_located
from skytally.functions.times import HOUR
from skytally.operators.details import FLIGHT_RUN_KEY
from skytally.operators.enrich import Lookups
from skytally.operators.joins import broadcast_if_small
from skytally.operators.runs import is_late
from skytally.operators.zones import with_zone_list
from skytally.schemas import REPORT_COLUMNS


def _has_location() -> Column:
    return F.coalesce(is_located(), F.lit(False))


def zone_outages(status: DataFrame) -> DataFrame:
    """Find consecutive runs in which a zone sent no valid data, given the output of ``zone_ingest_status``.

    All runs in an outage share the same next successful run, so it serves as the grouping key.
    """
    lookahead = (
        Window.partitionBy("zonename")
        .orderBy(F.desc("run_at"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    is_up = F.col("good_count") > 0
    return (
        status.withColumn(
            "recovered_at", F.min(F.when(is_up, F.col("run_at"))).over(lookahead)
        )
        .filter(~is_up)
        .groupBy("zonename", "recovered_at")
        .agg(
            F.min("run_at").alias("first_run"),
            F.max("run_at").alias("last_run"),
            F.count("*").alias("run_count"),
            F.sum("bad_count").alias("bad_count"),
        )
        .select(
            "zonename",
            "first_run",
            "last_run",
            "run_count",
            "bad_count",
            "recovered_at",
        )
    )


def zone_coverage(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Count positions and flights per combination of zones to show gaps and overlaps between bounding boxes."""
    return (
        with_zone_list(positions, zones)
        .groupBy(
            _has_location().alias("located"),
            F.array_join("zonenames", ",").alias("zonenames"),
        )
        .agg(
            F.max(F.size("zonenames")).alias("zone_count"),
            F.count("*").alias("position_count"),
            F.count_distinct("id").alias("flight_count"),
        )
    )


def lookup_miss_report(positions: DataFrame, lookups: Lookups) -> DataFrame:
    """Report airline and airport codes that enrichment cannot fully resolve, with usage and flight counts.

    Codes are validated before the aggregation, so only the few that fail are shuffled.
    """
    airport_problems = F.array(
        F.when(F.isnull("continent"), "no_continent"),
        F.when(F.isnull("latitude") | F.isnull("longitude"), "no_coordinates"),
    )
    airports = lookups.airports.select(
        F.lit("airport"), "iata", F.array_compact(airport_problems)
    )
    known_codes = airports.union(
        lookups.airlines.select(F.lit("airline"), "icao", F.array())
    )
    unpivoted_codes = F.expr(
        "stack(3, 'airline', airline_icao, 'airport', origin_airport_iata, 'airport', destination_airport_iata)"
    )
    unknown_code_problem = F.array(F.concat(F.lit("unknown_"), "kind"))
    return (
        positions.select("id", unpivoted_codes.alias("kind", "code"))
        .filter(F.col("code") != "")
        .join(
            broadcast_if_small(known_codes.toDF("kind", "code", "problems")),
            ["kind", "code"],
            "left",
        )
        .withColumn("problem", F.explode(F.coalesce("problems", unknown_code_problem)))
        .groupBy("problem", "code")
        .agg(
            F.count("*").alias("use_count"),
            F.count_distinct("id").alias("flight_count"),
        )
    )


def feed_health_by_run(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Count each run's reports and how many are duplicated, late, or missing a timestamp, location or details."""
    occurrences = F.col("count")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, occurrences).otherwise(0))

    metrics = {
        "row_count": F.sum(occurrences),
        "repeated_count": F.sum(occurrences - 1),
        "undated_count": count_where(F.isnull("time")),
        "late_count": count_where(is_late()),
        "unlocated_count": count_where(~_has_location()),
    }
    flight_run_metrics = (
        positions.groupBy(*REPORT_COLUMNS, "run_at")
        .count()
        .groupBy(*FLIGHT_RUN_KEY)
        .agg(
            *(metric.alias(name) for name, metric in metrics.items()),
            F.min("time").alias("oldest"),
        )
    )
    detail_keys = (
        details.select(*FLIGHT_RUN_KEY).distinct().withColumn("described", F.lit(True))
    )
    return (
        flight_run_metrics.join(detail_keys, list(FLIGHT_RUN_KEY), "left")
        .groupBy("run_at")
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.sum(F.when(F.col("described"), 0).otherwise(F.col("row_count"))).alias(
                "no_details_count"
            ),
            F.try_subtract(F.unix_seconds("run_at"), F.min("oldest")).alias(
                "max_delay_seconds"
            ),
        )
    )


def report_delay_profile(
    positions: DataFrame, wait_hours: Sequence[int] = (1, 2, 3, 6, 12, 24, 48, 96)
) -> DataFrame:
    """Count the timestamped reports a stream would keep and drop at each lateness threshold in ``wait_hours``."""
    delay_seconds = F.try_subtract(F.unix_seconds("run_at"), "time")
    delay_hours = F.when(delay_seconds >= 0, F.ceil(delay_seconds / HOUR)).alias(
        "hours"
    )
    delay_counts = positions.filter(F.isnotnull("time")).groupBy(delay_hours).count()
    kept_count = F.sum(
        F.when(F.col("hours") <= F.col("wait_hours"), F.col("count")).otherwise(0)
    )
    return (
        delay_counts.withColumn("wait_hours", F.explode(F.lit(list(wait_hours))))
        .groupBy("wait_hours")
        .agg(
            kept_count.alias("kept_count"),
            (F.sum("count") - kept_count).alias("lost_count"),
            (kept_count / F.sum("count")).alias("kept_share"),
        )
    )
