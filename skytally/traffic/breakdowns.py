"""Traffic broken down by zone, continent and fleet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import month_label, utc_date
from skytally.operators.clean import CONTINENT_COLUMNS, is_airborne, known_distance


def zone_traffic_rollup(flights: DataFrame) -> DataFrame:
    """Aggregate traffic by zone and day, with month and zone subtotals and a grand total. Flight counts are exact.

    Observations are pre-aggregated by flight, zone and day before the rollup expands them to four grouping levels.
    """
    flight_days = (
        flights.filter(F.isnotnull("time"))
        .withColumn("distance", known_distance())
        .groupBy("zonename", utc_date("time").alias("day"), "flightid")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_airborne()).alias("airborne"),
            F.sum("distance").alias("distance_sum"),
            F.count("distance").alias("distance_count"),
        )
    )
    # A rollup over empty input has no grand total, so always include a placeholder row with zero counts.
    placeholder_row = flights.sparkSession.range(1).select(
        F.lit(0).alias("rows"), F.lit(0).alias("airborne")
    )
    level = F.lit(["day", "month", "zone", "all"])[F.bit_count(F.grouping_id())]
    return (
        flight_days.unionByName(placeholder_row, allowMissingColumns=True)
        .withColumn("month", month_label("day"))
        .rollup("zonename", "month", "day")
        .agg(
            level.alias("level"),
            F.sum("rows").alias("row_count"),
            F.sum("airborne").alias("airborne_count"),
            F.count_distinct("flightid").alias("flight_count"),
            F.try_divide(F.sum("distance_sum"), F.sum("distance_count")).alias(
                "avg_distance"
            ),
        )
        .filter((F.col("row_count") > 0) | (F.col("level") == "all"))
        .select(
            "level",
            "zonename",
            "month",
            "day",
            "row_count",
            "airborne_count",
            "flight_count",
            "avg_distance",
        )
    )


def continent_flow_matrix(flights: DataFrame) -> DataFrame:
    """Compute traffic, mean distance and share of the origin's traffic for each origin-destination continent pair."""
    flows = flights.groupBy(*CONTINENT_COLUMNS).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("flightid").alias("flight_count"),
        F.avg(known_distance()).alias("avg_distance"),
    )
    share = F.col("row_count") / F.sum("row_count").over(
        Window.partitionBy("origin_continent")
    )
    return flows.select(
        *CONTINENT_COLUMNS,
        "row_count",
        "flight_count",
        share.alias("origin_share"),
        "avg_distance"
    )


def airline_fleet_mix(flights: DataFrame) -> DataFrame:
    """Count distinct flights and models by airline and manufacturer, with each manufacturer's share per airline."""
    fleet_counts = (
        flights.filter(F.isnotnull("airlines") & F.isnotnull("model"))
        .groupBy("airlines", "manufacturer")
        .agg(
            F.count_distinct("flightid").alias("flight_count"),
            F.count_distinct("model").alias("model_count"),
        )
    )
    airline_total = F.sum("flight_count").over(Window.partitionBy("airlines"))
    return fleet_counts.withColumn("share", F.col("flight_count") / airline_total)
