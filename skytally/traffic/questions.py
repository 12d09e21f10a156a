"""Standalone queries for the five traffic questions, and the aggregations they are built on.

All take cleaned flights and count observations, so a flight observed twice is counted twice. ``by`` lists additional
grouping columns, such as ``zonename``; results are computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import time_difference
from skytally.operators.answers import trip_seconds
from skytally.operators.clean import (
    has_distance,
    is_airborne,
    is_known,
    is_regional,
    known_distance,
)
from skytally.operators.lookups import ROUTE_ENDS
from skytally.operators.ranking import column_max, top_row


def _filter_active(flights: DataFrame, active_only: bool) -> DataFrame:
    return flights.filter(is_airborne()) if active_only else flights


def count_by_airline(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count airborne observations per known airline."""
    airborne_df = flights.filter(is_airborne() & is_known("airlines"))
    return airborne_df.groupBy(*by, "airlines").agg(F.count("*").alias("flight_count"))


def count_by_manufacturer(
    flights: DataFrame, active_only: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Count observations per known manufacturer, including aircraft on the ground unless ``active_only`` is set."""
    filtered_df = _filter_active(flights, active_only).filter(is_known("manufacturer"))
    return filtered_df.groupBy(*by, "manufacturer").agg(
        F.count("*").alias("flight_count")
    )


def count_by_duration(flights: DataFrame) -> DataFrame:
    """Count airborne observations by departure minus arrival time in seconds, which is normally negative."""
    difference = time_difference("depart", "arrival").alias("difference")
    return (
        flights.filter(is_airborne())
        .groupBy(difference)
        .agg(F.count("*").alias("flight_count"))
    )


def count_regional(
    flights: DataFrame, active_only: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Count observations of same-continent flights per continent and airline. A null airline gets a count of 0."""
    regional_df = _filter_active(flights, active_only).filter(is_regional())
    return regional_df.groupBy(*by, "origin_continent", "airlines").agg(
        F.count("airlines").alias("flight_count")
    )


def rank_in_continent(regional_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each airline's ``rank`` within its continent. Ties share a rank."""
    rank_window = Window.partitionBy(*by, "origin_continent").orderBy(
        F.desc("flight_count")
    )
    return regional_counts.withColumn("rank", F.rank().over(rank_window))


def busiest_airline(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The airline with the most flights in progress."""
    return top_row(count_by_airline(flights, by), "flight_count", "airlines", by)


def regional_leaders(
    flights: DataFrame, active_only: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return the airline with the most regional flights on each continent, including ties."""
    return rank_in_continent(count_regional(flights, active_only, by), by).filter(
        "rank = 1"
    )


def longest_active_flight(
    flights: DataFrame, measures: Sequence[str] = ("duration", "distance")
) -> DataFrame:
    """Return the longest flight in progress by ``duration`` in seconds and by ``distance`` in kilometres.

    Both are computed in a single pass. Minimising the negated measure finds the maximum and breaks ties by the
    lowest flight id.
    """
    measure_fns = {"duration": trip_seconds, "distance": known_distance}
    if unknown := set(measures) - measure_fns.keys():
        raise ValueError(
            f"measures must be among {sorted(measure_fns)}, not {sorted(unknown)}"
        )
    trips = flights.filter(is_airborne()).select(
        "flightid", *(measure_fns[name]().alias(name) for name in measures)
    )
    aggs = (
        f"min(if({name} is null, null, struct(-double({name}) negated, flightid))) {name}"
        for name in measures
    )
    return (
        trips.agg(*map(F.expr, aggs))
        .unpivot([], list(measures), "measured_by", "trip")
        .filter("trip is not null")
        .selectExpr("measured_by", "trip.flightid", "-trip.negated as measure")
    )


def mean_distance_by_continent(
    flights: DataFrame, sides: Sequence[str] = ROUTE_ENDS
) -> DataFrame:
    """Average known distances by ``origin`` and by ``destination`` continent, keeping unknown continents as a group."""
    structs = [
        F.struct(
            F.lit(side).alias("side"), F.col(f"{side}_continent").alias("continent")
        )
        for side in sides
    ]
    exploded_df = flights.filter(has_distance()).select(
        F.inline(F.array(*structs)), "distance"
    )
    return exploded_df.groupBy("side", "continent").agg(
        F.avg("distance").alias("avg_distance")
    )


def top_manufacturer(
    flights: DataFrame, active_only: bool = False, by: Sequence[str] = ()
) -> DataFrame:
    """Return the aircraft manufacturer with the most flights."""
    return top_row(
        count_by_manufacturer(flights, active_only, by),
        "flight_count",
        "manufacturer",
        by,
    )


def headline_column_maxima(flights: DataFrame) -> DataFrame:
    """Reproduce the legacy report headlines, which took each aggregation's max label and max count independently.

    ``label_count`` is the actual count for that label, for reconciling legacy reports with current results.
    """
    specs = {
        "airline": (
            is_airborne() & is_known("airlines"),
            F.col("airlines"),
            F.lit(None),
        ),
        "duration": (is_airborne(), F.lit(None), time_difference("depart", "arrival")),
        "manufacturer": (is_known("manufacturer"), F.col("manufacturer"), F.lit(None)),
    }
    stacked = F.stack(
        F.lit(len(specs)),
        *(expr for name, exprs in specs.items() for expr in (F.lit(name), *exprs)),
    )
    labelled_df = flights.select(
        stacked.alias("source", "counts", "name", "seconds")
    ).filter("counts")
    label = F.coalesce("name", F.col("seconds").cast("string")).alias("label")
    entry_struct = F.when(label.isNotNull(), F.struct("seconds", label, "count")).alias(
        "entry"
    )
    counts_df = (
        labelled_df.groupBy("source", "name", "seconds")
        .count()
        .select("source", entry_struct, "count")
    )
    sources_df = flights.sparkSession.tvf.explode(F.lit(list(specs))).toDF("source")
    return column_max(
        counts_df.unionByName(sources_df, allowMissingColumns=True), ["source"]
    ).select(
        "source",
        F.col("entry.label").alias("max_label"),
        F.col("count").alias("max_count"),
        F.col("entry.count").alias("label_count"),
    )
