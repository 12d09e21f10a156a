"""Departures and arrivals over time. Interval overlaps are counted with running totals to avoid self-joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import HOUR, epoch_to_timestamp, utc_date
from skytally.operators.details import latest_facts
from skytally.operators.joins import broadcast_if_small
from skytally.operators.routes import airports_per_flight
from skytally.operators.sequences import with_running_total
from skytally.sources.workspace import materialize


def airport_daily_flows(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Count outbound and inbound flights per airport and day, with the cumulative net flow.

    A flight counts as outbound on the day it is first seen and as inbound on the day it is last seen.
    """
    movements = F.expr(
        "stack(2, origins, first_time, 1, 0, destinations, last_time, 0, 1)"
    )
    cumulative_window = Window.partitionBy("iata").orderBy("day")
    return (
        airports_per_flight(positions, airports)
        .select(movements.alias("airports", "time", "outbound", "inbound"))
        .withColumn("iata", F.explode("airports"))
        .filter(F.isnotnull("time"))
        .groupBy("iata", utc_date(epoch_to_timestamp("time")).alias("day"))
        .agg(F.sum("outbound").alias("outbound"), F.sum("inbound").alias("inbound"))
        .withColumn("net", F.col("outbound") - F.col("inbound"))
        .withColumn("running_net", F.sum("net").over(cumulative_window))
    )


def peak_airborne_flights(
    positions: DataFrame, details: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return the peak number of concurrent airborne flights per known airline and when it was first reached.

    The row with a null ``airline_icao`` covers all flights. A flight is airborne from its departure until its
    arrival, or until its last observation if the arrival time is missing.
    """
    known_airlines = broadcast_if_small(airlines.select("icao").distinct())
    per_flight = (
        positions.join(known_airlines, F.col("airline_icao") == F.col("icao"), "left")
        .groupBy("id")
        .agg(F.max("time").alias("last_time"), F.collect_set("icao").alias("codes"))
    )
    deltas = (
        per_flight.join(latest_facts(details), "id")
        .withColumn("end", F.coalesce("arrival", "last_time"))
        .filter(F.col("end") > F.col("depart"))
        .withColumn(
            "airline_icao",
            F.explode(F.array_append("codes", F.lit(None).cast("string"))),
        )
        .select(
            "airline_icao",
            F.expr("stack(2, depart, 1, end, -1)").alias("second", "change"),
        )
        .groupBy("airline_icao", "second")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("departures"),
        )
    )
    airborne_counts = with_running_total(
        materialize(deltas, "airborne-changes"), ["airline_icao"], "second", "change"
    )
    peak = F.min(F.struct((-F.col("running_total")).alias("negated_count"), "second"))
    return airborne_counts.groupBy("airline_icao").agg(
        F.sum("departures").alias("flight_count"),
        (-peak["negated_count"]).alias("peak_count"),
        epoch_to_timestamp(peak["second"]).alias("peak_at"),
    )


def airport_connections(
    positions: DataFrame,
    details: DataFrame,
    airports: DataFrame,
    min_wait: int = 45 * 60,
    max_wait: int = 3 * HOUR,
) -> DataFrame:
    """Count each airport's arrivals and their connections to other flights departing within the layover window.

    A departure is available as a connection from ``max_wait`` until ``min_wait`` seconds before it leaves, so an
    arrival's connection count is the running total of available departures (``offers``) at its arrival time.
    """

    def build_event(second: Column, delta: int = 0, arrivals: int = 0) -> Column:
        return F.struct(
            second.alias("second"),
            F.lit(delta).alias("offers"),
            F.lit(arrivals).alias("arrivals"),
        )

    depart = F.when(F.array_contains("origins", F.col("iata")), F.col("depart"))
    arrival = F.when(F.array_contains("destinations", F.col("iata")), F.col("arrival"))
    events = F.array(
        build_event(F.try_subtract(depart, F.lit(max_wait)), delta=1),
        build_event(F.try_subtract(depart, F.lit(min_wait - 1)), delta=-1),
        build_event(arrival, arrivals=1),
    )
    # Timestamps from different legs can put a flight's own departure inside its layover window.
    is_self_connection = F.try_subtract(depart, arrival).between(min_wait, max_wait)
    events_per_second = (
        airports_per_flight(positions, airports)
        .join(latest_facts(details), "id")
        .withColumn("iata", F.explode(F.array_union("origins", "destinations")))
        .select("iata", is_self_connection.alias("meets_itself"), F.inline(events))
        .filter(F.isnotnull("second"))
        .groupBy("iata", "second")
        .agg(
            F.sum("offers").alias("offers"),
            F.sum("arrivals").alias("arrivals"),
            F.count_if(F.col("meets_itself") & (F.col("arrivals") == 1)).alias("own"),
        )
    )
    available = F.col("running_total")
    arrivals = F.col("arrivals")
    self_connections = F.col("own")
    connected_arrivals = (
        F.when(available > 1, arrivals)
        .when(available == 1, arrivals - self_connections)
        .otherwise(0)
    )
    return (
        with_running_total(
            materialize(events_per_second, "airport-events"),
            ["iata"],
            "second",
            "offers",
        )
        .filter(arrivals > 0)
        .groupBy("iata")
        .agg(
            F.sum(arrivals).alias("arrival_count"),
            F.sum(arrivals * available - self_connections).alias("connection_count"),
            F.sum(connected_arrivals).alias("connected_arrivals"),
        )
    )
