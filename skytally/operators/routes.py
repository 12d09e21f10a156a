"""Route transformations. A route is a position's origin and destination, if they are two distinct known airports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import DESTINATION, ORIGIN, great_circle_km
from skytally.operators.details import latest_facts
from skytally.operators.joins import filter_by_lookup
from skytally.operators.lookups import ROUTE_ENDS, join_airports, with_route_codes


def filter_routed_positions(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Keep positions with a valid route, renaming the airport code columns to ``origin`` and ``destination``."""
    candidates = with_route_codes(positions).filter(
        F.col("origin") != F.col("destination")
    )
    return filter_by_lookup(
        filter_by_lookup(candidates, "origin", airports, "iata"),
        "destination",
        airports,
        "iata",
    )


def with_route_length(routes: DataFrame, airports: DataFrame) -> DataFrame:
    """Add both airports' coordinates and the great-circle distance ``direct_km``. Drop routes missing a coordinate."""
    geocoded_airports = airports.dropna(subset=["latitude", "longitude"])
    joined_df = join_airports(
        routes, geocoded_airports, ["latitude", "longitude"], "inner"
    )
    return joined_df.withColumn("direct_km", great_circle_km(ORIGIN, DESTINATION))


def filter_known_airlines(positions: DataFrame, airlines: DataFrame) -> DataFrame:
    """Keep positions whose ``airline_icao`` is in the airline list."""
    return filter_by_lookup(positions, "airline_icao", airlines, "icao")


def completed_trips(
    positions: DataFrame, details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per completed flight and reported route, with its ``model`` and trip duration in ``seconds``."""
    flights = latest_facts(details).select(
        "id", "model", F.try_subtract("arrival", "depart").alias("seconds")
    )
    flight_routes = (
        filter_routed_positions(positions, airports)
        .select("id", *ROUTE_ENDS)
        .distinct()
    )
    return flight_routes.join(flights.filter(F.col("seconds") > 0), "id")


def airports_per_flight(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return one row per flight with its known ``origins`` and ``destinations`` and its first and last report times.

    Both sets are bounded by the size of the airport list, regardless of how many reports a flight has.
    """
    return (
        join_airports(with_route_codes(positions), airports, ["iata"])
        .groupBy("id")
        .agg(
            F.collect_set("origin_iata").alias("origins"),
            F.collect_set("destination_iata").alias("destinations"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )
