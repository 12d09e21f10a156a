"""Entry points that run the network reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.network import markets, movements, structure
from skytally.operators.lookups import airport_dimension
from skytally.sources.tables import read_table, read_tables


def _read_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return airport_dimension(*read_tables(spark, data_dir, "airports", "countries"))


def top_models_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most used aircraft models per origin country."""
    return markets.top_models_per_country(
        *read_tables(spark, data_dir, "positions", "flight_details", "airports")
    )


def busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest routes per origin continent, each with its top airline."""
    positions, airlines = read_tables(spark, data_dir, "positions", "airlines")
    return markets.busiest_routes(
        positions, _read_airport_lookup(spark, data_dir), airlines
    )


def route_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics for the completed flights on each route."""
    return markets.route_durations(
        *read_tables(spark, data_dir, "positions", "flight_details", "airports")
    )


def route_detours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of trip distance to direct distance for each route."""
    return markets.route_detours(*read_tables(spark, data_dir, "positions", "airports"))


def airline_route_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airline's three closest competitors by route overlap."""
    return markets.airline_route_overlap(
        *read_tables(spark, data_dir, "positions", "airports", "airlines")
    )


def airport_daily_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outbound and inbound flights per airport and day, with the net flow."""
    return movements.airport_daily_flows(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def peak_airborne_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent airborne flights, per airline and worldwide."""
    return movements.peak_airborne_flights(
        *read_tables(spark, data_dir, "positions", "flight_details", "airlines")
    )


def airport_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each airport's connections: departures 45 minutes to three hours after an arrival."""
    return movements.airport_connections(
        *read_tables(spark, data_dir, "positions", "flight_details", "airports")
    )


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's PageRank in the route network."""
    return structure.airport_pagerank(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each airline's route network."""
    return structure.airline_network_components(
        *read_tables(spark, data_dir, "positions", "airports", "airlines")
    )


def hub_shortest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum leg count and distance from the five busiest hubs to every reachable airport."""
    return structure.hub_shortest_paths(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def airport_core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's k-core number in the route network."""
    return structure.airport_core_numbers(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def airport_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify regional markets by running community detection on the route network."""
    return structure.airport_communities(
        read_table(spark, data_dir, "positions"), _read_airport_lookup(spark, data_dir)
    )
