"""Graph analysis of the route network, with airports as nodes and routes as edges.

Traffic is aggregated to one row per route before any iteration. After that, table sizes and node degrees are bounded
by the airport list, regardless of the number of input positions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.operators import graph
from skytally.operators.communities import find_communities
from skytally.operators.lookups import ROUTE_ENDS
from skytally.operators.routes import (
    filter_known_airlines,
    filter_routed_positions,
    with_route_length,
)


def airport_pagerank(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by distinct flight count."""
    routes = (
        filter_routed_positions(positions, airports)
        .groupBy(*ROUTE_ENDS)
        .agg(F.count_distinct("id"))
    )
    return graph.pagerank(routes.toDF("node", "other", "weight")).toDF("iata", "score")


def airline_network_components(
    positions: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Find the connected components of each known airline's network, labelled by their smallest IATA code."""
    edges = filter_known_airlines(
        filter_routed_positions(positions, airports), airlines
    ).select("airline_icao", *ROUTE_ENDS)
    components = graph.connected_components(
        edges.toDF("airline_icao", "node", "other"), by=["airline_icao"]
    )
    component_size = F.count("*").over(Window.partitionBy("airline_icao", "component"))
    return components.withColumnRenamed("node", "iata").withColumn(
        "component_size", component_size
    )


def hub_shortest_paths(
    positions: DataFrame, airports: DataFrame, hub_count: int = 5
) -> DataFrame:
    """Compute the minimum leg count and distance from each of the busiest origins to every reachable airport."""
    routed = filter_routed_positions(
        positions, airports.dropna(subset=["latitude", "longitude"])
    )
    origin_counts = routed.groupBy(F.col("origin").alias("source")).agg(
        F.count_distinct("id").alias("flights")
    )
    hubs = origin_counts.orderBy(F.desc("flights"), "source").limit(hub_count)
    routes = with_route_length(routed.select(*ROUTE_ENDS).distinct(), airports).select(
        *ROUTE_ENDS, "direct_km"
    )
    return graph.shortest_paths(routes.toDF("node", "other", "length"), hubs).toDF(
        "hub", "iata", "min_legs", "min_km"
    )


def airport_core_numbers(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute each airport's degree and k-core number."""
    edges = (
        filter_routed_positions(positions, airports)
        .select(*ROUTE_ENDS)
        .toDF("node", "other")
    )
    return graph.core_numbers(edges).toDF("iata", "degree", "core_number")


def airport_communities(positions: DataFrame, airport_lookup: DataFrame) -> DataFrame:
    """Detect regional markets: airport communities with more internal flights than expected from their traffic.

    The result's modularity is at least that of grouping the airports by continent.
    """
    by_airport_pair = filter_routed_positions(positions, airport_lookup).groupBy(
        F.least(*ROUTE_ENDS), F.greatest(*ROUTE_ENDS)
    )
    weighted_edges = by_airport_pair.agg(F.count_distinct("id")).toDF(
        "node", "other", "weight"
    )
    continents = airport_lookup.select(
        "iata", F.min("iata").over(Window.partitionBy("continent"))
    )
    return find_communities(
        weighted_edges, continents.toDF("node", "community")
    ).withColumnRenamed("node", "iata")
