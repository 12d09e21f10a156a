"""Reports on routes and the airlines and aircraft models that serve them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import DESTINATION, HERE, ORIGIN, is_located, route_distance
from skytally.functions.text import marker_to_null, merge_americas
from skytally.operators.clean import is_airborne
from skytally.operators.details import dated, flatten_details
from skytally.operators.lookups import (
    ROUTE_ENDS,
    airport_country,
    join_airport,
    with_route_codes,
)
from skytally.operators.ranking import top_per_group
from skytally.operators.routes import (
    completed_trips,
    filter_known_airlines,
    filter_routed_positions,
    with_route_length,
)
from skytally.sources.workspace import materialize

_LINE_UP_SHARES = 16


def top_models_per_country(
    positions: DataFrame, details: DataFrame, airports: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top aircraft models per origin country by distinct flights, using each flight's latest known model."""
    details_with_model = flatten_details(details).filter(
        marker_to_null("model").isNotNull()
    )
    models = details_with_model.groupBy("id").agg(
        F.max(dated("model"))["value"].alias("model")
    )
    countries = airports.select("iata", airport_country().alias("country")).dropna()
    departures = join_airport(
        with_route_codes(positions), countries, "origin", ["country"], "inner"
    )
    origin_countries = departures.groupBy("id").agg(
        F.collect_set("origin_country").alias("countries")
    )
    flights = origin_countries.join(models, "id").withColumn(
        "country", F.explode("countries")
    )
    counts = flights.groupBy("country", "model").agg(F.count("*").alias("flight_count"))
    top_models = top_per_group(
        counts, ["country"], [F.desc("flight_count"), "model"], top_n
    )
    return top_models.select("country", "place", "model", "flight_count")


def busiest_routes(
    positions: DataFrame,
    airport_lookup: DataFrame,
    airlines: DataFrame,
    top_n: int = 10,
) -> DataFrame:
    """Return the top routes per origin continent by distinct flights, each with its top known airline.

    Airline counts are computed only for the top routes.
    """
    continents = airport_lookup.select(
        "iata", merge_americas("continent").alias("continent")
    ).dropna()
    routed_positions = filter_routed_positions(positions, airport_lookup)
    route_counts = routed_positions.groupBy(*ROUTE_ENDS).agg(
        F.count_distinct("id").alias("flight_count")
    )
    with_continent = join_airport(
        route_counts, continents, "origin", ["continent"], "inner"
    )
    ranked = top_per_group(
        with_continent,
        ["origin_continent"],
        [F.desc("flight_count"), *ROUTE_ENDS],
        top_n,
    )
    top_routes = materialize(
        ranked.withColumnRenamed("origin_continent", "continent"), "busiest-routes"
    )
    airline_counts = (
        filter_known_airlines(
            with_route_codes(positions).join(top_routes, list(ROUTE_ENDS), "left_semi"),
            airlines,
        )
        .groupBy(*ROUTE_ENDS, F.col("airline_icao").alias("top_icao"))
        .agg(F.count_distinct("id").alias("top_count"))
    )
    top_airlines = top_per_group(
        airline_counts, ROUTE_ENDS, [F.desc("top_count"), "top_icao"], 1
    ).drop("place")
    with_top_airline = top_routes.join(top_airlines, list(ROUTE_ENDS), "left")
    return with_top_airline.select(
        "continent", "place", *ROUTE_ENDS, "flight_count", "top_icao", "top_count"
    )


def route_durations(
    positions: DataFrame, details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the exact minimum, median, 90th percentile and maximum trip duration per route.

    ``percentile`` stores one count per distinct duration, so its buffer stays small even for the busiest route.
    """
    percentiles = F.percentile("seconds", [0.5, 0.9])
    return (
        completed_trips(positions, details, airports)
        .groupBy(*ROUTE_ENDS)
        .agg(
            F.count("*").alias("flight_count"),
            F.min("seconds").alias("min_seconds"),
            percentiles[0].alias("median_seconds"),
            percentiles[1].alias("p90_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def route_detours(
    positions: DataFrame, airports: DataFrame, min_direct_km: float = 1.0
) -> DataFrame:
    """Compute detour ratios per route: the trip distance via each airborne position over the direct distance."""
    airborne = with_route_codes(positions).filter(is_airborne() & is_located())
    via_km = F.col("via_km")
    return (
        with_route_length(airborne, airports)
        .withColumn("via_km", route_distance(HERE, ORIGIN, DESTINATION))
        .groupBy(*ROUTE_ENDS)
        .agg(
            F.max("direct_km").alias("direct_km"),
            F.count("*").alias("position_count"),
            F.try_divide(F.avg(via_km), F.max("direct_km")).alias("mean_ratio"),
            F.try_divide(F.max(via_km), F.max("direct_km")).alias("max_ratio"),
        )
        .filter(F.col("direct_km") >= min_direct_km)
    )


def airline_route_overlap(
    positions: DataFrame, airports: DataFrame, airlines: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return each airline's closest competitors by the Jaccard similarity of their routes.

    Routes served by the same airlines are first aggregated into one weighted airline set, whose size is bounded by
    the airlines table. Rows are then partitioned by airline, salted into ``_LINE_UP_SHARES`` buckets, so neither a
    widely served route nor a large airline causes skew, and airline pairs are never shuffled per route.
    """
    routes = (
        filter_known_airlines(filter_routed_positions(positions, airports), airlines)
        .select("airline_icao", *ROUTE_ENDS)
        .distinct()
    )
    airline_sets = routes.groupBy(*ROUTE_ENDS).agg(
        F.sort_array(F.collect_list("airline_icao")).alias("line_up")
    )
    weighted_sets = materialize(airline_sets.groupBy("line_up").count(), "line-ups")
    sets_by_airline = weighted_sets.withColumn("airline_icao", F.explode("line_up"))
    shared_routes = F.col("shared_routes")
    overlaps = (
        sets_by_airline.repartition(
            "airline_icao", F.pmod(F.xxhash64("line_up"), F.lit(_LINE_UP_SHARES))
        )
        .withColumn("rival_icao", F.explode("line_up"))
        .groupBy("airline_icao", "rival_icao")
        .agg(F.sum("count").alias("shared_routes"))
        .withColumn(
            "own_routes", F.max(shared_routes).over(Window.partitionBy("airline_icao"))
        )
        .filter(F.col("airline_icao") != F.col("rival_icao"))
        .join(
            sets_by_airline.groupBy("airline_icao")
            .sum("count")
            .toDF("rival_icao", "rival_routes"),
            "rival_icao",
        )
        .withColumn(
            "overlap",
            shared_routes
            / (F.col("own_routes") + F.col("rival_routes") - shared_routes),
        )
    )
    top_competitors = top_per_group(
        overlaps, ["airline_icao"], [F.desc("overlap"), "rival_icao"], top_n
    )
    return top_competitors.select(
        "airline_icao", "place", "rival_icao", "shared_routes", "overlap"
    )
