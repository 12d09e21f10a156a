"""Impute values missing from the feed so that the affected flights can be included in the statistics."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import HERE, ORIGIN, bearing, great_circle_km, is_located
from skytally.functions.text import empty_to_null, merge_americas
from skytally.functions.times import as_utc
from skytally.models import bayes
from skytally.operators.lookups import ROUTE_ENDS, join_airports, with_route_codes
from skytally.sources.workspace import materialize


def impute_manufacturer(flights: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict a flight's aircraft manufacturer from its airline and trip distance.

    Flights with a known manufacturer that were first seen before ``cutoff`` form the training set. Predictions are
    returned for all other flights; those with a known manufacturer can be used to evaluate accuracy.
    """
    # Detours only increase trip distance, so a flight's minimum is the best estimate of its route length.
    log_distance = F.log2(F.min(F.when(F.col("distance") > 0, F.col("distance"))))
    airline = F.min("airlines")
    fine_bin = F.floor(log_distance * 2)
    coarse_bin = F.floor(log_distance / 1.5)
    per_flight = flights.groupBy("flightid").agg(
        F.min(empty_to_null("manufacturer")).alias("label"),
        F.min("time").alias("first_seen"),
        bayes.features((airline,), (fine_bin,), (airline, coarse_bin)).alias(
            "features"
        ),
    )
    examples = materialize(per_flight, "examples")
    is_training = (
        F.isnotnull("label")
        & F.isnotnull("first_seen")
        & (F.col("first_seen") < as_utc(cutoff))
    )
    predictions = bayes.predict(
        bayes.train(examples.filter(is_training)), examples.filter(~is_training)
    )
    return predictions.selectExpr(
        "flightid",
        "label as known_manufacturer",
        "prediction as predicted_manufacturer",
    )


def impute_destination_continent(
    positions: DataFrame, airport_lookup: DataFrame, cutoff: datetime
) -> DataFrame:
    """Predict a flight's destination continent from its airline, origin and current position.

    Runs before ``cutoff`` form the training set. Predictions are returned for every distinct position with
    coordinates in the remaining runs.
    """
    position_columns = ["id", "airline_icao", *ROUTE_ENDS, "latitude", "longitude"]
    airports = airport_lookup.withColumn("continent", merge_americas("continent"))
    grid_cell = (F.floor(HERE.latitude / 10), F.floor(HERE.longitude / 10))
    bearing_bin = F.floor(bearing(ORIGIN, HERE) / math.radians(15))
    distance_bin = F.floor(F.log2(great_circle_km(ORIGIN, HERE) / 100 + 1))
    features = bayes.features(
        ("origin_continent", *grid_cell),
        ("origin_continent", bearing_bin, distance_bin),
        ("origin", "airline_icao"),
        ("origin", bearing_bin),
    )

    def build_examples(df: DataFrame) -> DataFrame:
        observations = (
            with_route_codes(df)
            .filter(is_located())
            .select(*position_columns)
            .distinct()
        )
        enriched = join_airports(
            observations, airports, ["latitude", "longitude", "continent"]
        )
        return enriched.select(
            *position_columns,
            F.col("destination_continent").alias("label"),
            features.alias("features")
        )

    is_training = F.col("run_at") < as_utc(cutoff)
    model = bayes.train(build_examples(positions.filter(is_training)))
    predictions = bayes.predict(
        model, materialize(build_examples(positions.filter(~is_training)), "examples")
    )
    return predictions.selectExpr(
        *position_columns,
        "label as known_continent",
        "prediction as predicted_continent"
    )
