"""Approximate aggregations using mergeable sketches whose size is independent of data volume."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import month_label, utc_date
from skytally.operators.clean import has_distance
from skytally.operators.joins import distinct_values_array
from skytally.operators.lookups import with_route_codes
from skytally.sources import files
from skytally.sources.workspace import materialize

# Base-2 logarithms of the sketch sizes. They give standard errors of about 0.8% and 0.4%.
HLL_PRECISION = 14
THETA_PRECISION = 16
QUANTILE_ACCURACY = 2000


def store_daily_sketches(flights: DataFrame, path: str) -> None:
    """Write a HyperLogLog sketch of flight ids per zone and day, overwriting the day partitions in ``flights``."""
    sketches = (
        flights.filter(F.isnotnull("time"))
        .groupBy("zonename", utc_date("time").alias("day"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64("flightid"), HLL_PRECISION).alias("sketch"),
        )
    )
    files.replace_partitions(sketches, path, ["day"])


def estimate_distinct_flights(spark: SparkSession, path: str) -> DataFrame:
    """Estimate daily, monthly and all-time distinct flights, per zone and overall, using only the stored sketches."""
    daily_sketches = files.read_parquet(
        spark, path, "zonename string, row_count bigint, sketch binary, day date"
    )
    periods = F.array(F.col("day").cast("string"), month_label("day"), F.lit("all"))
    return (
        daily_sketches.withColumn("period", F.explode(periods))
        .withColumn("zonename", F.explode(F.array("zonename", F.lit(None))))
        .groupBy("period", "zonename")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("flight_estimate"),
        )
    )


def distance_quantiles(
    flights: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of the known distances per origin continent."""
    quantiles = F.percentile_approx(
        "distance", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    percentile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    return (
        flights.filter(has_distance())
        .groupBy("origin_continent")
        .agg(F.count("*").alias("row_count"), percentile_map.alias("quantiles"))
        .select(
            "origin_continent",
            "row_count",
            F.explode("quantiles").alias("percent", "distance"),
        )
        .select("origin_continent", "percent", "row_count", "distance")
    )


def heavy_routes(
    positions: DataFrame, min_share: float = 0.001, num_shards: int = 32
) -> DataFrame:
    """Find heavy hitters: airline-route pairs with at least ``min_share`` of the positions that have all three codes.

    Frequent-item sketch counts are accurate to a quarter of ``min_share``, so pairs with as little as half of it may
    also be returned. Pairs are hashed across ``num_shards`` sketches so that no single task has to merge them all.
    """
    key_cols = ["airline_icao", "origin", "destination"]
    valid_df = with_route_codes(positions).filter(
        " and ".join(f"{name} != ''" for name in key_cols)
    )
    # Each shard has at most 2 / min_share candidates; its count error is 3.5 / max_tracked of its row count.
    top_k = math.ceil(2 / min_share)
    max_tracked = math.ceil(14 / min_share)
    top_items = F.call_function(
        "approx_top_k", F.to_json(F.array(*key_cols)), F.lit(top_k), F.lit(max_tracked)
    )
    by_shard = valid_df.groupBy(
        F.pmod(F.xxhash64(*key_cols), num_shards).alias("shard")
    )
    summaries = materialize(
        by_shard.agg(F.count("*").alias("rows"), top_items.alias("frequent")),
        "frequent-routes",
    )
    threshold = summaries.agg(F.sum("rows")).scalar() * (0.75 * min_share)
    key = F.from_json("item", "array<string>")
    heavy_hitters = summaries.select(F.inline("frequent")).filter(
        F.col("count") >= threshold
    )
    return heavy_hitters.select(*(key[i] for i in range(len(key_cols))), "count").toDF(
        *key_cols, "position_estimate"
    )


def shared_zone_flights(flights: DataFrame) -> DataFrame:
    """Estimate distinct flights in the union and intersection of each zone pair, using one theta sketch per zone."""
    sketch = F.theta_sketch_agg(F.xxhash64("flightid"), THETA_PRECISION)
    sketches = materialize(
        flights.groupBy("zonename").agg(sketch.alias("sketch")), "zone-sketches"
    )
    union = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", THETA_PRECISION)
    )
    overlap = F.theta_sketch_estimate(F.theta_intersection("sketch_a", "sketch_b"))
    return (
        sketches.toDF("zone_a", "sketch_a")
        .withColumn("zone_b", F.explode(distinct_values_array(sketches, "zonename")))
        .filter(F.col("zone_a") < F.col("zone_b"))
        .join(sketches.toDF("zone_b", "sketch_b"), "zone_b")
        .select(
            "zone_a",
            "zone_b",
            union.alias("either_estimate"),
            F.least(overlap, union).alias("both_estimate"),
        )
    )
