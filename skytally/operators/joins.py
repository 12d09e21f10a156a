"""Join helpers that handle growing lookup tables and skewed join keys."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources import files

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_BROADCAST_FILES = 64


def broadcast_if_small(
    lookup_df: DataFrame, copies: int = 1, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a lookup table if its input files are small; otherwise return it unchanged.

    Spark estimates a join's size as the product of its inputs, so without the hint it would shuffle the entire fact
    table to join a lookup built from two tiny tables. ``copies`` is the maximum number of times an input row may
    appear in the lookup table.
    """
    input_files = lookup_df.inputFiles()
    if not 0 < len(input_files) <= MAX_BROADCAST_FILES:
        return lookup_df
    input_bytes = sum(
        files.size(lookup_df.sparkSession, unquote(path)) for path in input_files
    )
    return F.broadcast(lookup_df) if input_bytes * copies <= max_bytes else lookup_df


def join_skewed(
    skewed_df: DataFrame,
    aggregated_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join ``skewed_df``, which may have a hot key, to a large aggregate with one row per key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, which an
    aggregate on the join keys does not. Adding the hash of the keys as another join key forces that shuffle.
    """
    key_hash = F.xxhash64(*keys)
    joined_df = skewed_df.withColumn("key_hash", key_hash).join(
        aggregated_df.withColumn("key_hash", key_hash), ["key_hash", *keys], how
    )
    return joined_df.drop("key_hash")


def filter_by_lookup(
    df: DataFrame, column: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Keep the rows whose ``column`` matches ``lookup_key`` in the lookup table, using a left semi join."""
    return df.join(
        broadcast_if_small(lookup_df.select(F.col(lookup_key).alias(column))),
        column,
        "left_semi",
    )


def distinct_values_array(df: DataFrame, column: str) -> Column:
    """Return the distinct values of a low-cardinality column, such as zone names, as an array to explode."""
    return df.select(column).distinct().agg(F.collect_list(column)).scalar()
