"""Helpers for preserving input columns through an operator and joining its results back to the input."""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.llm import sieve
from skytally.sources.workspace import materialize_and_measure

MAX_ID = 2**63 - 1
MAX_BROADCAST_BYTES = 32 * 1024 * 1024
_ROW_BYTES = 64


def identity() -> Column:
    """Return a sortable key that identifies a document even when ids are null or duplicated.

    Rows with the same id and text count as one document. Null ids sort last.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_ID))
    return F.struct(doc_id.alias("id"), F.xxhash64("text").alias("text_hash"))


def pack(rows: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the added working columns."""
    return rows.select(
        F.struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in working_cols.items())
    )


def unpack(packed_df: DataFrame, *results: str) -> DataFrame:
    """Select the input columns followed by ``results``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed_df.select(
        *(F.col("row")[name].alias(name) for name in input_cols), *results
    )


def _estimate_total_bytes(extra_bytes: Column | int) -> Column:
    return F.coalesce(
        F.sum(F.zeroifnull(F.lit(extra_bytes).cast("long")) + _ROW_BYTES), F.lit(0)
    )


def materialize_lookup(
    rows: DataFrame, label: str, extra_bytes: Column | int = 0
) -> DataFrame:
    """Materialize one side of a join, with a broadcast hint if its estimated size is at most ``MAX_BROADCAST_BYTES``.

    ``extra_bytes`` is the size of a row's strings and arrays. A larger table is shuffled, and because it is read
    directly from files, adaptive query execution can split skewed partitions on the other side.
    """
    lookup_df, metrics = materialize_and_measure(
        rows, label, size=_estimate_total_bytes(extra_bytes)
    )
    return (
        F.broadcast(lookup_df) if metrics["size"] <= MAX_BROADCAST_BYTES else lookup_df
    )


def join_results(
    rows: DataFrame,
    results: DataFrame,
    key: str,
    how: Literal["inner", "left", "left_anti"],
    label: str,
    extra_bytes: Column | int = 0,
) -> DataFrame:
    """Join narrow ``results`` to wide ``rows`` containing text, shuffling as few of the wide rows as possible.

    The results are materialized and, as in ``materialize_lookup``, broadcast if small. Otherwise a Bloom filter of
    their join keys is broadcast, and only rows that pass it are shuffled. Falls back to a regular join if there are
    too many keys for the filter.
    """
    results_df, metrics = materialize_and_measure(
        results, label, size=_estimate_total_bytes(extra_bytes), keys=F.count("*")
    )
    if metrics["size"] <= MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(results_df), key, how)
    if metrics["keys"] > sieve.MAX_KEYS:
        return rows.join(results_df, key, how)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        rows, results_df, key, metrics["keys"]
    )
    joined_df = candidates_df.join(results_df, key, how)
    return (
        joined_df
        if how == "inner"
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )


def sum_preceding(
    value: ColumnOrName, partition_cols: list[ColumnOrName], order: list[ColumnOrName]
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition. The caller must keep partition sizes bounded."""
    preceding_rows = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value).over(preceding_rows), F.lit(0))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
