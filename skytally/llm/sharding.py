"""Hilbert curve sharding, which lets a filter on any of several columns skip most files.

Each column is binned by its exact quantiles, the resulting cells are indexed along the curve, and the rows are split
in that order into runs of equal weight. A shard is a fixed number of consecutive runs, and each run is written as one
file. All boundaries are computed from narrow aggregates; the full rows are shuffled only once.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.llm.arrays import to_struct_array, start_offsets
from skytally.llm.rows import pack, shuffle_partitions, sum_preceding, unpack
from skytally.llm.text import null_to_empty
from skytally.sources.workspace import materialize_and_measure

MAX_CURVE_BITS = 40
_KEY_BITS = 63
_MANIFEST = "_manifest"


def stored_size_bytes() -> Column:
    """Return a document's size in UTF-8 bytes, plus one byte for its separator."""
    return F.octet_length(null_to_empty("text")).cast("long") + 1


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute the Hilbert index of each point, given one array of ``bits``-bit coordinates per dimension.

    See Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = [axis.astype(np.int64) for axis in coordinates]
    gray = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            level_bit = (axis >> level) & 1
            gray = gray << 1 | level_bit
            swap_mask = np.where(level_bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(level_bit, low_mask, swap_mask)
            axis ^= swap_mask
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray


class _QuantileBins(NamedTuple):
    """The non-empty quantile bins of a column: their bin ids, lower bounds and row counts."""

    parts: np.ndarray
    lowest: np.ndarray
    rows: np.ndarray

    def locate(self, values: pa.Array) -> np.ndarray:
        return (
            np.searchsorted(
                self.lowest, values.to_numpy(zero_copy_only=False), side="right"
            )
            - 1
        )


def _compute_quantile_bins(
    df: DataFrame, value: Column, weight: Column, num_bins: int
) -> _QuantileBins:
    """Split sorted non-null values into equal-weight bins, assigning each by the midpoint of its cumulative weight."""
    totals_df = df.groupBy(value.alias("value")).agg(
        F.sum(weight).alias("weight"), F.count("*").alias("rows")
    )
    partitioned_df = totals_df.repartitionByRange("value").withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df, metrics = materialize_and_measure(
        partitioned_df, "quantiles", total=F.sum("weight")
    )
    # One row per shuffle partition, which bounds both the window and the broadcast.
    offsets_df = partitioned_df.groupBy("range").agg(F.sum("weight").alias("weight"))
    offsets_df = offsets_df.select(
        "range", sum_preceding("weight", [], ["range"]).alias("offset")
    )
    midpoint = (
        F.col("offset")
        + sum_preceding("weight", ["range"], ["value"])
        + F.col("weight") / 2
    )
    bins_df = (
        partitioned_df.join(F.broadcast(offsets_df), "range")
        .withColumn("part", F.floor(midpoint * num_bins / (metrics["total"] or 1)))
        .filter(F.col("value").isNotNull())
        .groupBy("part")
        .agg(F.min("value"), F.sum("rows"))
    )
    return _QuantileBins(
        *(column.to_numpy() for column in bins_df.toArrow().sort_by("part").columns)
    )


def _build_curve_encoder(
    df: DataFrame, dimensions: Sequence[ColumnOrName], bits: int
) -> Callable[..., np.ndarray]:
    """Build a function that maps dimension values to Hilbert indices on the executors."""
    dimension_bins = [
        _compute_quantile_bins(df, as_column(dimension), F.lit(1), 2**bits)
        for dimension in dimensions
    ]

    def quantize(values: pa.Array, bins: _QuantileBins) -> np.ndarray:
        bin_ids = np.zeros(len(values), np.int64)
        bin_ids[values.is_valid().to_numpy(zero_copy_only=False)] = bins.parts[
            bins.locate(values.drop_null())
        ]
        return bin_ids

    def encode(*columns: pa.Array) -> np.ndarray:
        return hilbert_index(list(map(quantize, columns, dimension_bins)), bits)

    return encode


def assign_hilbert_shards(
    documents: DataFrame,
    dimensions: Sequence[ColumnOrName],
    num_shards: int,
    weight: ColumnOrName | None = None,
    bits: int = 8,
    runs_per_shard: int | None = None,
) -> DataFrame:
    """Add ``curve_index``, ``shard``, ``run`` and ``slot``, the row's zero-based position within its shard.

    Shards are balanced by ``weight``, which defaults to ``stored_size_bytes``; a null or non-positive weight counts
    as 1. No shard deviates from the mean by more than the largest document weight, including its duplicate rows. By
    default there are about as many runs as shuffle partitions.

    Ties within a cell are broken by a hash of the id and weight, so even a heavily skewed cell is split like any
    other range. Duplicate rows get consecutive slots in the same shard. A null dimension value falls in the lowest
    bin, and empty input returns no rows.
    """
    curve_bits = bits * len(dimensions)
    if num_shards < 1 or not 0 < curve_bits <= MAX_CURVE_BITS:
        raise ValueError(
            f"Sharding needs at least one shard and 1 to {MAX_CURVE_BITS} bits over all dimensions."
        )
    runs_per_shard = runs_per_shard or math.ceil(
        shuffle_partitions(documents.sparkSession) / num_shards
    )
    weight = F.greatest(
        as_column(stored_size_bytes() if weight is None else weight).cast("long"),
        F.lit(1),
    )
    curve_encoder = _build_curve_encoder(documents, dimensions, bits)
    tiebreaker_bits = _KEY_BITS - curve_bits
    tiebreaker = F.shiftrightunsigned(
        F.xxhash64("doc_id", weight), 64 - tiebreaker_bits
    )

    def compute_sort_keys(tiebreakers: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.array(
            curve_encoder(*columns) << tiebreaker_bits | tiebreakers.to_numpy()
        )

    keyed_df = pack(
        documents,
        weight=weight,
        key=F.arrow_udf(compute_sort_keys, "long")(tiebreaker, *dimensions),
    )
    runs = _compute_quantile_bins(
        keyed_df, F.col("key"), F.col("weight"), num_shards * runs_per_shard
    )
    shard_ids = runs.parts // runs_per_shard
    row_offsets = start_offsets(runs.rows)
    first_slots = row_offsets - row_offsets[np.searchsorted(shard_ids, shard_ids)]

    # Computing the key in a separate UDF would start a second Python worker per task, which Spark then keeps alive.
    @F.arrow_udf("key long, run int, first_slot long")
    def assign_runs(tiebreakers: pa.Array, *columns: pa.Array) -> pa.Array:
        keys = compute_sort_keys(tiebreakers, *columns)
        run_idx = runs.locate(keys)
        return to_struct_array(
            key=keys,
            run=runs.parts[run_idx].astype(np.int32),
            first_slot=first_slots[run_idx],
        )

    offset_in_run = (
        F.row_number().over(Window.partitionBy("run").orderBy("key", "row.doc_id")) - 1
    )
    sharded_df = (
        pack(documents, place=assign_runs(tiebreaker, *dimensions))
        .select(
            "row",
            F.shiftright("place.key", tiebreaker_bits).alias("curve_index"),
            "place.*",
        )
        .repartitionById(num_shards * runs_per_shard, "run")
        .withColumns(
            {
                "shard": (F.col("run") / runs_per_shard).cast("int"),
                "slot": F.col("first_slot") + offset_in_run,
            }
        )
    )
    return unpack(sharded_df, "curve_index", "shard", "run", "slot")


def write_shards(sharded_df: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write the output of ``assign_hilbert_shards`` as one file per run, with a manifest of per-run min/max values."""
    spark = sharded_df.sparkSession
    sharded_df.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(path)
    written_df = spark.read.schema(sharded_df.schema).parquet(path)
    min_values, max_values = (
        F.struct(*(agg(name).alias(name) for name in dimensions))
        for agg in (F.min, F.max)
    )
    manifest_df = written_df.groupBy("shard", "run").agg(
        min_values.alias("lowest"), max_values.alias("highest")
    )
    manifest_df.write.parquet(f"{path}/{_MANIFEST}/runs")
    written_df.limit(0).write.parquet(f"{path}/{_MANIFEST}/schema")


def read_shards_in_ranges(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows whose dimensions fall within the inclusive ``ranges``, skipping runs that do not overlap them."""
    manifest_df = spark.read.parquet(f"{path}/{_MANIFEST}/runs")
    for name, (low, high) in ranges.items():
        manifest_df = manifest_df.filter(
            (F.col("highest")[name] >= low) & (F.col("lowest")[name] <= high)
        )
    run_paths = [
        f"{path}/shard={shard}/run={run}"
        for shard, run in manifest_df.select("shard", "run").collect()
    ]
    df = spark.read.parquet(f"{path}/{_MANIFEST}/schema")
    if run_paths:
        df = (
            spark.read.schema(df.schema)
            .option("basePath", path)
            .parquet(*run_paths)
            .select(df.columns)
        )
    for name, (low, high) in ranges.items():
        df = df.filter(F.col(name).between(low, high))
    return df
