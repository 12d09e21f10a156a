"""Exact top-k inner-product search over vectors bucketed by length (L2 norm).

An inner product is bounded by the product of the two norms, so a query's k-th best score implies a minimum cosine
similarity for each bucket. Above 1 the bucket is skipped, near 1 candidates are pruned by coordinate, and otherwise
they are pruned by norm. The remaining candidates are scored exactly. See Teflioudi, Gemulla and Mykytiuk,
"LEMP: Fast Retrieval of Large Entries in a Matrix Product" (2015).

Spark range-partitions the vectors by norm into blocks. Every query searches the block with the largest norms first,
and is then routed only to blocks that could improve its results. Each task holds one query block and one vector block.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.llm.arrays import TopK, expand_ranges, flatten
from skytally.sources.workspace import materialize, materialize_and_measure

BUCKET_ROWS = 512
BUCKET_LENGTH_RATIO = 0.9
MIN_BUCKET_ROWS = 32
FOCUS_COORDINATES = 4
# Below this cosine the feasible ranges span nearly a whole bucket, so a dense matrix multiply is cheaper than a scan.
COORDINATE_PRUNING_FROM = 0.75
# Maximum size of the query routing table. Each entry holds the largest norm in a range of consecutive blocks.
MAX_ROUTING_STEPS = 4096

_NO_LOWER_BOUND = -(2**63)
# Widen every bound by this tolerance so that rounding errors never prune a tie.
_BOUND_TOLERANCE = 1e-6


def quantise(vector: ColumnOrName, scale: float) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector is null or has a null or non-finite component."""
    vector = as_column(vector).cast("array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(vector, lambda x: F.floor(x * scale)))


class Vectors(NamedTuple):
    """Integer vectors with their ids and L2 norms."""

    ids: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[rows], self.values[rows], self.lengths[rows])

    def directions(self) -> np.ndarray:
        return self.values / np.maximum(self.lengths, 1)[:, None]


def _bucket_by_length(vectors: Vectors) -> list[Vectors]:
    """Sort the vectors by descending norm and split them into buckets of similar norm."""
    vectors = vectors.take(np.argsort(-vectors.lengths, kind="stable"))
    buckets = []
    start = 0
    neg_norms = -vectors.lengths
    while start < len(neg_norms):
        num_similar = (
            np.searchsorted(
                neg_norms, neg_norms[start] * BUCKET_LENGTH_RATIO, side="right"
            )
            - start
        )
        end = start + int(np.clip(num_similar, MIN_BUCKET_ROWS, BUCKET_ROWS))
        buckets.append(vectors.take(slice(start, end)))
        start = end
    return buckets


def _prune_by_length(
    queries: Vectors, thresholds: np.ndarray, bucket: Vectors, k: int
) -> tuple[np.ndarray, ...]:
    """Score the vectors that pass the norm bound and return query indices, bucket indices and inner products."""
    min_norm = (thresholds / np.maximum(queries.lengths, 1)).min() * (
        1 - _BOUND_TOLERANCE
    )
    prefix = bucket.values[: np.count_nonzero(bucket.lengths >= min_norm)]
    exact_dtype = (
        np.float64 if queries.lengths.max() * bucket.lengths[0] < 2**52 else np.int64
    )
    products = (
        queries.values.astype(exact_dtype) @ prefix.T.astype(exact_dtype)
    ).astype(np.int64)
    if len(prefix) > k and thresholds.min() == _NO_LOWER_BOUND:
        # Mask all self-matches: they are excluded from the results and must not raise the query's threshold.
        masked = np.where(
            queries.ids[:, None] == bucket.ids[: len(prefix)], _NO_LOWER_BOUND, products
        )
        thresholds = np.maximum(thresholds, np.partition(masked, -k, axis=1)[:, -k])
    query_idx, vector_idx = np.nonzero(products >= thresholds[:, None])
    return query_idx, vector_idx, products[query_idx, vector_idx]


def _prune_by_coordinates(
    queries: Vectors, cosines: np.ndarray, bucket: Vectors
) -> tuple[np.ndarray, ...]:
    """Score the vectors whose direction is in the feasible range for each of the query's largest coordinates.

    If a vector is within a given angle of the query, their angles to any axis differ by at most that angle.
    """
    unit_queries = queries.directions()
    unit_vectors = bucket.directions()
    focus = np.argsort(-np.abs(unit_queries), axis=1)[:, :FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(unit_queries, focus, axis=1), -1, 1)
    )
    max_angles = np.arccos(cosines)[:, None]
    lower = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _BOUND_TOLERANCE
    upper = np.cos(np.maximum(axis_angles - max_angles, 0)) + _BOUND_TOLERANCE

    # Offset each coordinate's sorted values into a disjoint range so that they concatenate into one sorted array.
    order = np.argsort(unit_vectors.T, axis=1)
    sorted_coords = (
        np.take_along_axis(unit_vectors.T, order, axis=1)
        + 4 * np.arange(len(order))[:, None]
    ).ravel()
    starts, ends = (
        np.searchsorted(sorted_coords, bound[:, 0] + 4 * focus[:, 0])
        for bound in (lower, upper)
    )
    query_idx, positions = expand_ranges(starts, ends - starts)
    vector_idx = order.ravel()[positions]
    for i in range(1, focus.shape[1]):
        value = unit_vectors[vector_idx, focus[query_idx, i]]
        feasible = (value >= lower[query_idx, i]) & (value <= upper[query_idx, i])
        query_idx = query_idx[feasible]
        vector_idx = vector_idx[feasible]

    products = np.zeros(len(vector_idx), np.int64)
    for query_column, bucket_column in zip(queries.values.T, bucket.values.T):
        products += query_column[query_idx] * bucket_column[vector_idx]
    return query_idx, vector_idx, products


def search_block(
    queries: Vectors, thresholds: np.ndarray, vectors: Vectors, k: int
) -> TopK:
    """Return each query's top ``k`` inner products at or above its threshold, excluding vectors with the same id."""
    top_k = TopK(k, thresholds)

    def update(
        rows: np.ndarray,
        bucket: Vectors,
        query_idx: np.ndarray,
        vector_idx: np.ndarray,
        scores: np.ndarray,
    ) -> None:
        not_self = queries.ids[rows[query_idx]] != bucket.ids[vector_idx]
        top_k.offer(
            rows[query_idx[not_self]],
            bucket.ids[vector_idx[not_self]],
            scores[not_self],
        )

    for bucket in _bucket_by_length(vectors):
        cosines = (
            top_k.floors / np.maximum(queries.lengths * bucket.lengths[0], 0.5)
            - _BOUND_TOLERANCE
        )
        by_length = np.flatnonzero(cosines < COORDINATE_PRUNING_FROM)
        by_coordinates = np.flatnonzero(
            (cosines >= COORDINATE_PRUNING_FROM) & (cosines <= 1)
        )
        if len(by_length):
            update(
                by_length,
                bucket,
                *_prune_by_length(
                    queries.take(by_length), top_k.floors[by_length], bucket, k
                )
            )
        if len(by_coordinates):
            candidates = _prune_by_coordinates(
                queries.take(by_coordinates), cosines[by_coordinates], bucket
            )
            update(by_coordinates, bucket, *candidates)
    return top_k


def _tables_to_vectors(*tables: pa.Table) -> list[Vectors]:
    """Convert Arrow tables to ``Vectors``, zero-padded to a common dimension."""
    ragged = [flatten(table["vector"]) for table in tables]
    dimension = max(sizes.max(initial=1) for _, sizes in ragged)
    padded = []
    for table, (components, sizes) in zip(tables, ragged):
        values = np.zeros((len(sizes), dimension), np.int64)
        values[np.arange(dimension) < sizes[:, None]] = components
        padded.append(
            Vectors(table["id"].to_numpy(), values, table["length"].to_numpy())
        )
    return padded


def _search_tiles(
    queries: DataFrame, vectors: DataFrame, num_query_blocks: int, k: int
) -> DataFrame:
    """Run a top-k search in each ``block`` of vectors for the queries routed to it."""

    def search_tile(query_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        if not (query_table.num_rows and vector_table.num_rows):
            return pa.table(
                dict.fromkeys(("query_id", "vec_id", "score"), np.empty(0, np.int64))
            )
        query_vectors, block_vectors = _tables_to_vectors(query_table, vector_table)
        top_k = search_block(
            query_vectors, query_table["floor"].to_numpy(), block_vectors, k
        )
        return pa.table(
            {
                "query_id": query_vectors.ids[top_k.queries],
                "vec_id": top_k.ids,
                "score": top_k.scores,
            }
        )

    tile_keys = ["query_block", "block"]
    queries = queries.withColumn(
        "query_block", F.pmod(F.xxhash64("id"), F.lit(num_query_blocks)).cast("int")
    )
    vectors = vectors.withColumn(
        "query_block", F.explode(F.sequence(F.lit(0), F.lit(num_query_blocks - 1)))
    )
    tiles = queries.groupBy(tile_keys).cogroup(vectors.groupBy(tile_keys))
    return tiles.applyInArrow(search_tile, "query_id long, vec_id long, score long")


def _with_lengths(rows: DataFrame) -> DataFrame:
    vector = F.col("vector").cast("array<long>")
    norm = F.sqrt(
        F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)
    )
    with_norms = rows.select(
        F.col("vec_id").cast("long").alias("id"),
        vector.alias("vector"),
        norm.alias("length"),
    )
    return with_norms.dropna(subset=["id", "length"])


def _last_block_reaching(
    remaining_vectors: DataFrame, first_block: int, num_blocks: int, length: Column
) -> Column:
    """Return the last block of ``remaining_vectors`` with a norm of at least ``length``, or ``first_block`` if none.

    The result is rounded up to the end of a block range. This bounds the size of the routing table and can only add
    blocks to the search.
    """
    block_range = F.floor(F.col("block") / math.ceil(num_blocks / MAX_ROUTING_STEPS))
    routes = remaining_vectors.groupBy(block_range).agg(
        F.max("block").alias("last"), F.max("length").alias("longest")
    )
    routes = routes.toArrow().sort_by("last")
    block_ids = np.append(first_block, routes["last"].to_numpy()).astype(np.int32)
    neg_norms = -routes["longest"].to_numpy() * (1 + _BOUND_TOLERANCE)

    @F.arrow_udf("int")
    def find_last_block(min_norms: pa.Array) -> pa.Array:
        return pa.array(
            block_ids[np.searchsorted(neg_norms, -min_norms.to_numpy(), side="right")]
        )

    return find_last_block(length)


def top_inner_products(
    queries: DataFrame, vectors: DataFrame, k: int, block_rows: int = 4096
) -> DataFrame:
    """Return the top ``k`` vectors by inner product for each query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; see ``quantise``. Self-matches are excluded, and ties go to
    the smaller id. Rows with a null id, vector or component are dropped, and vectors are zero-padded to a common
    dimension. Queries are deduplicated by id, keeping the greatest vector in sort order; duplicate vector rows can
    each be returned. The result is empty if either input is empty. Raises ValueError if the norms are large enough
    that an inner product could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    query_df = (
        _with_lengths(queries)
        .groupBy("id")
        .agg(F.max(F.struct("vector", "length")).alias("greatest"))
    )
    query_df, query_stats = materialize_and_measure(
        query_df.select("id", "greatest.*"),
        "queries",
        rows=F.count("*"),
        longest=F.max("length"),
    )
    num_query_blocks = max(1, math.ceil(query_stats["rows"] / block_rows))
    num_blocks = max(1, math.ceil(vectors.count() / block_rows))
    index = _with_lengths(vectors).repartitionByRange(
        num_blocks, F.desc("length"), "id"
    )
    index, vector_stats = materialize_and_measure(
        index.withColumn("block", F.spark_partition_id()),
        "vector-blocks",
        first=F.min("block"),
        longest=F.max("length"),
    )
    first_block = vector_stats["first"] or 0
    if (query_stats["longest"] or 0) * (vector_stats["longest"] or 0) >= 2**63:
        raise ValueError(
            "The inner products may exceed 64 bits; quantise the vectors with a smaller scale."
        )

    first_pass = query_df.withColumns(
        {"block": F.lit(first_block), "floor": F.lit(_NO_LOWER_BOUND)}
    )
    hits = materialize(
        _search_tiles(
            first_pass, index.filter(F.col("block") == first_block), num_query_blocks, k
        ),
        "leaders",
    )
    thresholds = hits.groupBy(F.col("query_id").alias("id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("kth")
    )
    routed = (
        query_df.join(thresholds, "id", "left")
        .withColumn("floor", F.coalesce("kth", F.lit(_NO_LOWER_BOUND)))
        .drop("kth")
    )
    min_norm = F.col("floor") / F.greatest("length", F.lit(1.0))
    last_block = _last_block_reaching(
        index.filter(F.col("block") > first_block), first_block, num_blocks, min_norm
    )
    routed, route_stats = materialize_and_measure(
        routed.withColumn("last", last_block), "routed-queries", last=F.max("last")
    )
    second_pass = routed.filter(F.col("last") > first_block)
    second_pass = second_pass.withColumn(
        "block", F.explode(F.sequence(F.lit(first_block + 1), "last"))
    )
    candidate_vectors = index.filter(
        F.col("block").between(first_block + 1, route_stats["last"] or 0)
    )
    all_hits = hits.unionByName(
        _search_tiles(second_pass, candidate_vectors, num_query_blocks, k)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return all_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
