"""Near-duplicate detection with SimHash, using the pigeonring filter to prune pairs before the Hamming check.

Arrange the segments of two fingerprints in a ring. If they differ in at most ``t`` bits, then there is a segment from
which every chain of ``l`` of the ``m`` segments differs in at most ``l * t / m`` bits; see Qin and Xiao, "Pigeonring:
A Principle for Faster Thresholded Similarity Search" (2018). Such a chain starts with a matching segment and contains
``m - t`` of them, so fingerprints are bucketed by start position and those segments. Within a bucket, a pair is pruned
as soon as its chain exceeds the error budget, and the full Hamming distance is computed only for the remaining pairs.

Fingerprints are deduplicated first, large buckets are split into tiles across tasks, and each task emits a spanning
forest of its edges instead of every matching pair.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from skytally.functions import ColumnOrName
from skytally.llm.arrays import expand_ranges, flatten, slices_by_cost, start_offsets
from skytally.llm.components import connected_components, build_star_edges
from skytally.llm.rows import identity, join_results, materialize_lookup, pack, unpack
from skytally.llm.text import utf8
from skytally.sources.workspace import materialize, materialize_and_measure

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
TILE_SIDE = 512
HASH_SEED = 42

_BITS = 64
_SHINGLES_PER_BATCH = 2**15
_PAIRS_PER_BATCH = 2**19


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shingles = zip(
        *(
            islice(tokens, offset, None)
            for offset in range(min(shingle_words, len(tokens)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_hashes = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_hashes += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_hashes).tobytes(), signed=True
    )


def simhash(text: ColumnOrName, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bitwise majority of the XXH64 hashes of all word shingles, including duplicates.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; null or blank text
    returns zero.
    """

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_fingerprint(value.as_py(), shingle_words) for value in texts],
            pa.int64(),
        )

    return compute_fingerprints(utf8(text))


class Ring(NamedTuple):
    """A layout of fingerprint bits as a ring of ``segments``, for searching within a Hamming ``distance``."""

    segments: int
    distance: int

    @classmethod
    def sized_for(cls, num_fingerprints: int, distance: int) -> "Ring":
        """Return the ring with the fewest segments for which unrelated fingerprints fill at most half a tile per bucket.

        More segments give longer keys but more probes. The segment count does not affect which pairs match.
        """
        key_bits = math.log2(max(1, 2 * num_fingerprints / TILE_SIDE))
        return cls(
            min(
                _BITS,
                max(distance + 1, math.ceil(distance * _BITS / (_BITS - key_bits))),
            ),
            distance,
        )

    def budget(self, length: int) -> int:
        """Return the maximum number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.distance // self.segments

    def mask(self, start: int, offsets: tuple[int, ...] | range) -> int:
        """Return the bitmask of the segments at ``offsets`` from ``start``, as a signed integer."""
        boundaries = [
            1 << (segment * _BITS // self.segments)
            for segment in range(self.segments + 1)
        ]
        selected_segments = [(start + offset) % self.segments for offset in offsets]
        bits = sum(
            boundaries[segment + 1] - boundaries[segment]
            for segment in selected_segments
        )
        return bits - (bits >> (_BITS - 1) << _BITS)

    def probes(self) -> list[tuple[int, int]]:
        """Return ``(start, mask)`` for each start and possible set of first matching segments in a viable chain."""
        viable_offsets = [
            offsets
            for offsets in combinations(
                range(self.segments), self.segments - self.distance
            )
            if all(
                offset - prior_matches <= self.budget(offset)
                for prior_matches, offset in enumerate(offsets)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in viable_offsets
        ]

    def viable(self, diff_bits: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the indices of pairs whose chains from ``starts`` stay within budget. The full ring is not checked."""
        candidates = np.arange(len(diff_bits))
        for length in range(2, self.segments):
            chain_masks = np.array(
                [self.mask(start, range(length)) for start in range(self.segments)]
            ).view(np.uint64)
            within_budget = np.bitwise_count(
                diff_bits & chain_masks[starts]
            ) <= self.budget(length)
            candidates = candidates[within_budget]
            diff_bits = diff_bits[within_budget]
            starts = starts[within_budget]
        return candidates


def _build_tiles(fingerprints_df: DataFrame, ring: Ring, tile_side: int) -> DataFrame:
    """Split the buckets into tiles of bounded size, one row per tile.

    The first ``ours`` entries of ``members`` are compared with the rest, or with each other if there are no others.
    """
    probes = (
        F.struct(
            F.lit(probe_id).alias("probe"),
            F.col("fingerprint").bitwiseAND(mask).alias("key"),
        )
        for probe_id, (_, mask) in enumerate(ring.probes())
    )
    members_df = fingerprints_df.select("fingerprint", F.inline(F.array(*probes)))
    sizes_df = members_df.groupBy("probe", "key").agg(
        F.ceil(F.count("*") / tile_side).alias("parts")
    )
    members_df = members_df.join(
        materialize_lookup(sizes_df.filter("parts > 1"), "large-buckets"),
        ["probe", "key"],
        "left",
    )
    num_parts = F.coalesce("parts", F.lit(1))
    members_df = members_df.withColumn(
        "part", F.pmod(F.xxhash64("fingerprint"), num_parts)
    )
    members_df = members_df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_parts - 1))
    )
    is_left_side = F.col("part") <= F.col("partner")
    return (
        members_df.groupBy(
            "probe",
            "key",
            F.least("part", "partner").alias("a"),
            F.greatest("part", "partner").alias("b"),
        )
        .agg(
            F.collect_list(F.when(is_left_side, F.col("fingerprint"))).alias("ours"),
            F.collect_list(F.when(~is_left_side, F.col("fingerprint"))).alias("theirs"),
        )
        .filter(F.size("ours") + F.size("theirs") > 1)
        .select(
            "probe",
            F.size("ours").alias("ours"),
            F.concat("ours", "theirs").alias("members"),
        )
    )


def _find_tile_edges(tiles_df: DataFrame, ring: Ring) -> DataFrame:
    """Return edges that form the same connected components as the matching fingerprint pairs in each tile."""
    probe_starts = np.array([start for start, _ in ring.probes()], np.uint8)

    def compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members, sizes = flatten(batch["members"])
            offsets = start_offsets(sizes)
            left_sizes = batch["ours"].to_numpy()
            tile_idx, left_idx = expand_ranges(offsets, left_sizes)
            right_offsets = np.where(
                left_sizes[tile_idx] < sizes[tile_idx],
                (offsets + left_sizes)[tile_idx],
                left_idx + 1,
            )
            pair_counts = (offsets + sizes)[tile_idx] - right_offsets
            starts = probe_starts[batch["probe"].to_numpy()][tile_idx]
            for chunk in slices_by_cost(pair_counts, _PAIRS_PER_BATCH):
                range_idx, right_idx = expand_ranges(
                    right_offsets[chunk], pair_counts[chunk]
                )
                left = members[left_idx[chunk]][range_idx]
                right = members[right_idx]
                diff_bits = (left ^ right).view(np.uint64)
                candidates = ring.viable(diff_bits, starts[chunk][range_idx])
                matches = candidates[
                    np.bitwise_count(diff_bits[candidates]) <= ring.distance
                ]
                yield pa.record_batch(
                    list(build_star_edges(left[matches], right[matches])),
                    names=["left", "right"],
                )

    return tiles_df.mapInArrow(compare_pairs, "left long, right long")


def link_fingerprints(
    df: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    tile_side: int = TILE_SIDE,
) -> DataFrame:
    """Return each distinct ``fingerprint`` within ``max_distance`` bits of another, with its connected ``component``."""
    if not 0 <= max_distance < (segments or _BITS) <= _BITS:
        raise ValueError(
            f"The distance must be less than the number of segments, which is at most {_BITS}."
        )
    distinct_df, metrics = materialize_and_measure(
        df.select("fingerprint").distinct(), "distinct-fingerprints", rows=F.count("*")
    )
    ring = (
        Ring(segments, max_distance)
        if segments
        else Ring.sized_for(metrics["rows"], max_distance)
    )
    components_df = connected_components(
        _find_tile_edges(_build_tiles(distinct_df, ring, tile_side), ring)
    )
    return components_df.withColumnRenamed("node", "fingerprint")


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return a narrow row per document with its ``group``. An unmatched fingerprint forms its own group."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints_df = materialize(
        documents.select("doc_id", identity().alias("identity"), fingerprint),
        "fingerprints",
    )
    components_df = materialize_lookup(
        link_fingerprints(fingerprints_df, max_distance), "linked-fingerprints"
    )
    singleton = F.struct(F.lit(-1), "fingerprint").cast(
        components_df.schema["component"].dataType
    )
    return fingerprints_df.join(components_df, "fingerprint", "left").withColumn(
        "group", F.coalesce("component", singleton)
    )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Null and blank texts all have fingerprint zero and so form one group. Duplicate rows are preserved. A row with a
    null id belongs to its group but never supplies the ``component_id``. Empty input returns no rows.
    """
    assigned_df = _assign_groups(documents, shingle_words, max_distance)
    groups_df = (
        assigned_df.groupBy("group")
        .agg(F.min("doc_id").alias("smallest"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    labeled_df = assigned_df.join(
        materialize_lookup(groups_df, "groups"), "group", "left"
    )
    return labeled_df.select(
        "doc_id", "fingerprint", F.coalesce("smallest", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest id, deduplicated if it repeats."""
    assigned_df = _assign_groups(documents, shingle_words, max_distance)
    groups_df = (
        assigned_df.groupBy("group")
        .agg(F.min("identity").alias("first"), F.count("*").alias("rows"))
        .filter("rows > 1")
    )
    members_df = assigned_df.join(materialize_lookup(groups_df, "groups"), "group")
    flagged_df = members_df.groupBy(
        "identity", (F.col("identity") == F.col("first")).alias("stays")
    ).count()
    duplicates_df = materialize(
        flagged_df.filter(~F.col("stays") | (F.col("count") > 1)), "surplus"
    )

    packed_df = pack(documents, identity=identity())
    deduplicated_df = join_results(
        packed_df, duplicates_df.select("identity"), "identity", "left_anti", "dropped"
    )
    repeated_keys_df = duplicates_df.filter("stays").select("identity")
    if not repeated_keys_df.isEmpty():
        exact_duplicates_df = join_results(
            packed_df, repeated_keys_df, "identity", "inner", "repeated"
        )
        deduplicated_df = deduplicated_df.unionByName(
            exact_duplicates_df.dropDuplicates(["identity"])
        )
    return unpack(deduplicated_df)
