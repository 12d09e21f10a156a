"""Upsert batches into a merge-on-read table that returns one row per key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.sources.versioned import VersionedTable

COMPACTION_FAN_IN = 8


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per ``key``, updated without rewriting the keys absent from a batch.

    ``combine`` holds one aggregate per value column. Building these from ``min`` and ``max`` makes merges idempotent
    and order-independent, so duplicates and replays are safe.

    A batch writes only its own keys. Every ``COMPACTION_FAN_IN`` segments in a tier are compacted into one segment in
    the next tier, so read and write amplification both grow only logarithmically.
    """

    stored: VersionedTable
    key: str
    combine: Sequence[Column]

    def upsert(self, updates: DataFrame) -> None:
        """Insert new keys from ``updates`` and merge existing keys with their stored rows."""
        version = self.stored.next_version()
        tier, count = 0, version + 1
        while count % COMPACTION_FAN_IN == 0:
            tier, count = tier + 1, count // COMPACTION_FAN_IN
        segments_to_compact = [
            segment
            for segment in range(tier * COMPACTION_FAN_IN)
            if segment % COMPACTION_FAN_IN
        ]
        merged_df = self._combined(
            self.stored.read(segments_to_compact).drop("segment").unionByName(updates)
        )
        segment = F.lit(tier * COMPACTION_FAN_IN + count % COMPACTION_FAN_IN)
        self.stored.replace_segments(
            merged_df.withColumn("segment", segment),
            version,
            regroup=False,
            also=segments_to_compact,
        )

    def rows(self) -> DataFrame:
        """Return the current row for each key."""
        stored_df = self.stored.rows()
        return self._combined(stored_df).select(stored_df.columns)

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(*self.combine)
