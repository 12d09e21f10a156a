"""Versioned Parquet tables with atomic updates."""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources import files

# Versions per ``shelf`` partition. Grouping them avoids listing every version to find the latest.
_SHELF_SIZE = 100


def _partition_value(path: str) -> str:
    return path.rpartition("=")[2]


@dataclass(frozen=True)
class VersionedTable:
    """A table that is partitioned by its integer ``segment`` column and updated by overwriting whole segments.

    An update writes a new version directory in each affected segment, then a single commit marker. Readers use the
    latest committed version of each segment, so they never see a partial update, and an update can read the rows it
    replaces. Nothing is deleted; ``superseded`` lists the directories that are safe to expire.
    """

    spark: SparkSession
    path: str
    schema: str

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        latest_commit = next(self._newest_first(f"{self.path}/_commits"), None)
        return (
            int(_partition_value(latest_commit).partition("-")[0]) + 1
            if latest_commit
            else 0
        )

    def segments(self) -> list[int]:
        """Return the sorted IDs of the segments that have been written to."""
        return sorted(
            int(_partition_value(path))
            for path in files.glob(self.spark, f"{self.path}/part=*")
        )

    def read(self, segments: Iterable[int] | None = None) -> DataFrame:
        """Read the latest committed version of the given segments, or of all segments by default."""
        segment_ids = self.segments() if segments is None else sorted(set(segments))
        latest_paths = [
            path
            for segment_id in segment_ids
            if (path := next(self._finished(segment_id), None))
        ]
        return files.read_folders(
            self.spark,
            latest_paths,
            f"{self.schema}, segment bigint",
            recursiveFileLookup=True,
        )

    def rows(self) -> DataFrame:
        """Read the current rows without the ``segment`` column."""
        return self.read().drop("segment")

    def replace_segments(
        self,
        rows: DataFrame,
        version: int | None = None,
        regroup: bool = True,
        also: Iterable[int] = (),
    ) -> None:
        """Overwrite every segment present in ``rows``, plus those in ``also`` even if that leaves them empty.

        The write is skipped if ``version`` or a later version is already committed.
        """
        next_version = self.next_version()
        version = next_version if version is None else version
        if version < next_version:
            return
        shelf = f"{version // _SHELF_SIZE:08d}"
        version_id = f"{version:010d}-{uuid.uuid4().hex[:8]}"
        segment = F.coalesce(
            F.col("segment").cast("long"), F.raise_error("A row has no segment.")
        )
        output = rows.withColumns(
            {
                "segment": segment,
                "part": segment,
                "shelf": F.lit(shelf),
                "version": F.lit(version_id),
            }
        )
        files.write_partitioned(
            output, self.path, ["part", "shelf", "version"], "append", regroup
        )
        for segment_id in also:
            files.create_marker(
                self.spark,
                f"{self.path}/part={segment_id}/shelf={shelf}/version={version_id}/_REPLACED",
            )
        files.create_marker(
            self.spark, f"{self.path}/_commits/shelf={shelf}/version={version_id}"
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite a single-segment table."""
        self.replace_segments(
            rows.withColumn("segment", F.lit(0)), version, regroup=False, also=[0]
        )

    def append(self, rows: DataFrame, version: int) -> None:
        """Append ``rows`` as a new segment. Idempotent for a given ``version``."""
        self.replace_segments(
            rows.withColumn("segment", F.lit(version)), version, regroup=False
        )

    def superseded(self) -> list[str]:
        """List the version directories that later commits have replaced."""
        return [
            path
            for segment_id in self.segments()
            for path in list(self._finished(segment_id))[1:]
        ]

    def _newest_first(self, parent_dir: str) -> Iterator[str]:
        for shelf_dir in reversed(files.glob(self.spark, f"{parent_dir}/shelf=*")):
            yield from reversed(
                files.glob(
                    self.spark,
                    f"{parent_dir}/shelf={_partition_value(shelf_dir)}/version=*",
                )
            )

    def _finished(self, segment: int) -> Iterator[str]:
        """Yield a segment's committed version directories, newest first."""
        for path in self._newest_first(f"{self.path}/part={segment}"):
            if files.exists(
                self.spark,
                f"{self.path}/_commits/shelf={path.rpartition('/shelf=')[2]}",
            ):
                yield path
