"""The history of enriched snapshots, partitioned as ``zone=/year=/month=/day=`` by each row's UTC event time.

Two formats are supported: Parquet, which the scheduled jobs load in batches, and CSV for exchange with other tools.
Rows without a timestamp are kept in the null date partitions.
"""

import hashlib
import re
from collections import defaultdict
from datetime import date
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.times import date_partition_columns
from skytally.sources import files
from skytally.sources.versioned import VersionedTable

PARTITION_COLUMNS = ("zone", "year", "month", "day")
_BATCH_PARTITION_COLUMNS = (*PARTITION_COLUMNS, "batch")
_DAY_PARTITION_PATTERN = re.compile(
    r"/year=([1-9]\d{3})/month=(\d+)/day=(\d+)/batch=[^/]*$"
)
_LOAD_FILE_PATTERN = re.compile(
    r"/zone=[^/]*/year=\d+/month=\d+/day=(\d+)/batch=([^/]*)/[^/]+$"
)
_COMPACTED_FILE_PATTERN = re.compile(r"/_compacted/days/part=\d{6}(\d\d)/.+$")
_MERGED = "_MERGED"
_PARTITION_SCHEMA = "zone string, year int, month int, day int, batch string"
# Rows from the feed have a run_at and rows from snapshot files a file_path. backfilled marks arrivals added later.
_HISTORY_SCHEMA = f"{schemas.SNAPSHOT}, run_at timestamp, file_path string, backfilled boolean, {_PARTITION_SCHEMA}"

# Escape quotes by doubling them (RFC 4180) and preserve whitespace, which Spark's writer trims by default.
_CSV_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}

Month = tuple[int, int]


def _partition_glob(month: Month | None) -> str:
    return "zone=*" if month is None else f"zone=*/year={month[0]}/month={month[1]}"


def _batch_glob(month: Month | None) -> str:
    return f"{_partition_glob(month or ('*', '*'))}/day=*/batch=*"


def _with_partition_columns(snapshots: DataFrame) -> DataFrame:
    return snapshots.withColumns(
        {"zone": F.col("zonename"), **date_partition_columns("time")}
    )


def write_snapshots(snapshots: DataFrame, root: str, batch: str) -> None:
    """Write a named batch like ``store_batch``, but as CSV files with a header and all eleven snapshot columns."""
    df = _with_partition_columns(
        snapshots.select(*schemas.SNAPSHOT_COLUMNS)
    ).withColumn("batch", F.lit(batch))
    files.replace_partitions(df, root, _BATCH_PARTITION_COLUMNS, **_CSV_OPTIONS)


def read_snapshots(
    spark: SparkSession, root: str, month: Month | None = None
) -> DataFrame:
    """Read the CSV history, optionally pruned to one ``(year, month)`` without listing other months."""
    return files.read_partitions(
        spark,
        root,
        _partition_glob(month),
        f"{schemas.SNAPSHOT}, {_PARTITION_SCHEMA}",
        **_CSV_OPTIONS,
    )


def store_batch(snapshots: DataFrame, root: str, batch: str) -> None:
    """Write a named batch to the Parquet history.

    Each batch has its own ``batch=`` partition under every day it touches, so writing it again creates no duplicates
    and does not affect other batches.
    """
    files.replace_partitions(
        _with_partition_columns(snapshots).withColumn("batch", F.lit(batch)),
        root,
        _BATCH_PARTITION_COLUMNS,
    )


def _compacted_days_table(spark: SparkSession, root: str) -> VersionedTable:
    """Return the table of compacted days, which has one segment per day, numbered ``yyyyMMdd``."""
    return VersionedTable(spark, f"{root}/_compacted/days", _HISTORY_SCHEMA)


def list_compacted_partitions(
    spark: SparkSession, root: str, month: Month | None = None
) -> list[str]:
    """List the ``batch=`` partitions that have been compacted. They are no longer read and are safe to expire."""
    return [
        marker.rpartition("/")[0]
        for marker in files.glob(spark, f"{root}/{_batch_glob(month)}/{_MERGED}")
    ]


def _list_uncompacted_partitions(
    spark: SparkSession, root: str, month: Month | None
) -> list[str]:
    return sorted(
        set(files.glob(spark, f"{root}/{_batch_glob(month)}"))
        - set(list_compacted_partitions(spark, root, month))
    )


def _read_tiers(
    spark: SparkSession, root: str, partition_dirs: list[str], days: list[int]
) -> DataFrame:
    """Union uncompacted and compacted data. A batch rewritten after compaction supersedes its compacted rows."""
    uncompacted = files.read_folders(
        spark, partition_dirs, _HISTORY_SCHEMA, basePath=root
    )
    compacted = _compacted_days_table(spark, root).read(days).drop("segment")
    join_key = F.struct(*_BATCH_PARTITION_COLUMNS).alias("folder")
    unchanged = compacted.select("*", join_key).join(
        uncompacted.select(join_key).distinct(), "folder", "left_anti"
    )
    return uncompacted.unionByName(unchanged.drop("folder"))


def read_history(
    spark: SparkSession, root: str, month: Month | None = None
) -> DataFrame:
    """Read the Parquet history, optionally pruned to one ``(year, month)`` without listing other months."""
    if days := [
        day
        for day in _compacted_days_table(spark, root).segments()
        if month in (None, divmod(day // 100, 100))
    ]:
        return _read_tiers(
            spark, root, _list_uncompacted_partitions(spark, root, month), days
        )
    return files.read_partitions(spark, root, _partition_glob(month), _HISTORY_SCHEMA)


class HistoryChunk(NamedTuple):
    """One batch's data for a day of the month, or a whole compacted day. ``stamp`` changes when its files change."""

    day: int
    name: str
    stamp: str


def get_versioned_chunks(month_df: DataFrame) -> tuple[list[HistoryChunk], Column]:
    """Return the chunks in one month from ``read_history`` and an expression for each row's chunk name.

    No files are opened: every write generates new file names, so the listing is enough to detect changes.
    """
    paths = sorted(month_df.inputFiles())
    compacted_days = {
        int(match[1]) for match in map(_COMPACTED_FILE_PATTERN.search, paths) if match
    }
    digests = defaultdict(hashlib.sha256)
    for match in filter(
        None,
        (
            _LOAD_FILE_PATTERN.search(path) or _COMPACTED_FILE_PATTERN.search(path)
            for path in paths
        ),
    ):
        day = int(match[1])
        # The batch name is escaped twice: once in the partition directory name and again in the file URI.
        name = (
            f"{day}" if day in compacted_days else f"{day}/{unquote(unquote(match[2]))}"
        )
        digests[day, name].update(match[0].encode())
    chunk_name_col = F.concat_ws(
        "/", "day", F.when(~F.col("day").isin(compacted_days), F.col("batch"))
    )
    return [
        HistoryChunk(day, name, digest.hexdigest())
        for (day, name), digest in digests.items()
    ], chunk_name_col


def compact_history(spark: SparkSession, root: str, cutoff: date) -> None:
    """Compact the small batches of each day before ``cutoff`` into a few large files.

    Compaction never changes the rows that readers see, even after an interruption, a late batch or a retry of an
    already compacted batch.
    """
    apply_pending_rewrites(spark, root)
    matches = (
        (path, _DAY_PARTITION_PATTERN.search(path))
        for path in _list_uncompacted_partitions(spark, root, None)
    )
    to_compact = {
        path: day
        for path, match in matches
        if match and (day := date(*map(int, match.groups()))) < cutoff
    }
    if to_compact:
        df = _read_tiers(
            spark,
            root,
            list(to_compact),
            [int(f"{day:%Y%m%d}") for day in to_compact.values()],
        )
        _compacted_days_table(spark, root).replace_segments(
            df.selectExpr("*", "(year * 100 + month) * 100 + day segment")
        )
    for path in to_compact:
        files.create_marker(spark, f"{path}/{_MERGED}")


def _rewrites_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(spark, f"{root}/_rewrites/saved", _HISTORY_SCHEMA)


def rewrite_partitions(df: DataFrame, root: str) -> None:
    """Overwrite whole partitions of the Parquet history with ``df``, which may be derived from those partitions.

    Partition overwrites are not atomic, so the new rows are first staged in full under ``_rewrites``. If the
    overwrite is interrupted, ``apply_pending_rewrites`` replays it from the staged copy without data loss.
    """
    _rewrites_table(df.sparkSession, root).replace(df)
    apply_pending_rewrites(df.sparkSession, root)


def apply_pending_rewrites(spark: SparkSession, root: str) -> None:
    """Apply the latest staged rewrite unless it is marked as applied. Call this before reading data to rewrite."""
    staged = _rewrites_table(spark, root)
    if (version := staged.next_version()) and not files.exists(
        spark, marker := f"{root}/_rewrites/applied/{version}"
    ):
        files.replace_partitions(
            staged.rows(), root, _BATCH_PARTITION_COLUMNS, regroup=False
        )
        files.create_marker(spark, marker)
