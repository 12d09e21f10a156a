"""The snapshot archive: CSV files laid out as ``Flights/<zone>/<year>/<MonthName>/<day>/flights<timestamp>.csv``."""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.sources import files

# Month directory names are always in English, regardless of locale.
MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_ANY_FOLDER_PATTERN = "[^/]*"
# To exclude backups and copies, day directories must end in a digit and files must match flights<digit>*.csv.
_FILE_GLOB = "flights[0-9]*.csv"
_DAY_FILE_PATTERN = r"[^/]*[0-9]/flights[0-9][^/]*\.csv\z"


class EmptyMonthError(ValueError):
    """Raised when the requested month has no snapshots."""


def is_snapshot_path(file_path: Column) -> Column:
    """Check whether a path, relative to the archive's parent directory, is a snapshot file for any month."""
    return file_path.rlike(
        rf"\AFlights/{_ANY_FOLDER_PATTERN}/{_ANY_FOLDER_PATTERN}/{_ANY_FOLDER_PATTERN}/{_DAY_FILE_PATTERN}"
    )


def is_month_snapshot_path(file_path: Column, year: int, month: int) -> Column:
    """Check whether a path, relative to the archive's parent directory, is a snapshot file for the given month."""
    return file_path.rlike(
        rf"\AFlights/{_ANY_FOLDER_PATTERN}/{_month_folder(year, month)}/{_DAY_FILE_PATTERN}"
    )


def _month_folder(year: int, month: int) -> str:
    if not 1 <= month <= 12:
        raise ValueError(f"month must lie between 1 and 12, not {month}")
    return f"{year}/{MONTH_NAMES[month - 1]}"


def _read_whole_files(
    spark: SparkSession, folders: list[str], pattern: str
) -> DataFrame:
    if not folders:
        return files.read_folders(spark, [], schemas.SNAPSHOT_FILES)
    # The text reader would set up a Hadoop job for every file, which costs more than reading a small file.
    contents = spark.read.load(
        folders, "binaryFile", recursiveFileLookup=True, pathGlobFilter=_FILE_GLOB
    )
    snapshots = contents.filter(F.col("_metadata.file_path").rlike(pattern))
    return snapshots.select("_metadata.file_path", F.col("content").cast("string"))


class MonthFiles(NamedTuple):
    """One month's snapshot files: directory name, a DataFrame of ``file_path`` and ``content``, and file count."""

    name: str
    contents: DataFrame
    file_count: int


def scan_month(spark: SparkSession, root: str, year: int, month: int) -> MonthFiles:
    """Find one month's snapshot files, including empty ones. ``root`` is the ``Flights`` directory.

    Only that month's directories are listed, and non-snapshot files are filtered out by path before any is opened.
    """
    month_dir = _month_folder(year, month)
    pattern = f"/{month_dir}/{_DAY_FILE_PATTERN}"
    contents = _read_whole_files(
        spark, files.glob(spark, f"{root}/*/{month_dir}"), pattern
    )
    return MonthFiles(month_dir, contents, files.count_input_files(contents, pattern))


def scan_whole_files(spark: SparkSession, root: str) -> DataFrame:
    """Read each snapshot file in the archive as one row of ``file_path`` and ``content``."""
    return _read_whole_files(spark, [root], f"/{_DAY_FILE_PATTERN}")


def union_snapshots(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union snapshot DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
