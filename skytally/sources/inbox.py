"""Exactly-once incremental ingestion from a landing table whose runs may arrive in parts or out of order."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally.functions.times import DAY, HOUR, as_utc, utc_date
from skytally.sources import files
from skytally.sources.tables import literal_table
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize

MAX_AS_OF = datetime(9999, 12, 31, tzinfo=UTC)

_FILES_SCHEMA = "path string, stamp string, last_run bigint, hours array<bigint>, waiting array<bigint>"
_PROCESSED_ROWS_SCHEMA = "run_at timestamp, fingerprint binary, day int, load int"
_TIMESTAMP_FORMAT = "%Y%m%d%H%M%S%f"
_RUN_HOUR = f"floor(unix_seconds(run_at) / {HOUR})"


class _SourceFile(NamedTuple):
    """A source file's state: its latest run in epoch microseconds, its run hours, and the hours still pending."""

    path: str
    stamp: str
    last_run: int | None
    hours: list[int]
    waiting: list[int]


class Load(NamedTuple):
    """Rows to write under ``name``. ``in_runs`` filters other tables to the same runs, with predicate pushdown."""

    name: str
    rows: DataFrame
    in_runs: Column


@dataclass(frozen=True)
class IncrementalSource:
    """Incremental reader for the Parquet table ``source`` that checkpoints one job's progress under ``root``.

    Only runs that appear in new or changed files are read. Their rows are compared with the fingerprints of rows
    already processed for those runs, so late data is ingested, including duplicates, while a rewritten or moved file
    contributes only new rows. Retain a run's files for as long as more data may arrive for that run.
    """

    spark: SparkSession
    source: str
    schema: str
    root: str

    @property
    def _files(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/files", _FILES_SCHEMA)

    def interrupted(self) -> datetime | None:
        """Return the ``as_of`` cutoff of a load that was started but not committed, if any."""
        markers = files.glob(
            self.spark, f"{self.root}/begun/{self._files.next_version()}/*"
        )
        return (
            as_utc(datetime.strptime(markers[-1].rpartition("/")[2], _TIMESTAMP_FORMAT))
            if markers
            else None
        )

    def take(self, sink: Callable[[Load], None], as_of: datetime = MAX_AS_OF) -> int:
        """Pass unprocessed rows from runs up to ``as_of`` to ``sink`` and return the number of source files for them.

        After an interruption, the next call replays at least the same rows under the same name, so ``sink`` must
        overwrite its earlier output for that name. The load is committed by a single update to the file state table.
        """
        load_id = self._files.next_version()
        as_of = max(filter(None, (as_utc(as_of), self.interrupted())))
        as_of_us = (as_of - datetime.fromtimestamp(0, UTC)) // as_of.resolution
        source_files = self._landed_files()
        last_hour = as_of_us // (HOUR * 1_000_000)
        pending_hours = {
            hour for file in source_files for hour in file.waiting if hour <= last_hour
        }
        if not pending_hours:
            return 0

        if not files.exists(
            self.spark,
            marker := f"{self.root}/begun/{load_id}/{as_of:{_TIMESTAMP_FORMAT}}",
        ):
            files.create_marker(self.spark, marker)
        start = min(pending_hours) * HOUR * 1_000_000
        end = min(as_of_us, (max(pending_hours) + 1) * HOUR * 1_000_000)
        range_filter = F.expr(
            f"run_at >= timestamp_micros({start}) and run_at <= timestamp_micros({end})"
        )
        run_filter = range_filter & F.expr(
            f"{_RUN_HOUR} in ({', '.join(map(str, sorted(pending_hours)))})"
        )
        input_paths = [
            file.path for file in source_files if pending_hours.intersection(file.hours)
        ]
        df = self._read(input_paths).filter(run_filter)
        row_json = F.to_json(
            F.struct(*(name for name in df.columns if name != "run_at"))
        )
        df = df.withColumn("fingerprint", F.unhex(F.md5(row_json)))
        if load_id:
            df = self._without(
                df,
                self._receipts(pending_hours).filter(
                    run_filter & (F.col("load") < load_id)
                ),
            )

        sink(Load(f"{load_id:08d}", df.drop("fingerprint"), run_filter))
        day = F.unix_date(utc_date("run_at")).alias("day")
        processed = df.select(
            "run_at", "fingerprint", day, F.lit(load_id).alias("load")
        )
        files.replace_partitions(
            processed, f"{self.root}/receipts", ["day", "load"], regroup=False
        )
        updated_files = [
            file._replace(
                waiting=[
                    hour
                    for hour in file.waiting
                    if hour >= last_hour and file.last_run > as_of_us
                ]
            )
            for file in source_files
        ]
        self._files.replace(
            literal_table(self.spark, updated_files, _FILES_SCHEMA), load_id
        )
        return len(input_paths)

    def _read(self, paths: list[str]) -> DataFrame:
        """Read the given source files, including partition columns if the table is partitioned."""
        options = (
            {"basePath": self.source}
            if files.is_folder(self.spark, self.source)
            else {}
        )
        df = files.read_folders(self.spark, paths, self.schema, **options)
        return df.select(StructType.fromDDL(self.schema).names)

    def _landed_files(self) -> list[_SourceFile]:
        """Return the state of each current source file, opening only new or changed files."""
        listing = self.spark.read.format("binaryFile").load(self.source)
        current = dict(
            listing.select(
                "path", F.concat_ws("/", "length", F.unix_micros("modificationTime"))
            ).collect()
        )
        state = {
            row.path: _SourceFile(*row)
            for row in self._files.rows().collect()
            if current.get(row.path) == row.stamp
        }
        if changed_paths := sorted(current.keys() - state.keys()):
            decoded_path = F.url_decode(
                F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))
            )
            by_file = self._read(changed_paths).groupBy(decoded_path)
            runs = by_file.agg(
                F.unix_micros(F.max("run_at")), F.collect_set(F.expr(_RUN_HOUR))
            )
            state |= {
                path: _SourceFile(path, current[path], last, hours, hours)
                for path, last, hours in runs.collect()
            }
        return [
            state.get(path, _SourceFile(path, stamp, None, [], []))
            for path, stamp in current.items()
        ]

    def _receipts(self, hours: set[int]) -> DataFrame:
        days = {hour * HOUR // DAY for hour in hours}
        return files.read_partitions_by_value(
            self.spark, f"{self.root}/receipts", "day", days, _PROCESSED_ROWS_SCHEMA
        )

    @staticmethod
    def _without(df: DataFrame, processed: DataFrame) -> DataFrame:
        """Remove one occurrence of a row for each matching record in ``processed`` (multiset difference)."""
        if processed.isEmpty():
            return df
        join_keys = ["run_at", "fingerprint"]
        unprocessed_keys = df.select(join_keys).exceptAll(processed.select(join_keys))
        return materialize(
            unprocessed_keys.join(df.distinct(), join_keys).select(df.columns),
            "late-rows",
        )
