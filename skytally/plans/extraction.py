"""Extraction job that transforms raw feed responses into enriched snapshots."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators.enrich import Lookups, enrich_zoned_positions
from skytally.operators.payloads import fetch_status, parse_payloads, zone_ingest_status
from skytally.operators.zones import limit_per_zone
from skytally.sources import files
from skytally.sources.history import write_snapshots
from skytally.sources.inbox import IncrementalSource, Load
from skytally.sources.intake import write_validated_rows

_COUNT_COLUMNS = ("good_count", "bad_count")


@dataclass(frozen=True)
class ExtractionFolders:
    """Output paths for snapshot files, parsed and quarantined responses, zone status and checkpoints."""

    snapshots: str
    intake: str
    status: str
    progress: str

    @classmethod
    def under(cls, root: str) -> "ExtractionFolders":
        """Build all four paths as subdirectories of ``root``."""
        return cls(
            f"{root}/snapshots", f"{root}/intake", f"{root}/status", f"{root}/progress"
        )


def record_zone_status(
    parsed: DataFrame, zones: DataFrame, path: str, load_name: str
) -> None:
    """Write a load's ingest status per zone and run. Rerunning the same ``load_name`` overwrites its partition."""
    zone_status = zone_ingest_status(parsed, zones).withColumn("load", F.lit(load_name))
    files.replace_partitions(zone_status, path, ["load"], regroup=False)


def read_zone_status(spark: SparkSession, path: str) -> DataFrame:
    """Return the ingest status per zone and run, aggregated over all loads. Empty before the first load."""
    schema = f"run_at timestamp, zonename string, {schemas.to_ddl(dict.fromkeys(_COUNT_COLUMNS, 'bigint'))}"
    fetches = files.read_parquet(spark, path, schema).groupBy("run_at", "zonename")
    return fetches.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    ).withColumn("status", fetch_status())


@dataclass(frozen=True)
class Extraction:
    """Pipeline that parses and enriches feed responses into snapshots.

    Malformed responses are quarantined and blocked zones are only recorded in the status table, so neither fails
    the job. Pass ``zones`` to also report zones with no responses, and ``cap`` to limit the rows per fetch.
    """

    details: DataFrame
    lookups: Lookups
    folders: ExtractionFolders
    zones: DataFrame | None = None
    cap: int | None = None

    def process(self, load: Load, sink: Callable[[DataFrame], None]) -> None:
        """Parse and enrich one load, write its snapshots through ``sink``, and then record the zone status."""
        parsed = write_validated_rows(
            parse_payloads(load.rows), self.folders.intake, load.name
        )
        positions = parsed.filter("good")
        capped_positions = (
            positions if self.cap is None else limit_per_zone(positions, self.cap)
        )
        sink(
            enrich_zoned_positions(
                capped_positions, self.details.filter(load.in_runs), self.lookups
            )
        )
        record_zone_status(
            parsed,
            parsed if self.zones is None else self.zones,
            self.folders.status,
            load.name,
        )


def extract_snapshots(payloads_path: str, extraction: Extraction) -> None:
    """Append the responses that have landed since the last call to the CSV history.

    This includes late-arriving files and retries of runs that are already stored. Every write is keyed by load name,
    so after an interruption at any point the next call rewrites only that load's files.
    """
    folders = extraction.folders

    def process_load(load: Load) -> None:
        extraction.process(
            load,
            lambda snapshots: write_snapshots(snapshots, folders.snapshots, load.name),
        )

    IncrementalSource(
        extraction.details.sparkSession,
        payloads_path,
        schemas.PAYLOADS,
        folders.progress,
    ).take(process_load)
