"""Entry points that run the batch jobs on the tables in a data directory.

Jobs that write output use a new directory in the shared workspace and return the stored result.
"""

import logging
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import clean, details, enrich, zones
from skytally.operators.answers import compute_five_answers
from skytally.operators.payloads import parse_payloads
from skytally.operators.runs import run_slice_filters
from skytally.plans import (
    archive_import,
    current_state,
    extraction,
    maintenance,
    reporting,
)
from skytally.plans.lookup_tables import load_lookups
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.sources import history, results
from skytally.sources.archive import (
    EmptyMonthError,
    is_month_snapshot_path,
    union_snapshots,
)
from skytally.sources.intake import write_validated_rows
from skytally.sources.tables import read_table, read_tables, table_path
from skytally.sources.workspace import new_folder

log = logging.getLogger(__name__)

# A month-end run, two runs in the next month, and a retry of the first of those two.
DEFAULT_REFRESHES = (
    datetime(2023, 12, 31, 22, tzinfo=UTC),
    datetime(2024, 1, 15, 10, tzinfo=UTC),
    datetime(2024, 1, 15, 12, tzinfo=UTC),
    datetime(2024, 1, 15, 10, tzinfo=UTC),
)


def _load_enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    input_tables = read_tables(spark, data_dir, "positions", "zones", "flight_details")
    return enrich.enrich_flights(*input_tables, load_lookups(spark, data_dir))


def parse_position_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw feed responses into position and quarantine tables; return one row per response."""
    parsed = parse_payloads(read_table(spark, data_dir, "payloads"))
    return write_validated_rows(parsed, new_folder(spark, "intake"), "payloads").drop(
        "payload"
    )


def zone_ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record for every run which zones were fetched, were blocked or had no responses."""
    payloads, zone_bounds = read_tables(spark, data_dir, "payloads", "zones")
    path = new_folder(spark, "zone-status")
    extraction.record_zone_status(
        parse_payloads(payloads), zone_bounds, path, "payloads"
    )
    return extraction.read_zone_status(spark, path)


def extract_zone_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform raw feed responses into enriched CSV snapshots and read them back."""
    folders = extraction.ExtractionFolders.under(new_folder(spark, "extraction"))
    job = extraction.Extraction(
        read_table(spark, data_dir, "flight_details"),
        load_lookups(spark, data_dir),
        folders,
    )
    extraction.extract_snapshots(table_path(data_dir, "payloads"), job)
    return history.read_snapshots(spark, folders.snapshots).select(*SNAPSHOT_COLUMNS)


def enrich_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ingested positions to zones and add airline, model, actual times, continents and distance."""
    return _load_enriched_flights(spark, data_dir).select(*SNAPSHOT_COLUMNS)


def limit_per_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fetch cap, returning the ten latest reports per zone and run."""
    zoned = zones.join_zones(*read_tables(spark, data_dir, "positions", "zones"))
    capped_positions = zones.limit_per_zone(
        zoned.select("run_at", "zonename", "id", "time")
    )
    return capped_positions.select("run_at", "zonename", "place", "id", "time")


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and clean raw snapshots into the typed flight table."""
    return clean.clean_flights(
        read_table(spark, data_dir, "snapshots").select(*SNAPSHOT_COLUMNS)
    )


def answers_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five answers per run directly from the ingested positions."""
    return compute_five_answers(
        clean.clean_flights(_load_enriched_flights(spark, data_dir)), ["run_at"]
    )


def answers_under_fetch_cap(
    spark: SparkSession, data_dir: str, cap: int = zones.FETCH_CAP
) -> DataFrame:
    """Compute the five answers from the ingested positions with and without the fetch cap, to show the cap's bias."""
    positions, zone_bounds, details_df = read_tables(
        spark, data_dir, "positions", "zones", "flight_details"
    )
    zoned = zones.join_zones(positions, zone_bounds).withColumn("capped", F.lit(False))
    variants = zoned.unionByName(
        zones.limit_per_zone(zoned, cap).drop("place").withColumn("capped", F.lit(True))
    )
    enriched = enrich.enrich_zoned_positions(
        variants, details_df, load_lookups(spark, data_dir), keep=["capped"]
    )
    return compute_five_answers(clean.clean_flights(enriched), ["capped"])


def answers_across_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five answers per month over the union of archived files, snapshots, positions and raw responses."""
    archive, snapshots, payloads, details_df = read_tables(
        spark, data_dir, "snapshot_files", "snapshots", "payloads", "flight_details"
    )
    imported = archive_import.import_snapshot_files(
        archive, new_folder(spark, "imported")
    ).filter("good")
    raw_snapshots = union_snapshots([imported, snapshots]).select(*SNAPSHOT_COLUMNS)
    zoned = zones.join_zones(*read_tables(spark, data_dir, "positions", "zones"))
    responses = write_validated_rows(
        parse_payloads(payloads), new_folder(spark, "intake"), "payloads"
    ).filter("good")
    enriched = enrich.enrich_zoned_positions(
        union_snapshots([zoned, responses]), details_df, load_lookups(spark, data_dir)
    )
    flights = clean.clean_flights(
        union_snapshots([clean.parse_snapshots(raw_snapshots), enriched])
    )
    return compute_five_answers(clean.with_month(flights), ["month"])


def report_lines(
    spark: SparkSession, data_dir: str, year: int = 2024, month: int = 1
) -> DataFrame:
    """Write the text report for one month's snapshots, selected by file path; return one row per line."""
    snapshots = read_table(spark, data_dir, "snapshots").filter(
        is_month_snapshot_path(F.col("file_path"), year, month)
    )
    root = new_folder(spark, "results")
    now = datetime.now(UTC)
    results.write_results(
        compute_five_answers(clean.clean_flights(snapshots)), root, now
    )
    return reporting.publish_report(spark, root, now)


def refresh_month_to_date(
    spark: SparkSession,
    data_dir: str,
    refresh_times: Iterable[datetime] = DEFAULT_REFRESHES,
) -> DataFrame:
    """Run a series of month-to-date refreshes and return the results table. A repeated refresh appears only once."""
    snapshots = read_table(spark, data_dir, "snapshots")
    root = new_folder(spark, "results")
    for as_of in refresh_times:
        try:
            reporting.refresh_month_to_date(snapshots, root, as_of)
        except EmptyMonthError as error:
            log.error("Refresh skipped: %s", error)
    return results.read_results(spark, root)


def backfill_monthly_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the five answers for every month, worldwide and per zone."""
    snapshots = read_table(spark, data_dir, "snapshots")
    return reporting.backfill_monthly_answers(
        snapshots, new_folder(spark, "monthly-answers")
    )


def import_snapshot_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union archived CSV files with differing schemas by column name; return one row per data line."""
    archive = read_table(spark, data_dir, "snapshot_files")
    return archive_import.import_snapshot_files(
        archive, new_folder(spark, "imported")
    ).drop("raw_line")


def refile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the snapshot files into a typed history table and summarise its daily partitions."""
    root = new_folder(spark, "refiled")
    maintenance.repartition_history(
        read_table(spark, data_dir, "snapshots"), f"{root}/history", f"{root}/undated"
    )
    return maintenance.partition_summary(history.read_history(spark, f"{root}/history"))


def dedupe_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the history after removing duplicates caused by repeated fetches, retries and overlapping zones."""
    observations = maintenance.dedupe_observations(
        read_table(spark, data_dir, "snapshots")
    )
    path = new_folder(spark, "deduplicated")
    observations.write.parquet(path)
    return spark.read.schema(observations.schema).parquet(path)


def backfill_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the enriched positions, then backfill missing arrival times from later runs."""
    root = new_folder(spark, "history")
    history.store_batch(_load_enriched_flights(spark, data_dir), root, "landed")
    maintenance.backfill_arrivals(
        spark, root, read_table(spark, data_dir, "flight_details")
    )
    history_df = history.read_history(spark, root)
    return history_df.select(*SNAPSHOT_COLUMNS, "run_at", "backfilled").fillna(
        {"backfilled": False}
    )


def upsert_latest_positions(
    spark: SparkSession, data_dir: str, batch_ids: Iterable[int] = (0, 1, 2, 0)
) -> DataFrame:
    """Split the runs into batches, upsert them in ``batch_ids`` order, and return each flight's latest position."""
    positions = read_table(spark, data_dir, "positions")
    path = new_folder(spark, "latest-positions")
    batch_order = list(batch_ids)
    batch_filters = run_slice_filters(positions, max(batch_order) + 1)
    for batch_id in batch_order:
        current_state.merge_positions(positions.filter(batch_filters[batch_id]), path)
    return current_state.read_latest_positions(spark, path)


def details_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each flight's details with the range of runs in which it was valid (SCD Type 2)."""
    return details.build_change_history(read_table(spark, data_dir, "flight_details"))


def details_as_of_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time details for each run in which a flight was observed, never using data from later runs."""
    return details.get_details_as_of(
        *read_tables(spark, data_dir, "positions", "flight_details")
    )
