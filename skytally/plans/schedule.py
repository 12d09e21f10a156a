"""Jobs scheduled every two hours to append new data and then refresh the month-to-date answers."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.functions.times import as_utc
from skytally.operators.enrich import enrich_flights
from skytally.plans.extraction import Extraction, ExtractionFolders
from skytally.plans.lookup_tables import load_lookups, load_zones
from skytally.plans.reporting import publish_report, save_month_answers
from skytally.plans.tallies import month_tally
from skytally.sources.history import apply_pending_rewrites, store_batch
from skytally.sources.inbox import IncrementalSource, Load
from skytally.sources.results import read_results
from skytally.sources.run_log import RunLog
from skytally.sources.tables import read_table, table_path

APPEND = "append"
EXTRACT = "extract"
ANSWER = "answer"


def _run_stage(
    stage: str,
    source: IncrementalSource,
    process_load: Callable[[Load], None],
    history_root: str,
    as_of: datetime,
) -> None:
    """Resume any interrupted load, then process new files. Each attempt is logged."""
    for cutoff in filter(None, (source.interrupted(), as_utc(as_of))):
        with RunLog(source.spark, history_root).outcome_of(stage, cutoff) as metrics:
            apply_pending_rewrites(source.spark, history_root)
            metrics["file_count"] = source.take(process_load, cutoff)


def append_new_positions(
    spark: SparkSession,
    data_dir: str,
    history_root: str,
    as_of: datetime,
    cap: int | None = None,
) -> None:
    """Enrich unprocessed positions from runs up to ``as_of`` and append them to the history.

    A run's data may arrive arbitrarily late and in any number of files. ``cap`` applies to each load separately.
    """

    def process_load(load: Load) -> None:
        details = read_table(spark, data_dir, "flight_details").filter(load.in_runs)
        snapshots = enrich_flights(
            load.rows,
            load_zones(spark, data_dir),
            details,
            load_lookups(spark, data_dir),
            cap,
        )
        store_batch(snapshots, history_root, f"positions-{load.name}")

    source = IncrementalSource(
        spark,
        table_path(data_dir, "positions"),
        schemas.POSITIONS,
        f"{history_root}/_positions/progress",
    )
    _run_stage(APPEND, source, process_load, history_root, as_of)


def response_folders(history_root: str) -> ExtractionFolders:
    """Return the paths under ``history_root`` where ``append_responses`` writes quarantined rows and zone status."""
    return ExtractionFolders.under(f"{history_root}/_responses")


def append_responses(
    spark: SparkSession,
    data_dir: str,
    history_root: str,
    as_of: datetime,
    cap: int | None = None,
) -> None:
    """Append raw responses to the history like ``append_new_positions``, quarantining invalid ones."""
    folders = response_folders(history_root)

    def process_load(load: Load) -> None:
        details = read_table(spark, data_dir, "flight_details")
        zones = load_zones(spark, data_dir)
        extraction = Extraction(
            details, load_lookups(spark, data_dir), folders, zones, cap
        )
        extraction.process(
            load,
            lambda snapshots: store_batch(
                snapshots, history_root, f"responses-{load.name}"
            ),
        )

    source = IncrementalSource(
        spark, table_path(data_dir, "payloads"), schemas.PAYLOADS, folders.progress
    )
    _run_stage(EXTRACT, source, process_load, history_root, as_of)


def publish_month_answers(
    spark: SparkSession, history_root: str, results_root: str, as_of: datetime
) -> DataFrame:
    """Save and return the month-to-date answers and write their text report. Prior days use stored aggregates."""
    as_of = as_utc(as_of)
    with RunLog(spark, history_root).outcome_of(ANSWER, as_of):
        apply_pending_rewrites(spark, history_root)
        save_month_answers(month_tally(spark, history_root, as_of), results_root, as_of)
        publish_report(spark, results_root, as_of)
    return read_results(spark, results_root, as_of).drop("run_date")


def scheduled_run(
    spark: SparkSession,
    data_dir: str,
    history_root: str,
    results_root: str,
    as_of: datetime,
    cap: int | None = None,
) -> DataFrame:
    """Append new positions and publish the month-to-date answers. Safe to retry after a failure at any point."""
    append_new_positions(spark, data_dir, history_root, as_of, cap)
    return publish_month_answers(spark, history_root, results_root, as_of)


def responses_to_report(
    spark: SparkSession,
    data_dir: str,
    history_root: str,
    results_root: str,
    as_of: datetime,
    cap: int | None = None,
) -> DataFrame:
    """Append raw responses and publish the answers, with the same history and retry guarantees as ``scheduled_run``."""
    append_responses(spark, data_dir, history_root, as_of, cap)
    return publish_month_answers(spark, history_root, results_root, as_of)
