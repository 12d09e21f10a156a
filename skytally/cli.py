"""Air-traffic ingestion, reporting and analytics on Spark. All times are UTC."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skytally.catalog import all_queries
from skytally.functions.times import as_utc
from skytally.plans import (
    archive_import,
    current_state,
    extraction,
    lookup_tables,
    maintenance,
    reporting,
    schedule,
)
from skytally.plans.lookup_tables import load_lookups, load_zones, lookup_reader
from skytally.session import build_session
from skytally.sources import feeds
from skytally.sources.archive import EmptyMonthError, scan_whole_files
from skytally.sources.history import compact_history, read_history, read_snapshots
from skytally.sources.results import read_report
from skytally.sources.run_log import RunLog
from skytally.sources.tables import read_table, table_path
from skytally.streaming import aggregates, ground_events, ingest, pairing

log = logging.getLogger("skytally")

STREAMS = (
    "ingest",
    "capped",
    "intake",
    "answers",
    "windows",
    "dedupe",
    "sessions",
    "events",
    "pairs",
)

# Option definitions for all commands. Each command accepts the options that match its function's parameter names.
OPTIONS = {
    "data": {"help": "folder with the input tables, each as <table>.parquet"},
    "history": {"help": "folder of the Parquet history"},
    "snapshots": {"help": "folder of the CSV history"},
    "results": {"help": "folder for the answers and text reports"},
    "archive": {"help": "the Flights folder of the CSV snapshot archive"},
    "landing": {"help": "folder where JSON files land, in one subfolder per table"},
    "source": {"help": "JSON file or folder with the batch to merge"},
    "output": {"help": "folder to write to"},
    "batch": {"help": "name of this load; a later load of the same name replaces it"},
    "as_of": {
        "type": datetime.fromisoformat,
        "help": "time of the run, such as 2024-01-31T22:00 (default: now)",
    },
    "month": {
        "type": lambda text: datetime.strptime(text, "%Y-%m"),
        "help": "yyyy-MM (default: that of the run)",
    },
    "cap": {"type": int, "help": "keep only so many reports per zone and run"},
    "every": {"help": "keep running, with a batch this often, such as '10 minutes'"},
    "max_files": {
        "type": int,
        "help": "work off a backlog in batches of at most so many files",
    },
    "job": {"choices": STREAMS, "help": "which streaming job"},
    "name": {
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "a query; the list command shows them",
    },
}


def run(
    spark: SparkSession,
    data: str,
    history: str,
    results: str,
    as_of: datetime | None = None,
    cap: int | None = None,
) -> None:
    """Append newly landed positions to the history table and refresh the monthly report."""
    as_of = as_of or datetime.now(UTC)
    schedule.scheduled_run(spark, data, history, results, as_of, cap)
    print(read_report(spark, results, as_of))


def run_responses(
    spark: SparkSession,
    data: str,
    history: str,
    results: str,
    as_of: datetime | None = None,
    cap: int | None = None,
) -> None:
    """Append newly landed raw responses to the history table and refresh the monthly report."""
    as_of = as_of or datetime.now(UTC)
    schedule.responses_to_report(spark, data, history, results, as_of, cap)
    print(read_report(spark, results, as_of))


def extract(
    spark: SparkSession, data: str, output: str, cap: int | None = None
) -> None:
    """Transform raw feed responses into enriched CSV snapshots, quarantined records and a status table."""
    details = read_table(spark, data, "flight_details")
    folders = extraction.ExtractionFolders.under(output)
    job = extraction.Extraction(
        details, load_lookups(spark, data), folders, load_zones(spark, data), cap
    )
    extraction.extract_snapshots(table_path(data, "payloads"), job)


def refresh(
    spark: SparkSession, snapshots: str, results: str, as_of: datetime | None = None
) -> None:
    """Refresh the five month-to-date report metrics from the CSV snapshots written by extract."""
    as_of = as_utc(as_of or datetime.now(UTC))
    with RunLog(spark, results).outcome_of("refresh", as_of):
        reporting.refresh_month_to_date(
            read_snapshots(spark, snapshots, (as_of.year, as_of.month)), results, as_of
        )
        reporting.publish_report(spark, results, as_of)
    print(read_report(spark, results, as_of))


def month_report(
    spark: SparkSession,
    archive: str,
    results: str,
    month: datetime | None = None,
    as_of: datetime | None = None,
) -> None:
    """Compute the five report metrics for one month of the CSV snapshot archive."""
    as_of = as_of or datetime.now(UTC)
    month = month or as_utc(as_of)
    reporting.month_report(spark, archive, month.year, month.month, results, as_of)
    print(
        read_report(
            spark, reporting.month_folder(results, month.year, month.month), as_of
        )
    )


def import_archive(
    spark: SparkSession, archive: str, history: str, output: str, batch: str
) -> None:
    """Load CSV files with varying schemas into the history table; rejected rows stay in the output directory."""
    lines = archive_import.import_snapshot_files(
        scan_whole_files(spark, archive), f"{output}/lines", batch
    )
    maintenance.repartition_history(
        lines.filter("good"), history, f"{output}/undated", batch
    )


def backfill_answers(spark: SparkSession, history: str, output: str) -> None:
    """Recompute the report metrics for every month in the history table, globally and per zone."""
    reporting.backfill_monthly_answers(read_history(spark, history), output)


def backfill_arrivals(spark: SparkSession, data: str, history: str) -> None:
    """Backfill missing arrivals in the history table using flight details from later runs."""
    maintenance.backfill_arrivals(
        spark, history, read_table(spark, data, "flight_details")
    )


def compact(spark: SparkSession, history: str, as_of: datetime | None = None) -> None:
    """Compact the history table's daily partitions for days that ended at least a day ago."""
    compact_history(
        spark, history, as_utc(as_of or datetime.now(UTC)).date() - timedelta(days=1)
    )


def publish_lookups(spark: SparkSession, landing: str, data: str) -> None:
    """Rebuild a data directory's enrichment lookup tables from landed JSON files."""
    root = lookup_tables.lookup_root(data)
    lookup_tables.publish_airports(
        spark, f"{landing}/airports", read_table(spark, data, "countries"), root
    )
    lookup_tables.publish_airlines(spark, f"{landing}/airlines", root)


def merge_positions(spark: SparkSession, source: str, output: str) -> None:
    """Upsert a batch into the table of last known positions."""
    current_state.merge_positions(feeds.scan_positions(spark, source), output)


def merge_details(spark: SparkSession, source: str, output: str) -> None:
    """Upsert a batch of flight details into the table of flight records."""
    current_state.merge_details(feeds.scan_flight_details(spark, source), output)


def stream(
    spark: SparkSession,
    job: str,
    landing: str,
    data: str,
    output: str,
    every: str | None = None,
    max_files: int | None = None,
) -> None:
    """Run a streaming job over the files that have landed since it last ran."""

    def read_stream(table: str = "positions") -> DataFrame:
        return feeds.stream_landing_files(
            spark, f"{landing}/{table}", table, max_files_per_batch=max_files
        )

    zones = load_zones(spark, data)
    read_details = partial(read_table, spark, data, "flight_details")
    match job:
        case "ingest":
            ingest.incremental_ingest(
                read_stream(),
                zones,
                read_details,
                lookup_reader(spark, data),
                output,
                every=every,
            )
        case "capped":
            ingest.capped_ingest(
                read_stream(), zones, read_details, output, every=every
            )
        case "intake":
            ingest.payload_intake(read_stream("payloads"), output, every=every)
        case "answers":
            aggregates.month_answers(read_stream("snapshots"), output, every=every)
        case "windows":
            aggregates.zone_windows(read_stream(), zones, output, every=every)
        case "dedupe":
            aggregates.dedupe_positions(read_stream(), output, every=every)
        case "sessions":
            aggregates.tracking_sessions(read_stream(), output, every=every)
        case "events":
            ground_events.takeoffs_and_landings(read_stream(), output, every=every)
        case "pairs":
            pairing.pair_with_details(
                read_stream(), read_stream("flight_details"), output, every=every
            )


def query(spark: SparkSession, name: str, data: str, output: str | None = None) -> None:
    """Run a query over a data directory, and write its result as Parquet or show its first rows."""
    result = all_queries()[name](spark, data)
    if output:
        result.write.parquet(output)
    else:
        result.show(50, truncate=False)


COMMANDS: tuple[Callable[..., None], ...] = (
    run,
    run_responses,
    extract,
    refresh,
    month_report,
    import_archive,
    backfill_answers,
    backfill_arrivals,
    compact,
    publish_lookups,
    merge_positions,
    merge_details,
    stream,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytally", description=__doc__)
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)
    subparsers.add_parser(
        "list", help="Show the queries and what each returns."
    ).set_defaults(command=None)
    for command in COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        subparser.set_defaults(command=command)
        for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
            is_required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}", required=is_required, **OPTIONS[name]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    if command is None:
        for name, function in all_queries().items():
            print(f"{name:30}{function.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        command(SparkSession.getActiveSession() or build_session(), **options)
    except EmptyMonthError as error:
        log.error("%s failed: %s", command.__name__, error)
        return 1
    log.info("%s finished", command.__name__)
    return 0
