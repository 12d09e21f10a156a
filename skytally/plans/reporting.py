"""Reporting jobs that compute and save the monthly answers to the five traffic questions."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.functions.times import as_utc, month_start
from skytally.operators.answers import (
    ROWS_COUNTED,
    compute_answers_with_counts,
    aggregate_flights,
)
from skytally.operators.clean import clean_flights, with_month
from skytally.operators.report import report_lines
from skytally.plans.archive_import import parse_snapshot_files
from skytally.session import temporary_settings
from skytally.sources import files
from skytally.sources.archive import EmptyMonthError, scan_month
from skytally.sources.results import read_results, write_report, write_results
from skytally.sources.run_log import RunLog
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize_and_measure

# Spark's default open cost adds 4 MB per file, which would launch a task for every few dozen small snapshots.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "32k"}
_QUARANTINE_COLUMNS = ("file_path", "line_no", "raw_line")


def publish_report(
    spark: SparkSession, results_root: str, as_of: datetime
) -> DataFrame:
    """Write the text report from a run's saved answers and return its lines."""
    lines = report_lines(read_results(spark, results_root, as_of))
    write_report(lines, results_root, as_of)
    return lines


def month_folder(results_root: str, year: int, month: int) -> str:
    """Return the directory for an archived month's answers, reports, quarantine table and run log."""
    return f"{results_root}/months/{year:04d}-{month:02d}"


def month_quarantine(spark: SparkSession, month_dir: str) -> VersionedTable:
    """Return the quarantine table of malformed lines from the month's latest load."""
    return VersionedTable(
        spark,
        f"{month_dir}/quarantine",
        "file_path string, line_no int, raw_line string",
    )


def month_report(
    spark: SparkSession,
    archive_root: str,
    year: int,
    month: int,
    results_root: str,
    as_of: datetime | None = None,
    multiline: bool = True,
) -> DataFrame:
    """Compute, save and return the answers for one month of the snapshot archive.

    Each file is parsed using its own header (see ``parse_snapshot_files``), and malformed lines are quarantined. The
    answers and text report are saved under ``as_of``, by default the current minute, and the outcome is logged with
    file and line counts. Raises ``EmptyMonthError`` without saving answers if there are no valid lines.
    """
    as_of = as_of or datetime.now(UTC)
    month_dir = month_folder(results_root, year, month)
    with RunLog(spark, month_dir).outcome_of("load", as_of) as metrics:
        scan = scan_month(spark, archive_root, year, month)
        metrics["file_count"] = scan.file_count
        lines = parse_snapshot_files(scan.contents, spread=False, multiline=multiline)
        is_valid = F.col("good")
        # Null out depart for rows without a flight ID so they cannot be reported as the longest flight.
        flights = clean_flights(
            lines.withColumn("depart", F.when(F.isnotnull("flightid"), F.col("depart")))
        )
        # Give each malformed line its own aggregate row to avoid rescanning the files for the quarantine table.
        flights = flights.withColumns(
            {name: F.when(~is_valid, F.col(name)) for name in _QUARANTINE_COLUMNS}
        )
        with temporary_settings(spark, _SMALL_FILE_SETTINGS):
            aggregates, counts = materialize_and_measure(
                aggregate_flights(flights, ["good", *_QUARANTINE_COLUMNS]),
                "month-tally",
                good_count=F.sum(F.when(is_valid, F.col("row_count"))),
                bad_count=F.sum(F.when(~is_valid, F.col("row_count"))),
            )
        metrics |= {name: count or 0 for name, count in counts.items()}
        month_quarantine(spark, month_dir).replace(
            aggregates.filter(~is_valid).select(*_QUARANTINE_COLUMNS)
        )
        if not metrics["good_count"]:
            raise EmptyMonthError(f"The archive has no usable rows for {scan.name}")
        write_results(
            compute_answers_with_counts(aggregates.filter(is_valid)), month_dir, as_of
        )
        publish_report(spark, month_dir, as_of)
    return read_results(spark, month_dir, as_of).drop("run_date", "run_stamp")


def month_to_date(snapshots: DataFrame, as_of: datetime) -> DataFrame:
    """Return cleaned snapshots with an event time from the start of the UTC month through ``as_of``."""
    bounds = month_start(as_of), as_utc(as_of)
    if dict(snapshots.dtypes)["time"] == "string":
        # Valid timestamp strings sort chronologically, and comparing them as strings allows predicate pushdown.
        bounds = tuple(f"{bound:%Y-%m-%d %H:%M:%S}" for bound in bounds)
    return clean_flights(snapshots.filter(F.col("time").between(*bounds))).filter(
        F.col("time").isNotNull()
    )


def save_month_answers(
    aggregates: DataFrame, results_root: str, as_of: datetime
) -> None:
    """Compute and save answers from month-to-date aggregates, overwriting any previous answers for this run.

    Raises ``EmptyMonthError``, and writes nothing, if the month has no rows yet.
    """
    answers = compute_answers_with_counts(aggregates)
    observation = Observation()
    write_results(
        answers.observe(observation, F.count("*").alias("rows")), results_root, as_of
    )
    if not observation.get["rows"]:
        raise EmptyMonthError(
            f"No snapshots from {month_start(as_of):%Y-%m-%d} through {as_utc(as_of):%Y-%m-%d %H:%M}"
        )


def refresh_month_to_date(
    snapshots: DataFrame, results_root: str, as_of: datetime
) -> None:
    """Recompute the month-to-date answers from ``snapshots`` and save them with ``save_month_answers``."""
    save_month_answers(
        aggregate_flights(month_to_date(snapshots, as_of), rescan=True),
        results_root,
        as_of,
    )


def backfill_monthly_answers(snapshots: DataFrame, path: str) -> DataFrame:
    """Recompute each month in ``snapshots`` per zone and worldwide; overwrite those partitions and return the table.

    Worldwide answers have a null ``zonename``. They are rolled up from the per-zone aggregates to avoid a second pass.
    """
    group_keys = ["month", "zonename"]
    per_zone = aggregate_flights(
        with_month(clean_flights(snapshots)), group_keys, rescan=True
    )
    with_worldwide = per_zone.withColumn(
        "zonename", F.explode(F.array("zonename", F.lit(None)))
    )
    files.replace_partitions(
        compute_answers_with_counts(with_worldwide, group_keys), path, ["month"]
    )
    answers = files.read_parquet(
        snapshots.sparkSession,
        path,
        f"month string, zonename string, {schemas.ANSWERS}",
    )
    return answers.filter(F.col("question") != ROWS_COUNTED)
