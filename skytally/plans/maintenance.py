"""Maintenance jobs that repartition, summarise, deduplicate and backfill the stored history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import (
    epoch_to_timestamp,
    minute_stamp,
    month_name,
    parse_timestamp,
    utc_date,
)
from skytally.operators.clean import clean_flights
from skytally.operators.details import dated, flatten_details
from skytally.operators.joins import join_skewed, broadcast_if_small
from skytally.schemas import SNAPSHOT_COLUMNS
from skytally.sources import files
from skytally.sources.history import (
    PARTITION_COLUMNS,
    apply_pending_rewrites,
    read_history,
    rewrite_partitions,
    store_batch,
)
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize, materialize_and_measure


def repartition_history(
    snapshots: DataFrame,
    history_root: str,
    quarantine_path: str,
    batch: str = "archive",
) -> None:
    """Rewrite raw snapshots as cleaned Parquet, partitioned by each row's zone and event date.

    Rows without a parseable time are quarantined unchanged. Rerunning the same ``batch`` is idempotent.
    """
    flights = clean_flights(snapshots).select(*SNAPSHOT_COLUMNS, "file_path")
    store_batch(flights.filter(F.col("time").isNotNull()), history_root, batch)
    invalid_rows = snapshots.filter(parse_timestamp("time").isNull())
    files.replace_partitions(
        invalid_rows.withColumn("batch", F.lit(batch)), quarantine_path, ["batch"]
    )


def partition_summary(history: DataFrame) -> DataFrame:
    """Return the row count, source file count, and first and last minute of each zone and day partition."""
    partitions = history.groupBy("zonename", "year", "month", "day")
    return partitions.agg(
        month_name(F.make_date("year", "month", "day")).alias("month_name"),
        F.count("*").alias("row_count"),
        F.count_distinct("file_path").alias("source_files"),
        minute_stamp(F.min("time")).alias("first_stamp"),
        minute_stamp(F.max("time")).alias("last_stamp"),
    )


def completeness_summary(history: DataFrame) -> DataFrame:
    """Count the rows, distinct flights and rows populated by each lookup, per zone and UTC day."""
    has_continents = F.isnotnull("origin_continent") & F.isnotnull(
        "destination_continent"
    )
    return history.groupBy("zonename", utc_date("time").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("flightid").alias("flight_count"),
        F.count("airlines").alias("with_airline"),
        F.count("model").alias("with_model"),
        F.count("arrival").alias("with_arrival"),
        F.count_if(has_continents).alias("with_continents"),
        F.sum("distance").alias("total_distance"),
    )


def dedupe_observations(snapshots: DataFrame) -> DataFrame:
    """Deduplicate cleaned observations across zones, adding their ``zonenames`` and row count in ``copies``."""
    key_columns = [name for name in SNAPSHOT_COLUMNS if name != "zonename"]
    zonenames = F.array_join(F.sort_array(F.collect_set("zonename")), ",").alias(
        "zonenames"
    )
    # collect_set makes Spark use sort-based aggregation, where a high-cardinality first key decides most comparisons.
    grouped = clean_flights(snapshots).groupBy(
        "time", *(name for name in key_columns if name != "time")
    )
    return grouped.agg(zonenames, F.count("*").alias("copies")).select(
        *key_columns, "zonenames", "copies"
    )


def _with_later_arrivals(history: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Add ``learned``, the arrival time reported by a later run, for rows whose ``arrival`` is null."""
    can_backfill = F.isnull("arrival") & (F.col("latest.run_at") > F.col("run_at"))
    new_arrival = F.when(can_backfill, epoch_to_timestamp("latest.value"))
    return join_skewed(history, arrivals, ["flightid"]).select(
        *history.columns, new_arrival.alias("learned")
    )


def _backfill_arrivals(
    history: DataFrame, details: DataFrame, history_root: str
) -> None:
    """Rewrite the history partitions that have an arrival time to backfill from ``details``."""
    landings = flatten_details(details).filter(F.isnotnull("arrival"))
    latest = landings.groupBy(F.col("id").alias("flightid")).agg(
        F.max(dated("arrival")).alias("latest")
    )
    arrivals = broadcast_if_small(materialize(latest, "arrivals"))

    keyed_history = history.withColumn(
        "folder", F.concat_ws("/", *PARTITION_COLUMNS, "batch")
    )
    pending = _with_later_arrivals(
        keyed_history.filter(F.isnull("arrival")), arrivals
    ).filter(F.isnotnull("learned"))
    stale_partitions, metrics = materialize_and_measure(
        pending.groupBy("folder").count(), "stale-folders", folders=F.count("*")
    )
    if not metrics["folders"]:
        return
    # The filter on the small side of the join is required to trigger dynamic partition pruning on the history.
    stale_rows = keyed_history.join(
        broadcast_if_small(stale_partitions).filter(F.col("count") > 0),
        "folder",
        "left_semi",
    )
    updated = _with_later_arrivals(stale_rows, arrivals).withColumns(
        {
            "arrival": F.coalesce("arrival", "learned"),
            "backfilled": F.isnotnull("learned")
            | F.coalesce("backfilled", F.lit(False)),
        }
    )
    rewrite_partitions(updated.drop("learned", "folder"), history_root)


def backfill_arrivals(
    spark: SparkSession, history_root: str, details: DataFrame
) -> None:
    """Backfill missing arrival times from later runs, and flag those rows as ``backfilled``.

    The job checkpoints row counts per run and reads documents starting from the earliest run whose count has since
    changed in the details or the history. Only partitions with an arrival time to backfill are rewritten.
    """
    apply_pending_rewrites(spark, history_root)
    history = read_history(spark, history_root)
    checkpoint = VersionedTable(
        spark,
        f"{history_root}/_backfills/runs",
        "run_at timestamp, side string, count bigint",
    )
    runs = history.selectExpr("run_at", "'history' as side").union(
        details.selectExpr("run_at", "'details'")
    )
    row_counts = materialize(runs.groupBy("run_at", "side").count(), "run-sizes")
    (since,) = (
        row_counts.subtract(checkpoint.rows())
        .agg(F.unix_micros(F.min("run_at")))
        .first()
    )
    if since is not None:
        _backfill_arrivals(
            history,
            details.filter(F.col("run_at") >= F.timestamp_micros(F.lit(since))),
            history_root,
        )
        checkpoint.replace(row_counts)
