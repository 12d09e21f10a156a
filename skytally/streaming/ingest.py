"""Streaming ingestion of raw responses and positions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions.times import utc_date
from skytally.operators.details import FLIGHT_RUN_KEY, join_details
from skytally.operators.enrich import Lookups, enrich_flights
from skytally.operators.payloads import outcome_counts, parse_payloads
from skytally.operators.runs import run_range_filter
from skytally.operators.zones import FETCH_CAP, join_zones, limit_per_zone
from skytally.sources.history import store_batch
from skytally.sources.intake import write_validated_rows
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize_and_measure
from skytally.streaming.runner import make_idempotent_handler, persisted, run

# Details and lookups change while a stream runs, so they are passed as callables that reload them for each batch.
DetailsReader = Callable[[], DataFrame]
LookupsReader = Callable[[], Lookups]


def incremental_ingest(
    positions: DataFrame,
    zones: DataFrame,
    read_details: DetailsReader,
    read_lookups: LookupsReader,
    history_root: str,
    feed: str = "stream",
    every: str | None = None,
) -> None:
    """Enrich incoming positions and append them to the Parquet history exactly once.

    Each batch is joined only to the details for its own runs and is written under its batch ID, so a replay
    overwrites it. Streams that share a history must use different ``feed`` names.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        with persisted(batch):
            details = read_details().filter(run_range_filter(batch))
            store_batch(
                enrich_flights(batch, zones, details, read_lookups()),
                history_root,
                f"{feed}-{batch_id}",
            )

    run(
        positions.sparkSession,
        history_root,
        {feed: positions.writeStream.foreachBatch(ingest_batch)},
        every,
    )


def _deliveries_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "zonename string, good_count bigint, bad_count bigint, last_good_run timestamp, newest_time bigint"
    return VersionedTable(spark, f"{root}/deliveries", schema)


def payload_intake(payloads: DataFrame, root: str, every: str | None = None) -> None:
    """Route raw responses to the position table or quarantine in ``<root>/intake``, and record per-zone statistics."""
    deliveries = _deliveries_table(payloads.sparkSession, root)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        ingested = write_validated_rows(
            parse_payloads(batch), f"{root}/intake", str(batch_id)
        )
        last_good_run = F.max(F.when(F.col("good"), F.col("run_at"))).alias(
            "last_good_run"
        )
        zone_stats = ingested.groupBy("zonename").agg(
            *outcome_counts(), last_good_run, F.max("time").alias("newest_time")
        )
        deliveries.append(zone_stats, batch_id)

    writer = payloads.writeStream.foreachBatch(
        make_idempotent_handler(deliveries, ingest_batch)
    )
    run(payloads.sparkSession, root, {"intake": writer}, every)


def read_zone_freshness(zones: DataFrame, root: str) -> DataFrame:
    """Return valid and invalid response counts, the last valid run and the latest report time for each given zone."""
    totals = (
        _deliveries_table(zones.sparkSession, root)
        .read()
        .groupBy("zonename")
        .agg(
            *(F.sum(name).alias(name) for name in ("good_count", "bad_count")),
            *(F.max(name).alias(name) for name in ("last_good_run", "newest_time")),
        )
    )
    return (
        zones.select("zonename")
        .join(totals, "zonename", "left")
        .fillna({"good_count": 0, "bad_count": 0})
    )


def _capped_flights_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "run_at timestamp, zonename string, place int, id string, time bigint, model string"
    return VersionedTable(spark, f"{root}/capped", schema)


def capped_ingest(
    positions: DataFrame,
    zones: DataFrame,
    read_details: DetailsReader,
    root: str,
    cap: int = FETCH_CAP,
    every: str | None = None,
) -> None:
    """Keep only the ``cap`` most recently seen flights per zone and run, even if a run spans multiple batches.

    An evicted flight can only re-enter the top N with a newer report, so the stored top N is the only state needed.
    """
    table = _capped_flights_table(positions.sparkSession, root)
    key_columns = ["run_at", "zonename", "id"]
    run_day = F.unix_date(utc_date("run_at"))

    def get_latest_flights(df: DataFrame) -> DataFrame:
        return limit_per_zone(
            df.groupBy(*key_columns).agg(F.max("time").alias("time")), cap
        )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        incoming, metrics = materialize_and_measure(
            get_latest_flights(join_zones(batch, zones)),
            "capped",
            days=F.collect_set(run_day),
        )
        candidates = table.read(metrics["days"]).unionByName(
            incoming, allowMissingColumns=True
        )
        details = (
            read_details()
            .filter(run_range_filter(candidates))
            .join(candidates, list(FLIGHT_RUN_KEY), "left_semi")
        )
        top_flights = join_details(get_latest_flights(candidates), details)
        table.replace_segments(
            top_flights.select(
                *key_columns, "place", "time", "model", run_day.alias("segment")
            ),
            batch_id,
        )

    writer = positions.writeStream.foreachBatch(
        make_idempotent_handler(table, merge_batch)
    )
    run(positions.sparkSession, root, {"capped": writer}, every)


def read_capped_flights(spark: SparkSession, root: str) -> DataFrame:
    """Read the flights retained by ``capped_ingest``. ``place`` is the rank within each run and zone."""
    return _capped_flights_table(spark, root).rows()
