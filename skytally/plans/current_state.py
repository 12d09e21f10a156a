"""Current-state tables with one row per flight, maintained by incremental upserts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.operators.details import (
    DETAIL_VALUE_COLUMNS,
    dated,
    flatten_details,
    convert_epoch_timestamps,
)
from skytally.operators.merge import MergedTable
from skytally.sources.versioned import VersionedTable

# The latest report takes precedence. The other columns only break ties, so the result is independent of ingest order.
_PRECEDENCE = (
    "time",
    "run_at",
    "on_ground",
    "latitude",
    "longitude",
    "airline_icao",
    "origin_airport_iata",
    "destination_airport_iata",
)


def _positions_table(spark: SparkSession, path: str) -> MergedTable:
    latest = F.max(F.struct(*_PRECEDENCE))
    agg_exprs = [
        *(latest[name].alias(name) for name in _PRECEDENCE),
        F.min("first_time").alias("first_time"),
    ]
    return MergedTable(
        VersionedTable(spark, path, f"{schemas.POSITIONS}, first_time bigint"),
        "id",
        agg_exprs,
    )


def merge_positions(batch: DataFrame, path: str) -> None:
    """Upsert a batch into the latest-positions table. A late-arriving report never overwrites a newer one."""
    updates = batch.filter(F.isnotnull("time")).select(
        "id", *_PRECEDENCE, F.col("time").alias("first_time")
    )
    _positions_table(batch.sparkSession, path).upsert(updates)


def read_latest_positions(spark: SparkSession, path: str) -> DataFrame:
    """Return each flight's latest report and the time of its first report."""
    return _positions_table(spark, path).rows()


def _details_table(spark: SparkSession, path: str) -> MergedTable:
    dtypes = {"depart": "bigint", "arrival": "bigint", "model": "string"}
    fields = {
        name: f"struct<run_at timestamp, fetch_id bigint, value {dtype}>"
        for name, dtype in dtypes.items()
    }
    table = VersionedTable(
        spark,
        path,
        f"id string, {schemas.to_ddl(fields)}, first_run timestamp, last_run timestamp",
    )
    latest_exprs = [
        F.max(name).alias(name) for name in (*DETAIL_VALUE_COLUMNS, "last_run")
    ]
    return MergedTable(
        table, "id", [*latest_exprs, F.min("first_run").alias("first_run")]
    )


def merge_details(batch: DataFrame, path: str) -> None:
    """Upsert detail documents into the flight records table.

    Each value is versioned by its source fetch, so a replayed batch cannot overwrite newer values.
    """
    updates = flatten_details(batch).select(
        "id",
        *(dated(name).alias(name) for name in DETAIL_VALUE_COLUMNS),
        F.col("run_at").alias("first_run"),
        F.col("run_at").alias("last_run"),
    )
    _details_table(batch.sparkSession, path).upsert(updates)


def read_flight_records(spark: SparkSession, path: str) -> DataFrame:
    """Return each flight's latest known departure, arrival and model, and the first and last runs that fetched it."""
    values = {name: F.col(name)["value"] for name in DETAIL_VALUE_COLUMNS}
    return convert_epoch_timestamps(
        _details_table(spark, path).rows().withColumns(values)
    )
