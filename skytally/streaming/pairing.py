"""Join the position stream to the flight detail stream.

A stream-stream outer join could emit a position only after both watermarks had passed its run, adding a full run of
latency, and it would keep all rows of a frequently reported flight in one state partition. Instead, each position is
written immediately with the latest available detail document. If a newer document arrives, only the positions for that
flight and run are rewritten, along with a tombstone (a ``withdrawal`` row) that retracts their previous pairing. Each
batch reads only the partitions for its own runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators.details import (
    DETAIL_VALUE_COLUMNS,
    FLIGHT_RUN_KEY,
    flatten_details,
    convert_epoch_timestamps,
)
from skytally.sources import files
from skytally.sources.workspace import materialize, materialize_and_measure
from skytally.streaming.runner import run

_POSITION_COLUMNS = (*FLIGHT_RUN_KEY, "time", "on_ground")
_PAIR = "pair"
_DOCUMENT = "document"
_WITHDRAWAL = "withdrawal"
_SCHEMA = (
    "kind string, id string, run_at timestamp, time bigint, on_ground int, "
    "fetch_id bigint, depart bigint, arrival bigint, model string, run bigint, batch bigint"
)


def _union_by_kind(**dfs_by_kind: DataFrame) -> DataFrame:
    combined, *remaining = (
        df.withColumn("kind", F.lit(kind)) for kind, df in dfs_by_kind.items()
    )
    for df in remaining:
        combined = combined.unionByName(df, allowMissingColumns=True)
    return combined.withColumn("run", F.unix_seconds("run_at"))


def _filter_by_kind(df: DataFrame, kind: str) -> DataFrame:
    return df.filter(F.col("kind") == kind)


def _valid_pairs(df: DataFrame) -> DataFrame:
    keyed = df.withColumn("pairing", F.struct(*FLIGHT_RUN_KEY, "fetch_id"))
    return _filter_by_kind(keyed, _PAIR).join(
        _filter_by_kind(keyed, _WITHDRAWAL), "pairing", "left_anti"
    )


def _compute_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the pairs, documents and tombstones to append for ``incoming``, given its runs' ``existing`` rows."""
    documents = _filter_by_kind(
        incoming.unionByName(existing, allowMissingColumns=True), _DOCUMENT
    )
    latest_fetch = F.max(
        F.struct(
            "fetch_id", F.isnotnull("batch").alias("is_stored"), *DETAIL_VALUE_COLUMNS
        )
    ).alias("last")
    latest_documents = materialize(
        documents.groupBy(*FLIGHT_RUN_KEY)
        .agg(latest_fetch)
        .select(*FLIGHT_RUN_KEY, "last.*"),
        "documents",
    )
    new_documents = latest_documents.filter(~F.col("is_stored"))
    stale_pairs = materialize(
        _valid_pairs(existing).join(new_documents, list(FLIGHT_RUN_KEY), "left_semi"),
        "outdated-pairs",
    )
    positions = (
        _filter_by_kind(incoming, _PAIR)
        .select(*_POSITION_COLUMNS)
        .union(stale_pairs.select(*_POSITION_COLUMNS))
    )
    return _union_by_kind(
        pair=positions.join(latest_documents, list(FLIGHT_RUN_KEY), "left"),
        document=new_documents,
        withdrawal=stale_pairs.select("pairing.*").distinct(),
    ).drop("is_stored")


def pair_with_details(
    positions: DataFrame, details: DataFrame, root: str, every: str | None = None
) -> None:
    """Write each position with the latest detail document for its flight and run. Either stream may arrive first."""
    spark = positions.sparkSession
    path = f"{root}/pairs"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming, metrics = materialize_and_measure(
            batch, "arrivals", runs=F.collect_set("run")
        )
        existing = files.read_partitions_by_value(
            spark, path, "run", metrics["runs"], _SCHEMA
        )
        new_rows = _compute_new_rows(
            incoming, existing.filter(F.col("batch") < batch_id)
        )
        files.replace_partitions(
            new_rows.withColumn("batch", F.lit(batch_id)), path, ["run", "batch"]
        )

    combined_stream = _union_by_kind(
        pair=positions.select(*_POSITION_COLUMNS), document=flatten_details(details)
    )
    run(
        spark,
        root,
        {"pairs": combined_stream.writeStream.foreachBatch(process_batch)},
        every,
    )


def read_paired_positions(spark: SparkSession, root: str) -> DataFrame:
    """Read one row per position, with null detail columns if no document has arrived for its flight and run."""
    pairs = _valid_pairs(files.read_parquet(spark, f"{root}/pairs", _SCHEMA))
    return convert_epoch_timestamps(pairs).select(
        *_POSITION_COLUMNS, "fetch_id", *DETAIL_VALUE_COLUMNS
    )
