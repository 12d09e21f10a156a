"""Helpers for running streaming queries with exactly-once semantics across restarts."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skytally import schemas
from skytally.functions import ColumnOrName, as_column
from skytally.operators.runs import ALLOWED_LATENESS, is_timely
from skytally.sources import files
from skytally.sources.versioned import VersionedTable

BatchHandler = Callable[[DataFrame, int], None]


def run(
    spark: SparkSession,
    root: str,
    writers: Mapping[str, DataStreamWriter],
    every: str | None = None,
) -> None:
    """Run named queries concurrently until all available input is processed or, with ``every``, until one stops."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    queries = []
    try:
        for name, writer in writers.items():
            queries.append(
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{root}/_checkpoints/{name}"
                )
            )
        should_stop = any if every else all
        while not should_stop([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def make_idempotent_handler(
    table: VersionedTable, handler: BatchHandler
) -> BatchHandler:
    """Wrap ``handler`` to skip batches already committed to ``table``. It must use the batch ID as the version."""

    def handle_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id >= table.next_version():
            handler(batch, batch_id)
        else:
            # Spark commits a query's state only when the batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    return handle_batch


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse within the ``with`` block and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def time_bucket(epoch_seconds: ColumnOrName) -> Column:
    """Return the event-time bucket used to partition a row. One run's timely rows span two buckets."""
    return F.floor(as_column(epoch_seconds) / ALLOWED_LATENESS)


def event_time_watermark(df: DataFrame) -> Column:
    """Return the latest run time in ``df`` minus the allowed lateness, in epoch seconds.

    Later runs cannot contain timely reports older than this.
    """
    return df.agg(F.unix_seconds(F.max("run_at")) - ALLOWED_LATENESS).scalar()


def untimely_writer(positions: DataFrame, root: str) -> DataStreamWriter:
    """Build a writer that routes positions with a missing or out-of-range event time to a side table."""
    return (
        positions.filter(~is_timely())
        .writeStream.format("parquet")
        .option("path", f"{root}/untimely")
    )


def read_untimely(spark: SparkSession, root: str) -> DataFrame:
    """Read the positions that the job in ``root`` routed to the ``untimely`` side table."""
    return files.read_parquet(spark, f"{root}/untimely", schemas.POSITIONS)
