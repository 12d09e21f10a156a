"""Skew-resistant window operations that avoid sorting all rows for a key in a single task.

A plain window sends every row of a flight or airport to the same task. These operators split each key's rows into
time buckets, process each bucket separately, and combine the results using only one or two rows per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import DAY, HOUR


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry: Sequence[str] = (),
    piece_seconds: int = HOUR,
) -> DataFrame:
    """Add ``previous``, a struct of the lagged ``order_by`` and ``carry`` columns, or null for a key's first row.

    ``order_by`` must start with an epoch seconds column and uniquely identify the rows within each key.
    """
    values = F.struct(*order_by, *carry)
    bucket = F.floor(F.col(order_by[0]) / piece_seconds)
    bucket_window = Window.partitionBy(*keys, bucket).orderBy(*order_by)
    lagged_df = df.withColumns(
        {
            "previous": F.lag(values).over(bucket_window),
            "next_time": F.lead(order_by[0]).over(bucket_window),
        }
    )
    is_interior = F.col("previous").isNotNull() & F.col("next_time").isNotNull()
    boundary_window = Window.partitionBy(*keys, F.when(is_interior, bucket)).orderBy(
        *order_by
    )
    return lagged_df.withColumn(
        "previous", F.coalesce("previous", F.lag(values).over(boundary_window))
    ).drop("next_time")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    value_column: str,
    piece_length: int = DAY,
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``value_column`` per key, including the current row.

    ``time_column`` must be numeric (epoch seconds by default) and unique within each key. Null keys are grouped like
    any other value. ``df`` is read twice, so it should be materialized or cheap to recompute.
    """
    bucketed_df = df.withColumn(
        "piece",
        F.struct(*keys, F.floor(F.col(time_column) / piece_length).alias("number")),
    )
    offset_window = Window.partitionBy(*(f"piece.{key}" for key in keys)).orderBy(
        "piece.number"
    )
    offsets = (
        bucketed_df.groupBy("piece")
        .agg(F.sum(value_column).alias("piece_total"))
        .select(
            "piece",
            (F.sum("piece_total").over(offset_window) - F.col("piece_total")).alias(
                "offset"
            ),
        )
    )
    bucket_window = (
        Window.partitionBy("piece")
        .orderBy(time_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.withColumn("running_total", F.sum(value_column).over(bucket_window))
        .join(offsets, "piece")
        .select(
            *df.columns,
            (F.col("running_total") + F.col("offset")).alias("running_total"),
        )
    )
