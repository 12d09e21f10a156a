"""Data quality checks for the raw text of stored snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.text import marker_to_null, spelling_key
from skytally.functions.times import month_name, parse_timestamp, utc_date
from skytally.operators.clean import NAME_COLUMNS, PARSERS
from skytally.sources.archive import is_snapshot_path


def quality_profile(snapshots: DataFrame) -> DataFrame:
    """Count missing, unparseable and distinct valid values per zone and column.

    Values are aggregated first, so each distinct string is parsed only once per zone.
    """
    unpivoted = snapshots.unpivot(
        "zonename", [*PARSERS, *NAME_COLUMNS], "column_name", "text"
    )
    parse_failed = F.coalesce(
        *(
            F.when(F.col("column_name") == name, parse("text").isNull())
            for name, parse in PARSERS.items()
        ),
        F.lit(False),
    )
    status = (
        F.when(marker_to_null("text").isNull(), "missing")
        .when(parse_failed, "unreadable")
        .otherwise("usable")
    )
    return (
        unpivoted.groupBy("zonename", "column_name", "text")
        .count()
        .withColumn("verdict", status)
        .groupBy("zonename", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            *(
                F.sum(
                    F.when(F.col("verdict") == issue, F.col("count")).otherwise(0)
                ).alias(f"{issue}_count")
                for issue in ("missing", "unreadable")
            ),
            F.count_if(F.col("verdict") == "usable").alias("distinct_count"),
        )
    )


def history_inventory(snapshots: DataFrame) -> DataFrame:
    """Count files, rows and misplaced rows per zone and month directory, split by whether the load job reads them."""
    event_month = F.col("own_month")
    row_count = F.col("count")
    path_segments = F.split("file_path", "/")
    path_cols = {
        "folder_zone": F.get(path_segments, 1),
        "folder_year": F.get(path_segments, 2),
        "folder_month": F.get(path_segments, 3),
        "loadable": is_snapshot_path(F.col("file_path")),
    }
    year_matches = F.year(event_month).cast("string").eqNullSafe(F.col("folder_year"))
    matches_path = year_matches & month_name(event_month).eqNullSafe(
        F.col("folder_month")
    )
    return (
        snapshots.groupBy(
            "file_path",
            F.trunc(utc_date(parse_timestamp("time")), "month").alias("own_month"),
        )
        .count()
        .withColumns(path_cols)
        .groupBy(*path_cols)
        .agg(
            F.count_distinct("file_path").alias("file_count"),
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(event_month.isNull(), row_count).otherwise(0)).alias(
                "undated_count"
            ),
            F.sum(
                F.when(event_month.isNotNull() & ~matches_path, row_count).otherwise(0)
            ).alias("other_month_count"),
        )
    )


def model_spelling_groups(snapshots: DataFrame) -> DataFrame:
    """Map each model spelling to the most frequent variant among those that differ only in case and whitespace."""
    with_model = snapshots.filter(marker_to_null("model").isNotNull())
    model_counts = with_model.groupBy("model").agg(F.count("*").alias("row_count"))
    spelling_window = Window.partitionBy("spelling")
    return model_counts.withColumn("spelling", spelling_key("model")).select(
        "model",
        "row_count",
        F.first("model")
        .over(spelling_window.orderBy(F.desc("row_count"), "model"))
        .alias("canonical_model"),
        F.sum("row_count").over(spelling_window).alias("group_count"),
    )
