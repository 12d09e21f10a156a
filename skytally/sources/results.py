"""Read and write each run's answers as a table and a text report, partitioned by run date and run stamp."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skytally import schemas
from skytally.functions.times import as_utc
from skytally.operators.answers import ROWS_COUNTED
from skytally.sources import files

_PARTITION_COLUMNS = ("run_date", "run_stamp")


def run_stamp(as_of: datetime) -> str:
    """Return the run identifier: its UTC time formatted as ``yyyyMMddHHmm``."""
    return f"{as_utc(as_of):%Y%m%d%H%M}"


def _with_run_partitions(df: DataFrame, as_of: datetime) -> DataFrame:
    stamp = run_stamp(as_of)
    return df.withColumns({"run_date": F.lit(stamp[:8]), "run_stamp": F.lit(stamp)})


def write_results(answers: DataFrame, root: str, as_of: datetime) -> None:
    """Write the output of ``compute_answers_with_counts``, overwriting only this run's partition."""
    files.replace_partitions(
        _with_run_partitions(answers, as_of),
        f"{root}/answers",
        _PARTITION_COLUMNS,
        regroup=False,
    )


def read_results(
    spark: SparkSession, root: str, as_of: datetime | None = None
) -> DataFrame:
    """Read the saved answers for the run at ``as_of``, or for all runs if it is omitted."""
    schema = f"run_date string, run_stamp string, {schemas.ANSWERS}"
    partition_glob = (
        f"run_date={run_stamp(as_of)[:8]}/run_stamp={run_stamp(as_of)}"
        if as_of
        else "run_date=*"
    )
    results = files.read_partitions(spark, f"{root}/answers", partition_glob, schema)
    return results.filter(F.col("question") != ROWS_COUNTED).select(
        StructType.fromDDL(schema).names
    )


def write_report(lines: DataFrame, root: str, as_of: datetime) -> None:
    """Write the report lines, one per answer, in order to a single UTF-8 file."""
    sorted_lines = (
        _with_run_partitions(lines, as_of)
        .repartition(1)
        .sortWithinPartitions(*_PARTITION_COLUMNS, "section", "line_no")
    )
    writer = sorted_lines.select("text", *_PARTITION_COLUMNS).write.partitionBy(
        *_PARTITION_COLUMNS
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").text(
        f"{root}/reports"
    )


def read_report(spark: SparkSession, root: str, as_of: datetime) -> str:
    """Read the report text for the run at ``as_of``."""
    stamp = run_stamp(as_of)
    return (
        spark.read.text(
            f"{root}/reports/run_date={stamp[:8]}/run_stamp={stamp}", wholetext=True
        )
        .first()
        .value
    )
