"""Validated rows, routed in one pass to two tables: ``outcome=accepted`` and ``outcome=quarantined``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.sources import files

ACCEPTED = "accepted"
QUARANTINED = "quarantined"


def write_validated_rows(validated: DataFrame, root: str, load: str) -> DataFrame:
    """Write rows as accepted or quarantined based on ``good`` and read them back. Rerunning a load overwrites it."""
    outcome = F.when(F.col("good"), ACCEPTED).otherwise(QUARANTINED)
    routed = validated.withColumns({"outcome": outcome, "load": F.lit(load)})
    files.replace_partitions(routed, root, ["outcome", "load"], regroup=False)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in validated.dtypes)
    return read_validated_rows(validated.sparkSession, root, schema, load=load)


def read_validated_rows(
    spark: SparkSession, root: str, schema: str, outcome: str = "*", load: str = "*"
) -> DataFrame:
    """Read accepted and quarantined rows, optionally filtered by ``outcome`` and ``load``."""
    return files.read_folders(
        spark, files.glob(spark, f"{root}/outcome={outcome}/load={load}"), schema
    )
