"""Read input tables from a data directory, where each is stored as ``<table>.parquet``."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from skytally import schemas


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``schemas.TABLES``, whether it is a single file or a directory of files."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def literal_table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Embed a few rows in the query plan as a literal, avoiding the Python workers ``createDataFrame`` would start."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.tvf.inline(
        F.from_json(F.lit(rows_json), ArrayType(row_type), {"mode": "FAILFAST"})
    )
