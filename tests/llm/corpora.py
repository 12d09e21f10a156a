"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "ßo", "vi", "du", "po", "che"]

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row identity key place score terms words spans tokens epoch block part run shard weight value group fingerprint"
).split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate random three-syllable words, with a negligible chance of repeating a 4-gram."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame with multiple partitions from the rows."""
    pa_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
        )
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples."""
    return table(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and a column with a dot in its name, all set to ``"mine"``."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in [*CONFLICTING_COLUMNS, "a.b"])
    )


def assert_extra_columns_preserved(df: DataFrame, *overwritten_cols: str) -> None:
    """Assert that column names are unique and the added columns, except ``overwritten_cols``, are unchanged."""
    assert len(set(df.columns)) == len(df.columns)
    preserved_cols = [
        f"`{name}`"
        for name in [*CONFLICTING_COLUMNS, "a.b"]
        if name not in overwritten_cols
    ]
    assert {value for row in df.select(preserved_cols).collect() for value in row} == {
        "mine"
    }


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as tuples."""
    pa_table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in pa_table.columns)))
