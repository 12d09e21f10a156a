"""Readers for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm.labels import is_held_out
from skytally.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the 20% holdout set."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
