"""Build training shards from a raw corpus: filter toxicity, deduplicate, decontaminate, mix and shard.

Each stage takes the previous stage's output and the data directory that holds the labels and benchmark.
"""

from pyspark.sql import DataFrame, SparkSession

from skytally.llm import settings
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.mixing import mix_sources
from skytally.llm.sharding import assign_hilbert_shards
from skytally.llm.simhash import drop_near_duplicates
from skytally.llm.tables import read_corpus_table, read_training_labels
from skytally.llm.toxicity import drop_toxic, fit_toxicity_model
from skytally.sources.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = fit_toxicity_model(
        read_corpus_table(spark, sf_dir, "documents"),
        read_training_labels(spark, sf_dir),
    )
    return drop_toxic(docs, model, settings.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash group."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the source mixture. A document gets one row for each epoch it is sampled in."""
    return mix_sources(docs, **settings.MIXTURE, details=())


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row the shard, run and slot required by ``write_shards``."""
    return assign_hilbert_shards(docs, settings.SHARD_DIMENSIONS, settings.SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
