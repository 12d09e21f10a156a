"""Holdout splitting and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a document is in the 20% evaluation split. A null id has no label and is never held out."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS).eqNullSafe(
        0
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash and return their ``doc_id``, ``text`` and ``label``.

    Labels other than 0 and 1 are ignored, as are ids with conflicting labels. Duplicate ids keep the greatest text
    in sort order. The sampled ids are broadcast to avoid shuffling the corpus.
    """
    label = F.col(label_column).cast("int")
    sampled_labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label).alias("label"), F.max(label).alias("highest"))
        .filter(F.col("label") == F.col("highest"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    examples = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return examples.groupBy(F.col("doc_id").cast("long").alias("doc_id"), "label").agg(
        F.max("text").alias("text")
    )
