"""A categorical naive Bayes classifier implemented with aggregations and joins.

The model is a sparse table with one row per observed pair of feature value and label. High-cardinality features, such
as airline crossed with origin airport, therefore never require a dense matrix.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName
from skytally.operators.joins import join_skewed
from skytally.sources.workspace import materialize

# A constant feature present in every example. Its counts are the label totals, and it makes every label a candidate.
_PRIOR_FEATURE = 0


def features(*column_groups: tuple[ColumnOrName, ...]) -> Column:
    """Build the ``features`` column by hashing each group of columns into one categorical feature."""
    hashes = (
        F.xxhash64(F.lit(index), *group) for index, group in enumerate(column_groups)
    )
    return F.array(F.lit(_PRIOR_FEATURE).cast("long"), *hashes)


def train(examples: DataFrame, smoothing: float = 2.0) -> DataFrame:
    """Train on ``features`` and ``label``, returning a log-scale ``evidence`` weight per feature value and label.

    Each value gets ``smoothing`` pseudo-counts, distributed according to the label priors, so that rare values have
    little effect and unseen values have none.
    """
    exploded = examples.filter(F.isnotnull("label")).select(
        F.explode("features").alias("feature"), "label"
    )
    counts = materialize(exploded.groupBy("feature", "label").count(), "feature-counts")
    label_counts = counts.filter(F.col("feature") == _PRIOR_FEATURE)
    priors = label_counts.select(
        "label",
        (F.col("count") / label_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    log_lift = F.log1p(F.col("count") / (F.col("prior") * smoothing))
    evidence = F.when(F.col("feature") == _PRIOR_FEATURE, F.log("prior")).otherwise(
        log_lift
    )
    return materialize(
        counts.join(priors, "label").select(
            "feature", "label", evidence.alias("evidence")
        ),
        "model",
    )


def predict(model: DataFrame, examples: DataFrame) -> DataFrame:
    """Add ``prediction``, the most probable label, which is null only if the model is empty.

    Each distinct feature vector is scored once. ``examples`` is read twice, so it should be cheap or materialized.
    """
    feature_vectors = examples.select("features").distinct()
    is_prior = F.col("feature") == _PRIOR_FEATURE
    # Every feature vector needs the priors, so use a scalar subquery to avoid a skewed join on a single key.
    priors = (
        model.filter(is_prior)
        .agg(F.collect_list(F.struct("label", "evidence")))
        .scalar()
    )
    # Round scores to nine decimals so that floating-point summation order cannot break ties between labels.
    predictions = (
        feature_vectors.withColumn("feature", F.explode("features"))
        .filter(~is_prior)
        .join(model, "feature")
        .drop("feature")
        .unionByName(feature_vectors.select("features", F.inline(priors)))
        .groupBy("features", "label")
        .agg(F.round(F.sum("evidence"), 9).alias("score"))
        .groupBy("features")
        .agg(F.max(F.struct("score", "label"))["label"].alias("prediction"))
    )
    return join_skewed(examples, predictions, ["features"])
