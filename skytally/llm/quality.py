"""Document quality scoring with a byte-level convolutional network.

The network is trained on a bounded sample of labelled documents. Its few thousand weights are serialized with the
tasks, which score the corpus in a single pass without a shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.arrays import slices_by_cost
from skytally.llm.byte_network import CHUNK_BYTES, ByteNetwork, train
from skytally.llm.labels import sample_labelled_documents
from skytally.llm.rows import sum_preceding
from skytally.llm.text import utf8

_BYTES_AT_ONCE = 1024 * 1024


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_examples: int = 4096,
    max_bytes: int = 32 * 1024 * 1024,
    steps: int = 400,
    seed: int = 0,
) -> ByteNetwork:
    """Train a classifier on full document texts using the 0/1 labels in ``labels[label_column]``.

    The sample is limited to ``max_examples`` documents and ``max_bytes`` of text; the longest texts are dropped to meet
    the byte limit. Training is deterministic. With no training examples, every score is 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, max_examples
    ).withColumn("text", utf8("text"))
    text_bytes = F.octet_length("text")
    within_budget = (
        sum_preceding(text_bytes, [], [text_bytes, "doc_id"]) + text_bytes <= max_bytes
    )
    examples = (
        sample.withColumn("fits", within_budget)
        .filter("fits")
        .toArrow()
        .sort_by("doc_id")
    )
    return train(
        examples["text"].to_pylist(), examples["label"].to_numpy(), steps, seed
    )


def score_quality(documents: DataFrame, model: ByteNetwork) -> DataFrame:
    """Add ``score``, the probability of label 1, computed solely from the full, untruncated text.

    Null text is scored as empty text, which is one chunk of padding. Every row is scored, so duplicate rows get the
    same score and empty input gives empty output.
    """

    @F.arrow_udf("double")
    def predict_proba(texts: pa.Array) -> pa.Array:
        scores = np.empty(len(texts))
        for batch in slices_by_cost(
            pc.binary_length(texts).to_numpy() + CHUNK_BYTES, _BYTES_AT_ONCE
        ):
            scores[batch] = model.probabilities(texts[batch].to_pylist())
        return pa.array(scores)

    return documents.withColumn("score", predict_proba(utf8("text")))
