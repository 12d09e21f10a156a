"""Tests for the byte-level quality classifier."""

import zlib

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
)
from skytally.llm.labels import sample_labelled_documents
from skytally.llm.quality import fit_quality_model, score_quality
from skytally.llm.tables import read_training_labels
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.mark.parametrize("size", [0, 3, CHUNK_BYTES, CHUNK_BYTES + 1, 496, 497, 3000])
def test_every_filter_window_is_contained_in_a_chunk(size):
    text = np.random.default_rng(size).bytes(size)
    tokens, counts = split_into_chunks([b"before", text, b"after"])
    chunks = [
        bytes(int(token) for token in chunk if token < 256) for chunk in tokens[1:-1]
    ]
    assert list(counts) == [1, len(chunks), 1] and all(
        chunk in text for chunk in chunks
    )
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in chunks)
        for start in range(size)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        *(rng.normal(size=weights.shape) / 8 for weights in ByteNetwork.untrained(rng))
    )
    texts = [rng.bytes(size) for size in (700, 30, 0)]
    labels = np.array([1, 0, 1])

    def loss(weights: ByteNetwork) -> float:
        return -np.log(np.abs(1 - labels - weights.probabilities(texts))).mean()

    for name, gradient in network.gradient(texts, labels)._asdict().items():
        step = rng.normal(size=gradient.shape) * 1e-7
        loss_plus, loss_minus = (
            loss(network._replace(**{name: getattr(network, name) + delta}))
            for delta in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_classifies_held_out_sample_documents(spark, larger_sample_dir):
    true_labels = dict(
        read_sample_rows(larger_sample_dir, "labels", "doc_id", "quality")
    )
    rows = queries.quality_scores(spark, larger_sample_dir).collect()
    assert len(rows) == 1000 and all(
        row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_ids = {row.doc_id for row in rows if row.held_out}
    assert held_out_ids == {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert {
        row.doc_id for row in read_training_labels(spark, larger_sample_dir).collect()
    } == set(true_labels) - held_out_ids
    for label, min_recall in ((0, 0.75), (1, 0.95)):
        is_correct = [
            row.predicted == label
            for row in rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean(is_correct) > min_recall


def test_detects_junk_at_end_of_long_text_and_scores_edge_case_rows(spark):
    # A synthetic junk suffix marks the low-quality examples.
    junk = " ###%%%###%%%"
    texts = [(i, generate_text(i, 20 + 5 * i) + junk * (i % 2)) for i in range(120)]
    labels_df = table(spark, [(i, 1 - i % 2) for i in range(121)], LABELS_SCHEMA)
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, [*texts, (120, None)])),
        labels_df,
        steps=150,
    )
    long_text = generate_text(0, 200_000)
    edge_case_rows = [
        (1, long_text),
        (2, long_text + junk),
        (3, None),
        (4, ""),
        (None, "x"),
        (None, "x"),
    ]
    scored_df = score_quality(
        with_conflicting_columns(documents(spark, edge_case_rows)), model
    )
    scores = [row.score for row in scored_df.select("score").collect()]
    assert (
        scores[0] > 0.5 > scores[1]
        and scores[2] == scores[3]
        and 0 <= scores[4] == scores[5] <= 1
    )
    assert_extra_columns_preserved(scored_df, "score")


def test_sampling_respects_limit_and_ignores_invalid_labels(spark):
    corpus_df = documents(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (3, "d"), (4, None), (5, "e"), (None, "f")],
    )
    labels_df = table(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 0), (5, 7), (None, 1), (9, 1)],
        LABELS_SCHEMA,
    )
    assert_rows(
        sample_labelled_documents(corpus_df, labels_df, "quality", 2),
        [(1, 1, "b"), (4, 0, None)],
    )
    assert sample_labelled_documents(corpus_df, labels_df, "quality", 1).count() == 1


def test_score_is_one_half_without_training_examples(spark):
    model = fit_quality_model(documents(spark, []), table(spark, [], LABELS_SCHEMA))
    assert_rows(score_quality(documents(spark, []), model), [])
    assert_rows(score_quality(documents(spark, [(1, "a")]), model), [(1, "a", 0.5)])
