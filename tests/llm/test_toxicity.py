"""Tests for the nearest-neighbour toxicity classifier."""

import pickle
import random
import tracemalloc
import zlib
from collections import Counter
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from skytally.llm import block_max, queries, toxicity
from skytally.llm.block_max import (
    BlockMaxIndex,
    VectorBatches,
    SparseRows,
    DefaultWeights,
)
from skytally.llm.shared import Shared
from skytally.llm.text import terms
from skytally.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.compare import assert_rows
from tests.llm.brute_force import tf_idf_vectors
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic words used in place of real abusive language.
INSULTS = ["grubnik", "snorf", "blarg", "zonkhead", "plöd"]
TEXTS = [
    (
        i,
        " ".join(
            [
                generate_text(i, 20 + i % 90),
                *random.Random(i).choices(INSULTS, k=(2 + i % 3) * (i % 4 == 0)),
            ]
        ),
    )
    for i in range(400)
]
LABELLED_COUNT = 300


@pytest.fixture(scope="module")
def model(spark):
    labels_df = table(
        spark, [(i, int(i % 4 == 0)) for i in range(LABELLED_COUNT)], LABELS_SCHEMA
    )
    return fit_toxicity_model(
        with_conflicting_columns(documents(spark, TEXTS)), labels_df
    )


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1))


def test_block_max_search_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (count, 60)) * (rng.random((count, 60)) < 0.03) / 4
        for count in (5000, 200)
    )
    doc_vectors = doc_vectors[np.lexsort(doc_vectors.T)]
    ids = rng.permutation(5000)
    scored_block_counts = []
    index = BlockMaxIndex(to_sparse_rows(doc_vectors), ids, 60)
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda *args: scored_block_counts.append(len(args[1])) or score_blocks(*args),
    )
    for dot_products, neighbour_ids, scores in zip(
        query_vectors @ doc_vectors.T, *index.search(to_sparse_rows(query_vectors), 5)
    ):
        top_k = [
            row for row in np.lexsort((ids, -dot_products))[:5] if dot_products[row] > 0
        ]
        assert list(neighbour_ids[neighbour_ids >= 0]) == list(ids[top_k]) and list(
            scores[neighbour_ids >= 0]
        ) == list(dot_products[top_k])
    assert sum(scored_block_counts) < 0.5 * len(query_vectors) * index.blocks


def test_block_max_search_is_exact_over_common_and_rare_terms():
    rng = np.random.default_rng(1)
    term_probabilities = 3 / np.arange(3, 2003)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (count, 2000))
        * (rng.random((count, 2000)) < term_probabilities)
        / 4
        for count in (900, 600)
    )
    ids = rng.permutation(900)
    index = BlockMaxIndex(to_sparse_rows(doc_vectors), ids, 2000, rng.permutation(900))
    for dot_products, neighbour_ids, scores in zip(
        query_vectors @ doc_vectors.T, *index.search(to_sparse_rows(query_vectors), 5)
    ):
        top_k = np.lexsort((ids, -dot_products))[:5]
        assert list(neighbour_ids) == list(ids[top_k]) and list(scores) == list(
            dot_products[top_k]
        )


def test_multilingual_search_avoids_long_posting_lists(spark):
    # Four synthetic languages, whose frequent words together exceed the index's common-term limit.
    words_by_doc = [
        random.Random(i).choices([f"{'abcd'[i % 4]}{n}" for n in range(400)], k=200)
        for i in range(512)
    ]
    texts = [
        (i, " ".join([*doc_words, f"x{i // 2}"]))
        for i, doc_words in enumerate(words_by_doc)
    ]
    fitted_model = fit_toxicity_model(
        documents(spark, texts),
        table(spark, [(i, int(i % 7 == 0)) for i, _ in texts], LABELS_SCHEMA),
    )
    vectors = fitted_model.space.vectors(
        pa.array([texts[i][1] for i in fitted_model.example_ids])
    )
    dense = np.zeros((len(vectors.sizes), len(fitted_model.space.vocabulary)))
    dense[np.repeat(np.arange(len(dense)), vectors.sizes), vectors.terms] = (
        vectors.weights
    )
    with patch("numpy.add", wraps=np.add) as mock_add:
        neighbour_ids, _ = fitted_model.index.search(vectors, 5)
    assert neighbour_ids.tolist() == np.argsort(-dense @ dense.T)[:, :5].tolist()
    assert (
        sum(len(call.args[1]) for call in mock_add.at.call_args_list)
        < 0.05 * ((dense > 0).sum(axis=0) ** 2).sum()
    )


def test_search_with_block_local_terms_is_exact_for_any_term_counts(monkeypatch):
    monkeypatch.setattr(block_max, "COMMON_TERMS", 16)
    monkeypatch.setattr(block_max, "_POSTING_BYTES_AT_ONCE", 200)
    rng = np.random.default_rng(4)
    term_probabilities = 3 / np.arange(3, 303)
    counts = np.minimum(rng.zipf(1.6, (840, 300)), 10**6) * (
        rng.random((840, 300)) < term_probabilities
    )
    counts[::2], counts[:4], counts[700], counts[100:130] = (
        counts[::2, ::-1],
        0,
        0,
        counts[701],
    )
    term_factors = 1 + rng.random(300)
    row_scales = 1 / np.sqrt(1 + (counts > 0).sum(axis=1))
    doc_vectors, query_vectors = np.split(
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * term_factors
        * row_scales[:, None],
        [640],
    )
    order = np.argsort(np.arange(640) % 2, kind="stable")
    doc_counts_by_block = [
        (counts[order] > threshold).reshape(10, 64, 300).sum(axis=1)
        for threshold in (0, 1)
    ]
    default_weights = DefaultWeights(
        term_factors.__getitem__, row_scales[:640], 1 + np.log(np.arange(1, 17))
    )
    batches = VectorBatches(
        [to_sparse_rows(doc_vectors)],
        doc_counts_by_block[0].sum(axis=0),
        default_weights,
        doc_counts_by_block[1].sum(axis=0),
        *doc_counts_by_block,
    )
    index = BlockMaxIndex(batches, np.arange(640), 300, order)
    for query, neighbour_ids, scores in zip(
        query_vectors, *index.search(to_sparse_rows(query_vectors), 5)
    ):
        dot_products = (doc_vectors.astype(np.float32) * query).sum(axis=1)
        top_k = [
            row
            for row in np.argsort(-dot_products.round(12), kind="stable")[:5]
            if dot_products[row] > 0
        ]
        assert list(neighbour_ids[neighbour_ids >= 0]) == top_k and scores[
            neighbour_ids >= 0
        ] == pytest.approx(dot_products[top_k], rel=0, abs=2e-12)


def test_term_counts_from_joined_words_match_tokenized_text(spark, model):
    # Synthetic text with irregular whitespace, punctuation, combining marks, mixed case and non-BMP characters.
    edge_case_texts = [
        None,
        "",
        " ",
        "?!",
        " Snorf,  blarg -\tsnorf\n",
        "İstanbul ΟΔΟΣ e\u0301\u00a0x_1",
        "𝐀𝐁 😀 𠀀😀𠀁",
        "a",
        "b ",
    ]
    rows = (
        documents(spark, list(enumerate(edge_case_texts)))
        .select(toxicity._joined_words(), terms("text"))
        .collect()
    )
    assert all(
        [word for word in joined_words.split(" ") if word] == words
        for joined_words, words in rows
    )
    row_indices, term_ids, counts = model.space.counts(
        pa.array(["left out", *(joined_words for joined_words, _ in rows)])[1:]
    )
    vocabulary = model.space.vocabulary.to_pylist()
    for row_index, (_, words) in enumerate(rows):
        stems = [
            f"{word[:length]}*"
            for word in words
            for length in toxicity.STEM_LENGTHS
            if len(word) > length
        ]
        row_terms = [
            vocabulary[term_id] if term_id < len(vocabulary) else ""
            for term_id in term_ids[row_indices == row_index]
        ]
        expected = [
            (term if term in vocabulary else "", count)
            for term, count in Counter(words + stems).items()
        ]
        assert sorted(zip(row_terms, counts[row_indices == row_index])) == sorted(
            expected
        )


def measure_memory(func):
    """Call ``func`` and return its result with the current and peak traced memory in bytes."""
    tracemalloc.start()
    try:
        return func(), *tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()


def test_search_distinguishes_weights_within_quantization_error():
    rng = np.random.default_rng(2)
    doc_vectors = (1 + rng.random((700, 40)) / 1000).astype(np.float32)
    query_vectors = rng.random((30, 40))
    neighbour_ids, _ = BlockMaxIndex(
        to_sparse_rows(doc_vectors), np.arange(700), 40
    ).search(to_sparse_rows(query_vectors), 5)
    assert (
        neighbour_ids.tolist()
        == np.argsort(-query_vectors @ doc_vectors.T)[:, :5].tolist()
    )


def test_index_build_and_search_have_low_memory_overhead():
    def make_batch(seed: int) -> SparseRows:
        weights = np.random.default_rng(seed).random(20 * 4000, np.float32)
        return SparseRows(np.tile(np.arange(4000), 20), weights, np.full(20, 4000))

    vectors = VectorBatches(map(make_batch, range(50)), np.full(4000, 1000))
    index, index_bytes, peak_bytes = measure_memory(
        lambda: BlockMaxIndex(vectors, np.arange(1000), 4000)
    )
    assert peak_bytes < 1.4 * index_bytes
    (neighbour_ids, _), _, peak_bytes = measure_memory(
        lambda: index.search(
            to_sparse_rows(make_batch(7).weights[None, :4000].astype(float)), 1
        )
    )
    assert neighbour_ids.tolist() == [[140]] and peak_bytes < 0.2 * index_bytes


def test_index_omits_default_weights_without_changing_scores(spark, monkeypatch):
    monkeypatch.setattr(block_max, "COMMON_TERMS", 8)
    labels_df = table(spark, [(i, int(i % 4 == 0)) for i, _ in TEXTS], LABELS_SCHEMA)
    texts = [(i, f"{text} {generate_text(1000 + i, 100)}") for i, text in TEXTS]
    space, index, ids, *_ = fit_toxicity_model(documents(spark, texts), labels_df)
    vectors = space.vectors(pa.array([texts[i][1] for i in ids]))
    full_index = BlockMaxIndex(vectors, index.ids, len(space.vocabulary), index.order)
    assert len(pickle.dumps((space, index))) < 0.8 * len(
        pickle.dumps((space, full_index))
    )
    (neighbour_ids, scores), (expected_ids, expected_scores) = index.search(
        vectors, 10
    ), full_index.search(vectors, 10)
    assert neighbour_ids.tolist() == expected_ids.tolist() and scores == pytest.approx(
        expected_scores, rel=0, abs=2e-12
    )


def test_unpickled_weights_are_summed_with_native_dtype():
    doc_vectors = np.random.default_rng(3).random((50, 600))
    index = BlockMaxIndex(to_sparse_rows(doc_vectors), np.arange(50), 600)
    query_vectors = pickle.loads(pickle.dumps(to_sparse_rows(doc_vectors[:2])))
    with patch("numpy.add", wraps=np.add) as mock_add:
        index._score_postings(query_vectors)
    assert mock_add.at.called and all(
        call.args[2].dtype is np.dtype(float) for call in mock_add.at.call_args_list
    )


@pytest.fixture
def refusing_large_batches(spark, monkeypatch):
    """Lower the Arrow batch size limit, fail tasks that exceed it, and check that the session config is restored."""
    max_bytes = 2000
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def enforce_batch_limit(texts: pa.Array) -> list[slice]:
        if sum(len(text.encode()) for text in texts.to_pylist()[:-1]) > max_bytes:
            raise MemoryError("The batch went on beyond its limit.")
        return [slice(0, len(texts))] if len(texts) else []

    monkeypatch.setattr("skytally.llm.shared.BATCH_BYTES", max_bytes, raising=False)
    monkeypatch.setattr(toxicity, "_portions", enforce_batch_limit)
    original_value = spark.conf.get(config_key)
    yield
    assert spark.conf.get(config_key) == original_value


def test_fitting_and_scoring_respect_batch_limit(
    spark, sample_dir, refusing_large_batches
):
    scored_df = queries.toxicity_scores(spark, sample_dir).filter(
        "score between 0 and 1"
    )
    assert_rows(
        scored_df.select("doc_id"), read_sample_rows(sample_dir, "documents", "doc_id")
    )


def test_drop_toxic_respects_batch_limit_and_result_plan_has_no_python_udf(
    spark, model, refusing_large_batches
):
    non_toxic_df = drop_toxic(documents(spark, TEXTS[LABELLED_COUNT:]), model)
    assert_rows(non_toxic_df, [row for row in TEXTS[LABELLED_COUNT:] if row[0] % 4])
    assert "Python" not in non_toxic_df._jdf.queryExecution().executedPlan().toString()


def test_shared_model_never_buffers_full_compressed_copy(spark):
    arrays = [np.random.default_rng(n).random(500_000 + n) for n in range(10)]
    total_bytes = sum(array.nbytes for array in arrays)
    shared, _, send_peak_bytes = measure_memory(lambda: Shared(spark, arrays))
    with shared:
        received, _, receive_peak_bytes = measure_memory(shared)
    assert all(np.array_equal(*pair) for pair in zip(received, arrays, strict=True))
    assert (
        send_peak_bytes < 0.4 * total_bytes and receive_peak_bytes < 1.4 * total_bytes
    )


def test_accessing_shared_model_releases_unused_arrow_memory(spark):
    with Shared(spark, np.arange(3)) as shared, patch(
        "pyarrow.default_memory_pool"
    ) as mock_pool:
        assert shared().tolist() == [0, 1, 2]
    mock_pool.return_value.release_unused.assert_called_once()


def test_scores_are_independent_of_example_fetch_size(spark, model, monkeypatch):
    monkeypatch.setattr(toxicity, "_TERMS_PER_FETCH", 5000)
    labels_df = table(
        spark, [(i, int(i % 4 == 0)) for i in range(LABELLED_COUNT)], LABELS_SCHEMA
    )
    corpus_df = documents(spark, TEXTS)
    scored_df = score_toxicity(corpus_df, fit_toxicity_model(corpus_df, labels_df))
    assert sorted(scored_df.collect()) == sorted(
        score_toxicity(corpus_df, model).collect()
    )


def test_scores_are_independent_of_scoring_batch_size(spark, model, monkeypatch):
    corpus_df = documents(spark, [(i, text if i % 9 else "") for i, text in TEXTS])
    expected = sorted(score_toxicity(corpus_df, model).collect())
    monkeypatch.setattr(toxicity, "_BYTES_AT_ONCE", 2000)
    assert sorted(score_toxicity(corpus_df, model).collect()) == expected


def test_classifies_unseen_texts_with_exact_nearest_neighbours_as_evidence(
    spark, model
):
    assert set(INSULTS) <= set(model.space.markers)
    term_weights = dict(zip(model.space.vocabulary.to_pylist(), model.space.emphasis))
    assert all(
        term_weights[word] > 0
        for _, text in TEXTS[:LABELLED_COUNT]
        for word in text.split()
    )
    vectors = tf_idf_vectors(
        [text for _, text in TEXTS], term_weights, model.space.emphasis[-1]
    )
    for row in score_toxicity(
        documents(spark, TEXTS[LABELLED_COUNT:]), model
    ).collect():
        query_vector = vectors[row.doc_id]
        similarities = [
            sum(weight * query_vector.get(term, 0) for term, weight in example.items())
            for example in vectors[:LABELLED_COUNT]
        ]
        nearest_ids = sorted(
            range(LABELLED_COUNT), key=lambda i: (-round(similarities[i], 12), i)
        )[:9]
        assert [(neighbour.doc_id, neighbour.toxic) for neighbour in row.evidence] == [
            (i, i % 4 == 0) for i in nearest_ids
        ]
        assert [neighbour.similarity for neighbour in row.evidence] == pytest.approx(
            [similarities[i] for i in nearest_ids]
        )
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)


def test_drops_labelled_toxic_text_without_markers(spark):
    # A synthetic minority language with too few toxic examples to produce a marker term.
    minority_rows = [(500, "wix yub qof jaz"), (501, "wix gex hup fyr")]
    majority_rows = [
        (
            i,
            f"{generate_text(i, 30)} {' '.join(f'ugh{n}' for n in range(20)) * (i % 4 == 0)}",
        )
        for i in range(100)
    ]
    labels = [(i, int(i % 4 == 0)) for i, _ in majority_rows + minority_rows]
    fitted_model = fit_toxicity_model(
        documents(spark, majority_rows + minority_rows),
        table(spark, labels, LABELS_SCHEMA),
    )
    assert not set(minority_rows[0][1].split()) & set(fitted_model.space.markers)
    assert_rows(
        drop_toxic(
            documents(spark, [*minority_rows, (502, "jaz qof yub")]), fitted_model
        ),
        minority_rows[1:],
    )
    for row in score_toxicity(documents(spark, minority_rows), fitted_model).collect():
        self_match, other_match = row.evidence
        assert (self_match.doc_id, self_match.similarity) == (
            row.doc_id,
            pytest.approx(1),
        ) and other_match.similarity < 0.5


def test_detects_toxic_sample_documents_in_minority_language(spark, larger_sample_dir):
    spanish_df = queries.toxicity_scores(spark, larger_sample_dir).filter(
        "doc_id in (269, 351, 417)"
    )
    assert_rows(spanish_df.select("predicted"), [(1,)] * 3)


def test_scores_are_calibrated_when_labels_are_noisy(spark):
    rng = random.Random(5)
    labels = [
        (i, int(i % 4 == 0 and rng.random() < 0.7)) for i, _ in TEXTS[:LABELLED_COUNT]
    ]
    noisy_model = fit_toxicity_model(
        documents(spark, TEXTS), table(spark, labels, LABELS_SCHEMA)
    )
    rows = score_toxicity(
        documents(spark, TEXTS[LABELLED_COUNT:]), noisy_model
    ).collect()
    assert np.mean([row.score for row in rows if row.doc_id % 4 == 0]) == pytest.approx(
        0.7, abs=0.15
    )
    assert np.mean([row.score for row in rows if row.doc_id % 4]) < 0.08


def test_near_duplicates_of_toxic_text_do_not_create_spurious_markers(spark):
    near_duplicates = [
        (1000 + i, f"{generate_text(999, 300)} snorf copy{i}") for i in range(60)
    ]
    labels = [(i, int(i % 4 == 0 or i >= 1000)) for i, _ in TEXTS + near_duplicates]
    markers = fit_toxicity_model(
        documents(spark, TEXTS + near_duplicates), table(spark, labels, LABELS_SCHEMA)
    ).space.markers
    assert (
        set(INSULTS) <= set(markers)
        and len(set(generate_text(999, 300).split()) & set(markers)) < 10
    )


def test_unseen_marker_inflections_match_by_stem(spark, model):
    texts = [
        (1, f"{generate_text(1, 40)} grubniks zonkheaded"),
        (2, generate_text(2, 40)),
    ]
    assert_rows(drop_toxic(documents(spark, texts), model), texts[1:])


def test_classifies_simple_cases_with_few_labels(spark):
    texts = [(i, f"{generate_text(i, 8)} {'snorf' * (i < 3)}") for i in range(7)]
    fitted_model = fit_toxicity_model(
        documents(spark, texts),
        table(spark, [(i, int(i < 3)) for i in range(7)], LABELS_SCHEMA),
    )
    assert_rows(
        drop_toxic(
            documents(spark, [(8, "what a snorf"), (9, "what a day")]), fitted_model
        ),
        [(9, "what a day")],
    )


def test_classifies_held_out_sample_documents(spark, larger_sample_dir):
    true_labels = dict(read_sample_rows(larger_sample_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, larger_sample_dir).collect()
    assert len(rows) == 1000 and all(
        zlib.crc32(str(row.nearest_example).encode()) % 5 for row in rows
    )
    assert (
        np.mean(
            [
                row.predicted == true_labels[row.doc_id]
                for row in rows
                if row.held_out and row.doc_id in true_labels
            ]
        )
        > 0.92
    )


def test_scores_and_filters_edge_case_rows(spark, model):
    non_toxic_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, "plain words"),
        (4, generate_text(4, 30)),
        (4, generate_text(4, 30)),
    ]
    toxic_rows = [
        (4, "SNORF, blarg! you"),
        (5, "word " * 200_000 + " ".join(INSULTS * 20)),
    ]
    corpus_df = with_conflicting_columns(documents(spark, non_toxic_rows + toxic_rows))
    scored_df = score_toxicity(corpus_df, model)
    assert_rows(
        scored_df.filter("doc_id <= 3").select("score", "evidence"), [(0.0, [])] * 3
    )
    assert_extra_columns_preserved(scored_df, "score")
    assert_rows(drop_toxic(corpus_df, model).select("doc_id", "text"), non_toxic_rows)
    assert_extra_columns_preserved(drop_toxic(corpus_df, model))


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_drops_no_rows_without_toxic_examples(spark, labels):
    rows = [(1, "a b"), (2, None), (3, "c")]
    model = fit_toxicity_model(
        documents(spark, rows if labels else []), table(spark, labels, LABELS_SCHEMA)
    )
    assert_rows(drop_toxic(documents(spark, rows), model), rows)
    assert_rows(score_toxicity(documents(spark, []), model), [])
