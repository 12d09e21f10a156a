"""Toxicity scoring with a k-nearest-neighbour classifier over exact TF-IDF cosine similarity.

Each word and stem is a separate dimension. Abuse is usually a few words in an otherwise ordinary text, so with plain
TF-IDF weights the nearest neighbours match a text's topic rather than its label. A *marker*, a term that is
significantly more frequent in toxic examples, therefore keeps its full weight, while other terms are scaled by a boost
that grows with their association with the toxic label. Spark selects the markers and computes document frequencies
over the whole corpus. Each task then queries a block-max index of the examples, so scoring needs no shuffle.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytally.llm.arrays import (
    to_list_array,
    to_struct_array,
    flatten,
    slices_by_cost,
    start_offsets,
)
from skytally.llm.block_max import (
    BlockMaxIndex,
    VectorBatches,
    SparseRows,
    DefaultWeights,
    block_shape,
)
from skytally.llm.labels import sample_labelled_documents
from skytally.llm.rows import identity, join_results, pack, unpack
from skytally.llm.shared import Shared, limit_arrow_batch_size
from skytally.llm.text import bind, shingles, space_separated_terms, terms
from skytally.sources.workspace import materialize, materialize_and_measure

# A marker is at least MIN_LIFT times as frequent in toxic texts as in clean ones, and passes a G-test at p = 0.001.
# Small samples yield few significant terms, so the top MIN_MARKERS are selected even if they fail the test.
MIN_LIFT = 5.0
MIN_G_STATISTIC = 10.83
MIN_MARKERS = 16
# Weight multipliers for non-marker terms, interpolated between a G statistic of 0 and MIN_G_STATISTIC.
TERM_BOOSTS = (0.1, 0.5)
# Longer words are also indexed by prefix, so that inflected forms missing from the examples still match.
STEM_LENGTHS = (4, 6)

_TIE_BREAK = 1e-3
_DISTANCE_EPSILON = 0.01
# These four settings tune the speed and size of the index. They do not affect search results.
_CLUSTERING_TERMS = 24
_CLUSTERS = 8
_TERMS_COUNTED_BY_BLOCK = 2**14
_COMMON_TERM_FREQUENCIES = np.arange(1, 17)
_BYTES_AT_ONCE = 9 * 2**19
_TERMS_PER_FETCH = 2**20
_PREDICTION_SCHEMA = "vote double, score double, evidence array<struct<doc_id: long, toxic: int, similarity: double>>"


class TermSpace(NamedTuple):
    """The examples' vocabulary, markers first. ``idf`` and ``emphasis`` end with the out-of-vocabulary (OOV) value."""

    vocabulary: pa.Array
    markers: list[str]
    emphasis: np.ndarray
    idf: np.ndarray

    def _numbers(self, words: pa.Array) -> np.ndarray:
        """Return term ids: one row for the distinct words and one per stem length, with -1 where there is no term."""
        tokens = pa.concat_arrays(
            [words, *(_stem_words(words, length) for length in STEM_LENGTHS)]
        )
        tokens = tokens.dictionary_encode()
        vocab_size = len(self.vocabulary)
        positions = (
            pc.index_in(self.vocabulary, tokens.dictionary).fill_null(-1).to_numpy()
        )
        term_ids = np.append(vocab_size + np.arange(len(tokens.dictionary)), -1)
        found = np.flatnonzero(positions >= 0)
        term_ids[positions[found]] = found
        # Ignore the empty tokens produced by extra spaces.
        term_ids[
            np.flatnonzero(pc.binary_length(tokens.dictionary).to_numpy() == 0)
        ] = -1
        return term_ids[tokens.indices.fill_null(-1).to_numpy()].reshape(
            1 + len(STEM_LENGTHS), -1
        )

    def counts(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return the row, term id and count of each word and stem in space-separated texts. OOV ids come last."""
        words, sizes = _split_after_spaces(texts)
        words = words.dictionary_encode()
        term_ids = self._numbers(pc.ascii_rtrim(words.dictionary, " "))
        term_bits = int(term_ids.max(initial=len(self.vocabulary))).bit_length()
        dtype = np.int32 if len(texts) << term_bits <= 2**31 else np.int64
        # Each key packs the row into its high bits and the term id into its low bits. -1 has all bits set and stays -1.
        keys = term_ids.astype(dtype).take(words.indices.to_numpy(), axis=1)
        keys |= np.repeat(np.arange(len(texts), dtype=dtype) << term_bits, sizes)
        keys = keys.ravel()
        keys.sort()
        keys = keys[np.searchsorted(keys, dtype(0)) :]
        run_starts = np.flatnonzero(np.append(len(keys) > 0, keys[1:] != keys[:-1]))
        keys, counts = keys[run_starts], np.diff(run_starts, append=len(keys)).astype(
            np.int32
        )
        return keys >> term_bits, keys & (2**term_bits - 1), counts

    def factors(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the unnormalized weight of each term at a term frequency of 1."""
        return self.idf.take(term_ids) * self.emphasis.take(term_ids)

    def scaled_vectors(
        self, texts: pa.Array
    ) -> tuple[SparseRows, np.ndarray, np.ndarray]:
        """Return the ``vectors``, their L2 normalization factors and the term frequency for each weight."""
        rows, term_ids, counts = self.counts(texts)
        weights = (1 + np.log(counts)) * self.factors(
            np.minimum(term_ids, len(self.vocabulary), dtype=np.intp)
        )
        norms = np.sqrt(np.bincount(rows, weights**2, len(texts)))
        in_vocab = term_ids < len(self.vocabulary)
        scales = 1 / np.where(norms > 0, norms, 1)
        sizes = np.bincount(rows[in_vocab], minlength=len(texts))
        return (
            SparseRows(
                term_ids[in_vocab], weights[in_vocab] * scales.repeat(sizes), sizes
            ),
            scales,
            counts[in_vocab],
        )

    def vectors(self, texts: pa.Array) -> SparseRows:
        """Return unit vectors weighted by ``(1 + ln tf) * idf * emphasis``. OOV terms only contribute to the norm."""
        return self.scaled_vectors(texts)[0]

    def reweighted(self, texts: pa.Array, emphasis: np.ndarray) -> SparseRows:
        """Return query vectors whose dot products with ``vectors`` apply ``emphasis`` to shared terms on both sides."""
        term_ids, weights, sizes = self._replace(emphasis=emphasis).vectors(texts)
        return SparseRows(
            term_ids, weights * emphasis[term_ids] / self.emphasis[term_ids], sizes
        )


class ToxicityModel(NamedTuple):
    """An index of labelled examples, numbered in id order, and the calibration curve that maps votes to scores."""

    space: TermSpace
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    calibration: np.ndarray = np.zeros((2, 1))

    def judge(
        self,
        texts: pa.Array,
        exclude_ids: pa.Array | None = None,
        emphasis: np.ndarray | None = None,
    ) -> pa.StructArray:
        """Return each space-separated text's vote, score and evidence, skipping its own example in ``exclude_ids``."""
        k = self.neighbours + (exclude_ids is not None)
        nearest, cosines = np.empty((len(texts), k), np.int64), np.empty(
            (len(texts), k)
        )
        for chunk in _portions(texts):
            queries = texts[chunk]
            vectors = (
                self.space.vectors(queries)
                if emphasis is None
                else self.space.reweighted(queries, emphasis)
            )
            pa.default_memory_pool().release_unused()
            nearest[chunk], cosines[chunk] = self.index.search(vectors, k)

        is_neighbour = nearest >= 0
        if exclude_ids is not None:
            is_neighbour &= (
                nearest
                != np.searchsorted(self.example_ids, exclude_ids.to_numpy())[:, None]
            )
        is_neighbour &= is_neighbour.cumsum(axis=1) <= self.neighbours
        rows, nearest, cosines = (
            np.nonzero(is_neighbour)[0],
            nearest[is_neighbour],
            np.minimum(cosines[is_neighbour], 1),
        )
        weights = (1 - cosines + _DISTANCE_EPSILON) ** -2
        labels = self.example_labels[nearest]
        # Even the nearest neighbours can be dissimilar, so scale each toxic vote by its cosine similarity.
        totals, toxic_totals = (
            np.bincount(rows, w, len(texts))
            for w in (weights, weights * labels * cosines)
        )
        votes = toxic_totals / np.where(totals > 0, totals, 1)
        evidence = to_struct_array(
            doc_id=self.example_ids[nearest], toxic=labels, similarity=cosines
        )
        # Blend in a small share of the raw vote to break ties on flat segments of the calibration curve.
        scores = np.where(
            totals > 0,
            (1 - _TIE_BREAK) * np.interp(votes, *self.calibration) + _TIE_BREAK * votes,
            0.0,
        )
        return to_struct_array(
            vote=votes,
            score=scores,
            evidence=to_list_array(evidence, is_neighbour.sum(axis=1)),
        )


def _joined_words() -> Column:
    """Tokenize ``text`` into a space-separated string, which uses less task memory than an array."""
    return space_separated_terms("text")


def _split_after_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a zero-copy array of all words, including their trailing spaces, and the word count of each text."""
    texts = texts.cast(pa.string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    splits = np.append(True, np.frombuffer(data, np.uint8) == ord(" "))
    splits[offsets] = True
    splits = np.flatnonzero(splits).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(splits) - 1, pa.py_buffer(splits), data
    ), np.diff(splits.searchsorted(offsets))


def _with_stems(words: Column) -> Column:
    """Append each word's prefix stems to the array, marked with a trailing ``*``."""

    def extract_stems(tokens: Column, length: int) -> Column:
        long_words = F.filter(tokens, lambda word: F.length(word) > length)
        return F.transform(
            long_words, lambda word: F.concat(F.substring(word, 1, length), F.lit("*"))
        )

    return bind(
        words,
        lambda tokens: F.concat(
            tokens, *(extract_stems(tokens, length) for length in STEM_LENGTHS)
        ),
    )


def _stem_words(words: pa.Array, length: int) -> pa.Array:
    """Compute the same stems as ``_with_stems`` in Arrow, with null for words that are too short."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "*", ""
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _portions(texts: pa.Array) -> Iterator[slice]:
    return slices_by_cost(
        pc.binary_length(texts).to_numpy().astype(np.int64), _BYTES_AT_ONCE
    )


def _deduplicate_examples(sample: DataFrame) -> DataFrame:
    """Keep one example per label and bottom-2 MinHash signature, so that near-duplicates are not overcounted."""
    signature = F.slice(
        F.sort_array(
            shingles(F.col("terms"), F.least(F.size("terms"), F.lit(5)), F.xxhash64)
        ),
        1,
        2,
    )
    rank = F.row_number().over(Window.partitionBy("family", "label").orderBy("doc_id"))
    tokenized = sample.select("doc_id", "label", terms("text").alias("terms"))
    # A space-separated string is half the shuffle size of an array.
    examples = tokenized.select(
        "doc_id",
        "label",
        F.array_join("terms", " ").alias("text"),
        signature.alias("family"),
    )
    return (
        examples.withColumn("rank", rank)
        .filter("rank = 1")
        .select("doc_id", "label", "text")
    )


def _compute_term_statistics(examples: DataFrame, toxic: int, clean: int) -> pa.Table:
    """Return G statistics for all terms, in descending order of document frequency.

    Column ``g_t_c`` is the statistic with the term removed from ``t`` toxic and ``c`` clean examples.
    """

    def compute_g(held_out_toxic: int, held_out_clean: int) -> Column:
        if not (toxic and clean):
            return F.lit(0.0)
        toxic_count = F.col("toxic") - held_out_toxic
        clean_count = F.greatest(F.col("clean") - held_out_clean, F.lit(0))
        term_rate = (toxic_count + clean_count) / (toxic + clean)
        g_statistic = 2 * sum(
            F.when(observed > 0, observed * F.log(observed / (total * rate))).otherwise(
                0.0
            )
            for doc_freq, total in ((toxic_count, toxic), (clean_count, clean))
            for observed, rate in (
                (doc_freq, term_rate),
                (total - doc_freq, 1 - term_rate),
            )
        )
        return F.when(
            toxic_count / toxic >= MIN_LIFT * clean_count / clean, g_statistic
        ).otherwise(0.0)

    g_columns = (
        compute_g(t, c).alias(f"g_{t}_{c}")
        for t, c in ((0, 0), (1, 0), (2, 0), (0, 1), (1, 1))
    )
    words = F.array_remove(F.split("words", " "), "")
    return (
        examples.select(
            "label", F.explode(F.array_distinct(_with_stems(words))).alias("term")
        )
        .groupBy("term")
        .agg(
            F.sum("label").alias("toxic"),
            F.sum(1 - F.col("label")).alias("clean"),
            F.count("*").alias("holders"),
        )
        .orderBy(F.desc("holders"), "term")
        .select("term", *g_columns)
        .toArrow()
    )


def _compute_term_weights(
    term_stats: pa.Table, max_markers: int
) -> tuple[TermSpace, list[np.ndarray]]:
    """Return the term space with every ``idf`` set to 1, and the leave-one-out term boosts for each label.

    Any rare word in a toxic text looks slightly toxic, so a non-marker term's first toxic example is not counted.
    """

    def get_g(held_out_toxic: int, held_out_clean: int) -> np.ndarray:
        return term_stats[f"g_{held_out_toxic}_{held_out_clean}"].to_numpy()

    g_stats = get_g(0, 0)
    top_terms = np.argsort(-g_stats, kind="stable")[
        : min(max_markers, np.count_nonzero(g_stats > 0))
    ]
    min_g = g_stats[top_terms[:MIN_MARKERS]].min(initial=MIN_G_STATISTIC)
    markers = top_terms[
        : max(MIN_MARKERS, np.count_nonzero(g_stats >= MIN_G_STATISTIC))
    ]
    order = np.append(markers, np.delete(np.arange(len(g_stats)), markers))

    def to_boosts(g_values: np.ndarray, selected_markers: np.ndarray) -> np.ndarray:
        boosts = np.interp(g_values, (0, MIN_G_STATISTIC), TERM_BOOSTS)
        boosts[selected_markers] = 1
        return np.append(boosts[order], TERM_BOOSTS[0])

    vocabulary = term_stats["term"].combine_chunks().cast(pa.string()).take(order)
    marker_terms = vocabulary[: len(markers)].to_pylist()
    space = TermSpace(
        vocabulary,
        marker_terms,
        to_boosts(get_g(1, 0), markers),
        np.ones(len(order) + 1),
    )
    return space, [
        to_boosts(get_g(1, 1), get_g(0, 1) >= min_g),
        to_boosts(get_g(2, 0), markers[get_g(1, 0)[markers] >= min_g]),
    ]


def _with_idf(documents: DataFrame, space: TermSpace) -> TermSpace:
    """Compute ``idf`` over the whole corpus as ``1 + ln((1 + document count) / (1 + document frequency))``.

    OOV terms cannot change the ranking of neighbours, so they are assigned a document frequency of 1.
    """
    vocab_size = len(space.vocabulary)

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last element holds the total document count.
        doc_freqs = np.zeros(vocab_size + 1, np.int64)
        for batch in batches:
            doc_freqs[vocab_size] += batch.num_rows
            for chunk in _portions(batch["words"]):
                _, term_ids, _ = shared().counts(batch["words"][chunk])
                np.add.at(doc_freqs, term_ids[term_ids < vocab_size], 1)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    with Shared(documents.sparkSession, space) as shared:
        freqs = documents.select(_joined_words().alias("words")).mapInArrow(
            count_doc_freqs, "term long, holders long"
        )
        freqs = freqs.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    counts = np.bincount(
        freqs["term"].to_numpy(), freqs["holders"].to_numpy(), vocab_size + 1
    )
    return space._replace(
        idf=1
        + np.log((1 + counts[vocab_size]) / (1 + np.append(counts[:vocab_size], 1)))
    )


def _vectorize_examples(sample: DataFrame, space: TermSpace) -> DataFrame:
    """Materialize each example's id, label, normalization factor, term ids, term frequencies and repeated terms."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in _portions(batch["words"])
        ):
            vectors, scales, counts = shared().scaled_vectors(rows["words"])
            is_repeated = counts > 1
            term_ids = vectors.terms.astype(np.int32)
            num_repeated = np.bincount(
                np.repeat(np.arange(len(rows)), vectors.sizes)[is_repeated],
                minlength=len(rows),
            )
            list_columns = {
                "terms": to_list_array(pa.array(term_ids), vectors.sizes),
                "counts": to_list_array(pa.array(counts), vectors.sizes),
                "exceptions": to_list_array(
                    pa.array(term_ids[is_repeated]), num_repeated
                ),
            }
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"],
                    "label": rows["label"],
                    "scale": scales,
                    **list_columns,
                }
            )

    schema = "doc_id long, label int, scale double, terms array<int>, counts array<int>, exceptions array<int>"
    with Shared(sample.sparkSession, space) as shared:
        return materialize(sample.mapInArrow(vectorize, schema), "example-vectors")


def _read_vector_batches(
    vectors: DataFrame, examples: pa.Table, space: TermSpace, order: np.ndarray
) -> VectorBatches:
    """Stream the materialized vectors in id order. Collecting them all would use more memory than the index itself."""
    ids, sizes, scales = (
        examples[name].to_numpy() for name in ("doc_id", "size", "scale")
    )

    def iter_batches() -> Iterator[SparseRows]:
        for chunk in slices_by_cost(sizes, _TERMS_PER_FETCH):
            fetched = (
                vectors.filter(F.col("doc_id").between(*ids[chunk][[0, -1]].tolist()))
                .toArrow()
                .sort_by("doc_id")
            )
            pa.default_memory_pool().release_unused()
            for batch in slices_by_cost(sizes[chunk], _TERMS_PER_FETCH // 16):
                (term_ids, lengths), (counts, _) = (
                    flatten(fetched[name][batch]) for name in ("terms", "counts")
                )
                weights = (
                    (1 + np.log(counts))
                    * space.factors(term_ids)
                    * scales[chunk][batch].repeat(lengths)
                )
                yield SparseRows(term_ids, weights, lengths)

    def count_doc_freqs(column: str) -> tuple[np.ndarray, np.ndarray]:
        """Count the examples with each term in ``column``, both overall and, for the lowest term ids, per block."""
        postings = with_blocks.select("block", F.explode(column).alias("term"))
        flat_index = F.when(F.col("term") < width, F.col("block")).otherwise(
            num_blocks
        ) * width + F.col("term")
        freqs = (
            postings.groupBy(flat_index.alias("cell"))
            .agg(F.count("*").cast("int").alias("count"))
            .toArrow()
        )
        counts = np.zeros(num_blocks * width + len(space.vocabulary), np.int32)
        counts[freqs["cell"].to_numpy()] = freqs["count"].to_numpy()
        by_block = counts[: num_blocks * width].reshape(num_blocks, width)
        totals = counts[num_blocks * width :]
        totals[:width] = by_block.sum(axis=0)
        return totals, by_block

    (num_blocks, block_size), width = block_shape(len(ids)), min(
        _TERMS_COUNTED_BY_BLOCK, len(space.vocabulary)
    )
    block_lookup = pa.table(
        {
            "doc_id": ids[order],
            "block": np.arange(len(ids), dtype=np.int32) // block_size,
        }
    )
    with_blocks = vectors.join(
        F.broadcast(vectors.sparkSession.createDataFrame(block_lookup)), "doc_id"
    )
    (doc_freqs, block_doc_freqs), (repeats, block_repeats) = count_doc_freqs(
        "terms"
    ), count_doc_freqs("exceptions")
    default_weights = DefaultWeights(
        space.factors, scales, 1 + np.log(_COMMON_TERM_FREQUENCIES)
    )
    return VectorBatches(
        iter_batches(),
        doc_freqs,
        default_weights,
        repeats,
        block_doc_freqs,
        block_repeats,
    )


def _cluster_term_lists(term_lists: pa.ChunkedArray) -> np.ndarray:
    """Assign cluster ids by spherical k-means, grouping similar term lists such as those in the same language."""
    term_ids, sizes = flatten(term_lists)
    clusters = np.zeros(len(sizes), np.intp)
    nonempty = np.flatnonzero(sizes)
    if not len(nonempty):
        return clusters
    term_ids, sizes, starts = (
        np.minimum(term_ids, _TERMS_COUNTED_BY_BLOCK),
        sizes[nonempty],
        start_offsets(sizes)[nonempty],
    )
    nearest = (
        np.argsort(np.argsort(np.add.reduceat(term_ids, starts) / sizes, kind="stable"))
        * _CLUSTERS
        // len(sizes)
    )
    for _ in range(8):
        assignments = nearest.astype(np.int8).repeat(sizes)
        centres = [
            np.bincount(term_ids[assignments == i], minlength=term_ids.max() + 1)
            for i in np.unique(nearest)
        ]
        # Give adjacent ids to clusters with similar top terms.
        centres.sort(
            key=lambda centre: np.median(
                np.argsort(-centre, kind="stable")[:_CLUSTERING_TERMS]
            )
        )
        unit_vectors = (
            (centre / np.linalg.norm(centre)).astype(np.float32) for centre in centres
        )
        nearest = np.argmax(
            [np.add.reduceat(vector[term_ids], starts) for vector in unit_vectors],
            axis=0,
        )
    clusters[nonempty] = nearest
    return clusters


def _index_examples(
    sample: DataFrame, space: TermSpace, neighbours: int
) -> ToxicityModel:
    """Build the uncalibrated model. The index clusters examples by their most common terms, then sorts by length."""
    vectors = _vectorize_examples(sample, space)
    vocab_size = len(space.vocabulary)
    non_markers = F.filter("terms", lambda term: term >= len(space.markers))
    size = F.size("terms").alias("size")
    top_terms = F.slice(non_markers, 1, _CLUSTERING_TERMS).alias("leading")
    examples = (
        vectors.select("doc_id", "label", "scale", size, top_terms)
        .toArrow()
        .sort_by("doc_id")
    )
    ids, labels, sizes = (
        examples[name].to_numpy() for name in ("doc_id", "label", "size")
    )
    clusters, examples = _cluster_term_lists(
        examples["leading"]
    ), examples.drop_columns("leading")
    # Alternate the sort direction so that lengths stay similar in blocks that span two clusters.
    order = np.lexsort((np.where(clusters % 2, -sizes, sizes), clusters))
    index = BlockMaxIndex(
        _read_vector_batches(vectors, examples, space, order),
        np.arange(len(ids)),
        vocab_size,
        order,
    )
    pa.default_memory_pool().release_unused()
    return ToxicityModel(space, index, ids, labels, neighbours)


def _fit_calibration(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit an isotonic regression of labels on votes by pooling adjacent violators, and return its breakpoints.

    A pseudo-observation at each end and Platt's label smoothing prevent small samples from producing a flat curve or
    a score of exactly 0 or 1.
    """
    votes = np.append(votes, [0, 1])
    labels = np.append(labels, [0, 1])
    num_toxic = labels.sum()
    targets = np.where(
        labels == 1,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (len(labels) - num_toxic + 2),
    )
    unique_votes, inverse, counts = np.unique(
        votes, return_inverse=True, return_counts=True
    )
    pools = []
    for max_vote, total, count in zip(
        unique_votes, np.bincount(inverse, targets), counts
    ):
        min_vote = max_vote
        while pools and pools[-1][2] / pools[-1][3] >= total / count:
            min_vote, _, prev_total, prev_count = pools.pop()
            total, count = total + prev_total, count + prev_count
        pools.append((min_vote, max_vote, total, count))
    return np.array(
        [(vote, total / count) for *bounds, total, count in pools for vote in bounds]
    ).T


def _prediction_column(
    spark: SparkSession, model: ToxicityModel, *columns: Column | str
) -> Column:
    shared = Shared(spark, model)

    @F.arrow_udf(_PREDICTION_SCHEMA)
    def nearest_examples(*arrays: pa.Array) -> pa.Array:
        return shared().judge(*arrays)

    return nearest_examples(*columns)


def _compute_leave_one_out_votes(
    sample: DataFrame, model: ToxicityModel, loo_boosts: list[np.ndarray]
) -> np.ndarray:
    """Return each example's leave-one-out vote in id order, using the term boosts in ``loo_boosts[label]``."""

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_model, boosts_by_label = shared()
        for batch in batches:
            for label, boosts in enumerate(boosts_by_label):
                rows = batch.filter(pc.equal(batch["label"], label))
                votes = task_model.judge(rows["words"], rows["doc_id"], boosts).field(
                    "vote"
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "vote": votes})

    with Shared(sample.sparkSession, (model, loo_boosts)) as shared:
        return (
            sample.mapInArrow(vote, "doc_id long, vote double")
            .toArrow()
            .sort_by("doc_id")["vote"]
            .to_numpy()
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    column: str = "toxic",
    neighbours: int = 9,
    max_examples: int = 32_768,
    max_markers: int = 2048,
) -> ToxicityModel:
    """Fit a model on a sample of at most ``max_examples`` documents that have a 0/1 label in ``labels[column]``.

    Every task loads the model, including the sample's full vocabulary. At most ``max_markers`` terms keep their full
    weight. Calibration uses leave-one-out votes, which also exclude each example's contribution to the term boosts.
    """
    sample = _deduplicate_examples(
        sample_labelled_documents(documents, labels, column, max_examples)
    )
    sample, counts = materialize_and_measure(
        sample, "examples", toxic=F.sum("label"), clean=F.sum(1 - F.col("label"))
    )
    sample = sample.withColumnRenamed("text", "words")
    space, loo_boosts = _compute_term_weights(
        _compute_term_statistics(sample, counts["toxic"], counts["clean"]), max_markers
    )
    with limit_arrow_batch_size(documents.sparkSession):
        space = _with_idf(documents, space)
        model = _index_examples(sample, space, neighbours)
        votes = _compute_leave_one_out_votes(sample, model, loo_boosts)
    return model._replace(calibration=_fit_calibration(votes, model.example_labels))


def _with_prediction(
    documents: DataFrame, model: ToxicityModel, **extra_cols: Column
) -> DataFrame:
    packed = pack(documents, words=_joined_words(), **extra_cols)
    return packed.select(
        "row",
        *extra_cols,
        _prediction_column(documents.sparkSession, model, "words").alias("verdict"),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the calibrated probability of label 1, and ``evidence``, the neighbours and their similarities.

    Each neighbour votes its label times its cosine similarity, weighted by inverse squared cosine distance. Ties go to
    the smaller id. A text that is null or shares no term with any example has no evidence and scores 0. Every row is
    scored, so duplicate rows get the same result and empty input gives empty output. The result is lazy and uses the
    least memory when evaluated inside ``limit_arrow_batch_size``.
    """
    return unpack(
        _with_prediction(documents, model).select("row", "verdict.*"),
        "score",
        "evidence",
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, with only the input columns.

    Scoring runs once, eagerly and in small Arrow batches, so downstream actions do not need to load the model.
    """
    toxic = _with_prediction(documents, model, identity=identity()).filter(
        F.col("verdict.score") >= threshold
    )
    packed = pack(documents, identity=identity())
    with limit_arrow_batch_size(documents.sparkSession):
        return unpack(
            join_results(
                packed,
                toxic.select("identity").distinct(),
                "identity",
                "left_anti",
                "toxic",
            )
        )
