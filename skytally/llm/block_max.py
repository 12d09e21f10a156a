"""An inverted index for exact top-k dot product search over sparse non-negative vectors.

The indexed vectors are split into blocks, and each block stores the maximum weight of each of its common terms.
All other weights are stored in short posting lists, which are scanned in full. The posting scores and block maxima
give an upper bound on a block's scores for a query. Only blocks that can still reach the k-th best score are scanned,
using weights quantized upward to one byte, and only the remaining candidates are scored exactly. See Ding and Suel,
"Faster top-k document retrieval using block-max indexes" (2011).
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from skytally.llm.arrays import TopK, expand_ranges, slices_by_cost, start_offsets

# Minimum block size. Larger blocks are used when needed to stay within MAX_BLOCKS.
BLOCK_SIZE = 64
MAX_BLOCKS = 64
# Number of terms whose weights are stored in a dense matrix per block. Affects performance only, not results.
COMMON_TERMS = 512
# With per-block term selection, blocks average at most this multiple of COMMON_TERMS.
_QUERY_TERM_BOOST = 2.5
# Reading a posting takes about as long as multiplying this many cells of a block.
_CELLS_PER_POSTING = 130
SCORE_DIGITS = 12
_MIN_SCORE = 10.0**-SCORE_DIGITS
_WEIGHT_STEPS = 255
_STEPS_PER_DEFAULT_WEIGHT = 30
# Scan a block if its bound exceeds this fraction of the k-th best score, or all its vectors might need exact scoring.
_NEAR_THRESHOLD_RATIO = 0.8
_CELLS_PER_BATCH = 2**23
_ENTRIES_PER_BATCH = 2**16
_POSTING_BYTES_AT_ONCE = 2**19


class SparseRows(NamedTuple):
    """Sparse vectors stored as each row's sorted terms and weights, concatenated, plus the entry count per row."""

    terms: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index into ``rows`` and the flat array position of every entry in the selected vectors."""
        return expand_ranges(start_offsets(self.sizes)[rows], self.sizes[rows])

    def take(self, rows: np.ndarray) -> "SparseRows":
        _, positions = self.entries(rows)
        return SparseRows(
            self.terms[positions], self.weights[positions], self.sizes[rows]
        )


class DefaultWeights(NamedTuple):
    """Implicit weights, computed in single precision as term factor times vector scale instead of being stored.

    For a block's common terms, the given ``multiples`` of a default weight are also implicit.
    """

    factors: Callable[[np.ndarray], np.ndarray]
    scales: np.ndarray
    multiples: np.ndarray = np.ones(1)

    def missed(
        self, vectors: SparseRows, rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return a mask of the entries with non-default weights. ``rows`` selects the scales for ``vectors``."""
        default_weights = self.factors(vectors.terms) * np.repeat(
            self.scales[rows], vectors.sizes
        )
        return default_weights.astype(np.float32) != vectors.weights.astype(np.float32)


class VectorBatches(NamedTuple):
    """A stream of vector batches, with each term's document frequency in ``holders``.

    Default weights (``usual``) require ``exceptions``, the number of vectors with a non-default weight per term. Both
    counts may also be given per block for the leading terms. Each block then selects its own common terms from these.
    """

    pieces: Iterable[SparseRows]
    holders: np.ndarray
    usual: DefaultWeights | None = None
    exceptions: np.ndarray | None = None
    block_holders: np.ndarray | None = None
    block_exceptions: np.ndarray | None = None


def block_shape(count: int) -> tuple[int, int]:
    """Return the number of blocks and the block size for an index of ``count`` vectors."""
    size = max(BLOCK_SIZE, -(-count // MAX_BLOCKS))
    return max(1, -(-count // size)), size


def _should_store_dense(block_doc_freqs: np.ndarray, size: int) -> np.ndarray:
    """Return a block-by-term mask of where a dense column is faster to read than postings.

    Assumes that queries resemble the indexed vectors.
    """
    doc_freqs = block_doc_freqs.sum(axis=0)
    savings = np.zeros(block_doc_freqs.shape, np.float32)
    for block in np.flatnonzero(block_doc_freqs.any(axis=1)):
        # The number of queries that scan a block is roughly the number that contain its most frequent terms.
        top_terms = np.argsort(-block_doc_freqs[block], kind="stable")[:9]
        savings[block] = block_doc_freqs[block] * np.minimum(
            doc_freqs / max(1, np.median(doc_freqs[top_terms])), 1
        )
    excluded_savings = np.sort(savings, axis=None)[::-1][
        int(_QUERY_TERM_BOOST * COMMON_TERMS * len(savings)) :
    ]
    return savings > excluded_savings.max(initial=size / _CELLS_PER_POSTING)


def _plan_layout(
    vectors: VectorBatches, num_blocks: int, size: int
) -> tuple[np.ndarray, ...]:
    """Return the common terms, their per-block dense mask, and each term's total and weighted posting counts."""
    posting_counts = vectors.holders.copy()
    weighted_counts = (vectors.exceptions if vectors.usual else vectors.holders).copy()
    if vectors.block_holders is None:
        common_terms = np.sort(
            np.argsort(-posting_counts, kind="stable")[:COMMON_TERMS]
        )
        is_dense, posting_counts[common_terms], weighted_counts[common_terms] = (
            np.ones((num_blocks, len(common_terms)), bool),
            0,
            0,
        )
    else:
        is_dense = _should_store_dense(vectors.block_holders, size)
        for counts, block_counts in (
            (posting_counts, vectors.block_holders),
            (weighted_counts, vectors.block_exceptions),
        ):
            counts[: is_dense.shape[1]] -= block_counts.sum(axis=0, where=is_dense)
        common_terms = np.flatnonzero(is_dense.any(axis=0))
        is_dense = is_dense[:, common_terms]
    return common_terms, is_dense, posting_counts, weighted_counts


class _Postings:
    """Preallocated posting lists, one per term, with the given lengths and entry fields. Offsets are in bytes."""

    def __init__(self, lengths: np.ndarray, **fields: np.dtype):
        self.entries = np.empty(lengths.sum(), list(fields.items()))
        self.offsets = np.zeros(
            len(lengths) + 1, np.int32 if self.entries.nbytes < 2**31 else np.int64
        )
        np.cumsum(lengths, out=self.offsets[1:])
        self.offsets *= self.entries.itemsize

    def lengths(self, terms: np.ndarray) -> np.ndarray:
        return (self.offsets[1:][terms] - self.offsets[terms]) // self.entries.itemsize

    def fill(
        self,
        cursors: np.ndarray,
        mask: np.ndarray,
        terms: np.ndarray,
        **fields: np.ndarray
    ) -> None:
        """Append the entries selected by ``mask`` and advance ``cursors``, the next write position for each term."""
        entries = np.flatnonzero(mask)[np.argsort(terms[mask], kind="stable")]
        terms = terms[entries]
        write_positions = (
            cursors[terms] + np.arange(len(terms)) - np.searchsorted(terms, terms)
        )
        for name, values in fields.items():
            self.entries[name][write_positions] = values[entries]
        np.add.at(cursors, terms, cursors.dtype.type(1))

    def read(self, queries: SparseRows) -> Iterator[tuple | None]:
        """Yield bounded chunks of (query entry indices, list lengths, postings), with ``None`` after each query."""
        # Viewing the lists as Arrow binary values lets one call concatenate many short lists.
        arrow_type = pa.binary() if self.offsets.itemsize == 4 else pa.large_binary()
        buffers = (self.offsets, self.entries)
        posting_lists = pa.Array.from_buffers(
            arrow_type, len(self.offsets) - 1, [None, *map(pa.py_buffer, buffers)]
        )
        lengths = self.lengths(queries.terms)
        matched_entries = np.flatnonzero(lengths > 0)
        terms = pa.array(queries.terms[matched_entries])
        lengths = lengths[matched_entries].astype(np.intp)
        batches = slices_by_cost(
            lengths * self.entries.itemsize, _POSTING_BYTES_AT_ONCE
        )
        batch = slice(0, 0)
        start = 0
        for query_end in np.searchsorted(
            matched_entries, np.cumsum(queries.sizes)
        ).tolist():
            while start < query_end:
                if start == batch.stop:
                    batch = next(batches)
                    postings = posting_lists.take(terms[batch]).buffers()[2]
                    postings = np.frombuffer(
                        postings, self.entries.dtype, lengths[batch].sum()
                    )
                end = min(query_end, batch.stop)
                size = lengths[start:end].sum()
                yield matched_entries[start:end], lengths[start:end], postings[:size]
                start, postings = end, postings[size:]
            yield None


def _kth_highest(values: np.ndarray, k: int) -> float:
    return float(np.partition(values, -k)[-k]) if len(values) >= k else 0.0


class BlockMaxIndex:
    """A block-max index that stores weights in single precision and sums them in double precision.

    Similar vectors should be adjacent in ``order`` to keep the bounds tight and the posting lists short.
    """

    def __init__(
        self,
        vectors: SparseRows | VectorBatches,
        ids: np.ndarray,
        term_count: int,
        order: np.ndarray | None = None,
    ):
        if isinstance(vectors, SparseRows):
            vectors = VectorBatches(
                [vectors], np.bincount(vectors.terms, minlength=term_count)
            )
        self.ids = ids
        self.order = np.arange(len(ids)) if order is None else order
        (self.blocks, self.size), self.usual = block_shape(len(ids)), vectors.usual
        self._allocate(*_plan_layout(vectors, self.blocks, self.size))
        cursors = [
            postings.offsets // postings.entries.itemsize
            for postings in (self.plain, self.weighted)
        ]
        positions = np.argsort(self.order)
        row_offset = 0
        exception_buffers = (bytearray(), bytearray())
        for batch in vectors.pieces:
            for row_slice in slices_by_cost(batch.sizes, _ENTRIES_PER_BATCH):
                rows = np.arange(row_slice.start, row_slice.stop)
                chunk, rows = batch.take(rows), row_offset + rows
                slots = self.slots[
                    np.repeat(positions[rows] // self.size, chunk.sizes),
                    self.columns[chunk.terms],
                ]
                self._fill_common(
                    chunk, rows, positions[rows], slots, exception_buffers
                )
                self._fill_postings(chunk, rows, positions[rows], slots == 0, cursors)
            row_offset += len(batch.sizes)
        self.unusual_cells, self.unusual_weights = map(
            np.frombuffer, exception_buffers, (np.int64, np.float32)
        )
        self.maxima = np.zeros((len(self.factors), self.blocks), np.float32)
        for block, steps in enumerate(self.steps):
            columns, quantized = self._block(block)
            self.maxima[columns, block] = (quantized * steps[:, None]).max(axis=0)

    def _allocate(
        self,
        common_terms: np.ndarray,
        is_dense: np.ndarray,
        posting_counts: np.ndarray,
        weighted_counts: np.ndarray,
    ) -> None:
        """Allocate storage for the layout returned by ``_plan_layout``."""
        self.columns = np.full(
            len(posting_counts), -1, np.min_scalar_type(-1 - len(common_terms))
        )
        self.columns[common_terms] = np.arange(len(common_terms))
        self.factors = (
            self.usual.factors(common_terms)
            if self.usual
            else np.ones(len(common_terms))
        )
        # Each vector has one quantized weight slot per common term of its block. Other terms map to the empty slot 0.
        self.slots = np.pad(
            is_dense.cumsum(axis=1) * is_dense, ((0, 0), (0, 1))
        ).astype(self.columns.dtype, order="C")
        self.block_edges = np.append(0, is_dense.sum(axis=1).cumsum())
        self.block_columns = np.nonzero(is_dense)[1].astype(self.columns.dtype)
        self.runs = np.append(0, (1 + is_dense.sum(axis=1)).repeat(self.size).cumsum())
        self.mean_blocks = np.arange(self.blocks) @ is_dense / is_dense.sum(axis=0)
        # A common term's weight is at most its quantized value (``ceilings``) * term factor * vector step size.
        # ``slack`` is the L2 norm of a vector's quantization error. Quantized values with an entry in ``multiples``
        # decode to the exact weight; all other weights are stored explicitly.
        self.ceilings = np.zeros(self.runs[-1], np.uint8)
        self.steps, self.slack = (
            np.zeros((self.blocks, self.size), np.float32) for _ in range(2)
        )
        self.scales, self.multiples = np.ones(self.blocks * self.size), np.append(
            0, np.full(_WEIGHT_STEPS, np.nan)
        )
        if self.usual:
            self.scales[: len(self.ids)] = self.usual.scales[self.order]
            quantized = np.ceil(
                self.usual.multiples * _STEPS_PER_DEFAULT_WEIGHT
            ).astype(int)
            self.multiples[quantized[quantized < _WEIGHT_STEPS]] = self.usual.multiples[
                quantized < _WEIGHT_STEPS
            ]
        position_dtype = np.min_scalar_type(len(self.ids))
        self.plain = _Postings(posting_counts - weighted_counts, place=position_dtype)
        self.weighted = _Postings(
            weighted_counts, place=position_dtype, weight=np.float32
        )

    def _block(self, block: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices of a block's common terms and their quantized weights for each vector."""
        quantized = self.ceilings[
            self.runs[block * self.size] : self.runs[(block + 1) * self.size]
        ]
        return (
            self.block_columns[slice(*self.block_edges[block : block + 2])],
            quantized.reshape(self.size, -1)[:, 1:],
        )

    def _fill_common(
        self,
        vectors: SparseRows,
        rows: np.ndarray,
        positions: np.ndarray,
        slots: np.ndarray,
        exception_buffers: tuple,
    ) -> None:
        """Quantize and store the entries with dense ``slots`` for the next ``rows``, at their index ``positions``."""
        entries = np.flatnonzero((slots > 0) & (vectors.weights > 0))
        row_indices = np.repeat(np.arange(len(rows)), vectors.sizes)[entries]
        columns = self.columns[vectors.terms[entries]]
        weights = vectors.weights[entries].astype(np.float32)
        factors = self.factors[columns]
        scales = self.scales[positions]
        steps = (
            scales / _STEPS_PER_DEFAULT_WEIGHT
            if self.usual
            else np.full(len(rows), _MIN_SCORE)
        )
        np.maximum.at(steps, row_indices, weights / factors / _WEIGHT_STEPS)
        # Keep rounding error from pushing an exact step count to the next level; the search allows for this tolerance.
        quantized = np.ceil(
            weights / factors / steps[row_indices] * (1 - 2.0**-23)
        ).astype(np.intp)
        is_exception = (
            self.multiples[quantized] * factors * scales[row_indices]
        ).astype(np.float32) != weights
        unreserved_levels = np.flatnonzero(np.isnan(self.multiples))
        quantized[is_exception] = unreserved_levels[
            np.searchsorted(unreserved_levels, quantized[is_exception])
        ]
        exception_buffers[0].extend(
            rows[row_indices[is_exception]] * len(self.factors) + columns[is_exception]
        )
        exception_buffers[1].extend(weights[is_exception])
        self.ceilings[self.runs[positions][row_indices] + slots[entries]] = quantized
        errors = quantized * factors * steps[row_indices] - weights
        self.steps.flat[positions], self.slack.flat[positions] = steps, np.sqrt(
            np.bincount(row_indices, errors**2, len(rows))
        )

    def _fill_postings(
        self,
        vectors: SparseRows,
        rows: np.ndarray,
        positions: np.ndarray,
        is_sparse: np.ndarray,
        cursors: list,
    ) -> None:
        """Append the sparse entries to the posting lists, omitting default weights for terms with plain postings."""
        is_plain = is_sparse & (self.plain.lengths(vectors.terms) > 0)
        positions = np.repeat(positions, vectors.sizes)
        if self.usual:
            is_plain &= ~self.usual.missed(vectors, rows)
        self.plain.fill(cursors[0], is_plain, vectors.terms, place=positions)
        self.weighted.fill(
            cursors[1],
            is_sparse & ~is_plain,
            vectors.terms,
            place=positions,
            weight=vectors.weights,
        )

    def _common_part(self, queries: SparseRows) -> SparseRows:
        """Return the query entries whose term is common in any block, with terms mapped to column indices."""
        columns = self.columns[queries.terms]
        entries = np.flatnonzero(columns >= 0)
        sizes = np.diff(np.searchsorted(entries, np.cumsum(queries.sizes)), prepend=0)
        return SparseRows(
            columns[entries].astype(np.intp),
            queries.weights[entries].astype(np.float64),
            sizes,
        )

    def _score_postings(
        self, queries: SparseRows, shortlist: "_Shortlist | None" = None
    ) -> list[tuple]:
        """Return each query's candidate positions and posting scores. Without ``shortlist``, return all positions."""
        # Weights derived from unpickled arrays can carry a copy of their dtype, which makes ``add.at`` much slower.
        query_weights = queries.weights.astype(np.float64)
        factors = (
            self.usual.factors(queries.terms).astype(np.float64) if self.usual else 1
        )
        plain_reader = self.plain.read(queries)
        weighted_reader = self.weighted.read(queries)
        scaled_weights = query_weights * factors
        # Process one query at a time so that its scores stay in the CPU cache.
        scores = np.empty(len(self.scales))
        is_candidate = np.zeros(len(self.scales), bool)
        results = []
        for query in range(len(queries.sizes)):
            scores.fill(0)
            plain_chunks = list(iter(plain_reader.__next__, None))
            for entries, lengths, postings in plain_chunks:
                np.add.at(
                    scores,
                    postings["place"].astype(np.intp),
                    scaled_weights[entries].repeat(lengths),
                )
            scores *= self.scales
            for entries, lengths, postings in iter(weighted_reader.__next__, None):
                products = query_weights[entries].repeat(lengths)
                products *= postings["weight"]
                np.add.at(scores, postings["place"].astype(np.intp), products)
            candidates = (
                shortlist.places(query, scores)
                if shortlist
                else np.arange(len(self.ids))
            )
            # For candidates only, round the default weights to single precision to match the stored weights.
            is_candidate[candidates] = True
            for entries, lengths, postings in plain_chunks:
                hits = is_candidate.take(postings["place"], mode="wrap").nonzero()[0]
                entries = entries[lengths.cumsum().searchsorted(hits, "right")]
                positions = postings["place"][hits]
                default_weights = (
                    factors[entries] * self.scales.take(positions)
                ).astype(np.float64)
                np.add.at(
                    scores,
                    positions,
                    query_weights[entries]
                    * (default_weights.astype(np.float32) - default_weights),
                )
            is_candidate[candidates] = False
            results.append((candidates, scores[candidates]))
        return results

    def _score_blocks(
        self, query_matrix: np.ndarray, query_indices: np.ndarray, block: int
    ) -> np.ndarray:
        """Return upper bounds on the common-term scores of a block's vectors for the selected queries."""
        columns, quantized = self._block(block)
        query_weights = query_matrix.take(columns, axis=0)
        use_all_queries = len(query_indices) > 0.9 * query_matrix.shape[1]
        if not use_all_queries:
            query_weights = query_weights.take(query_indices, axis=1)
        active_terms = np.flatnonzero(
            query_weights @ np.ones(query_weights.shape[1], np.float32)
        )
        if len(active_terms) < len(columns) / 2:
            query_weights = query_weights[active_terms]
            quantized = quantized[:, active_terms]
        upper_bounds = query_weights.T @ quantized.astype(np.float32).T
        upper_bounds *= self.steps[block]
        return (
            upper_bounds[query_indices]
            if len(query_indices) < len(upper_bounds)
            else upper_bounds
        )

    def _score_common(
        self, columns: np.ndarray, query_weights: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return one query's exact common-term scores for the vectors at ``positions``."""
        scores = np.zeros(len(positions))
        factors = self.factors[columns]
        batch_size = max(1, _ENTRIES_PER_BATCH // max(1, len(columns)))
        for start in range(0, len(positions), batch_size):
            batch = positions[start : start + batch_size]
            slots = self.slots.take(
                batch[:, None] // self.size * self.slots.shape[1] + columns
            )
            multiples = self.multiples.take(
                self.ceilings.take(self.runs[batch, None] + slots)
            )
            weights = (multiples * factors * self.scales[batch, None]).astype(
                np.float32
            )
            exception_indices = np.isnan(weights.ravel()).nonzero()[0]
            if len(exception_indices):
                row_indices, column_indices = np.divmod(exception_indices, len(columns))
                cells = self.unusual_cells.searchsorted(
                    self.order[batch[row_indices]] * len(self.factors)
                    + columns[column_indices]
                )
                weights.put(exception_indices, self.unusual_weights[cells])
            scores[start : start + batch_size] = np.add.reduce(
                weights * query_weights, axis=1
            )
        return scores

    def _search(self, queries: SparseRows, k: int, bounds_buffer: np.ndarray) -> TopK:
        common = self._common_part(queries)
        top_k = TopK(k, np.full(len(queries.sizes), _MIN_SCORE))
        positions, scores = zip(
            *self._score_postings(queries, _Shortlist(self, common, k, bounds_buffer))
        )
        for candidates, query_scores, end, size in zip(
            positions, scores, np.cumsum(common.sizes).tolist(), common.sizes.tolist()
        ):
            query_scores += self._score_common(
                common.terms[end - size : end],
                common.weights[end - size : end],
                candidates,
            )
        query_indices = np.repeat(np.arange(len(positions)), list(map(len, positions)))
        top_k.offer(
            query_indices,
            self.ids[self.order[np.concatenate(positions)]],
            np.concatenate(scores).round(SCORE_DIGITS),
        )
        return top_k

    def _batches(self, queries: SparseRows) -> list[np.ndarray]:
        """Split the non-empty queries into batches, grouping those likely to scan the same blocks."""
        non_empty = np.flatnonzero(queries.sizes)
        if not len(non_empty):
            return []
        query_indices, entries = expand_ranges(
            start_offsets(queries.sizes)[non_empty],
            np.minimum(queries.sizes[non_empty], 64),
        )
        columns = self.columns[queries.terms[entries]]
        query_indices, blocks = (
            query_indices[columns >= 0],
            self.mean_blocks[columns[columns >= 0]],
        )
        totals, counts = (
            np.bincount(query_indices, weights, len(non_empty))
            for weights in (blocks, None)
        )
        batch_size = max(
            1, _CELLS_PER_BATCH // max(MAX_BLOCKS * self.size, 2 * len(self.factors))
        )
        return np.array_split(
            non_empty[np.argsort(totals / np.maximum(counts, 1))],
            -(-len(non_empty) // batch_size),
        )

    def search(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of each query's top ``k`` vectors, by descending score and then ascending id.

        Scores are rounded to ``SCORE_DIGITS`` digits before comparison. If fewer than ``k`` vectors share a term with
        the query, its results are padded with id -1 and score 0.
        """
        ids = np.full((len(queries.sizes), k), -1)
        scores = np.zeros((len(queries.sizes), k))
        batches = self._batches(queries)
        bounds_buffer = np.empty(
            (max(map(len, batches), default=0), self.blocks, self.size), np.float32
        )
        for batch in batches:
            top_k = self._search(queries.take(batch), k, bounds_buffer)
            ranks = np.arange(len(top_k.queries)) - np.searchsorted(
                top_k.queries, top_k.queries
            )
            ids[batch[top_k.queries], ranks], scores[batch[top_k.queries], ranks] = (
                top_k.ids,
                top_k.scores,
            )
        return ids, scores


class _Shortlist:
    """Candidate pruning for a batch of queries, using single-precision score bounds.

    A block is scanned only for queries where its common terms alone could approach the top-k threshold. For all other
    queries, the block maxima provide the bound.
    """

    def __init__(
        self,
        index: BlockMaxIndex,
        common: SparseRows,
        k: int,
        bounds_buffer: np.ndarray,
    ):
        count = len(common.sizes)
        query_indices = np.repeat(np.arange(len(common.sizes)), common.sizes)
        self.index = index
        self.k = k
        self.most = bounds_buffer[:count]
        query_matrix = np.zeros((len(index.factors), count), np.float32)
        query_matrix.put(
            common.terms * count + query_indices,
            common.weights * index.factors[common.terms],
        )
        # Quantization inflates a score by at most the query's L2 norm times the vector's quantization error norm.
        self.lengths = np.sqrt(
            np.bincount(query_indices, common.weights**2, count)
        ).tolist()
        self.widest = index.slack.max(axis=1)
        self.starts = np.arange(index.blocks) * index.size
        # Scale scores down by more than the worst-case rounding error of summing this many terms in single precision.
        self.lowered = np.maximum(1 - (common.sizes + 16) * 2.0**-23, 0).tolist()
        self.unread = query_matrix.T @ index.maxima
        self._read_blocks(query_matrix)

    def _read_blocks(self, query_matrix: np.ndarray) -> None:
        top_bounds = np.zeros((len(self.most), self.k), np.float32)
        # Start with the blocks that rank first for some query, since they raise the pruning thresholds the most.
        top_block_counts = np.bincount(
            self.unread.argmax(axis=1), minlength=self.index.blocks
        )
        for block in np.lexsort((-self.unread.sum(axis=0), -top_block_counts)):
            should_scan = (
                self.unread[:, block] > top_bounds[:, 0] * _NEAR_THRESHOLD_RATIO
            )
            self.most[~should_scan, block], query_indices = 0, np.flatnonzero(
                should_scan
            )
            if len(query_indices):
                upper_bounds = self.index._score_blocks(
                    query_matrix, query_indices, block
                )
                self.most[query_indices, block], self.unread[query_indices, block] = (
                    upper_bounds,
                    0,
                )
                improved = np.flatnonzero(
                    upper_bounds.max(axis=1) > top_bounds[query_indices, 0]
                )
                query_indices = query_indices[improved]
                upper_bounds = upper_bounds[improved]
                top_bounds[query_indices] = np.partition(
                    np.hstack([top_bounds[query_indices], upper_bounds]), -self.k
                )[:, -self.k :]

    def _needed(
        self, query: int, upper_bounds: np.ndarray, error_norms: np.ndarray
    ) -> float:
        """Return the pruning threshold, given upper bounds and maximum quantization error norms of distinct vectors."""
        kth_lower_bound = _kth_highest(
            upper_bounds * self.lowered[query] - error_norms * self.lengths[query],
            self.k,
        )
        return max(kth_lower_bound - _MIN_SCORE, _MIN_SCORE / 4) * self.lowered[query]

    def places(self, query: int, posting_scores: np.ndarray) -> np.ndarray:
        """Return the positions of a query's top-k candidates, given its posting score at each position."""
        upper_bounds = posting_scores.astype(np.float32)
        unscanned_bounds = self.unread[query]
        size = self.index.size
        upper_bounds += self.most[query].ravel()
        block_maxima = np.maximum.reduceat(upper_bounds, self.starts)
        thresholds = self._needed(query, block_maxima, self.widest) - unscanned_bounds
        blocks = (block_maxima >= thresholds).nonzero()[0]
        candidates = (
            (upper_bounds.reshape(-1, size)[blocks] >= thresholds[blocks, None])
            .ravel()
            .nonzero()[0]
        )
        blocks = blocks[candidates // size]
        candidates = blocks * size + candidates % size
        upper_bounds = upper_bounds[candidates]
        candidates = candidates[
            upper_bounds + unscanned_bounds[blocks]
            >= self._needed(query, upper_bounds, self.index.slack.take(candidates))
        ]
        return candidates[candidates < len(self.index.ids)]
