"""Executor-side helpers for substring deduplication: anchor hashing and relative Lempel-Ziv factorization."""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Words = Sequence[str]


def find_anchor_runs(
    text: bytes, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the anchor, first window index and window count for each run of consecutive windows sharing an anchor.

    A window's anchor (its minimizer) is the minimum hash of its half-windows, so equal windows have equal anchors. A
    run whose anchor occurs at multiple positions may contain duplicate windows, so it is emitted twice.
    """
    hashes = np.fromiter(map(xxh64_intdigest, text.split()), np.uint64)
    if len(hashes) < window_size:
        return np.empty(0, np.int64), np.empty(0, np.int32), np.empty(0, np.int32)
    half = max(1, window_size // 2)
    half_hashes = sliding_window_view(hashes, half) @ np.cumprod(
        np.full(half, _HASH_MULTIPLIER)
    )
    positions = sliding_window_view(half_hashes, window_size - half + 1).argmin(
        axis=1
    ) + np.arange(len(hashes) - window_size + 1)
    anchors = half_hashes[positions].view(np.int64)
    ends = np.append(
        np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors)
    ).astype(np.int32)
    starts = np.append(np.int32(0), ends[:-1])
    repeats = 1 + (positions[starts] != positions[ends - 1])
    return (
        anchors[starts].repeat(repeats),
        starts.repeat(repeats),
        (ends - starts).repeat(repeats),
    )


class Factor(NamedTuple):
    """A match of ``length`` words between ``start`` in the target and ``source_start`` in block ``source``."""

    start: int
    length: int
    source: int
    source_start: int


def _sliding_windows(words: Words, window_size: int) -> Iterator[tuple]:
    return zip(*(words[offset:] for offset in range(window_size)))


def _common_prefix_length(left: Words, right: Words) -> int:
    mismatches = (
        i
        for i, (left_word, right_word) in enumerate(zip(left, right))
        if left_word != right_word
    )
    return next(mismatches, min(len(left), len(right)))


def long_factors(
    target: Words, references: Sequence[Words], window_size: int
) -> Iterator[Factor]:
    """Greedily factorize ``target`` against the reference blocks and its own prefix, which counts as the last block.

    Each factor is the longest match at its position; a position with no match of ``window_size`` words is a literal.
    A plain greedy parse would miss matches that span the end of a factor, so parsing resumes at the first window
    that crosses that boundary. The factors then cover exactly the windows that occur earlier.
    """
    blocks = [*references, target]
    target_windows = list(_sliding_windows(target, window_size))
    index: dict[tuple, list[tuple[int, int]]] = {key: [] for key in target_windows}
    for source, block in enumerate(blocks):
        for source_start, postings in enumerate(
            map(index.get, _sliding_windows(block, window_size))
        ):
            if postings is not None:
                postings.append((source, source_start))

    start = 0
    while start < len(target_windows):
        best, suffix = None, target[start:]
        for source, source_start in index[target_windows[start]]:
            if (source, source_start) == (len(references), start) or (
                best and best.length == len(suffix)
            ):
                break
            length = _common_prefix_length(suffix, blocks[source][source_start:])
            if best is None or length > best.length:
                best = Factor(start, length, source, source_start)
        if best:
            yield best
        start += best.length - window_size + 1 if best else 1
