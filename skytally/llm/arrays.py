"""Small numpy helpers for the ragged arrays that tasks work on."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def flatten(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of a column of lists, one list after the other, and the length of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(
        zero_copy_only=False
    ), lists.value_lengths().to_numpy().astype(np.int64)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each list begins among the flattened values."""
    return np.cumsum(lengths) - lengths


def to_list_array(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """The reverse of ``flatten``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """A column of structs with the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For every position inside the given ranges, the number of its range and the position."""
    owners = np.repeat(np.arange(len(lengths)), lengths)
    return owners, np.arange(len(owners)) + np.repeat(
        starts - start_offsets(lengths), lengths
    )


def slices_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices that cover all items, each costing at most ``limit`` or holding a single item."""
    totals, start = np.cumsum(costs), 0
    while start < len(costs):
        end = max(
            start + 1,
            int(
                np.searchsorted(
                    totals, totals[start] - costs[start] + limit, side="right"
                )
            ),
        )
        yield slice(start, end)
        start = end


class TopK:
    """The ``k`` highest scores seen so far for each of several queries. Of equal scores the smaller id wins."""

    def __init__(self, k: int, floors: np.ndarray):
        """``floors`` holds, per query, a score below which nothing is of interest. It rises as scores come in."""
        self.k = k
        self.floors = floors.copy()
        self._floor_ids = np.full(len(floors), np.iinfo(np.int64).max)
        self.queries = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int64)
        self.scores = floors[:0]

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in more scores. The kept ones stay sorted by query and then from best to worst."""
        floors = self.floors[queries]
        wanted = (scores > floors) | (scores == floors) & (
            ids <= self._floor_ids[queries]
        )
        if not wanted.any():
            return
        queries = np.append(self.queries, queries[wanted])
        ids = np.append(self.ids, ids[wanted])
        scores = np.append(self.scores, scores[wanted])
        order = np.lexsort((ids, -scores, queries))
        ranks = np.arange(len(order)) - np.searchsorted(queries[order], queries[order])
        kept = order[ranks < self.k]
        last = order[ranks == self.k - 1]
        self.queries, self.ids, self.scores = queries[kept], ids[kept], scores[kept]
        self.floors[queries[last]], self._floor_ids[queries[last]] = (
            scores[last],
            ids[last],
        )
