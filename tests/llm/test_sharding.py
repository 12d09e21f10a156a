"""Tests for Hilbert curve sharding."""

import itertools
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards_in_ranges,
    write_shards,
)
from tests.compare import assert_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string, year double"


def assert_contiguous_slots(rows: list) -> None:
    rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    for _, shard_rows in itertools.groupby(rows, lambda row: row.shard):
        slots = [row.slot for row in shard_rows]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(list(cells.T), bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_sample_shards_are_balanced_by_byte_size(spark, larger_sample_dir):
    rows = queries.hilbert_sharding(spark, larger_sample_dir).collect()
    texts = [
        (i, text.encode())
        for i, text in read_sample_rows(
            larger_sample_dir, "documents", "doc_id", "text"
        )
    ]
    assert_rows(
        [row[:3] for row in rows],
        [(i, len(text) + 1, zlib.crc32(text)) for i, text in texts],
    )
    assert_contiguous_slots(rows)
    shard_sizes = [
        sum(row.size for row in rows if row.shard == shard) for shard in range(8)
    ]
    assert max(abs(size - sum(shard_sizes) / 8) for size in shard_sizes) <= max(
        row.size for row in rows
    )


def test_rows_in_single_cell_are_split_evenly_across_shards(spark):
    rows = assign_hilbert_shards(
        table(spark, [(i, "same", "en", 1.0) for i in range(103)], SCHEMA), ["lang"], 4
    ).collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [25, 26, 26, 26]


def test_assigns_shards_to_all_edge_case_rows(spark):
    edge_case_rows = [
        (None, None, None, None),
        (1, "", "é", np.nan),
        (2, "x" * 500_000, "", -1.0),
        *[(3, "a", "b", 2.0)] * 3,
    ]
    sharded_df = assign_hilbert_shards(
        with_conflicting_columns(table(spark, edge_case_rows, SCHEMA)),
        ["lang", "year"],
        3,
    )
    assert_rows(sharded_df.select("doc_id", "text", "lang", "year"), edge_case_rows)
    assert_contiguous_slots(sharded_df.collect())
    assert_extra_columns_preserved(sharded_df, "run", "shard")


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_empty_or_all_null_dimension_preserves_row_count(spark, rows):
    assert assign_hilbert_shards(
        table(spark, rows, SCHEMA), ["lang"], 2
    ).toArrow().num_rows == len(rows)


def test_range_filter_on_either_dimension_prunes_most_files(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, "text", f"l{rng.randrange(100):02}", rng.uniform(0, 100))
        for i in range(2000)
    ]
    sharded_df = assign_hilbert_shards(
        table(spark, rows, SCHEMA), ["lang", "year"], 4, runs_per_shard=8
    )
    write_shards(sharded_df, str(tmp_path / "shards"), ["lang", "year"])
    for column, column_index, low, high in [
        ("lang", 2, "l10", "l19"),
        ("year", 3, 60.0, 70.0),
        ("year", 3, 200.0, 300.0),
    ]:
        filtered_df = read_shards_in_ranges(
            spark, str(tmp_path / "shards"), {column: (low, high)}
        )
        assert_rows(
            filtered_df.select("doc_id"),
            [row[:1] for row in rows if low <= row[column_index] <= high],
        )
        assert len(filtered_df.inputFiles()) <= 16


def test_task_needs_only_one_python_worker(spark):
    sharded_df = assign_hilbert_shards(
        table(spark, [(i, "a" * i) for i in range(20)], "doc_id long, text string"),
        ["text"],
        2,
    )
    assert (
        sharded_df._jdf.queryExecution().executedPlan().toString().count("EvalPython")
        == 1
    )
