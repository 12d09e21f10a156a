"""Tests for SimHash grouping, the pigeonring filter and connected components."""

import random

import numpy as np
import pytest

from skytally.llm import queries
from skytally.llm.components import connected_components
from skytally.llm.simhash import (
    Ring,
    drop_near_duplicates,
    link_fingerprints,
    find_near_duplicate_groups,
)
from tests.compare import assert_rows
from tests.llm.brute_force import fingerprint, hamming_groups
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)


def expected_groups(texts: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in texts]
    group_ids = {}
    for group in hamming_groups({bits for _, bits in fingerprints}, 4):
        group_ids |= dict.fromkeys(
            group,
            min(
                (i for i, bits in fingerprints if bits in group and i is not None),
                default=None,
            ),
        )
    return [(doc_id, bits, group_ids[bits]) for doc_id, bits in fingerprints]


def as_sets(rows: list) -> set[frozenset]:
    return {
        frozenset(node for node, label in rows if label == component_id)
        for component_id in {label for _, label in rows}
    }


def test_sample_groups_match_brute_force(spark, larger_sample_dir):
    expected = expected_groups(
        read_sample_rows(larger_sample_dir, "documents", "doc_id", "text")
    )
    assert_rows(
        queries.simhash_groups(spark, larger_sample_dir),
        [(i, f"{bits:016x}", group_id) for i, bits, group_id in expected],
    )


@pytest.mark.parametrize(
    "ring", [Ring(1, 0), Ring(5, 4), Ring(6, 4), Ring(7, 4), Ring(8, 4), Ring(9, 7)]
)
def test_every_pair_within_hamming_distance_passes_at_least_one_probe(ring):
    rng = random.Random(0)
    flipped_bits = [
        rng.sample(range(64), rng.randint(0, ring.distance)) for _ in range(20_000)
    ]
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in flipped_bits], np.uint64
    )
    passed = set()
    for start, mask in ring.probes():
        bucket = np.flatnonzero(differences.view(np.int64) & mask == 0)
        passed.update(
            bucket[ring.viable(differences[bucket], np.full(len(bucket), start))]
        )
    assert len(passed) == len(differences)


def test_chain_filter_prunes_nearly_all_pairs_sharing_only_one_segment():
    ring = Ring(5, 4)
    differences = np.random.default_rng(0).integers(2**63, size=100_000) & ~ring.mask(
        0, (0,)
    )
    assert (
        len(ring.viable(differences.view(np.uint64), np.zeros(len(differences), int)))
        < 5
    )
    assert [
        Ring.sized_for(count, 4).segments for count in (0, 10**6, 10**8, 3 * 10**10)
    ] == [5, 5, 6, 7]


@pytest.mark.parametrize("segments", [None, 7])
def test_tiled_linking_matches_brute_force_for_dense_cluster_and_long_chain(
    spark, segments
):
    rng = random.Random(3)
    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.choice([4] * 9 + [5])))
        )
    cluster = [
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(2, 5)))
        for _ in range(200)
    ]
    fingerprints = {bits - 2**63 for bits in chain + cluster}
    linked_df = link_fingerprints(
        table(spark, zip(fingerprints), "fingerprint long"),
        segments=segments,
        tile_side=16,
    )
    assert as_sets(linked_df.collect()) == {
        frozenset(group) for group in hamming_groups(fingerprints, 4) if len(group) > 1
    }


def test_connected_components_of_path_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(100)]
        + [(-1, -i) for i in range(2, 300)]
        + [(500, 500), (0, 1)]
    )
    component_rows = connected_components(
        table(spark, edges, "left long, right long")
    ).collect()
    assert as_sets(component_rows) == {
        frozenset(range(101)),
        frozenset(range(-299, 0)),
        frozenset([500]),
    }


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 70_000)
    unique_rows = [
        (1, None),
        (4, "One  Two"),
        (6, "É b"),
        (7, "é b"),
        (8, long_text),
        (8, "same id"),
        (None, "no id"),
    ]
    duplicate_rows = [
        (2, ""),
        (3, " \x0b\n"),
        (5, "one\ttwo"),
        (None, "one two"),
        (9, long_text + " more"),
        (4, "One  Two"),
    ]
    corpus_df = with_conflicting_columns(documents(spark, duplicate_rows + unique_rows))
    groups = [
        (i, bits % 2**64, group_id)
        for i, bits, group_id in find_near_duplicate_groups(corpus_df).collect()
    ]
    assert_rows(groups, expected_groups(duplicate_rows + unique_rows))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert_rows(deduplicated_df.select("doc_id", "text"), unique_rows)
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []
