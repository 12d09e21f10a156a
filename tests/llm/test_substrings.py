"""Tests for substring deduplication using relative Lempel-Ziv parsing."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm import queries, substrings
from skytally.llm.relative_lz import Factor, long_factors
from skytally.llm.substrings import find_duplicate_factors, remove_repeated_passages
from tests.compare import assert_rows
from tests.llm.brute_force import deduplicate_substrings, words
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

RESULT_COLUMNS = ["doc_id", "n_words", "n_removed", "kept_text"]


def expected_rows(texts: list[tuple], window: int) -> list[tuple]:
    deduplicated = deduplicate_substrings([text for _, text in texts], window)
    return [
        (i, len(words(text)), len(words(text)) - len(kept_words), " ".join(kept_words))
        for (i, text), kept_words in zip(texts, deduplicated)
    ]


def test_finds_match_spanning_two_greedy_factors():
    assert list(long_factors("abcdef", ["abcde", "def"], 3)) == [
        Factor(0, 5, 0, 0),
        Factor(3, 3, 1, 0),
    ]


@settings(database=None, deadline=None)
@given(
    st.text("ab", max_size=30),
    st.lists(st.text("ab", max_size=12), max_size=3),
    st.integers(1, 5),
)
def test_factors_cover_exactly_the_repeated_windows(target, references, window):
    covered = {
        factor.start + offset
        for factor in long_factors(target, references, window)
        for offset in range(factor.length)
    }
    expected = deduplicate_substrings(
        [" ".join(text) for text in (*references, target)], window
    )[-1]
    assert [
        letter for position, letter in enumerate(target) if position not in covered
    ] == expected


def test_sample_deduplication_matches_brute_force(spark, larger_sample_dir):
    expected = expected_rows(
        sorted(read_sample_rows(larger_sample_dir, "documents", "doc_id", "text")), 20
    )
    digests = [
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    ]
    assert_rows(queries.substring_dedup(spark, larger_sample_dir), digests)


@pytest.mark.parametrize(
    ("window", "block_windows", "vocabulary"),
    [(1, 3, 900), (6, 4, 3), (9, 256, 2), (20, 16, 50)],
)
def test_deduplication_of_frequent_passages_matches_brute_force(
    spark, monkeypatch, window, block_windows, vocabulary
):
    monkeypatch.setattr(substrings, "_SCOUTED_ONE_IN", 4)
    rng = random.Random(window)

    def sample_words(length: int) -> list[str]:
        return [f"w{rng.randrange(vocabulary)}" for _ in range(length)]

    passages = [
        sample_words(window),
        sample_words(window + 1),
        sample_words(60),
        sample_words(3) * 12,
        ["la"] * (window + 1),
    ]
    words_by_doc = [
        [
            *sample_words(9),
            *rng.choice(passages)[rng.randrange(3) :],
            *rng.choice(passages),
        ]
        for _ in range(150)
    ]
    texts = [
        *enumerate(map(" ".join, words_by_doc)),
        (200, "own " * (window + 1)),
        (201, "tick tock " * window),
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, reversed(texts)), window, block_windows
    )
    assert_rows(deduplicated_df.select(RESULT_COLUMNS), expected_rows(texts, window))


def test_factors_reference_identical_earlier_passages(spark):
    passage = generate_text(1, 300)
    texts = {
        1: f"a b {passage}",
        2: f"c {passage} d",
        3: f"{generate_text(2, 25)} {generate_text(2, 25)}",
        4: f"c {passage} d",
    }
    factors = find_duplicate_factors(documents(spark, texts.items())).collect()
    assert {factor.doc_id for factor in factors} == {2, 3, 4}
    for doc_id, start, end, source_id, source_start in factors:
        assert end - start >= 20 and (source_id, source_start) < (doc_id, start)
        assert (
            words(texts[doc_id])[start:end]
            == words(texts[source_id])[source_start:][: end - start]
        )


def test_removes_repeated_passages_from_edge_case_rows(spark):
    long_text = generate_text(1, 60_000)
    passage = generate_text(2, 30)
    whitespace_variant = passage.replace(" ", " \x0c\r\n")
    texts = [
        (1, None),
        (2, ""),
        (3, passage),
        (4, long_text),
        (5, f"x {long_text} y z"),
        (5, "b"),
        (None, whitespace_variant),
    ]
    deduplicated_df = remove_repeated_passages(
        with_conflicting_columns(documents(spark, [*texts, (3, passage)]))
    )
    assert_rows(
        deduplicated_df.select(RESULT_COLUMNS),
        [*expected_rows(texts, 20), (3, 30, 0, passage)],
    )
    assert_extra_columns_preserved(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
