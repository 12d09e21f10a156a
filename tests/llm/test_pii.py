"""Tests for PII detection. All addresses, numbers, handles and credentials here are fictional."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.pii import (
    Bootstrapping,
    discover_identifiers,
    find_personal_data,
    redact,
)
from tests.compare import assert_rows, get_physical_plan
from tests.llm.brute_force import PII_PATTERNS, find_pii_spans
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    *(
        "a.b@example.org",
        "x@y",
        "_@a.b_c@d.e",
        "10.0.0.1",
        "256.1.1.1",
        "0000000000001.2.3.4.5",
        "4111 1111 1111 1111",
    ),
    *("4111-1111-1111-1112", "+1 (555) 010-0199", "+30569309025904", "+44 20"),
    *("😀", "é", " ", " ", "\n", "-", ".", "7"),
]


def listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def known_spans(row) -> list[tuple]:
    return [tuple(span[:3]) for span in row.spans if span.kind in PII_PATTERNS]


@pytest.fixture(scope="module")
def contacts(spark):
    """Build a corpus where seed emails and three handles share the cue "reach me".

    Those handles also follow "ping", the only cue through which a fourth handle can be discovered.
    """
    mentions = [
        *(f"reach me user{i}@example.org" for i in range(12)),
        *(f"{cue} @handle_{i}" for i in range(3) for cue in ("Reach me:", "ping")),
        "ping @handle_3",
        "@handle_3",
        *(f"the 10.0.0.{i} the the the the the the the the" for i in range(12)),
        "the build-2024",
        *(f"release v10.{i}.beta" for i in range(12)),
        "release 10.1.2.3",
    ]
    return documents(
        spark,
        [
            (i, f"{generate_text(i, 9)} {text} {generate_text(-i, 1 + i)}")
            for i, text in enumerate(mentions)
        ],
    )


def test_sample_matches_brute_force_without_python_udfs(spark, larger_sample_dir):
    result_df = queries.personal_data_spans(spark, larger_sample_dir)
    expected = []
    for doc_id, text in read_sample_rows(
        larger_sample_dir, "documents", "doc_id", "text"
    ):
        spans = find_pii_spans(text)
        counts = [sum(span[0] == kind for span in spans) for kind in PII_PATTERNS]
        token_spans = [
            ("identifier", *match.span(1))
            for match in re.finditer(r'(?i)token = "(\w+)', text)
        ]
        all_spans = sorted(spans + token_spans, key=lambda span: span[1])
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(listed(spans).encode()).hexdigest(),
                listed(all_spans),
            )
        )
    assert_rows(result_df, expected)
    assert "Python" not in get_physical_plan(result_df)


def test_adjacent_and_overlapping_spans_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        (i, "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))))
        for i in range(1500)
    ]
    for row in find_personal_data(documents(spark, texts)).collect():
        assert known_spans(row) == find_pii_spans(row.text), row.text


def test_confidence_propagates_from_seeds_through_patterns_to_new_identifiers(
    spark, contacts
):
    initial, final = (
        discover_identifiers(contacts, Bootstrapping(iterations=count))
        for count in (1, 4)
    )
    assert {row.value for row in initial.identifiers.collect()} == {
        f"@handle_{i}" for i in range(3)
    }
    assert {row.cue for row in final.patterns.collect()} == {"me", "reach me", "ping"}
    confidence = dict(final.identifiers.collect())
    assert (
        set(confidence) == {f"@handle_{i}" for i in range(4)}
        and confidence["@handle_3"] < confidence["@handle_0"]
    )


def test_redacts_all_occurrences_of_discovered_identifiers(spark, contacts):
    redacted_df = find_personal_data(contacts).select(
        redact(F.col("text"), F.col("spans"))
    )
    text = " ".join(row[0] for row in redacted_df.collect())
    assert (
        "@" not in text
        and text.count("[PII]") == 33
        and "build-2024" in text
        and "v10.3.beta" in text
    )


def test_credentials_and_known_identifiers_seed_discovery_of_similar_values(spark):
    mentions = [
        *(
            'api_key = "k3y-aaa"',
            "PASSWORD: 'k3y-bbb'",
            '"token":"k3y-ccc"',
            "token = next_1",
            'token = "not_set"',
        ),
        *(f"bearer k3y-{letter * 3}" for letter in "abcd"),
        *(f"customer KD-100{i}" for i in range(4)),
        "invoice RE-2024",
    ]
    corpus = documents(
        spark,
        [
            (i, f"{generate_text(i, 9)} {text} {generate_text(-i, 1 + i)}")
            for i, text in enumerate(mentions)
        ],
    )
    known_ids_df = table(
        spark,
        [("KD-1000",), ("KD-1001",), ("KD-1002",), ("KD-1002",), (None,)],
        "value string",
    )
    rows = find_personal_data(
        corpus, Bootstrapping(iterations=1), known_ids_df
    ).collect()
    actual = [
        (row.text[span.start : span.end], span.confidence == 1)
        for row in rows
        for span in row.spans
    ]
    seeds = ["k3y-aaa", "k3y-bbb", "k3y-ccc"] * 2 + ["KD-1000", "KD-1001", "KD-1002"]
    assert_rows(
        actual,
        [*((value, True) for value in seeds), ("k3y-ddd", False), ("KD-1003", False)],
    )


def test_handles_edge_case_rows(spark):
    long_text = f"{'7' * 300_000} x {'a' * 300_000} @ {'b.' * 50_000} {'1 ' * 50_000}x me@example.org"
    texts = [
        (1, None),
        (2, ""),
        (None, "😀 1.2.3.4"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (3, "none"),
        (4, "a@b.c " * 20_000),
    ]
    result_df = find_personal_data(
        with_conflicting_columns(documents(spark, [*texts, (5, long_text)]))
    )
    expected = [(i, find_pii_spans(text)) for i, text in texts]
    expected.append((5, [("email", len(long_text) - 14, len(long_text))]))
    assert_rows(
        [(row.doc_id, known_spans(row)) for row in result_df.collect()], expected
    )
    assert_extra_columns_preserved(result_df, "spans")
    redacted_df = result_df.filter("doc_id < 3 or doc_id is null").select(
        redact(F.col("text"), F.col("spans"))
    )
    assert_rows(redacted_df, [(None,), ("",), ("😀 [PII]",)])


def test_empty_input_returns_no_rows(spark):
    assert find_personal_data(documents(spark, [])).collect() == []
