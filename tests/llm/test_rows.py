"""Tests for joining results back to wide rows."""

import pytest
from pyspark.sql import functions as F

from skytally.llm import rows, sieve
from skytally.llm.decontamination import drop_contaminated
from skytally.llm.pii import find_personal_data
from skytally.llm.simhash import drop_near_duplicates
from tests.compare import assert_rows, collect_rows
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
@pytest.mark.parametrize(
    ("broadcast_bytes", "sieve_keys"), [(2**25, 100), (-1, 100), (-1, 0)]
)
def test_every_join_strategy_matches_plain_join(
    spark, monkeypatch, how, broadcast_bytes, sieve_keys
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(sieve, "MAX_KEYS", sieve_keys)
    wide_df = table(
        spark,
        [(key, "a", "b") for key in [*range(40), 3, 3, None]],
        "key long, number string, bitmap string",
    )
    results_df = table(
        spark, [(3, 1), (3, 2), (7, 3), (99, 4), (None, 5)], "key long, result int"
    )
    assert_rows(
        rows.join_results(wide_df, results_df, "key", how, "results"),
        collect_rows(wide_df.join(results_df, "key", how)),
    )


@pytest.mark.parametrize(
    ("max_bitmaps", "strays"), [(sieve.MAX_BITMAPS, 0.01), (1, 0.25)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, max_bitmaps, strays
):
    monkeypatch.setattr(sieve, "MAX_BITMAPS", max_bitmaps)
    candidates_df, unmatched_df = sieve.split_by_bloom_filter(
        spark.range(100_000), spark.range(0, 100_000, 10), "id", 10_000
    )
    assert unmatched_df.filter("id % 10 = 0").isEmpty()
    assert (
        100_000 - unmatched_df.count()
        == candidates_df.count()
        < 10_000 + strays * 90_000
    )


def test_operators_preserve_edge_case_rows_and_extra_columns_across_bloom_filter_split(
    spark, monkeypatch
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", -1)
    # The email address is synthetic.
    texts = [
        (1, None),
        (2, generate_text(1, 30)),
        (3, generate_text(1, 30)),
        (None, "ann@example.org"),
        (4, generate_text(2, 30)),
    ]
    texts.append(texts[1])
    corpus_df = with_conflicting_columns(documents(spark, texts))
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert_rows(deduplicated_df.select("doc_id"), [(1,), (2,), (None,), (4,)])
    assert_extra_columns_preserved(deduplicated_df)
    decontaminated_df = drop_contaminated(
        corpus_df,
        table(spark, [(1, generate_text(1, 12))], "item_id long, text string"),
    )
    assert_rows(decontaminated_df.select("doc_id"), [(1,), (None,), (4,)])
    span_counts_df = find_personal_data(corpus_df).select("doc_id", F.size("spans"))
    assert_rows(span_counts_df, [(1, 0), (2, 0), (2, 0), (3, 0), (None, 1), (4, 0)])
