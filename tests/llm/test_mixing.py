"""Tests for temperature-based source mixing."""

import math
from collections import Counter

import pytest

from skytally.llm import queries
from skytally.llm.mixing import mix_sources, plan_mixture
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    read_sample_rows,
    table,
    with_conflicting_columns,
)

TOTALS = [("web", 9000), ("books", 900), ("code", 100)]
SCHEMA = "doc_id long, text string, source string"


def collect_mixing_plan(spark, **targets) -> dict:
    plan = plan_mixture(
        table(spark, TOTALS, "source string, source_tokens long"), **targets
    )
    return {row.source: row for row in plan.collect()}


def test_exponent_meets_target_entropy(spark):
    plan = collect_mixing_plan(spark, entropy=0.8)
    assert -sum(
        row.weight * math.log(row.weight, 3) for row in plan.values()
    ) == pytest.approx(0.8, abs=1e-6)
    assert plan["web"].weight / plan["books"].weight == pytest.approx(
        10 ** plan["web"].exponent
    )
    assert sum(row.weight for row in plan.values()) == pytest.approx(1)


@pytest.mark.parametrize("entropy", [None, 0.99])
def test_max_epochs_takes_precedence_over_entropy(spark, entropy):
    assert (
        collect_mixing_plan(spark, budget=2.0, entropy=entropy, max_epochs=5.0)[
            "code"
        ].quota
        == 500
    )


def test_proportional_uniform_and_infeasible_targets(spark):
    assert {
        name: row.quota for name, row in collect_mixing_plan(spark, entropy=0.1).items()
    } == dict(TOTALS)
    assert {row.quota for row in collect_mixing_plan(spark, budget=0.3).values()} == {
        1000
    }
    with pytest.raises(ValueError, match="repetition limit"):
        collect_mixing_plan(spark, budget=3.0, max_epochs=2.0)


def test_quotas_are_met_by_full_epochs_and_one_partial_epoch(spark):
    rows = [
        (i, "web" if i % 20 else "rare" if i % 100 else None, 100 + i % 7 * 50)
        for i in range(4000)
    ]
    corpus = table(spark, rows, "doc_id long, source string, length long")
    mixed_df = mix_sources(corpus, budget=0.6, tokens="length")
    sampled_rows = mixed_df.collect()
    quota = 0.2 * sum(length for _, _, length in rows)
    for source in ("web", "rare", None):
        source_rows = sorted(
            (row for row in sampled_rows if row.source == source),
            key=lambda row: row.progress,
        )
        assert abs(sum(row.tokens for row in source_rows) - quota) <= 201
        assert (
            abs(
                sum(row.tokens for row in source_rows if row.progress <= 0.5)
                - quota / 2
            )
            <= 201
        )
        counts_by_doc = Counter(row.doc_id for row in source_rows)
        sample_counts = [
            counts_by_doc[doc_id] for doc_id, name, _ in rows if name == source
        ]
        assert max(sample_counts) - min(sample_counts) <= 1
    epoch_0_ids, epoch_1_ids = (
        [row.doc_id for row in source_rows if row.epoch == epoch] for epoch in (0, 1)
    )
    assert epoch_0_ids != epoch_1_ids and sorted(epoch_0_ids) == sorted(epoch_1_ids)
    assert_rows(
        mix_sources(corpus.repartition(7), budget=0.6, tokens="length"), mixed_df
    )
    assert set(
        mix_sources(corpus, budget=0.6, tokens="length", seed=1).collect()
    ) != set(sampled_rows)


def test_sample_fills_token_budget_without_python_udfs(spark, larger_sample_dir):
    mixed_df = queries.temperature_mixture(spark, larger_sample_dir)
    total_tokens = sum(
        len(text.split()) + 1
        for (text,) in read_sample_rows(larger_sample_dir, "documents", "text")
    )
    assert sum(row.tokens for row in mixed_df.collect()) == total_tokens
    assert "Python" not in get_physical_plan(mixed_df)


def test_balanced_sources_keep_each_document_once(spark, larger_sample_dir):
    mixed_df = queries.temperature_mixture(spark, larger_sample_dir)
    assert_rows(
        mixed_df.select("doc_id"),
        read_sample_rows(larger_sample_dir, "documents", "doc_id"),
    )


def test_edge_case_rows_are_sampled_once_with_proportional_weights(spark):
    edge_case_rows = [
        (None, None, None),
        (1, "", ""),
        (2, "word " * 100_000, "a"),
        *[(3, "b c", "a")] * 3,
    ]
    mixed_df = mix_sources(
        with_conflicting_columns(table(spark, edge_case_rows, SCHEMA)), entropy=0.0
    )
    assert_rows(mixed_df.select("doc_id", "text", "source"), edge_case_rows)
    assert_extra_columns_preserved(mixed_df, "epoch", "tokens")


@pytest.mark.parametrize("rows", [[], [(1, "only one", "a")]])
def test_empty_or_single_source_input_is_unchanged(spark, rows):
    assert_rows(
        mix_sources(
            table(spark, rows, SCHEMA), entropy=0.9, max_epochs=2.0, details=()
        ),
        rows,
    )
