"""Temperature-based source mixing in pure Spark SQL.

A source's weight is its token share raised to an exponent between 0 (uniform weights) and 1 (original proportions).
The exponent is found by bisection. The weights then split a token budget into per-source quotas.

Each source is hash-partitioned into blocks. Each epoch reads a different permutation of the blocks and of the rows
within them, until the quota is reached. Only block totals are sorted per source, so a large source is never
concentrated in a single task, and the rows are shuffled once.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.llm.rows import materialize_lookup, pack, sum_preceding, unpack
from skytally.llm.text import words
from skytally.sources.workspace import materialize, materialize_and_measure

BLOCK_TOKENS = 2**14
MAX_BLOCKS = 2**16

# Each Spark job evaluates all possible midpoints for this many bisection steps.
_BISECTIONS_PER_JOB = 6
_BISECTION_JOBS = 4
_TOLERANCE = 1e-12


class _MixtureStats(NamedTuple):
    """Statistics for one exponent: the entropy of the weights in nats and the maximum weight-to-share ratio."""

    entropy: float
    boost: float


def estimate_token_count() -> Column:
    """Estimate the token count as the number of words in ``text`` plus one end-of-document token."""
    return F.size(words("text")) + 1


def _evaluate_exponents(
    shares: DataFrame, exponents: list[float]
) -> dict[float, _MixtureStats]:
    exponent = F.col("exponent")
    share = F.col("share")
    raw_weight = F.pow(share, exponent)
    entropy = F.log(F.sum(raw_weight)) - exponent * F.sum(
        raw_weight * F.log(share)
    ) / F.sum(raw_weight)
    grouped = shares.select(
        "share", F.explode(F.lit(exponents)).alias("exponent")
    ).groupBy("exponent")
    return {
        row[0]: _MixtureStats(*row[1:])
        for row in grouped.agg(
            entropy, F.max(raw_weight / share) / F.sum(raw_weight)
        ).collect()
    }


def _bisect_exponent(
    shares: DataFrame,
    predicate: Callable[[_MixtureStats], bool],
    safe: float,
    wanted: float,
) -> float:
    """Find the exponent closest to ``wanted`` that satisfies ``predicate``, which must be monotonic and true at ``safe``."""
    steps = 2**_BISECTIONS_PER_JOB
    for _ in range(_BISECTION_JOBS):
        stats = _evaluate_exponents(
            shares,
            [safe + (wanted - safe) * step / steps for step in range(1, steps + 1)],
        )
        if predicate(stats[wanted]):
            return wanted
        for _ in range(_BISECTIONS_PER_JOB):
            midpoint = (safe + wanted) / 2
            safe, wanted = (
                (midpoint, wanted) if predicate(stats[midpoint]) else (safe, midpoint)
            )
    return safe


def plan_mixture(
    totals: DataFrame,
    budget: float = 1.0,
    entropy: float | None = None,
    max_epochs: float | None = None,
) -> DataFrame:
    """Add ``share``, ``exponent``, ``weight`` and ``quota`` to a DataFrame of ``source`` and ``source_tokens``.

    ``budget`` is the number of tokens to sample, as a multiple of the corpus total. ``entropy`` is the target entropy,
    as a fraction of that of uniform weights. The largest exponent that meets it is used; without a target, the weights
    are as uniform as possible. The exponent is then raised as needed so that no source exceeds ``max_epochs`` epochs.
    """
    if budget <= 0 or not (entropy is None or 0 <= entropy <= 1):
        raise ValueError(
            "The budget must be positive, and the entropy between 0 and 1."
        )
    if max_epochs is not None and max_epochs < budget:
        raise ValueError("No mixture fills this budget within the repetition limit.")
    totals, corpus_stats = materialize_and_measure(
        totals, "sources", tokens=F.sum("source_tokens"), sources=F.count("*")
    )
    total_tokens = corpus_stats["tokens"] or 1
    shares = totals.withColumn("share", F.col("source_tokens") / total_tokens)

    exponent = 0.0
    if corpus_stats["sources"] and entropy is not None:
        min_entropy = entropy * math.log(corpus_stats["sources"]) - _TOLERANCE
        exponent = _bisect_exponent(
            shares, lambda stats: stats.entropy >= min_entropy, safe=0.0, wanted=1.0
        )
    if corpus_stats["sources"] and max_epochs is not None and exponent < 1:
        max_boost = max_epochs / budget + _TOLERANCE
        exponent = _bisect_exponent(
            shares, lambda stats: stats.boost <= max_boost, safe=1.0, wanted=exponent
        )

    raw_weight = F.pow("share", F.lit(exponent))
    weight = raw_weight / (shares.agg(F.sum(raw_weight)).first()[0] or 1.0)
    return shares.withColumns(
        {
            "exponent": F.lit(exponent),
            "weight": weight,
            "quota": F.round(weight * budget * total_tokens).cast("long"),
        }
    )


def _assign_blocks(df: DataFrame, plan: DataFrame) -> DataFrame:
    num_blocks = F.least(
        F.ceil(F.col("source_tokens") / BLOCK_TOKENS), F.lit(MAX_BLOCKS)
    )
    df = df.join(plan.select("source", num_blocks.alias("blocks")), "source")
    return df.withColumn("block", F.pmod("draw", "blocks")).drop("blocks")


def _schedule_block_reads(df: DataFrame, plan: DataFrame, seed: int) -> DataFrame:
    """Return one row per block and epoch to read, with the number of tokens already read from its source."""
    num_epochs = F.ceil(F.col("quota") / F.col("source_tokens")).cast("int")
    permutation = [F.xxhash64(F.lit(seed), "source", "epoch", "block"), "block"]
    start = F.col("epoch") * F.col("source_tokens") + sum_preceding(
        "tokens", ["source", "epoch"], permutation
    )
    return (
        _assign_blocks(df, plan)
        .groupBy("source", "block")
        .agg(F.sum("tokens").alias("tokens"))
        .join(plan.filter("quota > 0"), "source")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_epochs - 1)))
        .select(
            "source",
            "block",
            "epoch",
            "quota",
            F.col("weight").alias("source_weight"),
            start.alias("start"),
        )
        .filter(F.col("start") < F.col("quota"))
    )


def mix_sources(
    documents: DataFrame,
    budget: float = 1.0,
    entropy: float | None = None,
    max_epochs: float | None = None,
    source: ColumnOrName = "source",
    tokens: ColumnOrName | None = None,
    seed: int = 0,
    details: Sequence[str] = ("epoch", "tokens", "source_weight", "progress"),
) -> DataFrame:
    """Sample documents according to ``plan_mixture``, returning one row each time a document is sampled.

    Adds the columns named in ``details``. ``progress`` is the fraction of the source's quota consumed at the
    document's midpoint. When sorted by ``progress``, every contiguous range of the result has the planned weights. Each
    source meets its quota to within half a document, and all of its rows are sampled before any is repeated.

    ``tokens`` defaults to ``estimate_token_count``; null or non-positive counts are treated as 1. Rows with a null
    source form a single source. Duplicate rows are sampled separately, sampling is deterministic for a given seed, and
    empty input gives empty output.
    """
    token_count = F.greatest(
        as_column(estimate_token_count() if tokens is None else tokens).cast("long"),
        F.lit(1),
    )
    # Wrap the source in a struct to make the join key null-safe.
    packed = pack(
        documents, source=F.struct(as_column(source).alias("name")), tokens=token_count
    )
    packed = packed.withColumn("draw", F.xxhash64(F.lit(seed), "row.doc_id", "tokens"))
    token_counts = materialize(packed.drop("row"), "token-counts")
    totals = token_counts.groupBy("source").agg(F.sum("tokens").alias("source_tokens"))
    name_bytes = F.octet_length(F.col("source").cast("string"))
    plan = materialize_lookup(
        plan_mixture(totals, budget, entropy, max_epochs), "mixture", name_bytes
    )
    schedule = materialize_lookup(
        _schedule_block_reads(token_counts, plan, seed), "block-visits", name_bytes
    )

    offset_in_block = sum_preceding(
        "tokens",
        ["source", "block", "epoch"],
        [F.xxhash64("draw", "epoch"), "row.doc_id"],
    )
    midpoint = F.col("start") + offset_in_block + F.col("tokens") / 2
    sampled = (
        _assign_blocks(packed, plan)
        .join(schedule, ["source", "block"])
        .withColumn("progress", midpoint / F.col("quota"))
    )
    return unpack(sampled.filter("progress <= 1"), *details)
