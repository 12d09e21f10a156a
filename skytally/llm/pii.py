"""PII detection by bootstrapping from rule-based matches, in pure Spark SQL.

The seeds are email addresses, IP addresses, card numbers, phone numbers, credential values, and any identifiers
supplied by the caller. The one or two words before or after a mention are its lexical patterns, such as
``reach me ___``. Confidence propagates over a bipartite graph of patterns and distinct identifiers: a pattern is
scored by the identifiers it matches, and an identifier by its accepted patterns. Discovered identifiers provide
discounted evidence for further patterns in the next iteration.

See Agichtein and Gravano, "Snowball" (2000), and Pantel and Pennacchiotti, "Espresso" (2006).
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.mentions import KINDS, UNKNOWN_KIND, find_mentions
from skytally.llm.rows import identity, join_results, materialize_lookup, pack, unpack
from skytally.llm.text import bind, joined, merge_spans, shingles, terms
from skytally.sources.workspace import materialize


class Bootstrapping(NamedTuple):
    """Settings that control which patterns bootstrapping accepts.

    A pattern needs ``min_support`` distinct known identifiers and a confidence of at least ``min_confidence``. At
    least ``min_specificity`` of its occurrences in the corpus must be adjacent to an identifier, which filters out
    generic words. ``trust`` caps the confidence of a discovered identifier relative to a seed.
    """

    min_support: int = 3
    min_specificity: float = 0.2
    min_confidence: float = 0.5
    trust: float = 0.9
    iterations: int = 4


class DiscoveryResult(NamedTuple):
    """The accepted ``patterns`` and the non-seed ``identifiers`` they discovered, each with a confidence score."""

    patterns: DataFrame
    identifiers: DataFrame


_PATTERN_KEY = ["side", "cue"]


def _find_mentions_with_seed_flag(
    documents: DataFrame, known_identifiers: DataFrame | None
) -> DataFrame:
    """Return mentions with a boolean ``seed`` column. A credential value is a seed everywhere it occurs."""
    mentions = materialize(find_mentions(documents), "mentions")
    values = mentions.filter("credential").select("value")
    if known_identifiers is not None:
        values = values.union(known_identifiers.select(F.col("value").cast("string")))
    seed_lookup = materialize_lookup(
        values.distinct().withColumn("listed", F.lit(True)),
        "seeds",
        F.octet_length("value"),
    )
    is_seed = (F.col("kind") != UNKNOWN_KIND) | F.isnotnull("listed")
    return mentions.join(seed_lookup, "value", "left").withColumn("seed", is_seed)


def _extract_pattern_occurrences(mentions: DataFrame) -> DataFrame:
    """Return one row per mention and pattern, with the ``cue`` words and the ``side`` of the mention they are on."""
    context = mentions.withColumns({side: terms(side) for side in ("before", "after")})
    patterns = (
        F.struct(
            F.lit(side).alias("side"),
            F.when(
                F.size(side) >= width,
                joined(F.slice(side, -width if side == "before" else 1, width)),
            ).alias("cue"),
        )
        for side in ("before", "after")
        for width in (1, 2)
    )
    return context.select("value", "seed", F.inline(F.array(*patterns))).filter(
        F.isnotnull("cue")
    )


def _build_pattern_graph(
    documents: DataFrame, mentions: DataFrame, settings: Bootstrapping
) -> DataFrame:
    """Build the edges between distinct identifiers and patterns that meet the support and specificity thresholds."""
    edges = _extract_pattern_occurrences(mentions).groupBy(*_PATTERN_KEY, "value")
    edges = materialize(
        edges.agg(F.max("seed").alias("seed"), F.count("*").alias("times")),
        "pattern-edges",
    )
    candidates = edges.groupBy(*_PATTERN_KEY).agg(
        F.count("*").alias("identifiers"), F.sum("times").alias("filled")
    )
    candidates = materialize(
        candidates.filter(F.col("identifiers") >= settings.min_support),
        "supported-patterns",
    )
    cues = materialize_lookup(
        candidates.select("cue").distinct(), "cues", F.octet_length("cue")
    )
    ngrams = bind(terms("text"), lambda tokens: F.concat(tokens, shingles(tokens, 2)))
    cue_counts = (
        documents.select(F.explode(ngrams).alias("cue"))
        .join(cues, "cue", "left_semi")
        .groupBy("cue")
        .count()
    )
    patterns = candidates.join(cue_counts, "cue").filter(
        F.col("filled") >= settings.min_specificity * F.col("count")
    )
    patterns = materialize_lookup(
        patterns.select(*_PATTERN_KEY, "identifiers"),
        "specific-patterns",
        F.octet_length("cue"),
    )
    return materialize(
        edges.join(patterns, _PATTERN_KEY).drop("times"), "pattern-graph"
    )


def _bootstrap(
    documents: DataFrame, mentions: DataFrame, settings: Bootstrapping
) -> DiscoveryResult:
    if settings.iterations < 1:
        raise ValueError("Bootstrapping needs at least one iteration.")
    graph = _build_pattern_graph(documents, mentions, settings)

    def to_confidence(log_error: Column) -> Column:
        """Convert the log probability that all of an identifier's patterns are wrong to a confidence score."""
        return F.round(1 - F.exp(log_error), 9)

    edges = graph.withColumn("belief", F.col("seed").cast("double"))
    total_confidence = 0
    for _ in range(settings.iterations):
        pattern_scores = edges.groupBy(*_PATTERN_KEY).agg(
            F.round(F.sum("belief") / (F.max("identifiers") + 1), 9).alias(
                "confidence"
            ),
            F.count_if(F.col("belief") > 0).alias("support"),
        )
        is_accepted = (F.col("confidence") >= settings.min_confidence) & (
            F.col("support") >= settings.min_support
        )
        patterns = materialize_lookup(
            pattern_scores.filter(is_accepted), "patterns", F.octet_length("cue")
        )
        edge_log_error = F.log1p(
            -F.least(F.coalesce("confidence", F.lit(0.0)), F.lit(0.999))
        )
        scored_edges = graph.join(patterns, _PATTERN_KEY, "left").withColumn(
            "own_doubt", edge_log_error
        )
        discovered = scored_edges.filter(
            ~F.col("seed") & F.isnotnull("confidence")
        ).groupBy("value")
        discovered = materialize_lookup(
            discovered.agg(F.sum("own_doubt").alias("doubt")),
            "identifiers",
            F.octet_length("value"),
        )
        previous_total = total_confidence
        total_confidence = patterns.agg(F.sum("confidence")).first()[0] or 0
        if total_confidence - previous_total < 1e-6:
            break
        # Exclude a pattern's own contribution from the evidence for it, otherwise errors would reinforce themselves.
        belief = settings.trust * to_confidence(
            F.coalesce("doubt", F.lit(0.0)) - F.col("own_doubt")
        )
        edges = scored_edges.join(discovered, "value", "left").withColumn(
            "belief", F.when(F.col("seed"), 1.0).otherwise(belief)
        )
    identifiers = discovered.select(
        "value", (settings.trust * to_confidence(F.col("doubt"))).alias("confidence")
    )
    return DiscoveryResult(patterns, identifiers)


def discover_identifiers(
    documents: DataFrame,
    settings: Bootstrapping = Bootstrapping(),
    known_identifiers: DataFrame | None = None,
) -> DiscoveryResult:
    """Return the patterns and identifiers that ``find_personal_data`` learns from a corpus, for review."""
    return _bootstrap(
        documents, _find_mentions_with_seed_flag(documents, known_identifiers), settings
    )


def find_personal_data(
    documents: DataFrame,
    settings: Bootstrapping = Bootstrapping(),
    known_identifiers: DataFrame | None = None,
) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``confidence`` of each detection, sorted by start and kind.

    The ``value`` column of ``known_identifiers`` supplies extra seeds, such as existing customer numbers, whose
    contexts are used to discover similar identifiers. Values that are null or not in an identifier format are ignored.

    Every seed is a span with confidence 1. Credentials, known identifiers and discovered identifiers are tagged with
    the kind ``identifier`` wherever they occur. Offsets are zero-based code points with an exclusive end. Null and
    empty texts have no spans, duplicate rows get the same spans, rows that share an id each get their own, and empty
    input gives empty output.
    """
    mentions = _find_mentions_with_seed_flag(documents, known_identifiers)
    discovered = _bootstrap(documents, mentions, settings).identifiers
    seeds = mentions.filter("seed").withColumn("confidence", F.lit(1.0))
    detections = seeds.unionByName(
        mentions.filter(~F.col("seed")).join(discovered, "value")
    )
    span = F.struct("kind", "start", "end", "confidence").alias("find")
    sorted_spans = F.sort_array(
        F.collect_list(
            F.struct("start", F.array_position(F.lit(KINDS), F.col("kind")), span)
        )
    )
    spans = detections.groupBy("identity").agg(sorted_spans["find"].alias("spans"))
    annotated = join_results(
        pack(documents, identity=identity()),
        spans,
        "identity",
        "left",
        "spans",
        64 * F.size("spans"),
    )
    return unpack(
        annotated.withColumn("spans", F.coalesce("spans", F.array())), "spans"
    )


def redact(text: Column, spans: Column, placeholder: str = "[PII]") -> Column:
    """Replace each range of ``text`` covered by ``spans`` with ``placeholder``. Null text stays null."""

    def split_around_spans(merged_spans: Column) -> Column:
        starts = F.array_prepend(merged_spans["end"], 0)
        ends = F.array_append(merged_spans["start"], F.length(text))
        return F.zip_with(
            starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
        )

    return F.when(
        text.isNotNull(),
        F.array_join(bind(merge_spans(spans), split_around_spans), placeholder),
    )
