"""Substring deduplication using relative Lempel-Ziv parsing against all earlier text in the corpus.

A word is removed if it falls in a window of consecutive words that also occurs earlier: in a document with a smaller
id, or at an earlier offset in the same document. The job has three steps.

1. Count anchors, about one per six words, across the corpus. A window with a unique anchor cannot have a duplicate,
   so only the remaining spans are extracted, as overlapping blocks of bounded length.
2. Index the blocks by their windows. The index maps each window of a block to an earlier block that contains it, so
   all earlier text is searched, yet a passage shared by a billion documents needs only one reference per document.
3. Parse each block greedily against its reference blocks; its long factors are the duplicate spans.

See Kuruppu, Puglisi and Zobel, "Relative Lempel-Ziv compression of genomes" (2010), and for the anchors Schleimer,
Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skytally.llm.arrays import to_list_array, to_struct_array
from skytally.llm.relative_lz import find_anchor_runs, long_factors
from skytally.llm.rows import (
    MAX_ID,
    identity,
    join_results,
    materialize_lookup,
    pack,
    unpack,
)
from skytally.llm.text import bind, joined, merge_spans, shingles, span, utf8, words
from skytally.sources.workspace import materialize

WINDOW_WORDS = 20
BLOCK_WINDOWS = 256

_SCOUTED_ONE_IN = 64
_MAX_HOT_KEYS = 100_000
_FACTORS_SCHEMA = (
    "array<struct<start: int, length: int, source: int, source_start: int>>"
)


def _partition_occurrences(
    rows: DataFrame, extract_occurrences: Callable[[DataFrame], DataFrame], *key: str
) -> tuple[DataFrame, WindowSpec]:
    """Return occurrences with their position (``place``) and a window partitioned by ``key``, with hot keys salted.

    Hot keys are detected in a sample of the rows, selected by hashing ``lot``. For these keys, ``saw`` holds the
    earliest position in the sample. Any later occurrence is a known duplicate, so it is salted across all tasks
    instead of going to its key's partition. Which hot keys are detected affects only load balancing.
    """
    sample_df = extract_occurrences(
        rows.filter(F.xxhash64("lot") % _SCOUTED_ONE_IN == 0)
    )
    hot_keys_df = (
        sample_df.groupBy(*key)
        .agg(F.min("place").alias("saw"), F.count("*").alias("times"))
        .filter("times > 2")
    )
    hot_keys_df = materialize(
        hot_keys_df.orderBy(F.desc("times")).limit(_MAX_HOT_KEYS).drop("times"),
        "frequent-keys",
    )
    occurrences_df = extract_occurrences(rows).join(
        F.broadcast(hot_keys_df), list(key), "left"
    )
    # Salt known duplicates by replacing the key, since a separate salt column would widen the shuffled rows.
    salted_key = F.when(
        F.col("place") > F.col("saw"), F.xxhash64(key[0], "place")
    ).otherwise(F.col(key[0]))
    return occurrences_df.withColumn(key[0], salted_key), Window.partitionBy(*key)


def _document_key() -> Column:
    """Return a compact document key. Rows with the same key share their spans, which only adds parsing work."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def _find_shared_spans(documents: DataFrame, window_size: int) -> DataFrame:
    """Return, per document key (``owner``), the spans of window starts whose anchor repeats in the corpus."""

    @F.arrow_udf("array<struct<anchor: long, first: int, windows: int>>")
    def find_anchors(texts: pa.Array) -> pa.Array:
        runs = [find_anchor_runs(text.as_py(), window_size) for text in texts]
        anchors, starts, lengths = map(
            np.concatenate, zip(find_anchor_runs(b"", window_size), *runs)
        )
        return to_list_array(
            to_struct_array(anchor=anchors, first=starts, windows=lengths),
            [len(run[0]) for run in runs],
        )

    def extract_occurrences(df: DataFrame) -> DataFrame:
        runs_df = df.select(F.col("lot").alias("place"), F.inline(find_anchors("text")))
        # This step produces the most rows in the job, so pack both integers into one long.
        packed_run = F.shiftleft(F.col("first").cast("long"), 32) + F.col("windows")
        return runs_df.select("anchor", "place", packed_run.alias("run"))

    texts_df = documents.select(
        _document_key().alias("lot"), utf8("text").alias("text")
    )
    occurrences_df, by_anchor = _partition_occurrences(
        texts_df, extract_occurrences, "anchor"
    )
    run_start = F.shiftright("run", 32).cast("int")
    run_length = F.col("run").bitwiseAND(2**32 - 1).cast("int")
    return (
        occurrences_df.withColumn(
            "shared", F.col("saw").isNotNull() | (F.count("*").over(by_anchor) > 1)
        )
        .filter("shared")
        .groupBy(F.col("place").alias("owner"))
        .agg(F.collect_set(span(run_start, run_start + run_length)).alias("spans"))
        .withColumn("spans", merge_spans(F.col("spans")))
    )


def _build_blocks(
    documents: DataFrame, window_size: int, windows_per_block: int
) -> DataFrame:
    """Split the shared spans into blocks with ``place`` and ``text``. Each window belongs to exactly one block."""

    def split_span(shared_span: Column, tokens: Column) -> Column:
        def build_block(start: Column) -> Column:
            length = (
                F.least(shared_span["end"] - start, F.lit(windows_per_block))
                + window_size
                - 1
            )
            block_tokens = F.slice(tokens, start + 1, length)
            return F.struct(
                start.alias("start"),
                F.size(block_tokens).alias("length"),
                joined(block_tokens).alias("text"),
            )

        return F.transform(
            F.sequence(
                shared_span["start"], shared_span["end"] - 1, F.lit(windows_per_block)
            ),
            build_block,
        )

    texts_df = documents.select(
        _document_key().alias("owner"), identity().alias("identity"), "text"
    )
    blocks = bind(
        words("text"),
        lambda tokens: F.flatten(F.transform("spans", lambda s: split_span(s, tokens))),
    )
    return (
        join_results(
            texts_df,
            _find_shared_spans(documents, window_size),
            "owner",
            "inner",
            "stretches",
            32 * F.size("spans"),
        )
        .select("identity", F.inline(blocks))
        .filter(F.col("length") >= window_size)
        .select(F.struct("identity.*", "start").alias("place"), "length", "text")
        .withColumn("digest", F.unhex(F.sha2("text", 256)))
    )


def _find_reference_blocks(blocks_df: DataFrame, window_size: int) -> DataFrame:
    """Return distinct ``(place, source)`` pairs mapping each block to the source blocks of its duplicate windows.

    Windows are matched by a 96-bit hash here; the parsing step compares the actual words.
    """

    def extract_occurrences(df: DataFrame) -> DataFrame:
        windows_df = df.select(
            "place",
            F.explode(shingles(F.split("text", " "), window_size)).alias("window"),
        )
        return windows_df.select(
            F.xxhash64("window").alias("high"), F.hash("window").alias("low"), "place"
        )

    occurrences_df, by_hash = _partition_occurrences(
        blocks_df.withColumn("lot", F.col("place")), extract_occurrences, "high", "low"
    )
    first_position = F.least("saw", F.min("place").over(by_hash.orderBy("place")))
    is_duplicate = (F.col("source") < F.col("place")) | (F.col("nth") > 1)
    return (
        occurrences_df.withColumns(
            {
                "source": first_position,
                "nth": F.row_number().over(by_hash.orderBy("place")),
            }
        )
        .filter(is_duplicate)
        .select("place", "source")
        .distinct()
    )


def _factorize_blocks(blocks_df: DataFrame, window_size: int) -> DataFrame:
    """Factorize each block against its reference blocks. A block has at most one reference per window."""

    @F.arrow_udf(_FACTORS_SCHEMA)
    def factorize(targets: pa.Array, references: pa.Array) -> pa.Array:
        parses = [
            list(
                long_factors(
                    target.as_py().split(" "),
                    [text.split(" ") for text in texts.as_py()],
                    window_size,
                )
            )
            for target, texts in zip(targets, references)
        ]
        start, length, source, source_start = (
            np.array(list(chain(*parses)), np.int32).reshape(-1, 4).T
        )
        factors = to_struct_array(
            start=start, length=length, source=source, source_start=source_start
        )
        return to_list_array(factors, [len(parse) for parse in parses])

    references_df = materialize_lookup(
        _find_reference_blocks(blocks_df, window_size), "references", 32
    )
    earlier_block = F.when(F.col("source") < F.col("place"), F.struct("source", "text"))
    dictionaries_df = (
        blocks_df.select(F.col("place").alias("source"), "text")
        .join(references_df, "source")
        .groupBy("place")
        .agg(F.sort_array(F.collect_list(earlier_block)).alias("references"))
    )
    factors_df = blocks_df.join(dictionaries_df, "place").select(
        "place",
        F.array_append("references.source", F.col("place")).alias("sources"),
        F.inline(factorize("text", "references.text")),
    )
    return factors_df.select(
        "place",
        "start",
        "length",
        F.get("sources", "source").alias("source"),
        "source_start",
    )


def _compute_document_factors(
    documents: DataFrame, window_size: int, windows_per_block: int
) -> DataFrame:
    """Return the long factors per ``identity``. A duplicate of an earlier block is one factor and is not indexed."""
    if window_size < 1 or windows_per_block < 1:
        raise ValueError(
            "A window needs at least one word, and a block at least one window."
        )
    # The generated id only breaks ties between identical blocks of duplicate rows. Materializing keeps it stable.
    blocks_df = _build_blocks(documents, window_size, windows_per_block).withColumn(
        "number", F.monotonically_increasing_id()
    )
    blocks_df = materialize(blocks_df, "blocks")
    earliest_df = blocks_df.groupBy("digest").agg(
        F.min(F.struct("place", "number")).alias("first"), F.count("*").alias("n")
    )
    blocks_df = blocks_df.join(
        materialize_lookup(
            earliest_df.filter("n > 1").drop("n"), "repeated-blocks", 80
        ),
        "digest",
        "left",
    )
    distinct_df = materialize(
        blocks_df.filter("first is null or first.number = number").select(
            "place", "text"
        ),
        "distinct",
    )
    duplicates_df = blocks_df.filter("first.place < place").selectExpr(
        "place", "0 as start", "length", "first.place as source", "0 as source_start"
    )
    start = F.col("place.start") + F.col("start")
    return duplicates_df.unionByName(
        _factorize_blocks(distinct_df, window_size)
    ).select(
        F.struct("place.id", "place.text_hash").alias("identity"),
        span(start, start + F.col("length")).alias("span"),
        F.col("source.id").alias("source_id"),
        (F.col("source.start") + F.col("source_start")).alias("source_start"),
    )


def find_duplicate_factors(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    windows_per_block: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Return duplicate passages and their sources as zero-based word offsets. A document's factors may overlap.

    The words in ``[start, end)`` of ``doc_id`` match those starting at ``source_start`` in ``source_doc_id``.
    """
    factors_df = _compute_document_factors(
        documents, window_size, windows_per_block
    ).distinct()
    return factors_df.select(
        F.nullif("identity.id", F.lit(MAX_ID)).alias("doc_id"),
        "span.*",
        F.nullif("source_id", F.lit(MAX_ID)).alias("source_doc_id"),
        "source_start",
    )


def remove_repeated_passages(
    documents: DataFrame,
    window_size: int = WINDOW_WORDS,
    windows_per_block: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add ``n_words``, ``n_removed``, ``removed_spans`` and ``kept_text``, the remaining words joined by single spaces.

    Duplicates are detected in the original input, not in the text left after removal. Null text has no words, and
    nothing is removed from a text shorter than a window. Null ids sort last, and rows with the same id are ordered by
    text hash. Duplicate rows count as one document: each gets the same result, and none counts as earlier than
    another. Empty input returns no rows.
    """
    spans_df = (
        _compute_document_factors(documents, window_size, windows_per_block)
        .groupBy("identity")
        .agg(F.collect_set("span").alias("spans"))
    )
    spans_df = spans_df.withColumn("spans", merge_spans(F.col("spans")))
    removed_spans = F.col("removed_spans")
    retained_slices = F.zip_with(
        F.array_prepend(removed_spans["end"], 0),
        F.array_append(removed_spans["start"], F.size("words")),
        lambda start, end: F.slice("words", start + 1, end - start),
    )
    result_df = (
        join_results(
            pack(documents, identity=identity()),
            spans_df,
            "identity",
            "left",
            "repeats",
            32 * F.size("spans"),
        )
        .withColumns(
            {
                "words": words("row.text"),
                "removed_spans": F.coalesce("spans", F.array()),
            }
        )
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn(
            "n_removed",
            F.aggregate(
                removed_spans,
                F.lit(0).cast("long"),
                lambda acc, s: acc + s["end"] - s["start"],
            ),
        )
        .withColumn("kept_text", joined(F.flatten(retained_slices)))
    )
    return unpack(result_df, "n_words", "n_removed", "removed_spans", "kept_text")
