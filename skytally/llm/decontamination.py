"""Detect benchmark contamination with size-partitioned MinHash containment search, in pure Spark SQL.

A document contains an item if it has at least a given fraction of the item's distinct shingles. A short item and a
long document have near-zero Jaccard similarity, so fixed-length signatures would almost never collide. Following Zhu
et al., "LSH Ensemble" (2016), the indexed sets are partitioned by size and each partition is tuned to its bounds.
The signatures are Broder's bottom-k MinHash, from "On the resemblance and containment of documents" (1997):

* An item keeps its k lowest shingle hashes, where k exceeds the number of missing shingles allowed for the largest
  item in its partition. A containing document must share some of them, so there are no false negatives.
* A document keeps its hashes up to the maximum signature hash of the partitions whose items it is large enough to
  contain.

Candidate pairs whose signatures share enough values are verified against the actual shingles.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from skytally.llm.rows import identity, join_results, materialize_lookup, pack, unpack
from skytally.llm.text import bind, shingles, terms

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Signatures are sized so that a match shares this many values, so one boilerplate phrase cannot produce a candidate.
_MIN_SHARED_VALUES = 2
_COMMON_SHINGLE_ITEMS = 16


def _max_missing_shingles(size: Column, containment: float) -> Column:
    """Return how many of an item's ``size`` shingles a document can lack and still meet the containment threshold."""
    return F.floor(size * (1 - containment) + 1e-9).cast("int")


def _partition_items(items: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each item's distinct shingles and its size partition, the shingle count rounded up to a power of two."""
    tokenized = (
        items.select("item_id", terms("text").alias("terms"))
        .filter(F.size("terms") > 0)
        .distinct()
    )
    width = F.least(F.size("terms"), F.lit(shingle_words))
    shingle_sets = tokenized.select(
        "item_id",
        F.xxhash64("item_id", "terms").alias("item"),
        width.alias("width"),
        F.array_distinct(shingles(F.col("terms"), width)).alias("item_shingles"),
    )
    size = F.size("item_shingles")
    return shingle_sets.withColumns(
        {"size": size, "partition": F.pow(F.lit(2), F.ceil(F.log2(size))).cast("long")}
    )


def _build_item_signatures(items: DataFrame, containment: float) -> DataFrame:
    """Return one row per signature ``value``, with the minimum number of values a containing document must share.

    Shingles common to many items rank last; otherwise every document with such a phrase would join to all those items.
    """
    hashes = F.transform("item_shingles", lambda shingle: F.xxhash64(shingle))
    item_hashes = items.select(
        "item", "width", "partition", "size", F.explode(hashes).alias("value")
    )
    common_hashes = (
        item_hashes.groupBy("value")
        .agg(F.count("*").alias("items"))
        .filter(F.col("items") > _COMMON_SHINGLE_ITEMS)
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("items"), "value")
    )
    signature_length = (
        _max_missing_shingles(F.col("partition"), containment) + _MIN_SHARED_VALUES
    )
    min_shared = F.least(signature_length, F.col("size")) - _max_missing_shingles(
        F.col("size"), containment
    )
    ranked = item_hashes.join(common_hashes, "value", "left").withColumns(
        {"rank": rank, "needed": min_shared}
    )
    return ranked.filter(F.col("rank") <= signature_length).drop("items", "rank")


def _document_signature(partitions: list[Row]) -> Column:
    """Return the shingle hashes of ``text`` up to the maximum hash of the partitions it is large enough to match."""

    def build_signature_for_width(tokens: Column, width: int) -> Column:
        size = F.size(tokens) - width + 1
        hash_limits = [
            F.when(size >= part.smallest, F.lit(part.ceiling))
            for part in partitions
            if part.width == width
        ]
        hashes = shingles(
            tokens, width, lambda shingle: F.xxhash64(F.concat_ws(" ", shingle))
        )
        return bind(
            F.array_max(F.array(*hash_limits)),
            lambda max_hash: F.filter(hashes, lambda value: value <= max_hash),
        )

    widths = sorted({part.width for part in partitions})
    if not widths:
        return F.array().cast("array<long>")
    return bind(
        terms("text"),
        lambda tokens: F.concat(
            *(build_signature_for_width(tokens, width) for width in widths)
        ),
    )


def _find_candidate_pairs(
    documents: DataFrame, items: DataFrame, containment: float
) -> DataFrame:
    """Return the pairs of document ``identity`` and ``item`` whose signatures share enough values."""
    index = materialize_lookup(
        _build_item_signatures(items, containment), "item-signatures"
    )
    min_doc_size = F.min(
        F.col("size") - _max_missing_shingles(F.col("size"), containment)
    )
    # Safe to collect: at most one row per power of two, plus one per width shorter than a full shingle.
    partitions = index.groupBy("width", "partition").agg(
        min_doc_size.alias("smallest"), F.max("value").alias("ceiling")
    )
    signature = _document_signature(partitions.collect())
    return (
        documents.select(identity().alias("identity"), "text")
        .select("identity", F.explode(signature).alias("value"))
        .join(index.select("value", "item", "needed"), "value")
        .groupBy("identity", "item", "needed")
        .agg(F.count_distinct("value").alias("shared"))
        .filter(F.col("shared") >= F.col("needed"))
        .select("identity", "item")
    )


def _find_matches(
    documents: DataFrame, items: DataFrame, shingle_words: int, containment: float
) -> DataFrame:
    if shingle_words < 1 or not 0 < containment <= 1:
        raise ValueError(
            "Shingles need at least one word, and the containment must be above 0 and at most 1."
        )
    item_bytes = F.octet_length(F.array_join("item_shingles", "")) + 16 * F.col("size")
    items = materialize_lookup(
        _partition_items(items, shingle_words), "items", item_bytes
    )
    texts = documents.select("doc_id", "text", identity().alias("identity"))
    shared_count = F.size(
        F.array_intersect(shingles(terms("text"), F.col("width")), "item_shingles")
    )
    # A row filter would be pushed into the join condition and compute the intersection twice.
    verified = F.filter(
        F.array(shared_count),
        lambda count: count
        >= F.col("size") - _max_missing_shingles(F.col("size"), containment),
    )
    return (
        join_results(
            texts,
            _find_candidate_pairs(documents, items, containment),
            "identity",
            "inner",
            "candidate-items",
        )
        .join(items, "item")
        .select(
            "doc_id", "identity", "item_id", "size", F.explode(verified).alias("shared")
        )
    )


def find_contamination(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return each ``doc_id`` and ``item_id`` where the document has at least ``containment`` of the item's shingles.

    The result includes ``shared_shingles``, ``item_shingles`` and their ratio, ``containment``. Matching ignores case
    and punctuation. An item shorter than one shingle must appear in full. Null texts and texts without words match
    nothing, null ids are preserved, duplicate rows produce one result, and an empty input produces none.
    """
    return (
        _find_matches(documents, items, shingle_words, containment)
        .select(
            "doc_id",
            "item_id",
            F.col("shared").alias("shared_shingles"),
            F.col("size").alias("item_shingles"),
        )
        .distinct()
        .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles"))
    )


def drop_contaminated(
    documents: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` matches. Rows that share an id are checked independently by text."""
    contaminated = (
        _find_matches(documents, items, shingle_words, containment)
        .select("identity")
        .distinct()
    )
    return unpack(
        join_results(
            pack(documents, identity=identity()),
            contaminated,
            "identity",
            "left_anti",
            "leaked",
        )
    )
