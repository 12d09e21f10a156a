"""Queries that run each corpus operator with production settings on the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import settings
from skytally.llm.content_archive import ContentArchive
from skytally.llm.decontamination import find_contamination
from skytally.llm.inner_products import quantise, top_inner_products
from skytally.llm.labels import is_held_out
from skytally.llm.mentions import KINDS, UNKNOWN_KIND
from skytally.llm.mixing import mix_sources, estimate_token_count
from skytally.llm.pii import find_personal_data
from skytally.llm.quality import fit_quality_model, score_quality
from skytally.llm.sharding import assign_hilbert_shards, stored_size_bytes
from skytally.llm.shared import limit_arrow_batch_size
from skytally.llm.simhash import find_near_duplicate_groups
from skytally.llm.substrings import remove_repeated_passages
from skytally.llm.tables import read_corpus_table, read_training_labels
from skytally.llm.text import utf8
from skytally.llm.toxicity import fit_toxicity_model, score_toxicity
from skytally.llm.warc import build_warc_records, header_field, is_revisit
from skytally.sources.workspace import materialize, new_folder

# Placeholder date, because the pages table has no fetch timestamp.
_CAPTURE_DATE = "1970-01-01T00:00:00Z"


def _prediction_columns(threshold: float) -> list[Column | str]:
    predicted = (F.col("score") >= threshold).cast("int")
    return [
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    ]


def hilbert_sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, clustered by language, source and length."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size_bytes().alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        *settings.SHARD_DIMENSIONS,
    )
    return assign_hilbert_shards(
        documents, settings.SHARD_DIMENSIONS, settings.SHARDS, weight="size"
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def inner_product_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fiftieth embedding, return the top five other embeddings by integer inner product."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 256).alias("vector"))
    return top_inner_products(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the amount of overlap."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a byte-level network trained without the held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents")
    model = fit_quality_model(documents, read_training_labels(spark, data_dir))
    return score_quality(documents, model).select(
        _prediction_columns(settings.QUALITY_THRESHOLD)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one WARC record per page to a content-addressed archive, then restore them and return their metadata."""
    archive = ContentArchive(spark, new_folder(spark, "web-archive"))
    archive.add(
        build_warc_records(read_corpus_table(spark, data_dir, "pages"), _CAPTURE_DATE),
        crawl="pages",
    )
    body = F.substr("record", F.octet_length("head") + 1)
    records = archive.restore().withColumn(
        "payload", F.when(is_revisit("head"), F.col("payload")).otherwise(body)
    )
    return records.select(
        header_field("head", "WARC-Page-ID").cast("long").alias("page_id"),
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        header_field("head", "WARC-Type").alias("record_type"),
        header_field("head", "WARC-Refers-To-Page-ID").cast("long").alias("refers_to"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that duplicate an earlier 20-word passage, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training mixture with rebalanced sources, returning one row each time a document is sampled."""
    documents = read_corpus_table(spark, data_dir, "documents")
    token_counts = documents.select(
        "doc_id", "source", estimate_token_count().alias("tokens")
    )
    return mix_sources(token_counts, tokens="tokens", **settings.MIXTURE)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's nearest-neighbour toxicity score and closest example, using no held-out labels."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    model = fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    nearest = F.get("evidence", 0)
    scores = score_toxicity(documents, model).select(
        *_prediction_columns(settings.TOXICITY_THRESHOLD),
        nearest["doc_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )
    with limit_arrow_batch_size(spark):
        return materialize(scores, "toxicity-scores")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII matches, plus all spans including discovered ones."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_personal_data(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(count_spans(kind) for kind in KINDS if kind != UNKNOWN_KIND),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span.kind != UNKNOWN_KIND)), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
