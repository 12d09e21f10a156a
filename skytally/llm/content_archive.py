"""A content-addressed web archive that deduplicates payloads by SHA-256 and preserves each record's exact headers.

The payload table is bucketed by digest, so payload bytes are shuffled only on insert. Restoring records shuffles
the much smaller headers instead.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm.rows import materialize_lookup, shuffle_partitions
from skytally.llm.warc import payload_digest, record_bytes
from skytally.sources import files

HOT_REFERENCES = 10_000

_HEADS_SCHEMA = "head binary, digest binary"
_PAYLOADS_SCHEMA = "digest binary, payload binary"


def _with_digest_check(df: DataFrame, error_message: str) -> DataFrame:
    """Add a check that raises an error on reading a ``payload`` that does not match its ``digest``."""
    error = F.raise_error(
        F.concat_ws(" ", F.lit(error_message), F.lower(F.hex("digest")))
    )
    digest_matches = payload_digest("payload").eqNullSafe(F.col("digest"))
    return df.withColumn(
        "payload", F.when(digest_matches, F.col("payload")).otherwise(error)
    )


class ContentArchive:
    """An archive of ``skytally.llm.warc`` record rows, stored under ``path``. Concurrent writers are not supported.

    ``buckets`` defaults to the session's shuffle partition count and is fixed once the archive is created.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self.path = path
        self.buckets = buckets

    @contextmanager
    def _payload_table(self) -> Iterator[str]:
        """Temporarily register the payloads as an external table, since Spark tracks bucketing only in its catalog."""
        existing_paths = files.glob(self.spark, f"{self.path}/payloads-*")
        requested_buckets = self.buckets or shuffle_partitions(self.spark)
        buckets = (
            int(existing_paths[0].rpartition("-")[2])
            if existing_paths
            else requested_buckets
        )
        location = f"{self.path}/payloads-{buckets}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        table_name = f"skytally_payloads_{uuid.uuid4().hex}"
        self.spark.sql(
            f"create table {table_name} ({_PAYLOADS_SCHEMA}) using parquet options (compression 'zstd') "
            f"clustered by (digest) into {buckets} buckets location '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"drop table {table_name}")

    def heads(self) -> DataFrame:
        """Return the ``head`` and payload ``digest`` of every record."""
        return files.read_folders(
            self.spark,
            files.glob(self.spark, f"{self.path}/heads/crawl=*"),
            _HEADS_SCHEMA,
        )

    def payloads(self) -> DataFrame:
        """Return each distinct ``payload`` with its ``digest``."""
        if not files.glob(self.spark, f"{self.path}/payloads-*"):
            return files.read_folders(self.spark, [], _PAYLOADS_SCHEMA)
        with self._payload_table() as table_name:
            return self.spark.table(table_name)

    def add(self, records: DataFrame, crawl: str) -> None:
        """Write the headers of ``records`` to the ``crawl`` partition and insert any new payloads.

        A digest mismatch fails the job. Payloads are committed before the headers that reference them, and re-adding
        a crawl overwrites its headers, so an interrupted call is safe to retry.
        Rows with a null ``head`` are not records and are ignored; duplicate records are preserved.
        """
        records = records.filter(F.col("head").isNotNull())
        # Validate before deduplicating by digest, so a mislabelled payload cannot be mistaken for another.
        validated = _with_digest_check(
            records.select("digest", "payload"), "A payload does not have the digest"
        )
        deduplicated = (
            validated.groupBy("digest")
            .agg(F.min("payload").alias("payload"))
            .filter(F.isnotnull("payload"))
        )
        new_payloads = deduplicated.join(
            self.payloads().select("digest"), "digest", "left_anti"
        )
        with self._payload_table() as table_name:
            new_payloads.write.insertInto(table_name)
        heads = records.select("head", "digest", F.lit(crawl).alias("crawl"))
        files.replace_partitions(heads, f"{self.path}/heads", ["crawl"], regroup=False)

    def restore(self, hot_references: int = HOT_REFERENCES) -> DataFrame:
        """Return all records with their original bytes in ``record``. A missing or corrupt payload fails the job.

        Digests referenced more than ``hot_references`` times are joined separately to avoid bucket skew.
        """
        heads, payloads = self.heads(), self.payloads()
        resolved = heads.filter(F.isnull("digest")).withColumn(
            "payload", F.lit(None).cast("binary")
        )
        heads = heads.filter(F.isnotnull("digest"))
        hot_digests = materialize_lookup(
            heads.groupBy("digest").count().filter(F.col("count") > hot_references),
            "hot-digests",
        )
        if not hot_digests.isEmpty():
            hot_payloads = materialize_lookup(
                payloads.join(hot_digests, "digest", "left_semi"),
                "hot-payloads",
                F.octet_length("payload"),
            )
            resolved = resolved.unionByName(
                heads.join(hot_digests, "digest", "left_semi").join(
                    hot_payloads, "digest", "left"
                )
            )
            heads = heads.join(hot_digests, "digest", "left_anti")
        records = resolved.unionByName(heads.join(payloads, "digest", "left")).select(
            "head", "payload", "digest"
        )
        return _with_digest_check(
            records, "The archive has lost or altered the payload"
        ).withColumn("record", record_bytes())
