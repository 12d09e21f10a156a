"""Build WARC records as DataFrame rows, and read and write WARC files (ISO 28500).

Each record has three columns. ``head`` holds all bytes before the payload: the WARC header and, for a response, the
HTTP header. ``payload`` is the content and ``digest`` is its SHA-256. A revisit record has no payload of its own, so
the column holds the referenced payload, or null if that is unknown.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column
from skytally.llm.rows import materialize_lookup
from skytally.llm.text import bind, utf8

CRLF = "\r\n"
BLANK_LINE = CRLF * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MIN_REVISIT_BYTES = 1000

_UNSAFE_IN_URI = r"[\x00-\x20\x7F]"
_CONTENT_LENGTH = re.compile(
    rb"\nContent-Length:[ \t]*(\d{1,10})[ \t]*\r\n", re.IGNORECASE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"\nContent-Type:[ \t]*application/http", re.IGNORECASE
)
_REVISIT_WARC_TYPE = re.compile(rb"\nWARC-Type:[ \t]*revisit[ \t]*\r\n", re.IGNORECASE)
_PARSED_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "head": pa.binary(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_BYTES_PER_BATCH = 8 * 1024 * 1024


def payload_digest(payload: ColumnOrName) -> Column:
    """Return the 32-byte SHA-256 digest that identifies a payload."""
    return F.unhex(F.sha2(payload, 256))


def header_field(record: ColumnOrName, name: str) -> Column:
    """Extract a WARC header field from a ``head`` or a full record, or return null if it is absent."""
    record = as_column(record)
    header = F.substring_index(record.cast("string"), BLANK_LINE, 1)
    return F.get(
        F.regexp_extract_all(
            header, F.lit(rf"(?i)\n{name}:[ \t]*([^\r\n]*[^\r\n \t])"), 1
        ),
        0,
    )


def is_revisit(record: ColumnOrName) -> Column:
    """Return whether a record is a revisit, which references another record's payload."""
    return F.lower(header_field(record, "WARC-Type")).eqNullSafe("revisit")


def record_bytes() -> Column:
    """Serialize a row to its exact bytes in a WARC file, excluding the trailing blank line."""
    return F.when(is_revisit("head") | F.isnull("payload"), F.col("head")).otherwise(
        F.concat("head", "payload")
    )


def _build_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat(F.concat_ws(CRLF, F.lit(start_line), *lines), F.lit(BLANK_LINE))


def _target_uri(url: Column) -> Column:
    """Percent-encode spaces and control characters in the URL to prevent header injection."""

    def escape(char: Column) -> Column:
        return F.when(
            char.rlike(_UNSAFE_IN_URI), F.format_string("%%%02X", F.ascii(char))
        ).otherwise(char)

    escaped = F.when(
        url.rlike(_UNSAFE_IN_URI),
        F.array_join(F.transform(F.split(url, ""), escape), ""),
    ).otherwise(url)
    return F.when(url != "", escaped).otherwise("about:blank")


def _record_id(page: Column, date: str) -> Column:
    """Derive a deterministic version 8 UUID from the capture, so that task retries write the same ids."""
    capture_key = F.concat_ws(
        " ", F.lit(date), page["page_id"], page["uri"], F.hex("digest")
    )
    return F.regexp_replace(
        F.sha2(capture_key, 256),
        "(.{8})(.{4})(.{3})(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-8$3-a$4-$5>",
    )


def build_warc_records(
    pages: DataFrame, date: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build a record for each row of ``page_id``, ``url`` and ``html``, captured at the ISO 8601 timestamp ``date``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the largest id becomes the response record
    and the rest become revisit records. Ids are stored in the extension fields ``WARC-Page-ID`` and
    ``WARC-Refers-To-Page-ID``. Null html becomes an empty payload, a missing URL becomes ``about:blank``, and a null id
    is omitted and sorts lowest. Duplicate rows give identical records, and empty input gives empty output.
    """
    page = F.struct("page_id", _target_uri(F.col("url")).alias("uri"))
    rows = pages.select(page.alias("page"), utf8("html").alias("payload"))
    rows = rows.withColumns(
        {"digest": payload_digest("payload"), "size": F.octet_length("payload")}
    )
    duplicates = (
        rows.filter(F.col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("response"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    rows = rows.join(
        materialize_lookup(
            duplicates, "shared-payloads", F.octet_length("response.uri") + 32
        ),
        "digest",
        "left",
    )

    is_duplicate = F.col("response").isNotNull() & ~F.col(
        "response.page_id"
    ).eqNullSafe(F.col("page.page_id"))
    http = _build_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": F.col("size")},
    )

    def build_head(http_header: Column) -> Column:
        fields = {
            "WARC-Type": F.when(is_duplicate, "revisit").otherwise("response"),
            "WARC-Record-ID": _record_id(F.col("page"), date),
            "WARC-Date": date,
            "WARC-Target-URI": F.col("page.uri"),
            "WARC-Page-ID": F.col("page.page_id"),
            "WARC-Payload-Digest": F.concat(F.lit("sha256:"), F.lower(F.hex("digest"))),
            "WARC-Profile": F.when(is_duplicate, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_duplicate, _record_id(F.col("response"), date)),
            "WARC-Refers-To-Target-URI": F.when(is_duplicate, F.col("response.uri")),
            "WARC-Refers-To-Date": F.when(is_duplicate, date),
            "WARC-Refers-To-Page-ID": F.when(is_duplicate, F.col("response.page_id")),
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": F.octet_length(http_header)
            + F.when(is_duplicate, 0).otherwise(F.col("size")),
        }
        return F.concat(_build_header("WARC/1.1", fields), http_header).cast("binary")

    return rows.select(bind(http, build_head).alias("head"), "payload", "digest")


def write_warc(
    records: DataFrame, path: str, compress: bool = True, records_per_file: int = 10_000
) -> None:
    """Write records as WARC files to the new directory ``path``. Compression is per file, not per record.

    Spark's text writer passes the bytes through unchanged and commits each file exactly once, even with task retries.
    """
    records.select(record_bytes().cast("string")).write.option(
        "maxRecordsPerFile", records_per_file
    ).text(path, compression="gzip" if compress else "none", lineSep=BLANK_LINE)


def _split_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes | None]]:
    """Yield each record's head and payload. Record boundaries come from Content-Length, never from payload content."""
    blank_line = BLANK_LINE.encode()
    while header := stream.readline():
        if not header.startswith(b"WARC/"):
            raise ValueError("a record does not begin with a WARC version")
        while not header.endswith(blank_line) and (line := stream.readline()):
            header += line
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError("a record has no Content-Length")
        block = stream.read(int(length_match[1]))
        if stream.read(len(blank_line)) != blank_line:
            raise ValueError("a record does not end after its Content-Length")
        if _REVISIT_WARC_TYPE.search(header):
            yield header + block, None
        elif _HTTP_CONTENT_TYPE.search(header):
            http_header, separator, payload = block.partition(blank_line)
            yield header + http_header + separator, payload
        else:
            yield header, block


def _parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            stream = io.BytesIO(content.as_py())
            rows = []
            buffered_bytes = 0
            is_gzipped = stream.getvalue().startswith(b"\x1f\x8b")
            try:
                for head, payload in _split_records(
                    gzip.GzipFile(fileobj=stream) if is_gzipped else stream
                ):
                    rows.append({"file": path, "head": head, "payload": payload})
                    buffered_bytes += len(head) + len(payload or b"")
                    if buffered_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)
                        rows, buffered_bytes = [], 0
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                rows.append({"file": path, "error": str(error)})
            yield pa.RecordBatch.from_pylist(rows, _PARSED_SCHEMA)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records and their source ``file`` from plain or gzipped WARC files.

    Each file is read by a single task and is limited to 2 GB. A corrupt file yields the records before the corruption,
    followed by one row with an ``error`` and a null ``head``.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    records = files.mapInArrow(
        _parse_files, "file string, head binary, payload binary, error string"
    )
    return records.withColumn("digest", payload_digest("payload"))
