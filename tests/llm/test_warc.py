"""Tests for WARC records, WARC files and the content-addressed archive."""

import gzip
import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from skytally.llm import queries
from skytally.llm.content_archive import ContentArchive
from skytally.llm.warc import (
    build_warc_records,
    header_field,
    read_warc,
    record_bytes,
    write_warc,
)
from skytally.session import temporary_settings
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import read_sample_rows, table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
DATE = "2024-01-01T00:00:00Z"
# Synthetic pages; two of the values attempt WARC header injection.
EDGE_CASE_PAGES = [
    *[(i, f"http://example.org/{i}", "é" * 500) for i in (1, 30, 4, None)],
    *[(i, "http://example.org/small", "x" * 999) for i in (5, 6, 6)],
    (7, None, None),
    (8, "", ""),
    (
        9,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
    ),
    (10, "http://example.org/long", "<p>" * 700_000),
]


def described(pages: list[tuple]) -> list[tuple]:
    rows = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in pages
            if other_html == html and other_id is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        rows.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    return rows


def make_external_record(
    record_type: bytes, block: bytes, extra_headers: bytes = b""
) -> bytes:
    return b"WARC/1.0\r\nwarc-type:  %s\r\n%scontent-length:%d\r\n\r\n%s" % (
        record_type,
        extra_headers,
        len(block),
        block,
    )


def test_sample_pages_round_trip(spark, sample_dir):
    expected = described(
        read_sample_rows(sample_dir, "pages", "page_id", "url", "html")
    )
    assert_rows(queries.warc_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_edge_case_pages_round_trip(spark, tmp_path, pages):
    with_conflicting_columns(table(spark, pages, PAGES_SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows(queries.warc_round_trip(spark, str(tmp_path)), described(pages))


@pytest.mark.parametrize("compress", [True, False])
def test_written_files_match_input_records(spark, tmp_path, compress):
    records_df = build_warc_records(table(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), DATE)
    write_warc(records_df, f"{tmp_path}/warc", compress, records_per_file=2)
    loaded_df = read_warc(spark, f"{tmp_path}/warc")
    assert_rows(
        loaded_df.select("head", record_bytes()),
        records_df.select("head", record_bytes()),
    )
    headers_df = loaded_df.select(
        *(
            header_field("head", f"WARC-{name}")
            for name in ("Page-ID", "Record-ID", "Refers-To")
        )
    )
    ids = {
        page_id: (record_id, refers_to)
        for page_id, record_id, refers_to in headers_df.collect()
    }
    assert ids["1"][1] == ids["4"][1] == ids["30"][0] and ids["30"][1] is None


def test_restores_external_records_byte_for_byte_and_reports_corruption(
    spark, tmp_path
):
    extra_headers = b"Content-Type: application/http\r\nX-Note: \xff\xfe\r\n"
    records = [
        make_external_record(b"warcinfo", b""),
        make_external_record(
            b"response", b"HTTP/1.0 200 OK\r\n\r\n" + bytes(range(256)), extra_headers
        ),
        make_external_record(b"resource", bytes(range(256))),
        make_external_record(b"revisit", b"HTTP/1.0 304\r\n\r\n", extra_headers),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.warc.gz").write_bytes(
        b"".join(gzip.compress(record + b"\r\n\r\n") for record in records[1:])
    )
    # This file is deliberately truncated in its second record.
    (tmp_path / "in/b.warc").write_bytes(records[0] + b"\r\n\r\n" + records[1][:-9])
    loaded_df = read_warc(spark, f"{tmp_path}/in")
    assert [
        row.file[-6:] for row in loaded_df.filter("error is not null").collect()
    ] == ["b.warc"]

    archive = ContentArchive(spark, f"{tmp_path}/the archive's")
    archive.add(loaded_df, "import")
    write_warc(archive.restore(), f"{tmp_path}/out")
    assert_rows(
        read_warc(spark, f"{tmp_path}/out").select(record_bytes()), zip(records)
    )
    assert_rows(archive.payloads().select("payload"), [(b"",), (bytes(range(256)),)])


def test_payloads_are_deduplicated_across_crawls_and_add_is_idempotent(spark, tmp_path):
    first_df = build_warc_records(
        table(
            spark,
            [(i, "u", "hot" if i % 2 else f"page {i}") for i in range(20)],
            PAGES_SCHEMA,
        ),
        DATE,
    )
    second_df = build_warc_records(
        table(spark, [(30, "u", "hot"), (31, "u", "new")], PAGES_SCHEMA), DATE
    )
    for crawl, records_df, num_buckets in (
        ("a", first_df, 4),
        ("b", second_df, 9),
        ("b", second_df, None),
    ):
        ContentArchive(spark, str(tmp_path), num_buckets).add(records_df, crawl)
    archive = ContentArchive(spark, str(tmp_path))
    assert archive.payloads().count() == 12
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_rows(
            archive.restore(hot_references=5).drop("record"), first_df.union(second_df)
        )
        assert "Bucketed: true" in get_physical_plan(archive.restore())


def test_rejects_digest_mismatches_and_altered_payloads(spark, tmp_path):
    records_df = build_warc_records(
        table(spark, [(1, "u", "page")], PAGES_SCHEMA), DATE
    )
    archive = ContentArchive(spark, str(tmp_path))
    with pytest.raises(Exception, match="does not have the digest"):
        archive.add(records_df.withColumn("payload", F.lit(b"other")), "a")
    archive.add(records_df, "a")
    (file,) = (
        file
        for file in tmp_path.glob("payloads-*/*.parquet")
        if pq.read_metadata(file).num_rows
    )
    altered_table = pq.read_table(file).set_column(
        1, "payload", pa.array([b"deliberately altered"])
    )
    pq.write_table(
        altered_table, file.with_name(file.name.replace("part-", "altered-"))
    )
    with pytest.raises(Exception, match="lost or altered"):
        archive.restore().collect()
