"""Tests for behaviour shared by several corpus queries."""

import duckdb
import pyarrow as pa
import pytest

from skytally.llm import queries, rows
from skytally.session import temporary_settings
from skytally.sql_statements import load_statement
from tests.compare import assert_rows


@pytest.mark.parametrize(
    "name", ["inner_product_search", "warc_round_trip", "substring_dedup"]
)
def test_query_matches_reference_sql_with_broadcast_disabled(
    spark, sample_dir, monkeypatch, name
):
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "pages"):
        connection.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = pa.table(connection.sql(load_statement(name)))
    monkeypatch.setattr(rows, "MAX_BROADCAST_BYTES", -1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = getattr(queries, name)(spark, sample_dir)
        assert result_df.dtypes == spark.createDataFrame(expected).dtypes
        assert_rows(result_df, [tuple(row.values()) for row in expected.to_pylist()])
