"""Tests for snapshot history storage, versioned tables and the shared workspace."""

from datetime import date, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skytally import schemas
from skytally.sources import history, workspace
from skytally.sources.archive import union_snapshots
from skytally.sources.versioned import VersionedTable
from tests.builders import make_df
from tests.compare import assert_rows


def observation(time, name="Alpha Air", zone="north"):
    return (
        0,
        "00012e45",
        time,
        name,
        name,
        0.1 + 0.2,
        datetime(2024, 3, 10, 2, 30),
        None,
        "Europe",
        None,
        zone,
    )


def test_csv_snapshots_round_trip_losslessly(spark, tmp_path):
    names = [" padded ", 'a,"b"', '"', "back\\slash\\", "#1", "NULL", "Ünï\t"]
    names += ["two\nlines", "dos\r\nline", "lone\rreturn"]
    rows = [
        observation(datetime(2024, 1, 15, 10), name, zone="a/b=c") for name in names
    ] + [observation(None)]
    history.write_snapshots(make_df(spark, schemas.SNAPSHOT, rows), str(tmp_path), "a")
    assert_rows(
        history.read_snapshots(spark, str(tmp_path)).select(*schemas.SNAPSHOT_COLUMNS),
        rows,
    )


def test_rows_are_partitioned_by_utc_event_date(spark, tmp_path):
    rows = [
        observation(datetime(2023, 12, 31, 23, 59, 59)),
        observation(datetime(2024, 1, 1)),
    ]
    history.write_snapshots(
        make_df(spark, schemas.SNAPSHOT, rows * 20), str(tmp_path), "a"
    )
    csv_files = sorted(tmp_path.rglob("*.csv"))
    assert [str(path.parent.relative_to(tmp_path)) for path in csv_files] == [
        "zone=north/year=2023/month=12/day=31/batch=a",
        "zone=north/year=2024/month=1/day=1/batch=a",
    ]
    assert csv_files[0].read_text().splitlines()[0] == ",".join(
        schemas.SNAPSHOT_COLUMNS
    )


def test_store_batch_is_idempotent_and_month_read_prunes_partitions(spark, tmp_path):
    df = make_df(
        spark,
        schemas.SNAPSHOT,
        [observation(datetime(2024, month, 1)) for month in (1, 2, 11)],
    )
    for batch in ("a", "b", "a"):
        history.store_batch(df, str(tmp_path), batch)
    january_df = history.read_history(spark, str(tmp_path), (2024, 1))
    assert_rows(january_df.select("month", "batch"), [(1, "a"), (1, "b")])
    assert len(january_df.inputFiles()) == 2


def test_compaction_of_closed_days_handles_retries_and_late_batches(spark, tmp_path):
    root = str(tmp_path)
    df = make_df(
        spark,
        schemas.SNAPSHOT,
        map(observation, [datetime(2024, 1, 1), datetime(2024, 2, 1), None]),
    )

    def check_batches_and_count_january_files(*batches: str) -> int:
        assert_rows(history.read_history(spark, root).select("batch"), zip(batches * 3))
        return len(history.read_history(spark, root, (2024, 1)).inputFiles())

    for batch in "abc":
        history.store_batch(df, root, batch)
    history.compact_history(spark, root, date(2024, 2, 1))
    assert (
        check_batches_and_count_january_files(*"abc") == 1
        and len(history.list_compacted_partitions(spark, root)) == 3
    )
    for batch in "bd":
        history.store_batch(df, root, batch)
    assert check_batches_and_count_january_files(*"abcd") == 3
    history.compact_history(spark, root, date(2024, 2, 1))
    assert check_batches_and_count_january_files(*"abcd") == 1


def test_union_snapshots_matches_columns_by_name(spark):
    dfs = [
        make_df(spark, "flightid string, model string", [("a", "m")]),
        make_df(spark, "flightid string", [("a",)] * 2),
    ]
    assert_rows(union_snapshots(dfs), [("a", "m"), ("a", None), ("a", None)])


def test_replace_segments_is_idempotent_and_preserves_other_segments(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "name string")
    schema = "name string, segment int"
    assert table.rows().isEmpty()
    table.replace_segments(
        make_df(spark, schema, [("kept", -1), ("old", 5)]), version=0
    )
    table.replace_segments(make_df(spark, schema, [("new", 5)]), version=1)
    table.replace_segments(make_df(spark, schema, [("replayed", 5)]), version=1)
    assert_rows(table.read(), [("kept", -1), ("new", 5)])
    assert_rows(table.read([5, 6]), [("new", 5)])
    assert_rows(spark.read.parquet(*table.superseded()), [("old", 5)])


def test_failed_update_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(1))
    with pytest.raises(Exception, match="no segment"):
        table.replace_segments(
            spark.range(4).withColumn("segment", F.when(F.col("id") < 3, 0)),
            regroup=False,
        )
    assert_rows(table.rows(), [(0,)])
    table.replace(spark.range(7, 8))
    assert_rows(table.rows(), [(7,)])


def make_mock_session(master, checkpoint_setting):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: "".join(checkpoint_dirs),
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.CHECKPOINT_SETTING: checkpoint_setting}
    )


def test_workspace_requires_shared_checkpoint_dir_on_a_cluster():
    assert (
        workspace.shared_folder(make_mock_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    assert "skytally-" in workspace.shared_folder(make_mock_session("local[2]", None))
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.shared_folder(make_mock_session(master, None))
