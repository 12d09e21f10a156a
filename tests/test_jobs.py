"""Test batch job idempotency and failure recovery."""

from unittest.mock import patch

import pytest

from skytally.plans import current_state, maintenance, reporting, schedule
from skytally.sources import files
from skytally.sources.archive import EmptyMonthError
from skytally.sources.history import read_history, store_batch
from skytally.sources.results import read_report, read_results
from skytally.sources.run_log import RunLog
from skytally.sources.tables import read_table
from tests.builders import (
    REFERENCE_TABLES,
    at,
    flight_detail,
    epoch,
    make_df,
    position,
    snapshot,
    write_tables,
)
from tests.compare import assert_rows, collect_rows


class SimulatedClusterFailure(Exception):
    """Raised to simulate a cluster failure during a job."""


@pytest.fixture
def folders(spark, tmp_path):
    positions = [position(f"f{run}", hour=run - 0.1, run=run) for run in (2, 4, 26)]
    details = [
        flight_detail(1, "f2", run=4, arrival=3),
        flight_detail(2, "f4", run=2, arrival=1),
    ]
    data_dir = write_tables(
        tmp_path / "data",
        **REFERENCE_TABLES,
        positions=positions,
        flight_details=details,
    )
    return data_dir, str(tmp_path / "history"), str(tmp_path / "results")


def stored_flights(spark, folders):
    return sorted(row.flightid for row in read_history(spark, folders[1]).collect())


def test_scheduled_run_appends_only_new_positions(spark, folders):
    for hour, flight_count in ((2, 1.0), (5, 2.0), (5, 2.0), (2, 1.0)):
        answers = collect_rows(schedule.scheduled_run(spark, *folders, at(hour)))
        assert (
            f"202401150{hour}00",
            "busiest_airline",
            None,
            "Alpha Air",
            flight_count,
        ) in answers
    assert stored_flights(spark, folders) == ["f2", "f4"]
    assert (
        read_results(spark, folders[2]).filter("question = 'busiest_airline'").count()
        == 2
    )
    assert "Alpha Air leads with 2 flights" in read_report(spark, folders[2], at(5))


def test_late_arriving_run_is_ingested_by_next_append(spark, tmp_path):
    positions = [
        position("f2", place=(50.0, 10.0)),
        position("f4", run=4, place=(50.0, 10.0)),
    ]
    for count in (1, 2):
        default_zones_data_dir = write_tables(
            tmp_path / f"data{count}", positions=positions[:count], zones=None
        )
        schedule.append_new_positions(
            spark, default_zones_data_dir, f"{tmp_path}/history", at(5)
        )
    history_df = read_history(spark, f"{tmp_path}/history").select(
        "flightid", "zonename"
    )
    assert_rows(history_df, [("f2", "europe"), ("f4", "europe")])


def test_interrupted_append_writes_no_results_and_next_run_recovers(spark, folders):
    def store_then_fail(*args):
        store_batch(*args)
        raise SimulatedClusterFailure

    with patch.object(schedule, "store_batch", store_then_fail), pytest.raises(
        SimulatedClusterFailure
    ):
        schedule.scheduled_run(spark, *folders, at(2))
    assert read_results(spark, folders[2]).isEmpty()

    schedule.scheduled_run(spark, *folders, at(4))
    assert stored_flights(spark, folders) == ["f2", "f4"]
    assert_rows(
        RunLog(spark, folders[1]).read().select("stage", "through", "outcome"),
        [
            ("append", at(2), "failed"),
            ("append", at(2), "succeeded"),
            ("append", at(4), "succeeded"),
        ]
        + [("answer", at(4), "succeeded")],
    )


def test_refresh_overwrites_only_same_run_and_empty_month_preserves_results(
    spark, tmp_path
):
    def refresh(row_count, hour):
        reporting.refresh_month_to_date(
            make_df(spark, "snapshots", [snapshot()] * row_count),
            str(tmp_path),
            at(hour),
        )

    refresh(1, 10)
    refresh(2, 12)
    refresh(3, 10)
    with pytest.raises(EmptyMonthError):
        refresh(4, 9)
    results_df = read_results(spark, str(tmp_path)).select("run_stamp", "value")
    assert_rows(results_df, [("202401151000", 3.0), ("202401151200", 2.0)])


def test_repartition_history_is_idempotent(spark, tmp_path):
    snapshots_df = make_df(
        spark, "snapshots", [snapshot(), snapshot(), snapshot(time="NaT")]
    )
    for _ in range(2):
        maintenance.repartition_history(
            snapshots_df, f"{tmp_path}/history", f"{tmp_path}/undated"
        )
    assert_rows(
        read_history(spark, f"{tmp_path}/history").select("time"), [(at(10),)] * 2
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/undated").select("time"), [("NaT",)])


def test_arrival_backfill_recovers_from_partial_partition_overwrite(spark, folders):
    data_dir, history_root, _ = folders
    schedule.append_new_positions(spark, data_dir, history_root, at(26))
    details_df = read_table(spark, data_dir, "flight_details")
    original_replace = files.replace_partitions

    def replace_subset_then_fail(df, *args, **kwargs):
        original_replace(df.filter("flightid = 'f2'"), *args, **kwargs)
        raise SimulatedClusterFailure

    with patch.object(
        files, "replace_partitions", replace_subset_then_fail
    ), pytest.raises(SimulatedClusterFailure):
        maintenance.backfill_arrivals(spark, history_root, details_df)
    maintenance.backfill_arrivals(spark, history_root, details_df)
    updated_df = read_history(spark, history_root)
    assert_rows(
        updated_df.select("flightid", "arrival", "backfilled"),
        [("f2", at(3), True), ("f4", None, False), ("f26", None, None)],
    )

    maintenance.backfill_arrivals(spark, history_root, details_df)
    assert sorted(read_history(spark, history_root).inputFiles()) == sorted(
        updated_df.inputFiles()
    )


def test_merge_keeps_latest_position_without_rewriting_other_flights(spark, tmp_path):
    batches = [
        [position("idle")],
        [position(hour=3, run=4, ground=1)],
        [position(hour=1, run=6), position(hour=None)],
    ]
    for batch in batches:
        current_state.merge_positions(make_df(spark, "positions", batch), str(tmp_path))
    latest_df = current_state.read_latest_positions(spark, str(tmp_path))
    assert_rows(
        latest_df.select("id", "time", "on_ground", "first_time"),
        [("idle", epoch(1.9), 0, epoch(1.9)), ("f1", epoch(3), 1, epoch(1))],
    )
    assert any("/version=0000000000-" in path for path in latest_df.inputFiles())


def test_replayed_batch_does_not_overwrite_newer_details(spark, tmp_path):
    older_batch = [flight_detail(9, depart=0, model="Aero 1")]
    newer_batch = [flight_detail(1, run=4, depart=1, arrival=3, model="")]
    for batch in (older_batch, newer_batch, older_batch):
        current_state.merge_details(
            make_df(spark, "flight_details", batch), str(tmp_path)
        )
    assert_rows(
        current_state.read_flight_records(spark, str(tmp_path)),
        [("f1", at(1), at(3), "Aero 1", at(2), at(4))],
    )
