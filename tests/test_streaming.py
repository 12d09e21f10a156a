"""The streaming jobs, stopped after every batch and made to replay one that they had already stored."""

import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from skytally.operators.enrich import Lookups
from skytally.sources.feeds import stream_landing_files
from skytally.sources.history import read_history
from skytally.streaming import aggregates, ground_events, ingest, pairing
from skytally.streaming.runner import read_untimely
from tests.builders import (
    REFERENCE_TABLES,
    at,
    flight_detail,
    epoch,
    make_df,
    write_landing_file,
    payload,
    position,
    snapshot,
)
from tests.compare import assert_rows

ONE_SECOND_IN_HOURS = 1 / 3600


def fail_before_batch_commit():
    """Make every batch fail after its handler has finished, which is before Spark records it as done."""
    register = DataStreamWriter.foreachBatch

    def register_failing(writer, handle):
        def handle_and_stop(batch, batch_id):
            handle(batch, batch_id)
            raise ConnectionError("stopped by the test")

        return register(writer, handle_and_stop)

    return patch.object(DataStreamWriter, "foreachBatch", register_failing)


def wait_until(condition: Callable[[], bool], seconds: float = 120) -> None:
    deadline = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


@pytest.fixture
def feed(spark, tmp_path):
    def run_batches(job: Callable, **batches_by_table: list[list[dict]]) -> str:
        root = str(tmp_path / "job")

        def start():
            job(
                *(
                    stream_landing_files(spark, str(tmp_path / table), table)
                    for table in batches_by_table
                ),
                root,
            )

        for number, batches in enumerate(zip(*batches_by_table.values())):
            for table, rows in zip(batches_by_table, batches):
                write_landing_file(tmp_path / table, rows)
            if number == 1:
                with fail_before_batch_commit(), pytest.raises(
                    StreamingQueryException, match="stopped by the test"
                ):
                    start()
            start()
        start()
        return root

    return run_batches


@pytest.fixture
def zones(spark):
    return make_df(spark, "zones", REFERENCE_TABLES["zones"])


def test_ingest_stores_each_position_once_under_its_own_date(spark, feed, zones):
    lookups = Lookups.build(
        *(
            make_df(spark, name, REFERENCE_TABLES[name])
            for name in ("airports", "countries", "airlines")
        )
    )
    details = make_df(
        spark,
        "flight_details",
        [flight_detail(1, model="Aero 1"), flight_detail(2, run=26, model="Aero 2")],
    )
    root = feed(
        lambda positions, root: ingest.incremental_ingest(
            positions, zones, lambda: details, lambda: lookups, root
        ),
        positions=[
            [position()] * 2,
            [position(hour=3, run=26), position(hour=25, run=26)],
            [position(hour=None, run=28)],
        ],
    )
    assert_rows(
        read_history(spark, root).select("day", "model"),
        [(15, "Aero 1"), (15, "Aero 1"), (15, "Aero 2"), (16, "Aero 2"), (None, None)],
    )


def test_intake_routes_each_response_once(spark, feed, zones):
    second = [payload(2, position(hour=1), run=4), payload(3, "<html>", "east", run=4)]
    root = feed(
        ingest.payload_intake,
        payloads=[[payload(1, position())], second, [payload(4, None, run=6)]],
    )
    assert_rows(
        ingest.read_zone_freshness(zones, root),
        [
            ("north", 2, 1, at(4), epoch(1.9)),
            ("east", 0, 1, None, None),
            ("pacific", 0, 0, None, None),
        ],
    )
    assert_rows(
        spark.read.parquet(f"{root}/intake").select("payload_id", "outcome", "payload"),
        [
            (1, "accepted", None),
            (2, "accepted", None),
            (3, "quarantined", "<html>"),
            (4, "quarantined", None),
        ],
    )


def test_the_cap_holds_when_a_run_comes_in_pieces(spark, feed, zones):
    details = make_df(
        spark,
        "flight_details",
        [flight_detail(1, "a", model="Aero 1"), flight_detail(2, "c", model="Aero 3")],
    )
    first = [position("a", 1.0), position("b", 1.1), position("c", 1.2)]
    root = feed(
        lambda positions, root: ingest.capped_ingest(
            positions, zones, lambda: details, root, cap=2
        ),
        positions=[
            first,
            [position("a", 1.5), position("c", 0.5)],
            [position("d", None, run=4)],
        ],
    )
    assert_rows(
        ingest.read_capped_flights(spark, root).drop("zonename"),
        [
            (at(2), 1, "a", epoch(1.5), "Aero 1"),
            (at(2), 2, "c", epoch(1.2), "Aero 3"),
            (at(4), 1, "d", None, None),
        ],
    )


def test_an_overtaken_leader_leaves_the_answers(spark, feed):
    late = [snapshot(time="2023-12-31 23:59:59"), snapshot(time="NaT")]
    root = feed(
        aggregates.month_answers,
        snapshots=[[snapshot()], [snapshot(airlines="Bravo Jet")] * 2, late],
    )
    assert_rows(
        aggregates.read_month_answers(spark, root).select("month", "name", "value"),
        [("2024-01", "Bravo Jet", 2.0), ("2023-12", "Alpha Air", 1.0)],
    )


def test_windows_take_reports_up_to_exactly_six_hours_late(spark, feed, zones):
    untimely = [
        position(hour=2 - ONE_SECOND_IN_HOURS, run=8),
        position(hour=None, run=8),
        position(hour=9, run=8),
    ]
    root = feed(
        lambda positions, root: aggregates.zone_windows(positions, zones, root),
        positions=[
            [position(hour=3, run=4)],
            [position(hour=8, run=8)],
            [position(hour=2, run=8, ground=1), *untimely],
        ],
    )
    assert_rows(
        aggregates.read_zone_windows(spark, root),
        [("north", at(2), 2, 1, 1), ("north", at(8), 1, 1, 0)],
    )
    assert read_untimely(spark, root).count() == 3


@pytest.mark.parametrize("max_files", [None, 1])
def test_runs_that_land_far_out_of_order_count_in_full(
    spark, tmp_path, zones, max_files
):
    for run, hour, ground in (
        (100, 100, 0),
        (102, 102, 1),
        (2, 2, 1),
        (4, 2, 1),
        (98, 97, 0),
    ):
        landing = write_landing_file(
            tmp_path / "positions", [position(hour=hour, run=run, ground=ground)]
        )

    def finished(job: Callable, *lookups) -> str:
        root = f"{tmp_path}/the {job.__name__} job"
        job(
            stream_landing_files(
                spark, landing, "positions", max_files_per_batch=max_files
            ),
            *lookups,
            root,
        )
        return root

    reports = aggregates.read_unique_reports(
        spark, finished(aggregates.dedupe_positions)
    )
    assert_rows(reports.select("time"), zip(map(epoch, (2, 97, 100, 102))))
    windows = aggregates.read_zone_windows(
        spark, finished(aggregates.zone_windows, zones)
    )
    assert_rows(
        windows.select("window_start", "position_count"),
        [(at(2), 2), (at(96), 1), (at(100), 1), (at(102), 1)],
    )
    assert_rows(
        aggregates.read_tracking_sessions(
            spark, finished(aggregates.tracking_sessions)
        ),
        [("f1", at(2), at(2), 2, 0), ("f1", at(97), at(102), 3, 2)],
    )
    assert_rows(
        ground_events.read_ground_events(
            spark, finished(ground_events.takeoffs_and_landings)
        ),
        [
            ("f1", epoch(97), "takeoff", epoch(2)),
            ("f1", epoch(102), "landing", epoch(100)),
        ],
    )


def test_a_running_ingest_sees_newly_published_lookups(spark, tmp_path, zones):
    *airports, details = (
        make_df(spark, name, []) for name in ("airports", "countries", "flight_details")
    )
    published = (
        Lookups.build(*airports, make_df(spark, "airlines", [(0, name, "", "AAA")]))
        for name in ("Old", "New")
    )
    for _ in range(2):
        positions = stream_landing_files(
            spark,
            write_landing_file(tmp_path / "landed", [position()]),
            "positions",
            max_files_per_batch=1,
        )
    ingest.incremental_ingest(
        positions,
        zones,
        lambda: details,
        lambda: next(published),
        f"{tmp_path}/history",
    )
    assert_rows(
        read_history(spark, f"{tmp_path}/history").select("airlines"),
        [("Old",), ("New",)],
    )


def test_a_report_is_stored_once_across_runs_and_restarts(spark, feed):
    repeated = {"hour": 2, "airline": None}
    newest = position(hour=8, run=8)
    last = [position(**repeated, run=8), position(**repeated, run=8, ground=1)]
    root = feed(
        aggregates.dedupe_positions,
        positions=[[position(**repeated)] * 2, [newest], [newest], last],
    )
    assert_rows(
        aggregates.read_unique_reports(spark, root).select("time", "on_ground"),
        [(epoch(2), 0), (epoch(2), 1), (epoch(8), 0)],
    )


def test_a_late_report_joins_two_sessions_and_open_ones_are_shown(spark, feed):
    apart = [
        position("joined", 0, run=6),
        position("joined", 6, run=6),
        position("split", 0, run=6),
    ]
    between = [
        position("joined", 3, run=8, ground=1),
        position("split", 3 + ONE_SECOND_IN_HOURS, run=8),
    ]
    later = [[position("open", hour, run=hour)] for hour in (20, 22)]
    root = feed(aggregates.tracking_sessions, positions=[apart, between, *later])
    closed = [
        ("joined", at(0), at(6), 3, 2),
        ("split", at(0), at(0), 1, 1),
        ("split", *[at(3 + ONE_SECOND_IN_HOURS)] * 2, 1, 1),
    ]
    assert_rows(
        aggregates.read_tracking_sessions(spark, root, include_open=False), closed
    )
    assert_rows(
        aggregates.read_tracking_sessions(spark, root),
        [*closed, ("open", at(20), at(22), 2, 2)],
    )


def test_events_follow_report_time_and_remember_long_silent_flights(spark, feed):
    batches = [
        [
            position(hour=1, run=4, ground=1),
            position(hour=4, run=4),
            position("tie", 1, 4),
            position("tie", 2, 4, 1),
        ],
        [position(hour=2, run=6), position("tie", 2, 6), position("other", 30, 30)],
        [position(hour=100, run=100, ground=1), position(hour=50, run=100, ground=1)],
    ]
    root = feed(ground_events.takeoffs_and_landings, positions=batches)
    takeoff = ("f1", epoch(2), "takeoff", epoch(1))
    assert_rows(
        ground_events.read_ground_events(spark, root),
        [takeoff, ("f1", epoch(100), "landing", epoch(4))],
    )
    assert_rows(
        ground_events.read_ground_events(spark, root, include_provisional=False),
        [takeoff],
    )
    assert_rows(read_untimely(spark, root).select("time"), [(epoch(50),)])


def test_positions_and_details_meet_whichever_comes_first(spark, feed):
    root = feed(
        pairing.pair_with_details,
        positions=[[position()] * 2, [position("lone")], [position(run=4)]],
        flight_details=[
            [flight_detail(8, run=4), flight_detail(1, "unseen")],
            [flight_detail(5)],
            [flight_detail(3), flight_detail(7, run=4)],
        ],
    )
    assert_rows(
        pairing.read_paired_positions(spark, root).select("id", "run_at", "fetch_id"),
        [("f1", at(2), 5), ("f1", at(2), 5), ("lone", at(2), None), ("f1", at(4), 8)],
    )


def test_a_job_with_an_interval_keeps_running_until_one_of_its_queries_is_stopped(
    spark, tmp_path
):
    landing = tmp_path / "positions"
    root = str(tmp_path / "job")
    positions = stream_landing_files(
        spark, write_landing_file(landing, []), "positions"
    )
    with ThreadPoolExecutor() as pool:
        job = pool.submit(
            aggregates.dedupe_positions, positions, root, every="200 milliseconds"
        )
        try:
            for count in (1, 2):
                write_landing_file(landing, [position(f"f{count}")])
                wait_until(
                    lambda: job.done()
                    or aggregates.read_unique_reports(spark, root).count() == count
                )
        finally:
            for query in spark.streams.active[:1]:
                query.stop()
        job.result(timeout=120)
    assert not spark.streams.active
    assert_rows(
        aggregates.read_unique_reports(spark, root).select("id"), [("f1",), ("f2",)]
    )
