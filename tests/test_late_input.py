"""Tests for late-arriving data, malformed input, and recovery from a failure between any two writes."""

from itertools import count
from pathlib import Path
from unittest.mock import patch

import pytest

from skytally.operators.payloads import parse_payloads
from skytally.plans import extraction, lookup_tables, maintenance, reporting, schedule
from skytally.sources import files
from skytally.sources.archive import EmptyMonthError
from skytally.sources.history import read_history, read_snapshots
from skytally.sources.intake import read_validated_rows
from skytally.sources.results import read_report, read_results
from skytally.sources.run_log import RunLog
from skytally.sources.tables import read_table, table_path
from tests.builders import (
    REFERENCE_TABLES,
    add_file,
    at,
    flight_detail,
    make_df,
    payload,
    position,
    snapshot,
    write_tables,
)
from tests.compare import assert_rows


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_tables(
        tmp_path / "landed + 100% é", **REFERENCE_TABLES, positions=None, payloads=None
    )


def extract(spark, data_dir: str, root: Path) -> extraction.ExtractionFolders:
    folders = extraction.ExtractionFolders.under(str(root))
    details = read_table(spark, data_dir, "flight_details")
    lookups = lookup_tables.load_lookups(spark, data_dir)
    extraction.extract_snapshots(
        table_path(data_dir, "payloads"),
        extraction.Extraction(details, lookups, folders),
    )
    return folders


def fail_after_write(write_number: int):
    original_write = files.write_partitioned
    write_counter = count(1)

    def write_then_fail(*args, **kwargs):
        original_write(*args, **kwargs)
        if next(write_counter) == write_number:
            raise ConnectionError("stopped by the test")

    return patch.object(files, "write_partitioned", write_then_fail)


def test_late_files_are_appended_once_and_source_duplicates_are_kept(
    spark, data_dir, tmp_path
):
    history_dir = f"{tmp_path}/history"
    add_file(
        data_dir,
        "positions",
        [position("a"), position("b", run=4), position("ahead", run=8)],
    )
    schedule.append_new_positions(spark, data_dir, history_dir, at(6))
    add_file(
        data_dir,
        "positions",
        [position("a"), position("late", run=4), position("older", run=0)],
    )
    for _ in range(2):
        schedule.append_new_positions(spark, data_dir, history_dir, at(8))
        assert_rows(
            read_history(spark, history_dir).select("flightid"),
            zip(["a", "a", "b", "ahead", "late", "older"]),
        )


def test_append_from_partitioned_table_respects_minute_level_cutoff(
    spark, data_dir, tmp_path
):
    positions_df = make_df(
        spark, "positions", [position("early", run=2.25), position("later", run=2.75)]
    )
    positions_df.coalesce(1).write.partitionBy("on_ground").parquet(
        table_path(data_dir, "positions")
    )
    for hour, expected_flights in (
        (2.5, ["early"]),
        (2.5, ["early"]),
        (2.75, ["early", "later"]),
    ):
        schedule.append_new_positions(spark, data_dir, f"{tmp_path}/history", at(hour))
        history_df = read_history(spark, f"{tmp_path}/history").select(
            "flightid", "on_ground"
        )
        assert_rows(history_df, [(flight, 0) for flight in expected_flights])


def test_incremental_append_does_not_reread_files_of_other_runs(
    spark, data_dir, tmp_path
):
    old_file = add_file(data_dir, "positions", [position("old")])
    schedule.append_new_positions(spark, data_dir, f"{tmp_path}/history", at(2))
    new_file = add_file(data_dir, "positions", [position("new", run=50)])
    with patch.object(files, "read_folders", wraps=files.read_folders) as read_spy:
        schedule.append_new_positions(spark, data_dir, f"{tmp_path}/history", at(50))
    paths_read = " ".join(
        path for call in read_spy.call_args_list for path in call.args[1]
    )
    assert (
        new_file.name in paths_read
        and old_file.name not in paths_read
        and "receipts" not in paths_read
    )


def test_failed_zone_retry_is_stored_exactly_once_after_failure_at_any_write(
    spark, data_dir, tmp_path
):
    add_file(
        data_dir, "payloads", [payload(1, position("a")), payload(2, "<html>", "east")]
    )
    folders = extract(spark, data_dir, tmp_path / "out")
    assert (
        extraction.read_zone_status(spark, folders.status)
        .filter("status = 'failed'")
        .count()
        == 1
    )

    add_file(
        data_dir,
        "payloads",
        [payload(3, position("b"), "east"), payload(4, position("a")), payload(5, "")],
    )
    for write_number in range(1, 6):
        with fail_after_write(write_number), pytest.raises(ConnectionError):
            extract(spark, data_dir, tmp_path / "out")
    for _ in range(2):
        extract(spark, data_dir, tmp_path / "out")
    assert_rows(read_snapshots(spark, folders.snapshots).select("flightid"), zip("aab"))
    assert_rows(
        read_validated_rows(spark, folders.intake, "payload_id bigint"),
        zip(range(1, 6)),
    )
    assert_rows(
        extraction.read_zone_status(spark, folders.status),
        [(at(2), "north", 2, 1, "partial"), (at(2), "east", 1, 1, "partial")],
    )


def test_responses_to_report_uses_shared_history_and_logs_each_stage(
    spark, data_dir, tmp_path
):
    history_dir = f"{tmp_path}/history"
    results_dir = f"{tmp_path}/results"
    add_file(data_dir, "positions", [position("typed")])
    add_file(
        data_dir,
        "payloads",
        [payload(1, position("raw")), payload(2, "<html>", "east")],
    )
    schedule.append_new_positions(spark, data_dir, history_dir, at(2))
    with fail_after_write(2), pytest.raises(ConnectionError):
        schedule.responses_to_report(spark, data_dir, history_dir, results_dir, at(2))
    assert read_results(spark, results_dir).isEmpty()

    schedule.responses_to_report(spark, data_dir, history_dir, results_dir, at(4))
    assert "Alpha Air leads with 2 flights" in read_report(spark, results_dir, at(4))
    status_df = extraction.read_zone_status(
        spark, schedule.response_folders(history_dir).status
    )
    assert_rows(
        status_df.select("zonename", "status"),
        [("north", "ok"), ("east", "failed"), ("pacific", "empty")],
    )
    assert_rows(
        RunLog(spark, history_dir)
        .read()
        .filter("stage != 'append'")
        .select("stage", "through", "error"),
        [
            ("extract", at(2), "ConnectionError: stopped by the test"),
            ("extract", at(2), None),
            ("extract", at(4), None),
        ]
        + [("answer", at(4), None)],
    )


def test_backfill_reads_only_changed_runs_and_rewrites_only_updated_partitions(
    spark, data_dir, tmp_path
):
    history_dir = f"{tmp_path}/history"
    details = [
        flight_detail(1, "a", run=4, arrival=3),
        flight_detail(2, "b", run=30, arrival=29),
    ]

    def backfill(num_details: int) -> int:
        with patch.object(
            maintenance, "flatten_details", wraps=maintenance.flatten_details
        ) as flatten_spy:
            maintenance.backfill_arrivals(
                spark,
                history_dir,
                make_df(spark, "flight_details", details[:num_details]),
            )
        return sum(call.args[0].count() for call in flatten_spy.call_args_list)

    add_file(
        data_dir,
        "positions",
        [position("a"), position("b", hour=None), position("c", place=(10.0, 60.0))],
    )
    schedule.append_new_positions(spark, data_dir, history_dir, at(2))
    original_east_files = sorted(Path(history_dir, "zone=east").rglob("*.parquet"))
    assert [backfill(1), backfill(2), backfill(2)] == [1, 1, 0]
    add_file(data_dir, "positions", [position("a", hour=1)])
    schedule.append_new_positions(spark, data_dir, history_dir, at(2))
    assert backfill(2) == 2
    arrivals_df = read_history(spark, history_dir).select("flightid", "arrival")
    assert_rows(arrivals_df, [("a", at(3)), ("a", at(3)), ("b", at(29)), ("c", None)])
    assert (
        sorted(Path(history_dir, "zone=east").rglob("*.parquet")) == original_east_files
    )


def test_payloads_with_text_outside_the_json_object_are_invalid(spark):
    # Deliberately malformed responses.
    malformed = ['], "items": [{"id":"b"}', '{"id":"a"}], "items":[{"id":"b"}']
    malformed += ['{"id":"a"}, {"id":"end of response"}]} junk']
    malformed += [
        '{"id":"a"}], "items":[{"id":"x"}, {"id":"b"}',
        '{"id":"a"}, {"id":"b"}',
        '{"id":"a"} junk',
    ]
    payloads_df = make_df(
        spark,
        "payloads",
        [payload(*entry) for entry in enumerate([' {"id":"a"} ', *malformed])],
    )
    assert_rows(parse_payloads(payloads_df).filter("good").select("payload_id"), [(0,)])


def test_recomputed_answers_overwrite_previous_results_even_when_empty(spark, tmp_path):
    for rows, expected_count in (([snapshot()], 1), ([snapshot(airlines=None)], 0)):
        reporting.refresh_month_to_date(
            make_df(spark, "snapshots", rows), f"{tmp_path}/results", at(12)
        )
        assert read_results(spark, f"{tmp_path}/results").count() == expected_count
        monthly_df = reporting.backfill_monthly_answers(
            make_df(spark, "snapshots", rows), f"{tmp_path}/months"
        )
        assert monthly_df.count() == 2 * expected_count


def test_publish_airports_rejects_empty_input(spark, tmp_path):
    (tmp_path / "airports").write_text("\n")
    with pytest.raises(lookup_tables.EmptyLookupError):
        lookup_tables.publish_airports(
            spark,
            f"{tmp_path}/airports",
            make_df(spark, "countries", []),
            f"{tmp_path}/out",
        )


def test_month_report_maps_columns_by_header_and_quarantines_only_unclosed_quote_line(
    spark, tmp_path
):
    day_dir = tmp_path / "Flights/north/2024/January/3"
    day_dir.mkdir(parents=True)
    # The second data line of the first file deliberately has an unclosed quote.
    malformed_csv = 'on_ground,airlines,model\n0,A,m\n0,"A,m\n0,A,m\n0,"B, Inc",m\n0,A,"two\nlines"\n'
    (day_dir / "flights1.csv").write_text(malformed_csv)
    (day_dir / "flights2.csv").write_text("Airlines,extra,on_ground\r\nA,x,0")
    (day_dir / "flights3.csv").write_text("")
    archive_dir = f"{tmp_path}/Flights"
    results_dir = f"{tmp_path}/results"
    answers_df = reporting.month_report(spark, archive_dir, 2024, 1, results_dir, at(0))
    with pytest.raises(EmptyMonthError):
        reporting.month_report(spark, archive_dir, 2024, 2, results_dir, at(0))

    january_dir, february_dir = (
        reporting.month_folder(results_dir, 2024, month) for month in (1, 2)
    )
    assert_rows(
        answers_df,
        [("busiest_airline", None, "A", 4.0), ("top_manufacturer", None, "m", 3.0)],
    )
    assert_rows(
        reporting.month_quarantine(spark, january_dir).rows().drop("file_path"),
        [(3, '0,"A,m')],
    )
    assert RunLog(spark, january_dir).read().first().figures == {
        "file_count": 3,
        "good_count": 5,
        "bad_count": 1,
    }
    assert RunLog(spark, february_dir).read().first().outcome == "failed"
