"""End-to-end CLI tests, from arguments to output files."""

import json
import re
from pathlib import Path

import pytest

from skytally.catalog import all_queries
from skytally.cli import STREAMS, main
from skytally.plans import current_state
from skytally.sources.history import read_history
from tests.builders import (
    REFERENCE_TABLES,
    at,
    flight_detail,
    write_landing_file,
    payload,
    position,
    snapshot,
    write_tables,
)
from tests.compare import assert_rows
from tests.odd_tables import HEADER


@pytest.fixture
def data_dir(spark, tmp_path):
    tables = {
        "positions": [position()],
        "payloads": [payload(1, position())],
        "flight_details": [flight_detail(1, run=4, arrival=3)],
    }
    return write_tables(tmp_path / "data", **REFERENCE_TABLES, **tables)


def run_cli(command, **options):
    return main(
        [
            command,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_list_describes_every_query(capsys):
    assert run_cli("list") == 0
    assert (
        "busiest_airline               The airline with the most flights in progress."
        in capsys.readouterr().out
    )


def test_documented_queries_match_catalog():
    guide = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert sorted(re.findall(r"^\| `(\w+)`", guide, re.MULTILINE)) == sorted(
        all_queries()
    )


def test_archive_report_import_append_and_backfill(spark, data_dir, tmp_path, capsys):
    archive, history, results = (
        tmp_path / name for name in ("Flights", "history", "results")
    )
    day_dir = archive / "north/2024/January/3"
    day_dir.mkdir(parents=True)
    for name in ("flights1.csv", "copy_of_flights1.csv"):
        (day_dir / name).write_text(
            f"{HEADER}\n0,old,2024-01-03 10:00:00,Alpha Air,,,,,,,north\n"
        )

    assert (
        run_cli("month-report", archive=archive, results=results, month="2024-02") == 1
    )
    assert (
        run_cli("month-report", archive=archive, results=results, month="2024-01") == 0
    )
    assert "Alpha Air leads with 1 " in capsys.readouterr().out

    assert (
        run_cli(
            "import-archive",
            archive=archive,
            history=history,
            output=tmp_path / "import",
            batch="old",
        )
        == 0
    )
    assert (
        run_cli(
            "run",
            data=data_dir,
            history=history,
            results=results,
            as_of="2024-01-15T02:00",
        )
        == 0
    )
    assert "Alpha Air leads with 2 " in capsys.readouterr().out

    assert run_cli("compact", history=history) == 0
    assert run_cli("backfill-arrivals", data=data_dir, history=history) == 0
    assert_rows(
        read_history(spark, str(history)).select("flightid", "arrival"),
        [("old", None), ("f1", at(3))],
    )
    assert run_cli("backfill-answers", history=history, output=tmp_path / "months") == 0
    assert (tmp_path / "months/month=2024-01").is_dir()


def test_landing_files_are_published_streamed_and_merged(spark, data_dir, tmp_path):
    landing = tmp_path / "landing"
    positions = write_landing_file(landing / "positions", [position()])
    details = write_landing_file(landing / "flight_details", [flight_detail(1)])
    write_landing_file(landing / "airports", [{"iata": "ONE"}])
    (landing / "airlines").write_text(
        json.dumps([{"Name": "Renamed Air", "ICAO": "AAA"}])
    )

    assert run_cli("publish-lookups", landing=landing, data=data_dir) == 0
    assert (
        run_cli(
            "stream",
            job="ingest",
            landing=landing,
            data=data_dir,
            output=tmp_path / "history",
        )
        == 0
    )
    assert_rows(
        read_history(spark, f"{tmp_path}/history").select("airlines"),
        [("Renamed Air",)],
    )

    assert run_cli("merge-positions", source=positions, output=tmp_path / "latest") == 0
    assert run_cli("merge-details", source=details, output=tmp_path / "records") == 0
    assert current_state.read_latest_positions(spark, f"{tmp_path}/latest").count() == 1
    assert current_state.read_flight_records(spark, f"{tmp_path}/records").count() == 1


@pytest.mark.parametrize("job", STREAMS)
def test_streaming_job_runs_and_writes_output(data_dir, tmp_path, job):
    rows = {
        "positions": position(),
        "flight_details": flight_detail(1),
        "payloads": payload(1, ""),
        "snapshots": snapshot(),
    }
    for table, row in rows.items():
        write_landing_file(tmp_path / table, [row])
    assert (
        run_cli(
            "stream",
            job=job,
            landing=tmp_path,
            data=data_dir,
            output=tmp_path / "job",
            max_files=1,
        )
        == 0
    )
    assert any((tmp_path / "job").rglob("*.parquet"))


def test_refresh_reports_on_extracted_snapshots(spark, data_dir, tmp_path, capsys):
    assert run_cli("extract", data=data_dir, output=tmp_path / "extracted", cap=10) == 0
    snapshots = tmp_path / "extracted/snapshots"
    assert (
        run_cli(
            "refresh",
            snapshots=snapshots,
            results=tmp_path / "results",
            as_of="2024-01-15T03:00+01:00",
        )
        == 0
    )
    assert "Alpha Air leads with 1 " in capsys.readouterr().out


def test_run_responses_reports_on_raw_payloads(data_dir, tmp_path, capsys):
    output_dirs = {name: tmp_path / name for name in ("history", "results")}
    assert (
        run_cli("run-responses", data=data_dir, as_of="2024-01-15T02:00", **output_dirs)
        == 0
    )
    assert "Alpha Air leads with 1 " in capsys.readouterr().out


def test_query_writes_result_to_parquet(spark, data_dir, tmp_path):
    assert (
        run_cli(
            "query", name="zone_coverage", data=data_dir, output=tmp_path / "coverage"
        )
        == 0
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/coverage"), [(True, "north", 1, 1, 1)])
