"""Test that per-batch I/O stays roughly constant as batches accumulate."""

from collections.abc import Callable
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from skytally.plans import current_state, lookup_tables
from skytally.sources import files, versioned
from skytally.sources.feeds import stream_landing_files
from skytally.streaming import aggregates, ground_events, pairing
from tests.builders import (
    REFERENCE_TABLES,
    flight_detail,
    epoch,
    make_df,
    write_landing_file,
    position,
    write_tables,
)
from tests.compare import assert_rows


def measure_io(step: Callable[[], None], root: Path) -> tuple[int, int]:
    """Run a step and return the number of existing files read and the number of rows written."""
    existing_files = set(root.rglob("*.parquet"))
    with patch.object(files, "read_folders", wraps=files.read_folders) as read_spy:
        step()
    folders = [
        Path(folder.removeprefix("file:"))
        for call in read_spy.call_args_list
        for folder in call.args[1]
    ]
    files_read = {
        file for file in existing_files if any(map(file.is_relative_to, folders))
    }
    return len(files_read), sum(
        pq.read_metadata(file).num_rows
        for file in set(root.rglob("*.parquet")) - existing_files
    )


def traffic(hour: int) -> list[dict]:
    """Build positions for ten new flights and one flight that appears in every run."""
    return [
        position(flight_id, hour, hour)
        for flight_id in ("parked", *(f"{hour}-{index}" for index in range(10)))
    ]


@pytest.mark.parametrize(
    "job",
    [
        ground_events.takeoffs_and_landings,
        aggregates.tracking_sessions,
        aggregates.dedupe_positions,
    ],
)
def test_stream_does_not_reread_history(spark, tmp_path, job):
    costs, root = [], tmp_path / "job"
    for hour in range(6, 42, 6):
        positions = stream_landing_files(
            spark,
            write_landing_file(tmp_path / "positions", traffic(hour)),
            "positions",
        )
        costs.append(measure_io(lambda: job(positions, str(root)), root))
    assert costs[-1] == costs[2]


def test_micro_batch_rewrites_only_affected_flights_within_run(spark, tmp_path):
    rows_written, root = [], tmp_path / "job"
    for batch_id in range(4):
        rows = {
            "positions": [position(f"f{batch_id}")] * 3,
            "flight_details": [flight_detail(batch_id, f"f{batch_id - 1}")],
        }
        streams = [
            stream_landing_files(
                spark, write_landing_file(tmp_path / table, rows[table]), table
            )
            for table in rows
        ]
        rows_written.append(
            measure_io(lambda: pairing.pair_with_details(*streams, str(root)), root)[1]
        )
    assert rows_written == [4, 8, 8, 8]


def test_merge_writes_incrementally_and_compacts_periodically(spark, tmp_path):
    def merge_batch(hour: int) -> int:
        batch_df = make_df(spark, "positions", traffic(hour))
        return measure_io(
            lambda: current_state.merge_positions(batch_df, str(tmp_path)), tmp_path
        )[1]

    assert list(map(merge_batch, range(18))) == ([11] * 7 + [81]) * 2 + [11] * 2
    latest_df = current_state.read_latest_positions(spark, str(tmp_path))
    assert latest_df.count() == 181 and len(latest_df.inputFiles()) == 4
    assert_rows(
        latest_df.filter("id = 'parked'").select("first_time", "time"),
        [(epoch(0), epoch(17))],
    )


def test_lookups_are_cached_until_source_files_change(spark, tmp_path):
    read_lookups = lookup_tables.lookup_reader(
        spark, write_tables(tmp_path / "my data", **REFERENCE_TABLES)
    )
    assert read_lookups() is read_lookups()
    write_tables(
        tmp_path / "my data",
        **REFERENCE_TABLES | {"airlines": [(0, "Renamed", "AA", "AAA")]},
    )
    assert_rows(
        read_lookups().airlines.filter("icao = 'AAA'").select("name"), [("Renamed",)]
    )


def test_versioned_table_lists_only_latest_versions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_SHELF_SIZE", 3)
    table = versioned.VersionedTable(spark, str(tmp_path), "id bigint")
    listed_paths = []
    original_glob = files.glob
    for version in range(7):
        table.replace(spark.range(version, version + 1))
    monkeypatch.setattr(
        files,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    assert table.next_version() == 7
    assert_rows(table.rows(), [(6,)])
    assert all(
        "version=0000000006" in path for path in listed_paths if "version=" in path
    )
