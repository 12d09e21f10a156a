"""Test that per-file overhead stays low when loading a month of many small files."""

from pathlib import Path

import pytest

from skytally.plans import reporting
from skytally.sources.run_log import RunLog
from tests.builders import at
from tests.compare import assert_rows

FILE_COUNT = 2000
# Synthetic CSV content; the last line is deliberately malformed.
CONTENT = f'on_ground,airlines,remark\n0,Aé,{"x" * 1000}\n0,"A\n'.encode()


@pytest.fixture
def archive(tmp_path) -> Path:
    day_dir = tmp_path / "Flights/north/2024/January/15"
    day_dir.mkdir(parents=True)
    for index in range(FILE_COUNT):
        (day_dir / f"flights{index}.csv").write_bytes(CONTENT)
    (day_dir / f"flights{FILE_COUNT}.csv").touch()
    (day_dir.parent / "flights1.csv").write_bytes(CONTENT)
    return tmp_path / "Flights"


def bytes_read(spark) -> int:
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_small_files_share_tasks_and_are_read_once(spark, archive, tmp_path):
    sc = spark.sparkContext
    results_dir = f"{tmp_path}/results"
    bytes_before = bytes_read(spark)
    sc.setLocalProperty("spark.jobGroup.id", results_dir)
    try:
        answers_df = reporting.month_report(
            spark, str(archive), 2024, 1, results_dir, at(0)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 1 <= (bytes_read(spark) - bytes_before) / (FILE_COUNT * len(CONTENT)) < 1.5
    tracker = sc.statusTracker()
    stage_ids = [
        stage
        for job in tracker.getJobIdsForGroup(results_dir)
        for stage in tracker.getJobInfo(job).stageIds
    ]
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        < FILE_COUNT / 100
    )

    month_dir = reporting.month_folder(results_dir, 2024, 1)
    assert_rows(answers_df, [("busiest_airline", None, "Aé", float(FILE_COUNT))])
    metrics = RunLog(spark, month_dir).read().first().figures
    assert metrics == {
        "file_count": FILE_COUNT + 1,
        "good_count": FILE_COUNT,
        "bad_count": FILE_COUNT,
    }
    quarantine_df = reporting.month_quarantine(spark, month_dir).rows()
    actual_df = quarantine_df.selectExpr(
        "substring_index(file_path, '/', -1)", "line_no", "raw_line"
    )
    assert sorted(actual_df.collect()) == sorted(
        (f"flights{index}.csv", 3, '0,"A') for index in range(FILE_COUNT)
    )
