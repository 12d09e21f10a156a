"""Test that distinct-flight answers are computed in partitions of bounded size."""

import re

import pytest

from skytally.operators import answers
from skytally.sql_statements import load_statement
from skytally.traffic.queries import answers_by_distinct_flight
from tests.builders import snapshot, write_tables
from tests.compare import assert_matches_sql, get_physical_plan


def make_observation(flight_id: str, index: int) -> dict:
    return snapshot(
        flight_id,
        on_ground=str(int(index % 5 == 0)),
        airlines=("Alpha Air", "Beta Air", None)[index % 3],
        model=("Acme 1", "Bolt 2")[index % 7 == 0],
        distance=str(index % 11 * 100),
        depart=f"2024-01-15 0{index % 9}:00:00",
        origin_continent=("Asia", "Europe")[index % 2],
        destination_continent=("Asia", "Europe", None, "Asia")[index % 4],
    )


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(answers, "ROWS_PER_TASK", 100, raising=False)


@pytest.mark.parametrize("rows", [600, 1800])
def test_partition_count_scales_with_input_before_aggregation(spark, tmp_path, rows):
    data_dir = write_tables(
        tmp_path,
        snapshots=[make_observation(f"f{index // 4}", index) for index in range(rows)],
    )
    result_df = answers_by_distinct_flight(spark, data_dir)
    plan = get_physical_plan(result_df)
    repartition_match = re.search(
        rf"hashpartitioning\(flightid#\d+, {rows // 100}\), REPARTITION_BY_NUM", plan
    )
    assert repartition_match and not re.search(
        r"\(\d+\) \w*Aggregate", plan[: repartition_match.start()]
    )
    assert_matches_sql(
        result_df, data_dir, load_statement("answers_by_distinct_flight")
    )


def test_skewed_flight_is_spread_across_partitions_and_counted_once(spark, tmp_path):
    rows = [
        make_observation("stuck" if index < 700 else f"f{index // 4}", index)
        for index in range(900)
    ]
    data_dir = write_tables(tmp_path, snapshots=rows)
    result_df = answers_by_distinct_flight(spark, data_dir)
    assert "RoundRobinPartitioning(9)" in get_physical_plan(result_df)
    assert_matches_sql(
        result_df, data_dir, load_statement("answers_by_distinct_flight")
    )
