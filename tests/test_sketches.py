"""Tests that compare sketch-based estimates with exact results."""

import bisect
import random

import pytest

from skytally.sql_statements import expand_includes
from skytally.traffic import queries
from tests.builders import position, snapshot, write_tables
from tests.compare import collect_rows, sql_rows


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write tables whose cardinality exceeds the capacity of the sketches, forcing approximate results."""
    rng = random.Random(2)
    snapshots = [
        snapshot(
            f"f{rng.randrange(300_000)}",
            f"2024-01-1{rng.randrange(2)} 10:00:00",
            rng.choice("aaab"),
        )
        | {"distance": str(rng.lognormvariate(7, 1))}
        for _ in range(300_000)
    ]
    positions = [
        position(airline=f"A{int(rng.paretovariate(0.2))}") for _ in range(50_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), snapshots=snapshots, positions=positions
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(rows, key_length):
    by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_approx_distinct_flights_are_within_five_percent(spark, data_dir):
    exact_sql = """
        SELECT period, zonename, count(*), count(DISTINCT flightid)
        FROM (SELECT *, unnest([strftime(time, '%Y-%m-%d'), strftime(time, '%Y-%m'), 'all']) AS period
              FROM {{typed_snapshots}} WHERE time IS NOT NULL)
        GROUP BY period, ROLLUP (zonename)
    """
    expected = index_by_key(sql_rows(data_dir, expand_includes(exact_sql)), 2)
    estimated = index_by_key(
        collect_rows(queries.approx_distinct_flights(spark, data_dir)), 2
    )
    assert estimated == {
        key: (row_count, pytest.approx(flight_count, rel=0.05, abs=2))
        for key, (row_count, flight_count) in expected.items()
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    distances_sql = "SELECT origin_continent, list(distance ORDER BY distance) FROM {{clean_flights}} WHERE distance <> 0"
    distances = dict(sql_rows(data_dir, expand_includes(f"{distances_sql} GROUP BY 1")))
    estimated = index_by_key(
        collect_rows(queries.approx_distance_quantiles(spark, data_dir)), 2
    )
    assert set(estimated) == {
        (continent, percentile)
        for continent in distances
        for percentile in (10, 25, 50, 75, 90, 99)
    }
    for (continent, percentile), (count, distance) in estimated.items():
        sorted_values = distances[continent]
        min_rank = bisect.bisect_left(sorted_values, distance) + 1
        max_rank = bisect.bisect_right(sorted_values, distance)
        tolerance = 0.005 * count + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_approx_heavy_routes_include_all_heavy_hitters_and_exclude_rare_routes(
    spark, data_dir
):
    exact_sql = """
        SELECT airline_icao AS a, origin_airport_iata AS o, destination_airport_iata AS d, count(*)
        FROM positions WHERE a <> '' AND o <> '' AND d <> '' GROUP BY ALL
    """
    counts = {row[:3]: row[3] for row in sql_rows(data_dir, exact_sql)}
    total = sum(counts.values())
    estimated = index_by_key(
        collect_rows(queries.approx_heavy_routes(spark, data_dir)), 3
    )
    assert {key for key, count in counts.items() if count >= total / 1000} <= set(
        estimated
    )
    for key, (estimate,) in estimated.items():
        assert counts[key] >= total / 2000 >= abs(estimate - counts[key])


def test_approx_shared_flights_error_is_within_three_percent_of_union_size(
    spark, data_dir
):
    rows = sql_rows(
        data_dir, "SELECT zonename, list(flightid) FROM snapshots GROUP BY 1"
    )
    zone_flights = {zone: set(ids) for zone, ids in rows}
    estimated = index_by_key(
        collect_rows(queries.approx_shared_zone_flights(spark, data_dir)), 2
    )
    assert set(estimated) == {
        (left, right) for left in zone_flights for right in zone_flights if left < right
    }
    for (left, right), (union_size, intersection_size) in estimated.items():
        exact = len(zone_flights[left] | zone_flights[right]), len(
            zone_flights[left] & zone_flights[right]
        )
        assert (union_size, intersection_size) == pytest.approx(
            exact, abs=max(2, 0.03 * exact[0])
        )
        assert 0 <= intersection_size <= union_size
