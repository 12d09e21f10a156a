"""Scalability tests for large and skewed data: scan pruning, broadcast size limits and hot key splitting."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from skytally.airspace import proximity
from skytally.airspace import queries as airspace
from skytally.airspace.proximity import close_encounters
from skytally.catalog import all_queries
from skytally.operators.answers import (
    compute_answers_from_aggregates,
    aggregate_flights,
)
from skytally.operators.joins import join_skewed, broadcast_if_small
from skytally.operators.sequences import with_previous, with_running_total
from skytally.plans import queries as jobs
from skytally.plans.reporting import month_to_date
from skytally.session import temporary_settings
from skytally.sources.tables import read_table
from skytally.sql_statements import load_statement
from skytally.traffic import queries as traffic
from tests.builders import airport, at, epoch, make_df, position, write_tables
from tests.compare import assert_matches_sql, assert_rows, get_physical_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_query_prunes_unused_columns(spark, sample_dir):
    assert "ReadSchema: struct<on_ground:string,airlines:string>" in get_physical_plan(
        traffic.busiest_airline(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "regional_leaders",
        "longest_active_flight",
        "mean_distance_by_continent",
        "top_manufacturer",
    ],
)
def test_query_with_two_variants_scans_once(spark, sample_dir, name):
    assert (
        get_physical_plan(getattr(traffic, name)(spark, sample_dir)).count("ReadSchema")
        == 1
    )


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("headline_column_maxima", "snapshots", 1),
        ("repair_position_codes", "positions", 1),
        ("answers_under_fetch_cap", "flight_details", 1),
    ],
)
def test_large_table_is_not_rescanned_per_variant(
    spark, sample_dir, name, table, scans
):
    assert (
        get_physical_plan(all_queries()[name](spark, sample_dir)).count(
            f"/{table}.parquet"
        )
        == scans
    )


def test_aggregation_with_rescan_avoids_sort_and_gives_same_answers(spark, sample_dir):
    flights = month_to_date(read_table(spark, sample_dir, "snapshots"), at(10))
    assert not re.search(
        r"\(\d+\) Sort\n", get_physical_plan(aggregate_flights(flights, rescan=True))
    )
    assert_rows(
        compute_answers_from_aggregates(aggregate_flights(flights, rescan=True)),
        compute_answers_from_aggregates(aggregate_flights(flights)),
    )


def test_month_filter_is_pushed_down(spark, sample_dir):
    plan = get_physical_plan(
        month_to_date(read_table(spark, sample_dir, "snapshots"), at(10))
    )
    assert (
        "GreaterThanOrEqual(time,2024-01-01 00:00:00), LessThanOrEqual(time,2024-01-15 10:00:00)"
        in plan
    )


def test_only_the_details_join_shuffles_positions(spark, sample_dir):
    with temporary_settings(spark, NO_AUTOMATIC_BROADCAST):
        joins = re.findall(
            r"\(\d+\) (\w+Join)",
            get_physical_plan(jobs.enrich_flights(spark, sample_dir)),
        )
    # Six broadcast joins: zones, airlines, and airports and countries for both origin and destination.
    assert sorted(joins) == ["BroadcastHashJoin"] * 6 + ["SortMergeJoin"]


def test_lookup_over_size_limit_is_not_broadcast(spark, sample_dir):
    airports = read_table(spark, sample_dir, "airports")
    with temporary_settings(spark, NO_AUTOMATIC_BROADCAST):
        assert "Broadcast" not in get_physical_plan(
            airports.join(broadcast_if_small(airports, max_bytes=100), "iata")
        )


def test_per_zone_limit_is_applied_before_shuffle(spark, sample_dir):
    assert "row_number(), 10, Partial" in get_physical_plan(
        jobs.limit_per_zone(spark, sample_dir)
    )


def test_hot_key_is_split_when_joined_to_an_aggregate(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "if(id < 40000, 0, id) as flight", "xxhash64(id) as payload"
    )
    counts_df = spark.range(60_000).groupBy((F.col("id") * 2).alias("flight")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with temporary_settings(spark, low_skew_thresholds | NO_AUTOMATIC_BROADCAST):
        joined_df = join_skewed(skewed_df, counts_df, ["flight"])
        assert joined_df.toArrow().num_rows == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_lag_and_running_total_are_exact_across_time_buckets(spark):
    rng = random.Random(8)
    times_by_key = {
        key: sorted(rng.sample(range(-200, 200), size))
        for key, size in (("a", 150), ("b", 9), (None, 30))
    }
    df = make_df(
        spark,
        "key string, time bigint",
        [(key, time) for key, times in times_by_key.items() for time in times],
    )
    assert_rows(
        with_previous(df, ["key"], ["time"], piece_seconds=10).select(
            "key", "time", "previous.time"
        ),
        [
            (key, *pair)
            for key, times in times_by_key.items()
            for pair in zip(times, [None, *times])
        ],
    )
    assert_rows(
        with_running_total(df, ["key"], "time", "time", piece_length=10),
        [
            (key, *pair)
            for key, times in times_by_key.items()
            for pair in zip(times, itertools.accumulate(times))
        ],
    )


@pytest.mark.parametrize("name", ["close_encounters", "nearest_airport"])
def test_grid_join_is_exact_at_poles_and_antimeridian(spark, tmp_path, name):
    rng = random.Random(6)

    def sample_point(spread):
        latitude, longitude, longitude_scale = rng.choice(
            [(0, 180, 1), (90, 0, 900), (-89.5, 180, 90), (70, 0, 3)]
        )
        longitude += rng.uniform(-spread, spread) * longitude_scale
        return (
            max(-90.0, min(90.0, latitude + rng.uniform(-spread, spread))),
            (longitude + 180) % 360 - 180,
        )

    airborne = [
        position(
            f"f{rng.randrange(300)}", place=sample_point(0.2), time=rng.randrange(600)
        )
        for _ in range(600)
    ]
    grounded = [
        position(f"g{n}", ground=1, place=sample_point(1.5)) for n in range(400)
    ]
    airports = [airport(f"P{n}", *sample_point(1.5)) for n in range(40)]
    data_dir = write_tables(tmp_path, positions=airborne + grounded, airports=airports)
    assert_matches_sql(
        getattr(airspace, name)(spark, data_dir), data_dir, load_statement(name)
    )


def test_join_of_dense_distinct_positions_is_exact_and_spread_across_partitions(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(7)
    join_cells = proximity._join_cells
    captured_joins = []
    monkeypatch.setattr(proximity, "REPORTS_PER_PIECE", 10)
    monkeypatch.setattr(
        proximity,
        "_join_cells",
        lambda *args: captured_joins.append(join_cells(*args)) or captured_joins[0],
    )
    dense_positions = [
        position(f"f{n % 400}", place=(rng.uniform(0, 0.15), rng.uniform(0, 0.15)))
        for n in range(600)
    ]
    data_dir = write_tables(tmp_path, positions=dense_positions)
    assert_matches_sql(
        airspace.close_encounters(spark, data_dir),
        data_dir,
        load_statement("close_encounters"),
    )
    pairs_per_partition = [
        row["count"]
        for row in captured_joins[0].groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(pairs_per_partition) == 600**2 > 2 * max(pairs_per_partition)


def test_flights_with_identical_tracks_are_counted_without_pairwise_expansion(spark):
    num_flights = 60_000
    track_exprs = (
        f"explode(array({epoch(1)}L, {epoch(5)}L)) as time",
        "0d as latitude",
        "0d as longitude",
    )
    same_track_df = spark.range(num_flights).selectExpr(
        "string(id) as id", "0 as on_ground", *track_exprs
    )
    other_positions_df = make_df(
        spark, "positions", [position(flight) for flight in ("0", "1", "stranger")]
    )
    encounters_df = close_encounters(
        same_track_df.unionByName(other_positions_df, allowMissingColumns=True)
    )
    assert_rows(
        encounters_df.groupBy("flights_met").count(),
        [(num_flights - 1, num_flights - 2), (num_flights, 2), (2, 1)],
    )
