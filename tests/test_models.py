"""Tests for model accuracy on held-out data, temporal leakage, and valid output on edge cases."""

import math
import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skytally.models import centres, corridors, durations, forecast, imputation, queries
from skytally.operators.clean import clean_flights
from skytally.operators.lookups import airport_dimension
from skytally.sources.tables import read_table, read_tables
from skytally.sql_statements import expand_includes
from tests.builders import REFERENCE_TABLES, airport, flight_detail, make_df, position
from tests.compare import assert_rows, collect_rows, sql_rows

LATER_RUNS = "run_at >= TIMESTAMPTZ '2024-02-01 00:00:00+00'"
LABELLED_FLIGHTS = """(
    SELECT flightid, min(nullif(manufacturer, '')) AS label,
           coalesce(label <> '' AND min(time) < '2024-01-15', false) AS early
    FROM {{clean_flights}} GROUP BY 1
)"""


@pytest.fixture(params=["larger_sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_arrival_prediction_error_is_at_most_a_quarter_of_median_baseline(
    spark, larger_sample_dir
):
    rows = collect_rows(queries.predict_arrival_times(spark, larger_sample_dir))
    examples_sql = """
        SELECT DISTINCT p.id, time, p.latitude, p.longitude, iata, CASE WHEN arrival > time THEN arrival - time END
        FROM {{located_positions}} p
        JOIN airports a ON iata = destination_airport_iata
        LEFT JOIN {{latest_facts}} USING (id)
        WHERE on_ground = 0 AND time IS NOT NULL AND a.latitude + a.longitude IS NOT NULL AND
    """
    assert_rows(
        [row[:-1] for row in rows],
        sql_rows(larger_sample_dir, expand_includes(examples_sql + LATER_RUNS)),
    )
    labelled = [row[-2:] for row in rows if row[-2]]
    baseline = statistics.median(label for label, _ in labelled)
    total_abs_error = sum(abs(label - predicted) for label, predicted in labelled)
    assert total_abs_error <= sum(abs(label - baseline) for label, _ in labelled) / 4


def test_arrival_predictions_do_not_leak_future_details(spark, odd_dir):
    positions, details, airports = read_tables(
        spark, odd_dir, "positions", "flight_details", "airports"
    )
    cutoff = queries.HISTORY_CUTOFF + timedelta(hours=8)
    with_future_data, without_future_data = (
        collect_rows(
            durations.predict_arrival_times(positions, input_df, airports, cutoff).drop(
                "label_seconds"
            )
        )
        for input_df in (details, details.filter(F.col("run_at") < cutoff))
    )
    assert with_future_data and all(0 <= row[-1] < math.inf for row in with_future_data)
    assert_rows(with_future_data, without_future_data)


def test_every_flight_outside_training_set_gets_a_manufacturer_seen_in_training(
    spark, data_dir
):
    flights = sql_rows(data_dir, expand_includes(f"SELECT * FROM {LABELLED_FLIGHTS}"))
    rows = collect_rows(queries.impute_manufacturer(spark, data_dir))
    assert_rows(
        [row[:2] for row in rows], [flight[:2] for flight in flights if not flight[2]]
    )
    assert {row[2] for row in rows} <= {
        label for _, label, is_training in flights if is_training
    }


def test_manufacturer_imputation_beats_majority_class_baseline(
    spark, larger_sample_dir
):
    ((majority_class,),) = sql_rows(
        larger_sample_dir,
        expand_includes(f"SELECT mode(label) FROM {LABELLED_FLIGHTS} WHERE early"),
    )
    held_out = [
        row[1:]
        for row in collect_rows(queries.impute_manufacturer(spark, larger_sample_dir))
        if row[1]
    ]
    assert (
        statistics.mean(
            (label == predicted) - (label == majority_class)
            for label, predicted in held_out
        )
        >= 0.15
    )


def test_destination_imputation_beats_origin_continent_baseline(
    spark, larger_sample_dir
):
    continents_sql = "SELECT iata, regexp_replace(continent, '(North|South) ', '') FROM {{airport_lookup}}"
    get_continent = dict(
        sql_rows(larger_sample_dir, expand_includes(continents_sql))
    ).get
    examples_sql = """
        SELECT DISTINCT id, airline_icao, origin_airport_iata, destination_airport_iata, latitude, longitude
        FROM {{located_positions}} WHERE
    """
    rows = collect_rows(queries.impute_destination_continent(spark, larger_sample_dir))
    expected = [
        (*row, get_continent(row[3]))
        for row in sql_rows(
            larger_sample_dir, expand_includes(examples_sql + LATER_RUNS)
        )
    ]
    assert_rows([row[:-1] for row in rows], expected)
    assert (
        statistics.mean(
            (row[6] == row[7]) - (row[6] == get_continent(row[2]))
            for row in rows
            if row[6]
        )
        >= 0.10
    )


def test_destination_imputation_does_not_leak_future_labels(spark, odd_dir):
    positions, *lookups = read_tables(
        spark, odd_dir, "positions", "airports", "countries"
    )
    cutoff = queries.HISTORY_CUTOFF + timedelta(hours=8)
    dest_col = "destination_airport_iata"
    with_future_data, without_future_data = (
        set(collect_rows(predictions_df.drop("destination", "known_continent")))
        for input_df in (
            positions,
            positions.withColumn(
                dest_col, F.when(F.col("run_at") < cutoff, F.col(dest_col))
            ),
        )
        for predictions_df in [
            imputation.impute_destination_continent(
                input_df, airport_dimension(*lookups), cutoff
            )
        ]
    )
    assert with_future_data == without_future_data and {
        row[-1] for row in with_future_data
    } == {"Europe", "America"}


def test_forecast_beats_weekly_seasonal_naive_baseline(spark, larger_sample_dir):
    buckets_sql = (
        "SELECT zonename, time_bucket(INTERVAL 2 HOURS, time) FROM {{typed_snapshots}}"
    )
    counts = Counter(sql_rows(larger_sample_dir, expand_includes(buckets_sql)))
    rows = collect_rows(queries.forecast_zone_traffic(spark, larger_sample_dir))
    assert (
        len({row[:2] for row in rows})
        == len(rows)
        == 84 * len({zone for zone, _ in counts})
    )
    assert all(actual == counts[zone, bucket] for zone, bucket, actual, _ in rows)
    baseline_sse = sum(
        (actual - counts[zone, bucket - timedelta(days=7)]) ** 2
        for zone, bucket, actual, _ in rows
    )
    assert (
        sum((actual - forecast_count) ** 2 for *_, actual, forecast_count in rows)
        <= 0.85 * baseline_sse
    )


def test_forecast_does_not_leak_data_from_forecast_horizon(spark, odd_dir):
    flights = clean_flights(read_table(spark, odd_dir, "snapshots"))
    with_future_data, without_future_data = (
        collect_rows(
            forecast.forecast_zone_traffic(input_df, queries.HISTORY_CUTOFF).drop(
                "actual_count"
            )
        )
        for input_df in (
            flights,
            flights.filter(F.col("time") < queries.HISTORY_CUTOFF),
        )
    )
    assert with_future_data and all(0 <= row[-1] < math.inf for row in with_future_data)
    assert_rows(with_future_data, without_future_data)


def to_unit_vectors(coordinates):
    latitude, longitude = np.radians(np.array(coordinates, dtype=float)).T
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def pairwise_distances_km(points, other_points):
    return (
        2
        * 6371
        * np.arcsin(
            np.minimum(
                1, np.linalg.norm(points[:, None] - other_points[None], axis=2) / 2
            )
        )
    )


def test_centres_are_near_cluster_means_and_fit_no_worse_than_existing_zones(
    spark, data_dir
):
    rows = sorted(queries.learn_traffic_zones(spark, data_dir).collect())
    coordinates = [(row.latitude, row.longitude) for row in rows]
    assert [row.cluster for row in rows] == list(
        range(1, 10)
    ) and coordinates == sorted(coordinates)

    airborne_sql = expand_includes(
        "SELECT latitude, longitude FROM {{located_positions}} WHERE on_ground = 0"
    )
    points = to_unit_vectors(sql_rows(data_dir, airborne_sql))
    centroids = to_unit_vectors(coordinates)
    distances_km = pairwise_distances_km(points, centroids)
    for index, row in enumerate(rows):
        in_cluster = distances_km.argmin(axis=1) == index
        resultant = points[in_cluster].sum(axis=0, keepdims=True)
        assert (row.position_count, row.mean_km) == (
            in_cluster.sum(),
            pytest.approx(distances_km[in_cluster, index].mean(), abs=1e-6),
        )
        assert (
            pairwise_distances_km(resultant / np.linalg.norm(resultant), centroids)[
                0, index
            ]
            <= 100
        )
    zone_centres_sql = "SELECT (lat_min + lat_max) / 2, (lon_min + lon_max) / 2 + if(lon_min > lon_max, 180, 0) FROM zones"
    assert (
        distances_km.min(axis=1).mean()
        <= pairwise_distances_km(
            points, to_unit_vectors(sql_rows(data_dir, zone_centres_sql))
        )
        .min(axis=1)
        .mean()
    )


def test_each_distinct_location_gets_a_centre_when_fewer_than_k(spark):
    coordinates = [
        (10.1, 10.1),
        (10.1, 10.1),
        (10.2, 10.1),
        (10.2, 10.1001),
        (0.0, 180.0),
        (0.0, -180.0),
    ]
    positions = make_df(
        spark, "positions", [position(place=point) for point in coordinates]
    )
    clusters_df = centres.learn_traffic_zones(
        positions, make_df(spark, "zones", REFERENCE_TABLES["zones"])
    )
    assert_rows(
        clusters_df.select("position_count", "mean_km"),
        [(2, 0.0), (2, 0.0), (1, 0.0), (1, 0.0)],
    )


@pytest.mark.parametrize("count", [1, 9])
def test_clustering_baseline_includes_every_zone(spark, caplog, count):
    zones = make_df(
        spark,
        "zones",
        [(f"z{n}", -1.0, 1.0, 10.0 * n - 1, 10.0 * n + 1) for n in range(10)],
    )
    positions = make_df(
        spark, "positions", [position(place=(0.0, 10.0 * n)) for n in range(10)]
    )
    assert centres.learn_traffic_zones(positions, zones, count).count() == count
    assert "worse than today's 10 zones" in caplog.text


@pytest.mark.parametrize("longitude", [0.4, 0.0])
def test_flights_on_a_short_route_are_scored(spark, longitude):
    positions = [
        position(f"usual{n}", place=(0.0, longitude / 2)) for n in range(20)
    ] + [position(place=(8.0, 0.2))]
    airports = [airport("ONE"), airport("TWO", 0.0, longitude)]
    tables = {"positions": positions, "flight_details": [], "airports": airports}
    scored = corridors.unusual_flight_tracks(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    ).collect()
    assert len(scored) == 21 and [
        (row.id, row.finding) for row in scored if row.score > 1
    ] == [("f1", "off_corridor")]


def test_diverted_and_holding_flights_are_flagged_on_a_curved_corridor(spark):
    rng = random.Random(4)
    # The typical track runs two degrees north of the direct route, so a flight on the direct route is an outlier.
    tracks = {
        f"usual{n}": (2 + rng.gauss(0, 0.05), rng.gauss(0, 0.03)) for n in range(30)
    }
    tracks |= {"diverted": (0.0, 0.0), "holding": (2.0, 1.5)}
    positions = [
        position(flight, longitude / 7.5 + delay, run=8, place=(latitude, longitude))
        for flight, (latitude, delay) in tracks.items()
        for longitude in (12.0, 18.0)
    ]
    positions += [
        position("no departure", place=(2.0, 12.0)),
        position("unlocated", place=(None, None)),
    ]
    details = [flight_detail(n, flight, depart=0) for n, flight in enumerate(tracks)]
    airports = [airport("ONE"), airport("TWO", 0.0, 30.0)]
    tables = {"positions": positions, "flight_details": details, "airports": airports}
    scored = corridors.unusual_flight_tracks(
        *(make_df(spark, name, rows) for name, rows in tables.items())
    ).collect()
    assert len(scored) == 34
    flagged = {row.id: row for row in scored if row.finding != "usual"}
    findings = {flight: row.finding for flight, row in flagged.items()}
    assert findings == {
        "diverted": "off_corridor",
        "holding": "behind_pace",
        "unlocated": "unscored",
    }
    assert flagged["diverted"].off_corridor_km == pytest.approx(222, abs=10)
    assert flagged["holding"].behind_seconds == pytest.approx(5400, abs=120)
