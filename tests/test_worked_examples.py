"""Query tests on small inputs with hand-calculated expected results. All flights and names are fictional."""

import math
from datetime import date, datetime
from itertools import count

import pytest

from skytally.catalog import all_queries
from tests.builders import (
    REFERENCE_TABLES,
    airport,
    at,
    flight_detail,
    epoch,
    payload,
    position,
    snapshot,
    write_tables,
)
from tests.compare import assert_rows

KM_PER_DEGREE = 6371 * math.pi / 180
ONE_SECOND_IN_HOURS = 1 / 3600
BUSIEST_AIRLINE_FILTER = "question = 'busiest_airline'"


@pytest.fixture
def query(spark, tmp_path):
    def run_query(name: str, **tables: list):
        return all_queries()[name](
            spark, write_tables(tmp_path, **REFERENCE_TABLES | tables)
        )

    return run_query


def make_timestamp(day: int, hour: int = 10) -> str:
    return f"2024-01-{day:02d} {hour:02d}:00:00"


def make_flight_details(**hours_by_flight: tuple) -> list[dict]:
    return [
        flight_detail(fetch_id, flight_id, 2, *hours)
        for fetch_id, (flight_id, hours) in enumerate(hours_by_flight.items())
    ]


def test_ground_time_excludes_time_away_from_the_airport(query):
    at_airport_one = {"ground": 1, "place": (0.0, 0.0)}
    at_airport_two = {"ground": 1, "place": (0.0, 90.0)}
    positions = [
        position("shuttle", 0, **at_airport_one),
        position("shuttle", 12, **at_airport_two),
        position("shuttle", 30, **at_airport_one),
    ]
    positions += [
        position("circuit", hour, **at_airport_one) for hour in (0, 1, 40)
    ] + [position("circuit", 2)]
    positions += [position("parked", hour, **at_airport_two) for hour in (0, 5, 24)]
    assert_rows(
        query("airport_ground_times", positions=positions),
        [("ONE", 2, 900.0, 3600, 0), ("TWO", 2, 43200.0, 86400, 1)],
    )


def test_fetch_cap_can_change_the_busiest_airline(query):
    positions = [position(f"a{n}", 1) for n in range(8)] + [
        position(f"b{n}", 1.5, airline="BBB") for n in range(6)
    ]
    top_airlines_df = (
        query("answers_under_fetch_cap", positions=positions)
        .filter(BUSIEST_AIRLINE_FILTER)
        .select("capped", "name", "value")
    )
    assert_rows(top_airlines_df, [(False, "Alpha Air", 8.0), (True, "Bravo Jet", 6.0)])


def test_rows_from_all_sources_are_aggregated_by_event_month(query):
    csv_text = f"airlines,time,on_ground\nAlpha Air,{make_timestamp(1)},0\nBravo Jet,2023-12-31 23:59:59,0\ntoo,few\n"
    answers_df = query(
        "answers_across_sources",
        snapshot_files=[("a.csv", csv_text)],
        snapshots=[snapshot()],
        positions=[position()],
        payloads=[payload(1, position()), payload(2, "")],
    )
    assert_rows(
        answers_df.filter(BUSIEST_AIRLINE_FILTER).select("month", "value"),
        [("2024-01", 4.0), ("2023-12", 1.0)],
    )


def test_codes_are_repaired_only_when_unambiguous(query):
    positions = [
        position("a", 1, airline=" aaa"),
        position("a", 2, airline="", route=("N/A", "two")),
    ]
    positions += [
        position("b", hour, airline=code)
        for hour, code in enumerate(["AAA", "BBB", None, "zzz"])
    ]
    repaired_df = query("repair_position_codes", positions=positions)
    assert_rows(
        repaired_df.select("id", "airline_icao", "repairs"),
        [
            ("a", "AAA", 1),
            ("a", "AAA", 3),
            ("b", "AAA", 0),
            ("b", "BBB", 0),
            ("b", None, 0),
            ("b", "zzz", 0),
        ],
    )


def test_delay_profile_lateness_threshold_is_inclusive(query):
    positions = [
        position(hour=hour, run=10)
        for hour in (9, 9 - ONE_SECOND_IN_HOURS, 4, 11, None)
    ]
    assert_rows(
        query("report_delay_profile", positions=positions).filter(
            "wait_hours in (1, 2, 6)"
        ),
        [(1, 1, 3, 0.25), (2, 2, 2, 0.5), (6, 3, 1, 0.75)],
    )


def test_run_counts_each_position_once_per_zone(query):
    positions = [position(place=(10.0, 50.0)), position(airline="BBB")]
    positions += [position(airline="BBB", place=(-80.0, 0.0))] * 3
    positions += [position(run=4, airline="BBB", hour=None), position(run=4)]
    top_airlines_df = (
        query("answers_per_run", positions=positions)
        .filter(BUSIEST_AIRLINE_FILTER)
        .select("run_at", "name", "value")
    )
    assert_rows(top_airlines_df, [(at(2), "Alpha Air", 2.0), (at(4), "Alpha Air", 1.0)])


def test_backfill_computes_monthly_answers_per_zone_and_globally(query):
    rows = [
        snapshot("b", depart=make_timestamp(15, 8)),
        snapshot("a", zone="east", depart=make_timestamp(15, 8)),
        snapshot(time="NaT"),
    ]
    assert_rows(
        query("backfill_monthly_answers", snapshots=rows).select(
            "zonename", "name", "value"
        ),
        [
            ("north", "Alpha Air", 1.0),
            ("east", "Alpha Air", 1.0),
            (None, "Alpha Air", 2.0),
        ]
        + [("north", "b", 7200.0), ("east", "a", 7200.0), (None, "a", 7200.0)],
    )


def test_observations_are_deduplicated_after_cleaning(query):
    rows = [
        snapshot(model="nan"),
        snapshot(zone="East", distance="0.0"),
        snapshot(),
        snapshot(model="M"),
    ]
    observations_df = query("dedupe_observations", snapshots=rows).select(
        "model", "zonenames", "copies"
    )
    assert_rows(observations_df, [(None, "East,north", 3), ("M", "north", 1)])


def test_reverting_to_an_earlier_state_creates_a_new_version(query):
    fetches = [(2, "X"), (2, "A"), (4, "A"), (6, ""), (8, None), (10, "A")]
    details = [
        flight_detail(fetch_id, run=run, model=model)
        for fetch_id, (run, model) in enumerate(fetches)
    ]
    assert_rows(
        query("details_change_history", flight_details=details).drop(
            "id", "depart", "arrival"
        ),
        [
            (1, "A", at(2), at(6), 2),
            (2, None, at(6), at(10), 2),
            (3, "A", at(10), None, 1),
        ],
    )


def test_as_of_join_uses_latest_details_at_or_before_each_run(query):
    details = [
        flight_detail(9, run=4, model="A"),
        flight_detail(1, run=6),
        flight_detail(0, run=6, model="B"),
        flight_detail(2, run=60),
    ]
    joined_df = query(
        "details_as_of_positions",
        positions=[position(run=r) for r in (2, 4, 4, 10)],
        flight_details=details,
    )
    assert_rows(
        joined_df.drop("id", "depart", "arrival"),
        [(at(2), None, None, None), (at(4), 9, 0, "A"), (at(10), 1, 14400, None)],
    )


def test_rollup_counts_distinct_flights_at_each_level(query):
    rows = [
        snapshot(distance="10"),
        snapshot(time=make_timestamp(16), on_ground="1"),
        snapshot(zone="east", distance="30"),
    ]
    assert_rows(
        query("zone_traffic_rollup", snapshots=[*rows, snapshot(time="")]).filter(
            "zonename is distinct from 'east'"
        ),
        [
            ("day", "north", "2024-01", date(2024, 1, 15), 1, 1, 1, 10.0),
            ("day", "north", "2024-01", date(2024, 1, 16), 1, 0, 1, None),
            ("month", "north", "2024-01", None, 2, 1, 1, 10.0),
            ("zone", "north", None, None, 2, 1, 1, 10.0),
            ("all", None, None, None, 3, 2, 1, 20.0),
        ],
    )


def test_flows_merge_the_americas_and_keep_unknown_continents(query):
    flows = [
        ("North America", "Asia", "8"),
        ("South America", "Asia", ""),
        ("North America", "NA", "x"),
    ]
    rows = [
        snapshot(
            origin_continent=origin, destination_continent=destination, distance=km
        )
        for origin, destination, km in flows
    ]
    assert_rows(
        query("continent_flow_matrix", snapshots=rows),
        [("America", "Asia", 2, 1, 2 / 3, 8.0), ("America", None, 1, 1, 1 / 3, None)],
    )


def test_fleet_mix_share_is_based_on_distinct_flights(query):
    fleet = [
        ("a", "Aero 1"),
        ("a", "Aero 1"),
        ("b", "Aero 2"),
        ("b", " Jet"),
        ("c", "None"),
    ]
    assert_rows(
        query(
            "airline_fleet_mix",
            snapshots=[snapshot(flight_id, model=model) for flight_id, model in fleet],
        ),
        [("Alpha Air", "Aero", 2, 2, 2 / 3), ("Alpha Air", "", 1, 1, 1 / 3)],
    )


def test_rolling_window_spans_seven_calendar_days_and_ties_share_a_rank(query):
    rows = [
        snapshot(time=make_timestamp(day), airlines=name)
        for day, name in [(1, "A"), (1, "B"), (7, "A"), (8, "A")]
    ]
    assert_rows(
        query("airline_share_trend", snapshots=rows).selectExpr(
            "airlines", "day(day)", "day_rank", "week_share"
        ),
        [("A", 1, 1, 0.5), ("B", 1, 1, 0.5), ("A", 7, 1, 2 / 3), ("A", 8, 1, 1.0)],
    )


def test_anomaly_baseline_includes_days_without_traffic(query):
    rows = [snapshot(f"f{n}", make_timestamp(1)) for n in range(7)] + [
        snapshot(flight_id, make_timestamp(8, 11)) for flight_id in "abcc"
    ]
    slots_df = query("zone_traffic_anomalies", snapshots=rows).drop("zonename")
    empty_slots = [
        (datetime(2024, 1, 8, hour), 0, 0.0, None)
        for hour in range(0, 24, 2)
        if hour != 10
    ]
    assert_rows(
        slots_df, [(datetime(2024, 1, 8, 10), 3, 1.0, 2 / math.sqrt(7)), *empty_slots]
    )


def test_run_with_no_response_for_a_zone_extends_its_outage(query):
    responses = [
        ("<html>", "north", 2),
        (position(), "east", 4),
        (position(), "north", 10),
        ("", "north", 10),
    ]
    payloads = [
        payload(payload_id, *response)
        for payload_id, response in enumerate([*responses, (None, "north", 12)])
    ]
    assert_rows(
        query("zone_outages", payloads=payloads, zones=REFERENCE_TABLES["zones"][:1]),
        [("north", at(2), at(4), 2, 1, at(10)), ("north", at(12), at(12), 1, 1, None)],
    )


def test_lookup_miss_report_counts_every_occurrence_of_a_code(query):
    positions = [
        position("a", airline="aaa", route=("XXX", "XXX")),
        position("b", airline="N/A", route=("NIL", "")),
    ]
    assert_rows(
        query(
            "lookup_miss_report", positions=positions, airports=[airport("NIL", None)]
        ),
        [("unknown_airline", "aaa", 1, 1), ("unknown_airport", "XXX", 2, 1)]
        + [("no_continent", "NIL", 1, 1), ("no_coordinates", "NIL", 1, 1)],
    )


def test_report_exactly_two_hours_old_is_not_late(query):
    positions = [
        position(hour=0),
        position(hour=-ONE_SECOND_IN_HOURS),
        *[position("b", None, place=(91.0, 0.0))] * 2,
    ]
    health_df = query(
        "feed_health_by_run",
        positions=positions,
        flight_details=[flight_detail(1), flight_detail(2, "b", run=4)],
    )
    assert_rows(health_df, [(at(2), 4, 1, 2, 1, 2, 2, 7201)])


def test_quality_profile_distinguishes_missing_from_unparseable_values(query):
    rows = [
        snapshot(distance=text)
        for text in ("nan", None, "12 km", "inf", "1e3", " 1e3", "1e3")
    ]
    profile_df = query("snapshot_quality_profile", snapshots=rows).filter(
        "column_name in ('distance', 'time')"
    )
    assert_rows(
        profile_df, [("north", "distance", 7, 2, 2, 2), ("north", "time", 7, 0, 0, 1)]
    )


def test_inventory_detects_invalid_paths_and_rows_in_the_wrong_partition(query):
    rows = [
        snapshot(),
        snapshot(time="NaT"),
        snapshot(time="2023-01-15 10:00:00"),
        snapshot(file_path="Flights/x"),
    ]
    assert_rows(
        query("history_inventory", snapshots=rows),
        [
            ("north", "2024", "January", True, 1, 3, 1, 1),
            ("x", None, None, False, 1, 1, 0, 1),
        ],
    )


def test_spelling_groups_ignore_case_and_whitespace_but_not_accents(query):
    models = ["Éro 1", "ÉRO  1 ", "Ero 1", "N/A"]
    assert_rows(
        query(
            "model_spelling_groups",
            snapshots=[snapshot(model=model) for model in models],
        ),
        [
            (models[0], 1, models[1], 2),
            (models[1], 1, models[1], 2),
            ("Ero 1", 1, "Ero 1", 1),
        ],
    )


def test_tracks_are_ordered_by_event_time_and_handle_the_antimeridian(query):
    points = [(5, -179.0), (1, 179.0), (1, 179.0), (2, 180.0), (None, 0.0), (3, 181.0)]
    positions = [
        position(hour=hour, place=(0.0, longitude)) for hour, longitude in points
    ] + [position("once", 1)]
    assert_rows(
        query("flight_tracks", positions=positions),
        [
            ("f1", 3, at(1), at(5), 2 * KM_PER_DEGREE, 10800),
            ("once", 1, at(1), at(1), 0.0, None),
        ],
    )


def test_jumps_are_detected_relative_to_the_previous_position(query):
    points = [(0, 0.0), (1, 12.0), (2, 25.0), (2, 25.4), (2, 26.4)]
    jumps_df = query(
        "position_jumps",
        positions=[
            position(hour=hour, place=(0.0, longitude)) for hour, longitude in points
        ],
    )
    assert_rows(
        jumps_df,
        [
            ("f1", epoch(2), 0.0, 25.0, 3600, 13 * KM_PER_DEGREE),
            ("f1", epoch(2), 0.0, 26.4, 0, KM_PER_DEGREE),
        ],
    )


def test_only_newly_entered_zones_count_as_transitions(query):
    observations = [(1, "a"), (2, "a"), (2, "b"), (5, "b"), (5, "c"), (6, "c")]
    assert_rows(
        query(
            "zone_transitions",
            snapshots=[
                snapshot(time=make_timestamp(1, hour), zone=zone)
                for hour, zone in observations
            ],
        ),
        [
            ("a", "b", 1, 1, 3600.0),
            ("a", "c", 1, 1, 10800.0),
            ("b", "c", 1, 1, 10800.0),
        ],
    )


def test_flight_reappearing_after_a_missed_run_counts_as_returned(query):
    positions = [
        position(flight_id, run=run)
        for run, flight_ids in [(2, "abb"), (4, "bc"), (20, "ac")]
        for flight_id in flight_ids
    ]
    assert_rows(
        query("run_to_run_changes", positions=positions),
        [(at(2), 2, 2, 0, 0, 0), (at(4), 2, 1, 1, 0, 1), (at(20), 2, 0, 1, 1, 1)],
    )


def test_negative_coordinates_round_down(query):
    positions = [
        position(place=(-0.5, 180.0)),
        position(place=(-5.0, 180.0), hour=None),
        position(ground=1),
    ]
    assert_rows(
        query("traffic_density_grid", positions=positions),
        [
            (1, -1, 180, 1, 1),
            (1, -5, 180, 1, 1),
            (5, -5, 180, 2, 1),
            (20, -20, 180, 2, 1),
        ],
    )


def test_cells_at_exactly_three_times_the_mean_cluster_across_the_antimeridian(query):
    coordinates = [(0.5, 179.5), (1.5, 180.0), (50.0, 50.0)] * 6 + [
        (-60.0, float(longitude)) for longitude in range(12)
    ]
    assert_rows(
        query(
            "traffic_hotspots",
            positions=[position(place=point) for point in coordinates],
        ),
        [
            (0, 179, 6, 0, 179, 2, 12),
            (1, -180, 6, 0, 179, 2, 12),
            (50, 50, 6, 50, 50, 1, 6),
        ],
    )


def test_nearest_airport_breaks_ties_by_code(query):
    airports = [
        airport("ZZZ", 0.0, -179.9),
        airport("YYY", 0.0, -179.9),
        airport("ONE"),
    ]
    positions = [
        position(ground=1, place=(0.0, longitude))
        for longitude in (179.9, 0.0, 0.0, 0.45)
    ]
    assert_rows(
        query("nearest_airport", positions=positions, airports=airports).drop(
            "id", "latitude"
        ),
        [(179.9, "YYY", 0.2 * KM_PER_DEGREE), (0.0, "ONE", 0.0), (0.45, None, None)],
    )


def test_top_three_models_per_country_use_latest_known_model_name(query):
    models = [
        ("a", "Old"),
        ("a", "Z"),
        ("a", "N/A"),
        ("b", "Z"),
        ("c", "b"),
        ("d", "C"),
        ("e", "D"),
    ]
    details = [
        flight_detail(fetch_id, flight_id, model=model)
        for fetch_id, (flight_id, model) in enumerate(models)
    ]
    assert_rows(
        query(
            "top_models_per_country",
            positions=list(map(position, "abcccde")),
            flight_details=details,
        ),
        [("Uno", 1, "Z", 2), ("Uno", 2, "C", 1), ("Uno", 3, "D", 1)],
    )


def test_routes_are_ranked_within_their_origin_continent(query):
    positions = [
        *[position("a", airline="BBB")] * 2,
        position("b"),
        position(route=("FAR", "ONE")),
    ]
    positions += [
        position(route=(origin, "ONE"), airline="ZZZ")
        for origin in ("TWO", "TRI", "ONE")
    ]
    assert_rows(
        query("busiest_routes", positions=positions),
        [("Europe", 1, "ONE", "TWO", 2, "AAA", 1)]
        + [
            ("America", 1, "TRI", "ONE", 1, None, None),
            ("America", 2, "TWO", "ONE", 1, None, None),
        ],
    )


def test_duration_percentiles_are_interpolated(query):
    details = make_flight_details(
        a=(0, 1), b=(0, 1), c=(0, 2), d=(0, 12), e=(3, 3), f=(0, None)
    )
    durations_df = query(
        "route_durations",
        positions=list(map(position, "aabcdef")),
        flight_details=details,
    )
    assert_rows(durations_df, [("ONE", "TWO", 4, 3600, 5400.0, 32400.0, 43200)])


def test_position_behind_the_origin_counts_as_a_detour(query):
    positions = [
        position(place=(0.0, 30.0)),
        position(place=(0.0, -45.0)),
        position(ground=1),
    ]
    assert_rows(
        query("route_detours", positions=positions),
        [("ONE", "TWO", 90 * KM_PER_DEGREE, 2, 1.5, 2.0)],
    )


def test_route_overlap_treats_opposite_directions_as_distinct(query):
    airline_routes = [
        ("AAA", "ONE", "TWO"),
        ("AAA", "ONE", "TRI"),
        ("BBB", "ONE", "TWO"),
        ("BBB", "TRI", "ONE"),
    ] * 2
    overlap_df = query(
        "airline_route_overlap",
        positions=[
            position(airline=code, route=route) for code, *route in airline_routes
        ],
    )
    assert_rows(overlap_df, [("AAA", 1, "BBB", 1, 1 / 3), ("BBB", 1, "AAA", 1, 1 / 3)])


def test_departures_use_first_seen_date_and_arrivals_use_last_seen_date(query):
    positions = [
        position("out", 23),
        position("out", 24, route=("", "")),
        position("back", 30, route=("TWO", "ONE")),
    ]
    assert_rows(
        query("airport_daily_flows", positions=[*positions, position("undated", None)]),
        [
            ("ONE", date(2024, 1, 15), 1, 0, 1, 1),
            ("ONE", date(2024, 1, 16), 0, 1, -1, 0),
        ]
        + [("TWO", date(2024, 1, 16), 1, 1, 0, 0)],
    )


def test_airborne_interval_excludes_arrival_time(query):
    positions = [position("a"), position("b"), position("c", 5, airline="ZZZ")]
    peaks_df = query(
        "peak_airborne_flights",
        positions=positions,
        flight_details=make_flight_details(a=(0, 2), b=(2, 4), c=(3, None)),
    )
    assert_rows(peaks_df, [("AAA", 2, 1, at(0)), (None, 3, 2, at(3))])


def test_connection_layover_bounds_are_inclusive(query):
    onward_flights = {
        f"wait{layover_seconds}": (1 + layover_seconds * ONE_SECOND_IN_HOURS, None)
        for layover_seconds in (2699, 2700, 10800, 10801)
    }
    positions = [
        position("in"),
        *(position(flight_id, route=("TWO", "")) for flight_id in onward_flights),
    ]
    positions.append(position("itself", route=("TWO", "TWO")))
    details = make_flight_details(
        **onward_flights, **{"in": (0, 1), "itself": (21, 20)}
    )
    assert_rows(
        query("airport_connections", positions=positions, flight_details=details),
        [("TWO", 2, 2, 1)],
    )


def test_duration_regression_requires_at_least_ten_samples(query):
    airports = [airport("ONE"), airport("TEN", 0.0, 10.0), airport("TWY", 0.0, 20.0)]
    id_counter = count()
    samples = [
        (destination, hours + offset)
        for destination, hours in (("TEN", 3), ("TWY", 5))
        for offset in (-1, 0, 0, 0, 1)
    ]
    flights = [
        (next(id_counter), model, *sample)
        for model, sample_size in (("Ten", 10), ("Nine", 9))
        for sample in samples[:sample_size]
    ]
    positions = [
        position(f"f{index}", route=("ONE", destination))
        for index, _, destination, _ in flights
    ]
    details = [
        flight_detail(index, f"f{index}", 2, 0, hours, model)
        for index, model, _, hours in flights
    ]
    assert_rows(
        query(
            "fit_duration_by_model",
            positions=positions,
            flight_details=details,
            airports=airports,
        ),
        [("Ten", 10, 3600.0, 720 / KM_PER_DEGREE, 3600 * math.sqrt(0.4))],
    )
