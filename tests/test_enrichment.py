"""Test parsing raw responses and enriching positions into snapshot rows."""

import json

import pytest

from skytally.operators.enrich import Lookups, enrich_flights, enrich_zoned_positions
from skytally.operators.payloads import parse_payloads
from skytally.operators.zones import join_zones, tag_zone
from skytally.plans import lookup_tables, queries
from skytally.plans.extraction import (
    Extraction,
    ExtractionFolders,
    extract_snapshots,
    read_zone_status,
)
from skytally.sources import feeds
from skytally.sources.history import read_snapshots
from skytally.sql_statements import load_statement
from tests.builders import (
    REFERENCE_TABLES,
    at,
    flight_detail,
    make_df,
    write_landing_file,
    payload,
    position,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows, collect_rows


@pytest.fixture(scope="module")
def lookups(spark):
    return Lookups.build(
        *(
            make_df(spark, name, REFERENCE_TABLES[name])
            for name in ("airports", "countries", "airlines")
        )
    )


@pytest.fixture(scope="module")
def enrich(spark, lookups):
    def enrich_positions(positions, details=(), **options):
        tables = {
            "positions": positions,
            "zones": REFERENCE_TABLES["zones"],
            "flight_details": details,
        }
        return enrich_flights(
            *(make_df(spark, name, rows) for name, rows in tables.items()),
            lookups,
            **options,
        )

    return enrich_positions


def test_position_joins_latest_details_from_same_run(enrich):
    details = [
        flight_detail(7, depart=1, model="Aero 2"),
        flight_detail(3, depart=0, model="Aero 1"),
        flight_detail(9, run=4, arrival=3),
    ]
    continents = "Europe", "North America"
    assert_rows(
        enrich([position(place=(0.0, 45.0))], details),
        [
            (
                0,
                "f1",
                at(1.9),
                "Alpha Air",
                "Aero 2",
                10007.543398,
                at(1),
                None,
                *continents,
                "north",
                at(2),
            )
        ],
    )


def test_unmatched_lookups_return_null_and_keep_row(enrich):
    positions = [
        position("blank", airline="", route=("", None), hour=None),
        position("placeholder", airline="[]", route=("one", "TWO")),
        position("no country", airline="ZZZ", route=("FAR", "FAR"), place=(5.0, 5.0)),
    ]
    assert_rows(
        enrich(positions).select(
            "flightid", "airlines", "model", "distance", "origin_continent"
        ),
        [
            ("blank", None, None, None, None),
            ("placeholder", "N/A", None, None, None),
            ("no country", None, None, 0.0, None),
        ],
    )


def test_zone_bounds_are_inclusive_and_can_cross_antimeridian(enrich):
    coordinates = {
        "edge": (60.0, 50.0),
        "wrapped": (0.0, -180.0),
        "gap": (0.0, -150.0),
        "invalid": (0.0, 181.0),
    }
    zoned_df = enrich(
        [position(name, place=point) for name, point in coordinates.items()]
    ).select("flightid", "zonename")
    assert_rows(zoned_df, [("edge", "north"), ("edge", "east"), ("wrapped", "pacific")])


def test_cap_keeps_latest_positions_per_zone(enrich):
    north_positions = [
        position(f"n{minute:02}", hour=minute / 60) for minute in range(12)
    ]
    capped_rows = collect_rows(
        enrich([*north_positions, position("e", place=(5.0, 80.0))], cap=10).select(
            "flightid"
        )
    )
    assert sorted(capped_rows) == [
        ("e",),
        *((f"n{minute:02}",) for minute in range(2, 12)),
    ]


def test_assigns_zones_from_default_catalog_or_explicit_tag(spark, lookups):
    positions_df = make_df(spark, "positions", [position(place=(50.0, -30.0))])
    zoned_df = join_zones(positions_df, feeds.zone_catalog(spark))
    assert_rows(zoned_df.select("zonename"), [("atlantic",), ("northatlantic",)])
    tagged_df = enrich_zoned_positions(
        tag_zone(positions_df, "asia"), make_df(spark, "flight_details", []), lookups
    )
    assert_rows(tagged_df.select("zonename"), [("asia",)])


def test_payload_must_be_single_json_object_matching_schema(spark):
    # The malformed responses are synthetic test data.
    expected_reasons = {
        '{"id": "a", "time": null, "latitude": 1, "ID": 3, "extra": {"id": []}}': None,
        '\n{"id": "a", "time": 9223372036854775807}\n': None,
        "": "empty response",
        " <!DOCTYPE html>": "web page instead of data",
        '{"id": "a"': "not one JSON object",
        '{"id": "a"} trailing': "not one JSON object",
        '{"id": "a"}, {"id": "b"}': "not one JSON object",
        '{"id": "a"}, {"id": "b"}]}': "not one JSON object",
        '[{"id": "a"}]': "not one JSON object",
        "{'id': 'a'}": "not one JSON object",
        '{"id": 17}': "a field has the wrong type",
        '{"id": "a", "time": 1.0}': "a field has the wrong type",
        '{"id": "a", "time": "1"}': "a field has the wrong type",
        '{"id": "a", "time": 9223372036854775808}': "a field has the wrong type",
        '{"id": "a", "on_ground": true}': "a field has the wrong type",
        '{"id": "a", "latitude": "NaN"}': "a field has the wrong type",
        '{"id": "a", "latitude": ""}': "a field has the wrong type",
        '{"id": "a", "airline_icao": []}': "a field has the wrong type",
        '{"id": "", "time": 1}': "no flight id",
        '{"Id": "a"}': "no flight id",
    }
    invalid_bodies = [
        '{"id": "a", "latitude": NaN}',
        '{"id": "a", "extra": NaN}',
        '{"id": "a", "time": 01}',
        '{"id": "a",}',
        '{"id": "a", "extra": "\n"}',
        "null",
    ]
    bodies = [*expected_reasons, *invalid_bodies]
    parsed_rows = parse_payloads(
        make_df(spark, "payloads", [payload(*args) for args in enumerate(bodies)])
    ).collect()
    assert {
        body: row.reason for body, row in zip(expected_reasons, parsed_rows)
    } == expected_reasons
    assert [row.payload for row in parsed_rows if not row.good] == bodies[2:]


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_parsed_payloads_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    parsed_df = queries.parse_position_payloads(spark, data_dir)
    assert_matches_sql(
        parsed_df.drop("reason"), data_dir, load_statement("parsed_payloads")
    )
    assert parsed_df.filter("good = (reason is not null)").isEmpty()


def test_extraction_tolerates_blocked_zone_and_appends_each_run_once(
    spark, lookups, tmp_path
):
    folders = ExtractionFolders.under(str(tmp_path))
    zones_df = make_df(spark, "zones", REFERENCE_TABLES["zones"])
    details_df = make_df(spark, "flight_details", [])
    initial_payloads = [
        payload(1, position()),
        payload(2, "{"),
        payload(3, "<html>", zone="east"),
    ]
    all_payloads = [*initial_payloads, payload(4, position("f2"), run=4)]
    for payloads in (initial_payloads, all_payloads, all_payloads):
        data_dir = write_tables(tmp_path / "data", payloads=payloads)
        extract_snapshots(
            f"{data_dir}/payloads.parquet",
            Extraction(details_df, lookups, folders, zones_df),
        )

    assert_rows(
        read_snapshots(spark, folders.snapshots).select("flightid"), [("f1",), ("f2",)]
    )
    assert_rows(
        spark.read.parquet(f"{folders.intake}/outcome=quarantined").select("payload"),
        [("{",), ("<html>",)],
    )
    assert_rows(
        [
            row[1:]
            for row in collect_rows(read_zone_status(spark, folders.status))
            if row[0] == at(2)
        ],
        [
            ("north", 1, 1, "partial"),
            ("east", 0, 1, "failed"),
            ("pacific", 0, 0, "empty"),
        ],
    )


def test_enrichment_uses_latest_published_lookups(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", **REFERENCE_TABLES, positions=[position()]
    )
    root = lookup_tables.lookup_root(data_dir)
    airlines_path = tmp_path / "airlines.json"
    for names in (["Old Name"], ["First Entry", "Second Entry"]):
        airlines_path.write_text(
            json.dumps(
                [{"Name": name, "Code": "AA", "ICAO": "AAA"} for name in names],
                indent=2,
            )
        )
        lookup_tables.publish_airlines(spark, str(airlines_path), root)
    document = {"pluginData": {"details": {"position": {"country": {"name": "Trio"}}}}}
    airports_path = write_landing_file(
        tmp_path / "airports",
        [{"iata": "ONE", "latitude": 1, "airport": document}, {"iata": "BAR"}],
    )
    lookup_tables.publish_airports(
        spark,
        airports_path,
        make_df(spark, "countries", REFERENCE_TABLES["countries"]),
        root,
    )

    published = lookup_tables.read_lookups(spark, root)
    placeholders = [("N/A", "N/A", "N/A", 1), ("[]", "N/A", "N/A", 1)]
    assert_rows(published.airlines, [("AAA", "First Entry", "AA", 2), *placeholders])
    assert_rows(
        published.airports,
        [("ONE", 1.0, None, "Trio", "South America"), ("BAR", None, None, None, None)],
    )
    enriched_df = queries.enrich_flights(spark, data_dir).select(
        "airlines", "origin_continent"
    )
    assert_rows(enriched_df, [("First Entry", "South America")])


def test_malformed_landing_file_raises_on_read(spark, tmp_path):
    # The truncated line is synthetic test data.
    (tmp_path / "cut.json").write_text('{"id": "f1", "ti')
    with pytest.raises(Exception, match="cut.json"):
        feeds.scan_positions(spark, str(tmp_path)).collect()
