"""Test column expressions against known expected values."""

import csv
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from skytally.functions import geo, text, times
from tests.builders import make_df
from tests.compare import collect_rows


def evaluate(spark, expression, data_type, values):
    return [
        row[0]
        for row in collect_rows(
            make_df(spark, f"value {data_type}", [(value,) for value in values]).select(
                expression
            )
        )
    ]


def assert_maps(spark, function, data_type, expected):
    assert evaluate(spark, function("value"), data_type, expected) == list(
        expected.values()
    )


def test_parse_timestamp_requires_exact_format_and_valid_date(spark):
    invalid_values = [
        "nan",
        "2024-01-15",
        "2024-01-15T10:00:00",
        "2023-02-29 00:00:00",
        "0000-01-01 00:00:00",
        None,
    ]
    expected = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(invalid_values),
    }
    assert_maps(spark, times.parse_timestamp, "string", expected)


def test_out_of_range_epoch_returns_null(spark):
    expected = {
        1705312800: datetime(2024, 1, 15, 10),
        -1: datetime(1969, 12, 31, 23, 59, 59),
        2**63 - 1: None,
    }
    assert_maps(spark, times.epoch_to_timestamp, "bigint", expected)


def test_dates_and_minute_stamps_are_utc_and_zero_padded(spark):
    timestamps = [
        datetime(2024, 1, 1, 1, 11),
        datetime(2024, 1, 1, 11, 1),
        datetime(1969, 12, 31, 23, 59, 59),
    ]
    assert evaluate(spark, times.minute_stamp("value"), "timestamp", timestamps) == [
        "202401010111",
        "202401011101",
        "196912312359",
    ]
    assert evaluate(spark, times.utc_date("value"), "timestamp", timestamps[::2]) == [
        date(2024, 1, 1),
        date(1969, 12, 31),
    ]
    assert_maps(spark, times.month_name, "date", {date(2024, 2, 1): "February"})


def test_cast_distance_accepts_only_finite_decimal_numbers(spark):
    invalid_values = [
        "inf",
        "NaN",
        "1e999",
        "1d",
        "0x1p3",
        "5,5",
        "5 km",
        "\t5",
        ".",
        "",
        None,
    ]
    expected = {
        "12.5": 12.5,
        " -1.2E3 ": -1200.0,
        "+7.": 7.0,
        ".5": 0.5,
        **dict.fromkeys(invalid_values),
    }
    assert_maps(spark, text.cast_distance, "string", expected)


def test_manufacturer_splits_on_first_ascii_space(spark):
    expected = {
        "De Wing 6": "De",
        " Aero": "",
        "Aero 100": "Aero 100",
        "Solo": "Solo",
        None: None,
    }
    assert_maps(spark, text.manufacturer, "string", expected)


def test_merges_north_and_south_america(spark):
    expected = {
        "North America": "America",
        "South America": "America",
        "Far North America": "Far America",
        "Asia": "Asia",
    }
    assert_maps(spark, text.merge_americas, "string", expected)


def test_csv_fields_matches_stdlib_parser(spark):
    rng = random.Random(3)
    lines = [
        "".join(rng.choices('a ,,""', k=rng.randrange(1, 9))) for _ in range(600)
    ] + ['"' + 'x""' * 50_000 + '"']

    def parse_line(line):
        # An unterminated quote consumes the next line, producing one record instead of two.
        records = list(csv.reader([line + "\n", "next\n"]))
        return records[0] if len(records) == 2 else None

    assert evaluate(spark, text.csv_fields("value"), "string", lines) == [
        parse_line(line) for line in lines
    ]


def test_route_distance_passes_through_aircraft_position(spark):
    positions_df = make_df(
        spark,
        "latitude double, longitude double",
        [(0.0, 45.0), (90.0, 0.0), (0.0, 180.0), (None, 1.0)],
    )
    endpoints = {
        "origin_latitude": 0,
        "origin_longitude": 0,
        "destination_latitude": 0,
        "destination_longitude": 90,
    }
    routes_df = positions_df.withColumns(
        {name: F.lit(float(degrees)) for name, degrees in endpoints.items()}
    )
    points = geo.HERE, geo.ORIGIN, geo.DESTINATION
    distances, offsets = zip(
        *routes_df.select(
            geo.route_distance(*points), geo.cross_track_km(*points)
        ).collect()
    )
    assert distances[:3] == pytest.approx([10007.543, 20015.087, 30022.630], abs=1e-3)
    assert offsets[:2] == pytest.approx([0, -10007.543], abs=1e-3)
    assert distances[3] is None
