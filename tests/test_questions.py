"""Tests for the five report questions against hand-computed results for a small one-month dataset."""

from datetime import datetime
from pathlib import Path

import pytest

from skytally.operators.answers import answers_by_distinct_flight, compute_five_answers
from skytally.operators.clean import clean_flights
from skytally.operators.ranking import column_max
from skytally.plans import queries, reporting
from skytally.plans.archive_import import parse_snapshot_files
from skytally.sources.archive import EmptyMonthError, scan_month
from skytally.sources.results import read_results
from skytally.sql_statements import load_statement
from skytally.traffic import questions
from tests.compare import assert_rows, collect_rows, sql_rows
from tests.odd_tables import HEADER

JANUARY_CSV = """\
0,f01,2024-01-15 10:00:00,Alpha Air,Airbus A320,1000.0,2024-01-15 09:00:00,,Europe,Europe,europe
0,f01,2024-01-15 12:00:00,Alpha Air,Airbus A320,1100.0,2024-01-15 09:00:00,,Europe,Europe,europe
0,f02,2024-01-15 10:00:00,Alpha Air,Airbus A350,6000,2024-01-15 02:01:00,2024-01-15 10:01:00,Europe,North America,asia
1,f03,2024-01-15 10:00:00,Zulu Jet,Boeing 737,500.0,2024-01-15 08:00:00,2024-01-15 09:30:00,Europe,Europe,europe
1,f04,2024-01-15 10:00:00,Zulu Jet,Boeing 737,0.0,,,Europe,Europe,europe
0,f05,2024-01-15 10:00:00,Zulu Jet,Boeing 787,7e3,2024-01-15 04:31:00,2024-01-15 10:01:00,North America,South America,x
0,f06,2024-01-15 10:00:00,N/A,De Havilland DHC-6,200.0,2024-01-15 09:45:00,,Asia,Asia,maldives
0,f07,2024-01-15 10:00:00,,,,,,None,None,africa
1,f08,2024-01-15 10:00:00,Mike Lines,Boeing 777,3000.0,2024-01-15 04:00:00,2024-01-15 09:00:00,None,Asia,asia
""".splitlines()
OUT_OF_MONTH_LINE = "0,f09,2023-12-31 23:00:00,Zulu Jet,Boeing 737,900.0,2023-12-01 22:00:00,,Europe,Europe,europe"

EXPECTED_ANSWERS = [
    ("busiest_airline", None, "Alpha Air", 3.0),
    ("regional_leader", "America", "Zulu Jet", 1.0),
    ("regional_leader", "Asia", None, 0.0),
    ("regional_leader", "Europe", "Alpha Air", 2.0),
    ("regional_leader", "Europe", "Zulu Jet", 2.0),
    ("longest_flight", None, "f02", 28800.0),
    ("mean_distance_origin", "America", None, 7000.0),
    ("mean_distance_origin", "Asia", None, 200.0),
    ("mean_distance_origin", "Europe", None, 2150.0),
    ("mean_distance_origin", None, None, 3000.0),
    ("mean_distance_destination", "America", None, 6500.0),
    ("mean_distance_destination", "Asia", None, 1600.0),
    ("mean_distance_destination", "Europe", None, 2600 / 3),
    ("top_manufacturer", None, "Boeing", 4.0),
]


def write_file(path: Path, lines: list[str], header: str = HEADER) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([header, *lines, ""]))


@pytest.fixture(scope="module")
def archive(tmp_path_factory) -> str:
    root = tmp_path_factory.mktemp("Flights")
    write_file(root / "europe/2024/January/15/flights20240115100.csv", JANUARY_CSV[:5])
    write_file(root / "asia/2024/January/5/flights2024010511.csv", JANUARY_CSV[5:])
    for excluded_path in (
        "europe/2023/December/31/flights20231231230.csv",
        "europe/2024/January/15_old/flights20240115100.csv",
        "europe/2024/January/15/flights20240115100.csv.bak",
        "europe/2024/January/15/copy_of_flights20240115100.csv",
        "europe/2024/January/15/2/flights20240115100.csv",
        "europe/2024/March/1_old/flights2024030100.csv",
    ):
        write_file(root / excluded_path, [OUT_OF_MONTH_LINE])
    return str(root)


@pytest.fixture(scope="module")
def flights(spark, archive):
    return clean_flights(
        parse_snapshot_files(scan_month(spark, archive, 2024, 1).contents)
    )


def test_compute_five_answers_matches_expected_results(flights):
    assert_rows(compute_five_answers(flights), EXPECTED_ANSWERS)


def test_headlines_come_from_one_row_while_column_maxima_mix_rows(flights):
    assert_rows(questions.busiest_airline(flights), [("Alpha Air", 3)])
    assert_rows(column_max(questions.count_by_airline(flights)), [("Zulu Jet", 3)])
    assert_rows(
        questions.headline_column_maxima(flights),
        [
            ("airline", "Zulu Jet", 3, 1),
            ("duration", "-19800", 4, 1),
            ("manufacturer", "De", 4, 1),
        ],
    )


def test_grounded_aircraft_are_included_unless_active_only(flights):
    assert_rows(questions.top_manufacturer(flights), [("Boeing", 4)])
    assert_rows(questions.top_manufacturer(flights, active_only=True), [("Airbus", 3)])
    assert_rows(
        questions.regional_leaders(flights, active_only=True),
        [
            ("Europe", "Alpha Air", 2, 1),
            ("America", "Zulu Jet", 1, 1),
            ("Asia", None, 0, 1),
        ],
    )


def test_longest_flight_by_duration_or_distance(flights):
    assert_rows(
        questions.longest_active_flight(flights, ["duration"]),
        [("duration", "f02", 28800.0)],
    )
    assert_rows(
        questions.longest_active_flight(flights, ["distance"]),
        [("distance", "f05", 7000.0)],
    )
    with pytest.raises(ValueError, match="speed"):
        questions.longest_active_flight(flights, ["speed"])


def test_busiest_airline_can_be_grouped_by_zone(flights):
    assert_rows(
        questions.busiest_airline(flights, by=["zonename"]),
        [("europe", "Alpha Air", 2), ("asia", "Alpha Air", 1), ("x", "Zulu Jet", 1)],
    )


def test_answers_by_distinct_flight_ignore_duplicates(flights):
    expected = collect_rows(answers_by_distinct_flight(flights))
    assert ("busiest_airline", None, "Alpha Air", 2.0) in expected
    assert_rows(
        answers_by_distinct_flight(flights.union(flights.filter("distance = 1000"))),
        expected,
    )


def test_month_scan_prunes_files_from_other_months(flights):
    assert all("/2024/January/" in path for path in flights.inputFiles())


@pytest.mark.parametrize("month", [2, 3])
def test_month_report_raises_when_no_files_match(spark, archive, tmp_path, month):
    with pytest.raises(EmptyMonthError, match="2024/(February|March)"):
        reporting.month_report(spark, archive, 2024, month, str(tmp_path))
    assert not [*tmp_path.rglob("answers"), *tmp_path.rglob("reports")]


def test_reordered_columns_are_mapped_by_header(spark, tmp_path):
    swapped_header = HEADER.replace("on_ground,flightid", "flightid,on_ground")
    write_file(
        tmp_path / "europe/2024/January/1/flights1.csv",
        [OUT_OF_MONTH_LINE],
        swapped_header,
    )
    parsed_df = parse_snapshot_files(scan_month(spark, str(tmp_path), 2024, 1).contents)
    assert_rows(
        parsed_df.select("flightid", "on_ground"),
        [tuple(OUT_OF_MONTH_LINE.split(",")[:2])],
    )


def test_month_report_writes_answers_and_text_report(spark, archive, tmp_path):
    answers_df = reporting.month_report(
        spark, archive, 2024, 1, str(tmp_path), datetime(2024, 1, 16, 1, 5)
    )
    assert_rows(answers_df, EXPECTED_ANSWERS)
    saved_df = read_results(spark, reporting.month_folder(str(tmp_path), 2024, 1))
    assert_rows(
        saved_df, [("20240116", "202401160105", *answer) for answer in EXPECTED_ANSWERS]
    )
    (report_path,) = tmp_path.glob(
        "months/2024-01/reports/run_date=20240116/run_stamp=202401160105/*.txt"
    )
    lines = report_path.read_text(encoding="utf-8").splitlines()
    assert len(lines) == 5 + len(EXPECTED_ANSWERS)
    assert lines[:2] == [
        "1) Airline with the most flights in progress",
        "Alpha Air leads with 3 flights in progress.",
    ]
    assert lines[-3] == "Flights to Europe cover 866.67 km on average."


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_report_lines_list_each_answer_once_in_order(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = {
        row[:3]: row[3]
        for row in sql_rows(data_dir, load_statement("filed_month_answers"))
    }
    lines = sorted(
        queries.report_lines(spark, data_dir).collect(), key=lambda line: line[:2]
    )
    assert [
        line.section for line in lines if line.line_no == 0 and line.question is None
    ] == [1, 2, 3, 4, 5]

    answer_lines = [line for line in lines if line.line_no]
    assert_rows([line[2:5] for line in answer_lines], expected)
    for line in answer_lines:
        decimals = 2 if line.section == 4 else 0
        value = f"{expected[line[2:5]]:.{decimals}f}"
        assert all(
            part in line.text for part in (line.continent, line.name, value) if part
        )

    def sort_key(line):
        name_keys = ((name is None, name or "") for name in (line.continent, line.name))
        return line.section, line.question.endswith("destination"), *name_keys

    assert answer_lines == sorted(answer_lines, key=sort_key)
