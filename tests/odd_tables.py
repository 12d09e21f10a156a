"""Small tables sampled from edge-case values, with many ties and boundary conditions.

All data here is synthetic, including the malformed responses and files.
"""

import json
import math
import random

from tests.builders import airport, at, flight_detail, epoch, payload, position

ZONES = [
    ("north", 0.0, 90.0, -20.0, 50.0),
    ("east/west=100%", 0.0, 60.0, 50.0, 120.0),
    ("Zürich", 5.5, 10.0, 9.99, 50.0),
    ("pacific", -40.0, 20.0, 170.0, -170.0),
    ("2024", -90.0, -80.0, 5.0, 4.0),
    ("unvisited", -5.0, -4.0, -100.0, -99.0),
]
COUNTRIES = [
    ("Uno", "Europe"),
    ("Duo", "North America"),
    ("Trío, Rep.", "South America"),
    ("Nowhere", None),
]
AIRPORTS = [
    airport("ONE", 10.0, 10.0, "Uno"),
    airport("TWN", 10.0, 10.0, "Uno"),
    airport("TWO", 0.0, 179.9, "Duo"),
    airport("TRI", 10.2, 50.1, "Trío, Rep."),
    airport("POL", 89.9, -100.0, "Nowhere"),
    airport("NOC", None, 5.0, "Uno"),
    airport("UNL", 40.0, 80.0, "uno"),
    airport("BLK", -85.0, 20.0, ""),
    airport("NUL", 30.0, 30.0) | {"airport": None},
]
AIRLINES = [
    (5, "Late Entry", "LE", "AAA"),
    (0, "Alpha Air", "AA", "AAA"),
    (1, ' Bravo, "Jet" ', "", "BBB"),
    (2, None, None, "CCC"),
    (3, "Second Name", "SN", "CCC"),
    (4, "NULL", "NU", "DDD"),
    (6, "No Code", "NC", None),
    (7, "Ålpha 𝔸ir", "AL", "EEE"),
    (8, "", "EM", "FFF"),
    (9, "Listed Brackets", "LB", "[]"),
]

COORDINATES = [
    (10.0, 10.0),
    (10.0, 10.0),
    (10.05, 10.0),
    (10.0, 10.09),
    (10.0, 50.0),
    (0.0, 0.0),
    (0.0, 180.0),
    (0.0, -180.0),
    (0.02, -179.97),
    (90.0, 0.0),
    (89.97, 170.0),
    (-85.0, 4.5),
    (-85.0, 20.0),
    (-0.5, -0.5),
    (60.0, 120.0),
    (91.0, 181.0),
    (None, 10.0),
    (10.0, None),
    (40.0, 80.3),
    (math.nan, 1.0),
    (math.inf, -math.inf),
]
AIRPORT_CODES = [row["iata"] for row in AIRPORTS] + [
    "ONE",
    "TWO",
    "TRI",
    "one",
    " TWO",
    "ZZZ",
    "N/A",
    "",
    None,
]
AIRLINE_CODES = [
    "AAA",
    "AAA",
    "BBB",
    "CCC",
    "DDD",
    "EEE",
    "FFF",
    "aaa",
    "BBB ",
    "ZZZ",
    "N/A",
    "[]",
    "",
    None,
]
MISSING_VALUES = [None, "", "nan", "NaN", "None", "N/A", "NA", "NULL", "null"]
MODELS = [
    "Aero 100",
    "Aero 100",
    "AERO  100",
    "Aero 100",
    " Aero 100",
    "Éclair 7",
    "ÉCLAIR\t7",
    "De Wing 6",
    "NULL 1",
    "Solo",
    "nan 2",
    "N/A",
    "",
    None,
]
CONTINENTS = [
    "Europe",
    "Europe",
    "North America",
    "South America",
    "Asia",
    "Far North America",
    "None",
    "",
    None,
]
DISTANCES = [
    "100.5",
    "100.5",
    "2000",
    "0.0",
    "-0.0",
    "-5",
    "+7.",
    ".5",
    "1.2e3",
    " 915.5 ",
    "1e999",
    "inf",
    "Infinity",
    "1d",
    "0x1p3",
    "640 km",
    "583,9",
    "\t8",
    "9\n",
    "١٢",
    *MISSING_VALUES[:4],
]
BAD_TIMES = [
    "NaT",
    "2024-01-15",
    "2024-01-15T10:00:00",
    "2024-1-5 10:00:00",
    "2023-02-29 10:00:00",
    "2024-01-15 24:00:00",
    "2024-01-15 10:00:60",
    " 2024-01-15 10:00:00",
    "2024-01-15 10:00:00\n",
    "2024-01-15 10:00:00.0",
    "nan",
    "",
    None,
]
FILE_PATHS = [
    "Flights/{}/2024/January/15/flights2024011510.csv",
    "Flights/{}/2024/January/7/flights2024010799_1.csv",
    "Flights/{}/2023/December/31/flights202312312359.csv",
    "Flights/{}/2024/January/15_old/flights2024011510.csv",
    "Flights/{}/2024/January/15/flights2024011510.csv.bak",
    "Flights/{}/2024/January/15/copy_of_flights2024011510.csv",
    "Flights/{}/2024/January/15/1/flights2024011510.csv",
    "Flights/{}/2024/january/15/flights2024011510.csv",
    "Flights/{}/2024/January/15/flights.csv",
    "Flights/{}.csv",
]
MALFORMED_RESPONSES = [
    None,
    "",
    "<html>held</html>",
    "[]",
    "null",
    "{}",
    '{"id": ""}',
    '{"id": 17}',
    '{"id": "f1"',
    '{"id": "f1"} x',
    '{"id": "f1", "time": "soon"}',
    '{"id": "f1", "on_ground": 4294967296}',
    '{"id": "f1", "airline_icao": 7}',
]
HEADER = "on_ground,flightid,time,airlines,model,distance,depart,arrival,origin_continent,destination_continent,ZoneName"
FILE_CONTENTS = [
    "",
    HEADER,
    f"{HEADER}\r\n0,a1,2023-11-27 01:00:00, Padded ,Aero 100,5.5,,,Asia,Asia,north\r\n\r\n0,a2,too few\r\n",
    'FlightID,index,airlines,TIME,flightid\na3,0,"Bravo, ""Jet""",2023-11-28 01:00:00,second\na4,1,"",,x\n,,,,\n',
    'flightid,model\na5,"left open\na6,in"side\na7,"closed"after\na8,"a"",""b"\na9,one,too many\n"a10","cut off\r',
    "\nflightid\na11,x",
    '"flightid,model\na12',
]


def _generate_positions(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(500):
        run = rng.choice([2, 4, 6, 8, 12, 24, 26, 48])
        age_seconds = rng.choice(
            [0, 1, 60, 61, 120, 600, 7200, 7201, 10800, 10801, 21600, 21601, 90000, -30]
        )
        row = position(
            rng.choice(
                [
                    "hot",
                    "hot",
                    f"f{rng.randrange(40)}",
                    f"f{rng.randrange(40)}",
                    f"F{rng.randrange(9)}",
                ]
            ),
            run=run,
            ground=rng.choice([0, 0, 0, 1, 1, 2, None]),
            airline=rng.choice(AIRLINE_CODES),
            route=rng.choices(AIRPORT_CODES, k=2),
            place=rng.choice(COORDINATES),
            time=epoch(run) - age_seconds if rng.random() < 0.95 else None,
        )
        rows += [row] * rng.choice([1, 1, 1, 3])
    return rows


def _generate_details(rng: random.Random) -> list[dict]:
    return [
        flight_detail(
            fetch_id,
            rng.choice(["hot", f"f{rng.randrange(44)}", f"f{rng.randrange(44)}"]),
            rng.choice([2, 4, 6, 10, 12, 24, 50]),
            rng.choice([None, 0, 1, 3.75, 4.75, 6, 7, 23.5]),
            rng.choice([None, None, 3, 4, 5.25, 24.5]),
            rng.choice(MODELS),
            **rng.choice(
                [{}] * 8
                + [{"time": None}, {"time": {"real": None}}, {"aircraft": None}]
            ),
        )
        for fetch_id in rng.sample(range(1000), 250)
    ]


def _generate_snapshots(rng: random.Random) -> list[dict]:
    def random_time(hours: list[float]) -> str | None:
        return (
            str(at(rng.choice(hours))) if rng.random() < 0.85 else rng.choice(BAD_TIMES)
        )

    # Month boundaries, refresh times, and an hour in the DST gap of the test session's time zone.
    report_hours = [
        -338,
        -337,
        -336,
        -335.5,
        -200,
        -168,
        -158,
        -26,
        2,
        10,
        10.01,
        12,
        34,
        1322.5,
    ]
    rows = []
    for _ in range(400):
        row = {
            "file_path": rng.choice(FILE_PATHS).format(
                rng.choice(["north", "pacific"])
            ),
            "on_ground": rng.choice(["0", "0", "0", "1", "0.0", " 0", "nan", None]),
            "flightid": rng.choice(
                ["hot", f"f{rng.randrange(25)}", f"{rng.randrange(3)}e5"]
            ),
            "time": random_time(report_hours),
            "airlines": rng.choice(
                [
                    "Alpha Air",
                    "alpha air",
                    ' Bravo, "Jet" ',
                    "Ａir",
                    "𝔸ir",
                    rng.choice(MISSING_VALUES),
                ]
            ),
            "model": rng.choice(MODELS),
            "distance": rng.choice(DISTANCES),
            "depart": random_time([-340, -340, 0, 1]),
            "arrival": rng.choice([None, random_time([-1, 3, 34])]),
            "origin_continent": rng.choice(CONTINENTS),
            "destination_continent": rng.choice(CONTINENTS),
        }
        rows += [
            row | {"zonename": rng.choice(ZONES[:5])[0]}
            for _ in range(rng.choice([1, 1, 2, 3]))
        ]
    return rows


def _generate_payloads(rng: random.Random, positions: list[dict]) -> list[dict]:
    reordered_json = json.dumps(
        {"extra": {"id": 1}, "latitude": 3, "id": "f2", "ID": 5, "time": None}, indent=1
    )
    contents = rng.sample(positions, 25) + MALFORMED_RESPONSES * 2 + [reordered_json]
    zones = [zone[0] for zone in ZONES[:4]] + ["unlisted"]
    return [
        payload(index, content, rng.choice(zones), rng.choice([2, 4, 6, 12, 24]))
        for index, content in enumerate(contents)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    positions = _generate_positions(rng)
    return {
        "positions": positions,
        "flight_details": _generate_details(rng),
        "payloads": _generate_payloads(rng, positions),
        "snapshots": _generate_snapshots(rng),
        "snapshot_files": [
            (f"Flights/north/2023/November/27/flights{index}.csv", text)
            for index, text in enumerate(FILE_CONTENTS)
        ],
        "airports": AIRPORTS,
        "airlines": AIRLINES,
        "countries": COUNTRIES,
        "zones": ZONES,
    }
