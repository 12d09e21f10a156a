"""Builders for test input data. All airlines, airports and flights in the tests are fictional."""

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally import schemas

START = datetime(2024, 1, 15)


def at(hours: float) -> datetime:
    """Return ``START`` plus ``hours`` as a naive UTC datetime."""
    return START + timedelta(hours=hours)


def epoch(hours: float) -> int:
    return int(at(hours).replace(tzinfo=UTC).timestamp())


def position(
    flight="f1",
    hour=1.9,
    run=2,
    ground=0,
    airline="AAA",
    route=("ONE", "TWO"),
    place=(10.0, 10.0),
    **more,
):
    return {
        "id": flight,
        "time": None if hour is None else epoch(hour),
        "on_ground": ground,
        "airline_icao": airline,
        "origin_airport_iata": route[0],
        "destination_airport_iata": route[1],
        "latitude": place[0],
        "longitude": place[1],
        "run_at": at(run),
    } | more


def flight_detail(
    fetch_id, flight="f1", run=2, depart=None, arrival=None, model=None, **more
):
    hours = {"departure": depart, "arrival": arrival}
    times = {
        name: None if hour is None else epoch(hour) for name, hour in hours.items()
    }
    aircraft = {"model": {"text": model}}
    return {
        "fetch_id": fetch_id,
        "id": flight,
        "time": {"real": times},
        "aircraft": aircraft,
        "run_at": at(run),
    } | more


def payload(payload_id, content, zone="north", run=2):
    """Build a response row, serialising ``content`` to JSON if it is a position dict."""
    if isinstance(content, dict):
        content = json.dumps({name: content[name] for name in schemas.REPORT_COLUMNS})
    return {
        "payload_id": payload_id,
        "zonename": zone,
        "payload": content,
        "run_at": at(run),
    }


def airport(iata, latitude=0.0, longitude=0.0, country=None):
    document = {"plugindata": {"details": {"position": {"country": {"name": country}}}}}
    return {
        "iata": iata,
        "latitude": latitude,
        "longitude": longitude,
        "airport": document,
    }


def snapshot(flight="f1", time="2024-01-15 10:00:00", zone="north", **more):
    return {
        "file_path": f"Flights/{zone}/2024/January/15/flights20240115100.csv",
        "on_ground": "0",
        "flightid": flight,
        "time": time,
        "airlines": "Alpha Air",
        "zonename": zone,
    } | more


REFERENCE_TABLES = {
    "zones": [
        ("north", 0.0, 60.0, -20.0, 50.0),
        ("east", 0.0, 60.0, 50.0, 120.0),
        ("pacific", -40.0, 20.0, 170.0, -170.0),
    ],
    "countries": [
        ("Uno", "Europe"),
        ("Duo", "North America"),
        ("Trio", "South America"),
    ],
    "airports": [
        airport("ONE", 0.0, 0.0, "Uno"),
        airport("TWO", 0.0, 90.0, "Duo"),
        airport("TRI", -10.0, -60.0, "Trio"),
        airport("FAR", 5.0, 5.0, "Unlisted"),
    ],
    "airlines": [
        (2, "Late Entry", "LE", "AAA"),
        (0, "Alpha Air", "AA", "AAA"),
        (1, "Bravo Jet", "BJ", "BBB"),
    ],
}


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Convert rows to an Arrow table. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schemas.TABLES.get(schema, schema))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def write_tables(data_dir: Path, **tables: list | None) -> str:
    """Write the input tables as Parquet. Unspecified tables are written empty; tables passed as None are skipped."""
    data_dir.mkdir(exist_ok=True)
    for name in schemas.TABLES:
        if (rows := tables.get(name, [])) is not None:
            pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def add_file(data_dir: str, table: str, rows: Iterable[dict]) -> Path:
    """Append a Parquet file to a table stored as a directory."""
    path = Path(data_dir, f"{table}.parquet", f"{uuid.uuid4().hex}.parquet")
    path.parent.mkdir(exist_ok=True)
    pq.write_table(arrow_table(table, rows), path)
    return path


def write_landing_file(landing_dir: Path, rows: Iterable[dict]) -> str:
    """Write a JSON Lines file to a landing directory atomically, so streams never read a partial file."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    lines = (
        json.dumps(row, default=lambda timestamp: f"{timestamp.isoformat()}Z") + "\n"
        for row in rows
    )
    temp_path = landing_dir / "_unfinished"
    temp_path.write_text("".join(lines))
    temp_path.rename(landing_dir / f"{uuid.uuid4().hex}.json")
    return str(landing_dir)
