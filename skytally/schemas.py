"""Explicit schemas for all inputs. Schemas are never inferred, so a bad file cannot change a column's type."""

from collections.abc import Mapping


def to_ddl(fields: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a DDL string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in fields.items())


# A raw position report from the feed. ``time`` is in epoch seconds.
REPORT_FIELDS = {
    "id": "string",
    "time": "bigint",
    "on_ground": "int",
    "airline_icao": "string",
    "origin_airport_iata": "string",
    "destination_airport_iata": "string",
    "latitude": "double",
    "longitude": "double",
}

# An enriched observation, in the column order of the snapshot files.
SNAPSHOT_FIELDS = {
    "on_ground": "int",
    "flightid": "string",
    "time": "timestamp",
    "airlines": "string",
    "model": "string",
    "distance": "double",
    "depart": "timestamp",
    "arrival": "timestamp",
    "origin_continent": "string",
    "destination_continent": "string",
    "zonename": "string",
}

REPORT_COLUMNS = tuple(REPORT_FIELDS)
SNAPSHOT_COLUMNS = tuple(SNAPSHOT_FIELDS)

POSITIONS = f"{to_ddl(REPORT_FIELDS)}, run_at timestamp"
PAYLOADS = "payload_id bigint, zonename string, payload string, run_at timestamp"
FLIGHT_DETAILS = (
    "fetch_id bigint, id string, time struct<real: struct<departure: bigint, arrival: bigint>>, "
    "aircraft struct<model: struct<text: string>>, run_at timestamp"
)

SNAPSHOT = to_ddl(SNAPSHOT_FIELDS)
SNAPSHOT_TEXT = to_ddl(dict.fromkeys(SNAPSHOT_COLUMNS, "string"))
SNAPSHOT_FILES = "file_path string, content string"

AIRPORTS = (
    "iata string, latitude double, longitude double, "
    "airport struct<plugindata: struct<details: struct<position: struct<country: struct<name: string>>>>>"
)
AIRLINES = "ord bigint, name string, code string, icao string"
COUNTRIES = "country string, continent string"
ZONES = (
    "zonename string, lat_min double, lat_max double, lon_min double, lon_max double"
)

ANSWERS = "question string, continent string, name string, value double"

TABLES = {
    "positions": POSITIONS,
    "flight_details": FLIGHT_DETAILS,
    "payloads": PAYLOADS,
    "snapshots": f"file_path string, {SNAPSHOT_TEXT}",
    "snapshot_files": SNAPSHOT_FILES,
    "airports": AIRPORTS,
    "airlines": AIRLINES,
    "countries": COUNTRIES,
    "zones": ZONES,
}
