"""Readers for a collector's landing files: JSON lines of positions, details, airports and airline lists.

These files are already typed, so a malformed line indicates a corrupt file and fails the read instead of producing
a row of nulls. Unvalidated raw responses are handled by ``operators.payloads``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally import schemas
from skytally.sources.tables import literal_table

# The nine default fetch zones: name, then the south, north, west and east bounds in degrees.
DEFAULT_ZONES = (
    ("northamerica", 24, 49, -125, -66),
    ("europe", 36, 71, -10, 40),
    ("southamerica", -55, 15, -82, -34),
    ("oceania", -50, 0, 110, 180),
    ("asia", 10, 55, 60, 150),
    ("africa", -35, 35, -20, 50),
    ("atlantic", 30, 50, -60, -20),
    ("maldives", -10, 10, 70, 80),
    ("northatlantic", 50, 70, -60, -20),
)


def zone_catalog(
    spark: SparkSession, zones: Iterable[tuple] = DEFAULT_ZONES
) -> DataFrame:
    """Build a zones table from ``(name, lat_min, lat_max, lon_min, lon_max)`` tuples."""
    return literal_table(spark, zones, schemas.ZONES)


def scan_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read position reports from JSON Lines files."""
    return spark.read.schema(schemas.POSITIONS).json(path, mode="FAILFAST")


def scan_flight_details(spark: SparkSession, path: str) -> DataFrame:
    """Read nested flight detail documents from JSON Lines files."""
    return spark.read.schema(schemas.FLIGHT_DETAILS).json(path, mode="FAILFAST")


def scan_airports(spark: SparkSession, path: str) -> DataFrame:
    """Read nested airport documents from JSON Lines files, accepting a ``pluginData`` or ``plugindata`` key."""
    camel_case_doc, lowercase_doc = (
        F.from_json(
            "value", schemas.AIRPORTS.replace("plugindata", key), {"mode": "FAILFAST"}
        )
        for key in ("pluginData", "plugindata")
    )
    is_camel_case = camel_case_doc["airport"]["pluginData"].isNotNull()
    document = F.when(
        is_camel_case, camel_case_doc.cast(f"struct<{schemas.AIRPORTS}>")
    ).otherwise(lowercase_doc)
    return (
        spark.read.text(path)
        .filter(F.trim("value") != "")
        .select(F.inline(F.array(document)))
    )


def scan_airlines(spark: SparkSession, path: str) -> DataFrame:
    """Read the airline list from a JSON array of objects with ``Name``, ``Code`` and ``ICAO`` fields.

    ``ord`` holds each entry's array index, because the first entry for a code takes precedence.
    """
    entries = F.from_json(
        "value",
        "array<struct<Name string, Code string, ICAO string>>",
        {"mode": "FAILFAST"},
    )
    exploded = spark.read.text(path, wholetext=True).select(
        F.posexplode(entries).alias("ord", "entry")
    )
    return exploded.select(F.col("ord").cast("long"), "entry.*").toDF(
        "ord", "name", "code", "icao"
    )


def stream_landing_files(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "json",
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the files arriving in ``path``, oldest first, using the schema of ``table``."""
    reader = (
        spark.readStream.schema(schemas.TABLES[table])
        .format(file_format)
        .option("mode", "FAILFAST")
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.load(path)
