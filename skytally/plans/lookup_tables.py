"""Publish the airport and airline lookup tables from the upstream service's files.

Each table is replaced atomically, so concurrent readers are unaffected.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.enrich import Lookups
from skytally.operators.lookups import airline_dimension, airport_dimension
from skytally.sources import files
from skytally.sources.feeds import scan_airlines, scan_airports, zone_catalog
from skytally.sources.tables import read_table, read_tables, table_path
from skytally.sources.versioned import VersionedTable
from skytally.sources.workspace import materialize


class EmptyLookupError(ValueError):
    """Raised when a lookup source has no entries, since publishing it would make every later lookup return null."""


def _airports_table(spark: SparkSession, root: str) -> VersionedTable:
    schema = "iata string, latitude double, longitude double, country string, continent string"
    return VersionedTable(spark, f"{root}/airports", schema)


def _airlines_table(spark: SparkSession, root: str) -> VersionedTable:
    return VersionedTable(
        spark,
        f"{root}/airlines",
        "icao string, name string, code string, entry_count bigint",
    )


def _require_non_empty(df: DataFrame, path: str) -> DataFrame:
    if df.isEmpty():
        raise EmptyLookupError(
            f"{path} lists nothing; the published table stays as it is."
        )
    return df


def publish_airports(
    spark: SparkSession, source_path: str, countries: DataFrame, root: str
) -> None:
    """Replace the airport lookup table with one built from JSON airport documents."""
    airports = _require_non_empty(scan_airports(spark, source_path), source_path)
    _airports_table(spark, root).replace(airport_dimension(airports, countries))


def publish_airlines(spark: SparkSession, source_path: str, root: str) -> None:
    """Replace the airline lookup table with one built from the JSON airline list."""
    _airlines_table(spark, root).replace(
        airline_dimension(
            _require_non_empty(scan_airlines(spark, source_path), source_path)
        )
    )


def read_lookups(spark: SparkSession, root: str) -> Lookups:
    """Read the latest published version of the lookup tables."""
    return Lookups(
        _airports_table(spark, root).rows(), _airlines_table(spark, root).rows()
    )


def lookup_root(data_dir: str) -> str:
    """Return the root path of the published lookup tables in ``data_dir``."""
    return f"{data_dir}/lookups"


def load_lookups(spark: SparkSession, data_dir: str) -> Lookups:
    """Load the published lookup tables if both exist; otherwise build them from the input tables in ``data_dir``."""
    root = lookup_root(data_dir)
    if (
        _airports_table(spark, root).next_version()
        and _airlines_table(spark, root).next_version()
    ):
        return read_lookups(spark, root)
    return Lookups.build(
        *read_tables(spark, data_dir, "airports", "countries", "airlines")
    )


def lookup_reader(spark: SparkSession, data_dir: str) -> Callable[[], Lookups]:
    """Return a cached ``load_lookups`` for long-running jobs that rematerializes only when source files change."""
    cached_version, cached = None, None

    def get_lookups() -> Lookups:
        nonlocal cached_version, cached
        lookups = load_lookups(spark, data_dir)
        input_files = {*lookups.airports.inputFiles(), *lookups.airlines.inputFiles()}
        if (
            current_version := {
                path: files.stamp(spark, unquote(path)) for path in input_files
            }
        ) != cached_version:
            cached = Lookups(
                materialize(lookups.airports, "airports"),
                materialize(lookups.airlines, "airlines"),
            )
            cached_version = current_version
        return cached

    return get_lookups


def load_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the zones table from ``data_dir``, falling back to the nine default zones if it does not exist."""
    has_zones_table = files.exists(spark, table_path(data_dir, "zones"))
    return (
        read_table(spark, data_dir, "zones") if has_zones_table else zone_catalog(spark)
    )
