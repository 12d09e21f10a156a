"""Cleaning steps that turn snapshots into the flight table, and the filters that reports apply to it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions import reusable
from skytally.functions.text import (
    cast_distance,
    manufacturer,
    marker_to_null,
    merge_americas,
    parse_ground_flag,
)
from skytally.functions.times import month_label, parse_timestamp, utc_date

CONTINENT_COLUMNS = ("origin_continent", "destination_continent")
NAME_COLUMNS = ("airlines", "model", *CONTINENT_COLUMNS)
PARSERS = {
    "on_ground": parse_ground_flag,
    "time": parse_timestamp,
    "distance": cast_distance,
    "depart": parse_timestamp,
    "arrival": parse_timestamp,
}


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse the flag, time and distance columns. Invalid strings become null; already typed columns are unchanged."""
    string_columns = [
        name
        for name, dtype in snapshots.dtypes
        if name in PARSERS and dtype == "string"
    ]
    return snapshots.withColumns({name: PARSERS[name](name) for name in string_columns})


def sentinel_to_null(df: DataFrame, columns: Sequence[str] = NAME_COLUMNS) -> DataFrame:
    """Replace missing-value sentinels with null. Defaults to the name columns, as ``NA`` is a valid code elsewhere."""
    return df.withColumns({name: marker_to_null(name) for name in columns})


def fill_distance(flights: DataFrame) -> DataFrame:
    """Fill null or NaN distances with 0. Other columns are not filled: a 0 in ``on_ground`` would mean airborne."""
    return flights.withColumn("distance", F.expr("coalesce(nanvl(distance, 0d), 0d)"))


def clean_flights(snapshots: DataFrame) -> DataFrame:
    """Clean string or typed snapshots and add ``manufacturer``, preserving all rows and any extra columns."""
    parsed = sentinel_to_null(parse_snapshots(snapshots))
    normalized = parsed.withColumns(
        {name: merge_americas(name) for name in CONTINENT_COLUMNS}
    )
    return fill_distance(normalized).withColumn("manufacturer", manufacturer("model"))


def with_month(flights: DataFrame) -> DataFrame:
    """Add a ``month`` column (``yyyy-MM``) derived from ``time``, dropping rows where ``time`` is null."""
    return flights.filter(F.col("time").isNotNull()).withColumn(
        "month", month_label(utc_date("time"))
    )


@reusable
def is_airborne() -> Column:
    """Check whether the aircraft is known to be airborne."""
    return F.col("on_ground") == 0


@reusable
def is_known(name: str) -> Column:
    """Check whether the column's value is neither null nor the string ``NULL``."""
    return F.col(name) != "NULL"


@reusable
def is_regional() -> Column:
    """Check whether the flight's origin and destination are on the same known continent."""
    return F.col("origin_continent") == F.col("destination_continent")


@reusable
def has_distance() -> Column:
    """Check whether the cleaned distance is known; 0 is the sentinel for unknown."""
    return F.col("distance") != 0.0


@reusable
def known_distance() -> Column:
    """Return the cleaned distance, or null if it is unknown, so that averages ignore it."""
    return F.when(has_distance(), F.col("distance"))
