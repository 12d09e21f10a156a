"""Airport and airline dimension tables. Each has one row per code, so joins to them never fan out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.text import empty_to_null
from skytally.operators.joins import broadcast_if_small

# Codes the feed sends for flights without an airline, and the airline name they map to.
PLACEHOLDER_CODES = ("N/A", "[]")
PLACEHOLDER_NAME = "N/A"

ROUTE_ENDS = ("origin", "destination")


def airport_country() -> Column:
    """Extract the country name from an airport document, or null if it is empty or any nested field is missing."""
    return empty_to_null("airport.plugindata.details.position.country.name")


def airport_dimension(airports: DataFrame, countries: DataFrame) -> DataFrame:
    """Return each airport's coordinates, country and continent. The continent is null for unmatched countries."""
    joined_df = airports.withColumn("country", airport_country()).join(
        broadcast_if_small(countries), "country", "left"
    )
    return joined_df.select("iata", "latitude", "longitude", "country", "continent")


def append_airline_placeholders(airlines: DataFrame) -> DataFrame:
    """Append a row for each placeholder code. Their ``ord`` is null because they rank after all listed airlines."""
    codes = airlines.sparkSession.tvf.explode(F.lit(list(PLACEHOLDER_CODES))).toDF(
        "icao"
    )
    placeholders = codes.withColumns(
        {"name": F.lit(PLACEHOLDER_NAME), "code": F.lit(PLACEHOLDER_NAME)}
    )
    return airlines.unionByName(placeholders, allowMissingColumns=True)


def airline_dimension(airlines: DataFrame) -> DataFrame:
    """Deduplicate airlines by ICAO code, keeping the first entry and counting the entries for each code."""
    first_entry = F.min(
        F.struct(F.isnull("ord").alias("is_placeholder"), "ord", "name", "code")
    )
    return (
        append_airline_placeholders(airlines)
        .filter(F.col("icao").isNotNull())
        .groupBy("icao")
        .agg(first_entry.alias("first"), F.count("*").alias("entry_count"))
        .select("icao", "first.name", "first.code", "entry_count")
    )


def join_airlines(positions: DataFrame, airline_lookup: DataFrame) -> DataFrame:
    """Add an ``airlines`` column with the airline name for ``airline_icao``, or null if there is no match."""
    airline_names = airline_lookup.select("icao", "name").toDF(
        "airline_icao", "airlines"
    )
    return positions.join(broadcast_if_small(airline_names), "airline_icao", "left")


def with_route_codes(positions: DataFrame) -> DataFrame:
    """Rename the two airport code columns to ``origin`` and ``destination``."""
    return positions.withColumnsRenamed(
        {f"{endpoint}_airport_iata": endpoint for endpoint in ROUTE_ENDS}
    )


def join_airport(
    df: DataFrame,
    airports: DataFrame,
    join_key: str,
    columns: list[str],
    how: str = "left",
) -> DataFrame:
    """Join airports on the IATA code in ``join_key``, adding ``columns`` as ``<join_key>_<column>``."""
    airport_lookup = airports.select("iata", *columns).toDF(
        join_key, *(f"{join_key}_{name}" for name in columns)
    )
    return df.join(broadcast_if_small(airport_lookup), join_key, how)


def join_airports(
    df: DataFrame, airports: DataFrame, columns: list[str], how: str = "left"
) -> DataFrame:
    """Add ``columns`` for both the ``origin`` and the ``destination`` airport."""
    for endpoint in ROUTE_ENDS:
        df = join_airport(df, airports, endpoint, columns, how)
    return df
