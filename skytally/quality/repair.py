"""Repair the airline and airport codes in positions before enrichment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.operators.joins import broadcast_if_small
from skytally.operators.lookups import PLACEHOLDER_CODES
from skytally.sources.workspace import materialize


def _is_blank(code: str) -> Column:
    return F.isnull(code) | F.col(code).isin("", *PLACEHOLDER_CODES)


def _with_canonical_code(
    positions: DataFrame, code: str, lookup: DataFrame
) -> DataFrame:
    """Add ``listed_<code>``: the raw code if found in ``lookup``, else the normalized code if found, else null."""
    variants = lookup.toDF("listed").groupBy(F.upper(F.trim("listed")).alias("tidied"))
    variants = broadcast_if_small(
        variants.agg(F.collect_set("listed").alias("spellings"))
    )
    matches = (
        F.when(F.array_contains("spellings", value), value)
        for value in (F.col(code), F.col("tidied"))
    )
    joined = positions.join(variants, F.upper(F.trim(code)) == F.col("tidied"), "left")
    return joined.withColumn(f"listed_{code}", F.coalesce(*matches)).drop(
        "tidied", "spellings"
    )


def repair_position_codes(
    positions: DataFrame, airports: DataFrame, airlines: DataFrame
) -> DataFrame:
    """Return all positions with their three codes repaired where unambiguous, plus a ``repairs`` count.

    A code missing from its lookup table is replaced by its trimmed, uppercase form if that form matches. A blank or
    placeholder code is filled in from the flight's other reports if they contain exactly one distinct known code.
    Only flights with a blank or placeholder code are joined back.
    """
    lookups = {
        "airline_icao": airlines.select("icao"),
        "origin_airport_iata": airports.select("iata"),
        "destination_airport_iata": airports.select("iata"),
    }
    resolved = positions
    fill_aggs = []
    repaired_cols = {}
    for code, lookup in lookups.items():
        resolved = _with_canonical_code(resolved, code, lookup)
        min_code = F.min(f"listed_{code}")
        fill_aggs.append(
            F.when(min_code == F.max(f"listed_{code}"), min_code).alias(
                f"agreed_{code}"
            )
        )
        repaired_cols[code] = F.coalesce(
            f"listed_{code}", F.when(_is_blank(code), F.col(f"agreed_{code}")), code
        )

    flights = resolved.groupBy("id").agg(
        *fill_aggs, F.max(F.greatest(*map(_is_blank, lookups))).alias("has_gap")
    )
    fill_values = broadcast_if_small(
        materialize(flights.filter("has_gap"), "agreed-codes")
    )
    repair_count = sum(
        (~value.eqNullSafe(F.col(code))).cast("int")
        for code, value in repaired_cols.items()
    )
    joined = resolved.join(fill_values, "id", "left").withColumn(
        "repairs", repair_count
    )
    return joined.withColumns(repaired_cols).select(*positions.columns, "repairs")
