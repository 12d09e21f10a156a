"""Enrich position reports into snapshot rows with airline, model, actual times, continents and trip distance."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import DESTINATION, HERE, ORIGIN, route_distance
from skytally.functions.text import empty_to_null
from skytally.functions.times import epoch_to_timestamp
from skytally.operators.details import join_details
from skytally.operators.lookups import (
    airline_dimension,
    airport_dimension,
    join_airlines,
    join_airports,
    with_route_codes,
)
from skytally.operators.zones import join_zones, limit_per_zone
from skytally.schemas import SNAPSHOT_COLUMNS


@dataclass(frozen=True)
class Lookups:
    """Dimension tables used for enrichment, as returned by ``airport_dimension`` and ``airline_dimension``."""

    airports: DataFrame
    airlines: DataFrame

    @classmethod
    def build(
        cls, airports: DataFrame, countries: DataFrame, airlines: DataFrame
    ) -> "Lookups":
        """Build both dimensions from the airport documents, the country table and the airline list."""
        return cls(airport_dimension(airports, countries), airline_dimension(airlines))


def blank_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.withColumns(
        {name: empty_to_null(name) for name, dtype in df.dtypes if dtype == "string"}
    )


def assemble_snapshot(joined_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive and select the snapshot columns, followed by ``run_at`` and ``keep``, after all lookups are joined."""
    derived_df = joined_df.withColumns(
        {
            "flightid": F.col("id"),
            "distance": route_distance(HERE, ORIGIN, DESTINATION),
            **{
                name: epoch_to_timestamp(name) for name in ("time", "depart", "arrival")
            },
        }
    )
    return blank_to_null(derived_df.select(*SNAPSHOT_COLUMNS, "run_at", *keep))


def enrich_zoned_positions(
    zoned_df: DataFrame, details: DataFrame, lookups: Lookups, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one snapshot row per position. The input must have ``zonename``; unmatched lookups yield null.

    Details are joined first, while rows are narrowest, because that is the only join that shuffles the positions.
    """
    with_details_df = with_route_codes(join_details(zoned_df, details))
    airports = lookups.airports.filter(F.col("iata") != "")
    with_airports_df = join_airports(
        with_details_df, airports, ["latitude", "longitude", "continent"]
    )
    return assemble_snapshot(join_airlines(with_airports_df, lookups.airlines), keep)


def enrich_flights(
    positions: DataFrame,
    zones: DataFrame,
    details: DataFrame,
    lookups: Lookups,
    cap: int | None = None,
) -> DataFrame:
    """Return one snapshot row per position and containing zone, optionally limited to ``cap`` per zone and run."""
    zoned_df = join_zones(positions, zones)
    return enrich_zoned_positions(
        zoned_df if cap is None else limit_per_zone(zoned_df, cap), details, lookups
    )
