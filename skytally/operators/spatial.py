"""A global grid index that turns a radius search into an equi-join on grid cells."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import KM_PER_DEGREE, CoordinateColumns

CELL_COLUMNS = ("band", "sector")


@dataclass(frozen=True)
class Grid:
    """A grid of latitude bands split into longitude sectors, with cells about ``cell_km`` wide at every latitude."""

    cell_km: float

    def with_cell(self, df: DataFrame, point: CoordinateColumns) -> DataFrame:
        """Add the ``CELL_COLUMNS`` of the cell containing each point."""
        banded_df = self._with_sector_count(
            df.withColumn("band", self._band(point.latitude))
        )
        return banded_df.withColumn(
            "sector", F.pmod(self._sector(point.longitude), "sectors")
        ).drop("sectors")

    def with_cells_around(
        self, df: DataFrame, point: CoordinateColumns, radius_km: float
    ) -> DataFrame:
        """Explode each row into one row per cell that may contain a location within ``radius_km`` of ``point``."""
        radius_deg = radius_km / KM_PER_DEGREE + 1e-7
        covers_pole = F.abs(point.latitude) >= 90 - radius_deg
        half_width = F.when(covers_pole, 180.0).otherwise(
            F.degrees(
                F.asin(
                    F.least(
                        math.sin(math.radians(radius_deg))
                        / F.cos(F.radians(point.latitude)),
                        F.lit(1.0),
                    )
                )
            )
        )
        bands = F.sequence(
            self._band(point.latitude - radius_deg),
            self._band(point.latitude + radius_deg),
        )
        west_sector = self._sector(point.longitude - half_width)
        east_sector = F.least(
            self._sector(point.longitude + half_width),
            west_sector + F.col("sectors") - 1,
        )
        return (
            self._with_sector_count(df.withColumn("band", F.explode(bands)))
            .withColumn("sector", F.explode(F.sequence(west_sector, east_sector)))
            .withColumn("sector", F.pmod("sector", "sectors"))
            .drop("sectors")
        )

    @property
    def _cell_degrees(self) -> float:
        return self.cell_km / KM_PER_DEGREE

    def _band(self, latitude: Column) -> Column:
        return F.floor(latitude / self._cell_degrees)

    def _with_sector_count(self, banded_df: DataFrame) -> DataFrame:
        mid_latitude = F.radians((F.col("band") + 0.5) * self._cell_degrees)
        return banded_df.withColumn(
            "sectors",
            F.greatest(
                F.floor(F.cos(mid_latitude) * (360 / self._cell_degrees)), F.lit(1)
            ),
        )

    @staticmethod
    def _sector(longitude: Column) -> Column:
        return F.floor(longitude / 360 * F.col("sectors"))
