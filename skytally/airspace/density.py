"""Density grids and hotspot detection for airborne traffic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.geo import is_located
from skytally.operators.clean import is_airborne
from skytally.operators.graph import connected_components
from skytally.sources.workspace import materialize_and_measure

_CELL_COLUMNS = ("cell_lat", "cell_lon")


def _assign_grid_cells(positions: DataFrame) -> DataFrame:
    cell_coords = (F.floor(name).cast("int") for name in ("latitude", "longitude"))
    return (
        positions.filter(is_airborne() & is_located())
        .select("id", *cell_coords)
        .toDF("id", *_CELL_COLUMNS)
    )


def traffic_density_grid(
    positions: DataFrame, cell_degrees: Sequence[int] = (1, 5, 20)
) -> DataFrame:
    """Count airborne positions and distinct flights per grid cell, keyed by cell size and south-west corner."""
    return (
        _assign_grid_cells(positions)
        .withColumn("cell_degrees", F.explode(F.lit(list(cell_degrees))))
        .withColumns(
            {name: F.col(name) - F.pmod(name, "cell_degrees") for name in _CELL_COLUMNS}
        )
        .groupBy("cell_degrees", *_CELL_COLUMNS)
        .agg(
            F.count("*").alias("position_count"),
            F.count_distinct("id").alias("flight_count"),
        )
    )


def _cell_id(lat_offset: int = 0, lon_offset: int = 0) -> Column:
    """Return the row-major id of a cell, or of its neighbour at the given offsets, wrapping at the antimeridian."""
    return (F.col("cell_lat") + lat_offset) * 360 + F.pmod(
        F.col("cell_lon") + (180 + lon_offset), 360
    )


def traffic_hotspots(positions: DataFrame, density_factor: float = 3) -> DataFrame:
    """Cluster adjacent one-degree cells that have at least ``density_factor`` times the mean traffic.

    The first aggregation leaves one row per cell, so later steps are bounded by grid size rather than traffic volume.
    """
    wrapped = _assign_grid_cells(positions).withColumn(
        "cell_lon", F.pmod(F.col("cell_lon") + 180, 360) - 180
    )
    cells, metrics = materialize_and_measure(
        wrapped.groupBy(*_CELL_COLUMNS).agg(F.count("*").alias("position_count")),
        "map-cells",
        cells=F.count("*"),
        positions=F.sum("position_count"),
    )
    is_dense = F.col("position_count") * metrics["cells"] >= density_factor * (
        metrics["positions"] or 0
    )
    dense = cells.filter(is_dense).withColumn("node", _cell_id())
    neighbours = F.array(
        _cell_id(0, 1), _cell_id(1, -1), _cell_id(1, 0), _cell_id(1, 1)
    )
    edges = dense.select("node", F.explode(neighbours).alias("other")).join(
        dense.select("node").toDF("other"), "other"
    )

    hotspot_window = Window.partitionBy(F.coalesce("component", "node"))
    first_cell = F.min(F.struct(*_CELL_COLUMNS)).over(hotspot_window)
    return dense.join(connected_components(edges), "node", "left").select(
        *_CELL_COLUMNS,
        "position_count",
        first_cell["cell_lat"].alias("hotspot_lat"),
        first_cell["cell_lon"].alias("hotspot_lon"),
        F.count("*").over(hotspot_window).alias("hotspot_cells"),
        F.sum("position_count").over(hotspot_window).alias("hotspot_positions"),
    )
