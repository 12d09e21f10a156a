"""Spatial join of positions to zone bounding boxes.

Each bounding box is indexed by the ten-degree grid cells it intersects. Positions are joined on their grid cell, which
is a hash join regardless of the number of zones, and are then tested only against that cell's few candidate boxes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import is_located
from skytally.operators.joins import broadcast_if_small
from skytally.operators.ranking import top_per_group
from skytally.schemas import REPORT_COLUMNS

# Maximum number of flights returned by one zone fetch when the cap is enabled.
FETCH_CAP = 10

_CELL_EXPRS = {
    "cell_row": "floor(latitude / 10)",
    "cell_column": "floor(longitude / 10)",
}
_CELL_COUNT = 19 * 37
_INTERSECTS_CELL = """
    cell_row between floor(lat_min / 10) and floor(lat_max / 10) and if(
        lon_min > lon_max,
        cell_column >= floor(lon_min / 10) or cell_column <= floor(lon_max / 10),
        cell_column between floor(lon_min / 10) and floor(lon_max / 10))
"""
_CONTAINS_POSITION = """
    latitude between box.lat_min and box.lat_max and if(
        box.lon_min > box.lon_max,
        longitude >= box.lon_min or longitude <= box.lon_max,
        longitude between box.lon_min and box.lon_max)
"""


def _boxes_by_cell(zones: DataFrame) -> DataFrame:
    return (
        zones.selectExpr("*", "explode(sequence(-9, 9)) as cell_row")
        .selectExpr("*", "explode(sequence(-18, 18)) as cell_column")
        .filter(_INTERSECTS_CELL)
        .selectExpr(
            *_CELL_EXPRS, "struct(zonename, lat_min, lat_max, lon_min, lon_max) as box"
        )
    )


def _with_cell(positions: DataFrame) -> DataFrame:
    return positions.withColumns(
        {name: F.expr(f"try_cast({expr} as int)") for name, expr in _CELL_EXPRS.items()}
    )


def join_zones(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zonename``, returning one row per position and containing zone. Supports streaming DataFrames.

    Bounds are inclusive. A box whose ``lon_min`` exceeds its ``lon_max`` crosses the antimeridian.
    """
    boxes = broadcast_if_small(_boxes_by_cell(zones), copies=_CELL_COUNT)
    candidates = _with_cell(positions.filter(is_located())).join(
        boxes, list(_CELL_EXPRS)
    )
    return (
        candidates.filter(_CONTAINS_POSITION)
        .withColumn("zonename", F.col("box.zonename"))
        .drop("box", *_CELL_EXPRS)
    )


def with_zone_list(positions: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``zonenames``, a sorted and possibly empty array of the zones that contain each position."""
    boxes = (
        _boxes_by_cell(zones)
        .groupBy(*_CELL_EXPRS)
        .agg(F.sort_array(F.collect_list("box")).alias("boxes"))
    )
    names = F.coalesce(
        F.when(
            is_located(), F.expr(f"filter(boxes, box -> {_CONTAINS_POSITION}).zonename")
        ),
        F.array(),
    )
    candidates = _with_cell(positions).join(
        broadcast_if_small(boxes, copies=_CELL_COUNT), list(_CELL_EXPRS), "left"
    )
    return candidates.withColumn("zonenames", names).drop("boxes", *_CELL_EXPRS)


def tag_zone(positions: DataFrame, zonename: str) -> DataFrame:
    """Add ``zonename`` to positions that were fetched for one known zone."""
    return positions.withColumn("zonename", F.lit(zonename))


def limit_per_zone(positions: DataFrame, cap: int = FETCH_CAP) -> DataFrame:
    """Apply the fetch cap: keep the latest ``cap`` rows per run and zone, with their rank in ``place``.

    Ties are broken by id and then by the other report columns, so the result is deterministic across task retries.
    """
    tiebreakers = [
        name for name in REPORT_COLUMNS if name != "time" and name in positions.columns
    ]
    return top_per_group(
        positions,
        ["run_at", "zonename"],
        [F.desc_nulls_last("time"), *tiebreakers],
        cap,
    )
