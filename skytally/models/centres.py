"""Find the centres of airborne traffic with spherical k-means."""

import logging
import math
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import EARTH_RADIUS_KM, HERE, is_located, unit_vector
from skytally.operators.clean import is_airborne
from skytally.sources.tables import literal_table
from skytally.sources.workspace import materialize_and_measure

log = logging.getLogger(__name__)

Vector = tuple[float, float, float]

_AXES = ("x", "y", "z")
_RESULT_SCHEMA = "cluster int, latitude double, longitude double, position_count bigint, mean_km double"
# Coordinates within one centimetre are treated as equal. This exceeds the floating-point error of a mean.
_DUPLICATE_TOLERANCE_KM = 1e-5


class _Cluster(NamedTuple):
    centre: Vector
    mean: Vector
    size: int
    total_km: float

    def is_settled(self, tolerance_km: float) -> bool:
        """Return whether the centre has converged to the mean, within both ``tolerance_km`` and 5% of the spread."""
        shift_km = math.dist(self.centre, self.mean) * EARTH_RADIUS_KM
        return (
            shift_km
            <= min(tolerance_km, 0.05 * self.total_km / self.size)
            + _DUPLICATE_TOLERANCE_KM
        )


def _normalize(vector: Vector, default: Vector = (1.0, 0.0, 0.0)) -> Vector:
    norm = math.hypot(*vector)
    return tuple(float(component) / norm for component in vector) if norm else default


def _to_lat_lon(vector: Vector) -> tuple[float, float]:
    x, y, z = vector
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def _deduplicate_centres(centres: list[Vector]) -> list[Vector]:
    return [
        centre
        for index, centre in enumerate(centres)
        if all(
            math.dist(centre, earlier) * EARTH_RADIUS_KM > _DUPLICATE_TOLERANCE_KM
            for earlier in centres[:index]
        )
    ]


def _assign_nearest_centre(points: DataFrame, centres: list[Vector]) -> DataFrame:
    """Return each point with the ``index`` of its nearest centre and the great-circle distance to it in ``km``."""
    candidates = (
        F.expr(
            f"struct(pow(x - {x}d, 2) + pow(y - {y}d, 2) + pow(z - {z}d, 2) as chord_squared, {index} as index)"
        )
        for index, (x, y, z) in enumerate(centres)
    )
    km = F.expr("asin(least(sqrt(nearest.chord_squared) / 2, 1))") * (
        2 * EARTH_RADIUS_KM
    )
    return points.withColumn("nearest", F.array_min(F.array(*candidates))).select(
        *_AXES, "nearest.index", km.alias("km")
    )


def _compute_clusters(points: DataFrame, centres: list[Vector]) -> list[_Cluster]:
    """Assign points to centres in a single pass and return the non-empty clusters, ordered from south to north."""
    centres = sorted(_deduplicate_centres(centres), key=_to_lat_lon)
    sums = (
        _assign_nearest_centre(points, centres)
        .groupBy("index")
        .agg(F.count("*"), F.sum("km"), *map(F.sum, _AXES))
    )
    return [
        _Cluster(centres[index], _normalize(vector_sum, centres[index]), size, total_km)
        for index, size, total_km, *vector_sum in sorted(sums.collect())
    ]


def _refine_clusters(
    points: DataFrame, clusters: list[_Cluster], k: int, tolerance_km: float
) -> list[_Cluster]:
    """Run Lloyd's algorithm to convergence, adding a centre at the farthest point while there are fewer than ``k``."""
    while True:
        centres = [cluster.mean for cluster in clusters]
        if len(centres) < k:
            farthest = (
                _assign_nearest_centre(points, centres)
                .orderBy(F.desc("km"), *_AXES)
                .first()
            )
            if farthest.km > _DUPLICATE_TOLERANCE_KM:
                centres.append(farthest[:3])
        if len(centres) == len(clusters) and all(
            cluster.is_settled(tolerance_km) for cluster in clusters
        ):
            return clusters
        clusters = _compute_clusters(points, centres)


def _initialize_centres(points: DataFrame, k: int, seed: int) -> list[Vector]:
    """Cluster traffic-weighted one-degree grid cells, so that refinement needs only a pass or two over all points."""
    by_cell = points.groupBy(
        F.floor("latitude").alias("row"), F.floor("longitude").alias("column")
    )
    cell_stats = by_cell.agg(
        F.count("*").alias("weight"), F.array(*map(F.avg, _AXES)).alias("mean")
    )
    cells, metrics = materialize_and_measure(
        cell_stats, "map-cells", cells=F.count("*")
    )
    if not metrics["cells"]:
        return []
    # Spark's KMeans requires k >= 2. A single centre converges to the global mean from any starting point.
    k_means = KMeans(
        k=max(k, 2),
        seed=seed,
        maxIter=40,
        tol=1e-6,
        distanceMeasure="cosine",
        weightCol="weight",
    )
    model = k_means.fit(
        cells.select("weight", array_to_vector("mean").alias("features"))
    )
    return [_normalize(centre) for centre in model.clusterCenters()[:k]]


def _box_midpoints(zones: DataFrame) -> list[Vector]:
    midpoints = zones.selectExpr(
        "(lat_min + lat_max) / 2 as latitude",
        "(lon_min + lon_max + if(lon_min > lon_max, 360, 0)) / 2 as longitude",
    )
    return [
        tuple(row) for row in midpoints.select(*unit_vector(HERE).values()).collect()
    ]


def learn_traffic_zones(
    positions: DataFrame,
    zones: DataFrame,
    k: int = 9,
    tolerance_km: float = 50.0,
    seed: int = 7,
) -> DataFrame:
    """Return ``k`` centres of airborne traffic, each with its position count and mean distance to those positions.

    The midpoints of all existing zones are the baseline. If they give a lower total distance than the learned centres,
    clustering restarts from the busiest of them. A baseline with more than ``k`` zones may still do better, in which
    case a warning is logged.
    """

    def total_km(clusters: list[_Cluster]) -> float:
        return sum(cluster.total_km for cluster in clusters)

    points = positions.filter(is_airborne() & is_located()).withColumns(
        unit_vector(HERE)
    )
    learned = []
    if initial_centres := _initialize_centres(points, k, seed):
        learned = _refine_clusters(
            points, _compute_clusters(points, initial_centres), k, tolerance_km
        )
        baseline = _compute_clusters(points, _box_midpoints(zones) or initial_centres)
        if total_km(baseline) < total_km(learned):
            busiest = [
                cluster.centre
                for cluster in sorted(baseline, key=lambda cluster: -cluster.size)[:k]
            ]
            learned = min(
                learned,
                _refine_clusters(
                    points, _compute_clusters(points, busiest), k, tolerance_km
                ),
                key=total_km,
            )
        if total_km(baseline) + _DUPLICATE_TOLERANCE_KM < total_km(learned):
            log.warning(
                "%d learned centres serve the traffic worse than today's %d zones.",
                len(learned),
                len(baseline),
            )
    rows = [
        (
            cluster_id,
            *_to_lat_lon(cluster.centre),
            cluster.size,
            cluster.total_km / cluster.size,
        )
        for cluster_id, cluster in enumerate(learned, start=1)
    ]
    return literal_table(positions.sparkSession, rows, _RESULT_SCHEMA)
