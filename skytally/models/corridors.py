"""Detect anomalous flights by comparing their tracks with each route's baseline corridor and pace."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import (
    DESTINATION,
    HERE,
    ORIGIN,
    cross_track_km,
    great_circle_km,
    is_located,
)
from skytally.models.durations import DurationModel
from skytally.operators.clean import is_airborne
from skytally.operators.details import latest_facts
from skytally.operators.joins import join_skewed
from skytally.operators.lookups import ROUTE_ENDS, with_route_codes
from skytally.operators.routes import filter_routed_positions, with_route_length
from skytally.sources.workspace import materialize

STAGES = 4
# Floor on each metric's standard deviation, so that small deviations on low-variance routes are not flagged.
MIN_STDDEV = {"offset_km": 10.0, "delay_seconds": 180.0}
_IQR_IN_SIGMAS = 1.349


def _compute_track_metrics(
    positions: DataFrame, details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Compute the trip ``stage``, ``offset_km`` from the direct route and ``delay_seconds`` per airborne position."""
    airborne = with_route_codes(positions).filter(is_airborne() & is_located())
    points = airborne.select(
        "id", *ROUTE_ENDS, "time", "latitude", "longitude"
    ).distinct()
    flown, remaining, direct, cross_track = map(
        F.col, ("flown", "remaining", "direct_km", "sideways")
    )
    progress = F.coalesce(F.try_divide(flown, flown + remaining), F.lit(0.5))
    # Behind the origin or past the destination, the nearest point of the route is that airport.
    is_beyond_endpoints = (direct == 0) | (
        F.greatest(flown, remaining) > F.hypot(direct, cross_track)
    )
    sign = F.when(cross_track < 0, -1).otherwise(1)
    elapsed = F.try_subtract("time", "depart")
    return (
        with_route_length(join_skewed(points, latest_facts(details), ["id"]), airports)
        .withColumns(
            {
                "flown": great_circle_km(ORIGIN, HERE),
                "remaining": great_circle_km(HERE, DESTINATION),
                "sideways": cross_track_km(HERE, ORIGIN, DESTINATION),
            }
        )
        .select(
            "id",
            *ROUTE_ENDS,
            F.floor(F.log2(F.greatest(direct, F.lit(1.0)))).alias("length_class"),
            F.least(F.floor(progress * STAGES), F.lit(STAGES - 1)).alias("stage"),
            F.when(is_beyond_endpoints, F.least(flown, remaining) * sign)
            .otherwise(cross_track)
            .alias("offset_km"),
            F.when(
                elapsed >= 0, elapsed - DurationModel().seconds(progress * direct)
            ).alias("delay_seconds"),
        )
    )


def _norms(
    points: DataFrame, keys: list[str], prefix: str, min_flights: int
) -> DataFrame:
    """Compute each group's baseline quartiles as ``<prefix>_<metric>``.

    Quartiles are null unless at least ``min_flights`` flights have the metric. Metrics are averaged per flight first,
    so every flight has equal weight regardless of how often it reported.
    """
    flight_means = points.groupBy(*keys, "id").agg(
        *(F.avg(metric).alias(metric) for metric in MIN_STDDEV)
    )
    quartiles = (
        F.when(
            F.count(metric) >= min_flights,
            F.percentile_approx(metric, [0.25, 0.5, 0.75], 1000),
        ).alias(f"{prefix}_{metric}")
        for metric in MIN_STDDEV
    )
    return materialize(flight_means.groupBy(*keys).agg(*quartiles), f"{prefix}-norms")


def _deviation(metric: str) -> Column:
    """Return a struct of a position's absolute robust z-score and its signed difference from the baseline median."""
    quartiles = F.coalesce(f"route_{metric}", f"peer_{metric}")
    stddev = F.greatest(
        (quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS, F.lit(MIN_STDDEV[metric])
    )
    difference = F.col(metric) - quartiles[1]
    return F.struct(
        (F.abs(difference) / stddev).alias("score"), difference.alias("difference")
    )


def unusual_flight_tracks(
    positions: DataFrame,
    details: DataFrame,
    airports: DataFrame,
    min_flights: int = 12,
    threshold: float = 5.0,
) -> DataFrame:
    """Score every flight on a route by its largest deviation from the baseline corridor and pace.

    Baselines are computed for each quarter of each route, using medians for robustness to outliers. A route with
    fewer than ``min_flights`` falls back to the baseline of all routes of similar length. ``score`` is in standard
    deviations; at or above ``threshold``, ``finding`` is ``off_corridor``, ``behind_pace`` or ``ahead_of_pace``.
    A flight is ``unscored`` if its airports lack coordinates or it has no airborne position with coordinates.
    """
    points = materialize(
        _compute_track_metrics(positions, details, airports), "route-points"
    )
    route_keys = [*ROUTE_ENDS, "stage"]
    peer_keys = ["length_class", "stage"]
    flight_scores = (
        points.join(_norms(points, route_keys, "route", min_flights), route_keys)
        .join(_norms(points, peer_keys, "peer", 1), peer_keys)
        .withColumns(
            {"corridor": _deviation("offset_km"), "pace": _deviation("delay_seconds")}
        )
        .groupBy("id", *ROUTE_ENDS)
        .agg(
            F.count("*").alias("point_count"),
            F.max("corridor").alias("corridor"),
            F.max("pace").alias("pace"),
        )
    )
    finding = (
        F.when(F.col("corridor.score") >= threshold, "off_corridor")
        .when(
            (F.col("pace.score") >= threshold) & (F.col("pace.difference") > 0),
            "behind_pace",
        )
        .when(F.col("pace.score") >= threshold, "ahead_of_pace")
        .when(F.isnotnull("point_count"), "usual")
        .otherwise("unscored")
    )
    routed_flights = (
        filter_routed_positions(positions, airports)
        .select("id", *ROUTE_ENDS)
        .distinct()
    )
    return flight_scores.join(routed_flights, routed_flights.columns, "full").select(
        "id",
        *ROUTE_ENDS,
        F.coalesce("point_count", F.lit(0)).alias("point_count"),
        F.abs("corridor.difference").alias("off_corridor_km"),
        F.col("pace.difference").alias("behind_seconds"),
        F.greatest("corridor.score", "pace.score").alias("score"),
        finding.alias("finding"),
    )
