"""Linear models of flight duration as a function of distance."""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.geo import DESTINATION, HERE, great_circle_km, is_located
from skytally.functions.times import HOUR, as_utc
from skytally.operators.clean import is_airborne
from skytally.operators.details import latest_facts
from skytally.operators.joins import join_skewed
from skytally.operators.lookups import join_airport, with_route_codes
from skytally.operators.routes import completed_trips, with_route_length

_OBSERVATION_COLUMNS = ("id", "time", "latitude", "longitude", "destination")


class DurationModel(NamedTuple):
    """Linear duration model: a base time plus a time per kilometre. The defaults describe an airliner at 850 km/h."""

    base_seconds: float = 900.0
    seconds_per_km: float = HOUR / 850

    def seconds(self, km: Column) -> Column:
        """Predict the seconds needed to fly ``km``, clamped to a minimum of zero."""
        return F.greatest(km * self.seconds_per_km + self.base_seconds, F.lit(0.0))


def fit_duration_by_model(
    positions: DataFrame,
    details: DataFrame,
    airports: DataFrame,
    min_examples: int = 10,
    min_span_km: float = 1.0,
) -> DataFrame:
    """Fit a least-squares regression of trip duration on route length for each aircraft model.

    A model needs at least ``min_examples`` trips, with route lengths spanning more than ``min_span_km``.
    """
    trips = with_route_length(
        completed_trips(positions, details, airports), airports
    ).filter(F.isnotnull("model"))
    regr_columns = ("seconds", "direct_km")
    residual_sum_squares = F.regr_syy(*regr_columns) - F.regr_slope(
        *regr_columns
    ) * F.regr_sxy(*regr_columns)
    fitted = trips.groupBy("model").agg(
        F.count("*").alias("example_count"),
        F.regr_intercept(*regr_columns).alias("base_seconds"),
        F.regr_slope(*regr_columns).alias("seconds_per_km"),
        F.sqrt(F.greatest(residual_sum_squares, F.lit(0.0)) / F.count("*")).alias(
            "rmse_seconds"
        ),
        (F.max("direct_km") - F.min("direct_km")).alias("span_km"),
    )
    return fitted.filter(
        (F.col("example_count") >= min_examples) & (F.col("span_km") > min_span_km)
    ).drop("span_km")


def _build_observations(
    positions: DataFrame, details: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return distinct airborne positions with ``remaining_km`` and, if the flight arrived later, ``label_seconds``."""
    airborne = with_route_codes(positions).filter(
        is_airborne() & F.isnotnull("time") & is_located()
    )
    arrivals = latest_facts(details.filter(F.isnotnull("time.real.arrival")))
    labelled = join_skewed(
        airborne.select(*_OBSERVATION_COLUMNS).distinct(), arrivals, ["id"]
    )
    coordinates = ["latitude", "longitude"]
    remaining_seconds = F.try_subtract("arrival", "time")
    return join_airport(
        labelled,
        airports.dropna(subset=coordinates),
        "destination",
        coordinates,
        "inner",
    ).select(
        *_OBSERVATION_COLUMNS,
        F.when(remaining_seconds > 0, remaining_seconds).alias("label_seconds"),
        great_circle_km(HERE, DESTINATION).alias("remaining_km"),
    )


def fit_duration_model(
    positions: DataFrame, details: DataFrame, airports: DataFrame
) -> DurationModel:
    """Fit a linear model of time to arrival against remaining distance.

    The fit uses the medians of distance bins, for robustness to bad coordinates and timestamps from other legs.
    Inputs are rounded to whole kilometres and minutes to bound the cardinality of the median aggregation.
    """
    distance_bins = (
        _build_observations(positions, details, airports)
        .dropna(subset=["label_seconds", "remaining_km"])
        .groupBy(F.floor(F.sqrt("remaining_km") / 5))
        .agg(
            F.count("*").alias("weight"),
            F.median(F.rint("remaining_km")).alias("km"),
            (F.median(F.rint(F.col("label_seconds") / 60)) * 60).alias("seconds"),
        )
    )
    moments = (
        f"sum(weight * {term}) / sum(weight)"
        for term in ("km", "seconds", "km * km", "km * seconds")
    )
    mean_km, mean_seconds, mean_km_squared, mean_product = distance_bins.selectExpr(
        *moments
    ).first()
    if mean_km is None:
        return DurationModel()
    variance = mean_km_squared - mean_km * mean_km
    slope = (
        (mean_product - mean_km * mean_seconds) / variance
        if variance > 1
        else DurationModel().seconds_per_km
    )
    return DurationModel(mean_seconds - slope * mean_km, slope)


def predict_arrival_times(
    positions: DataFrame, details: DataFrame, airports: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on runs before ``cutoff`` and predict seconds to arrival for airborne positions in the remaining runs."""
    is_training = F.col("run_at") < as_utc(cutoff)
    model = fit_duration_model(
        positions.filter(is_training), details.filter(is_training), airports
    )
    observations = _build_observations(
        positions.filter(~is_training), details, airports
    )
    return observations.select(
        *_OBSERVATION_COLUMNS,
        "label_seconds",
        model.seconds(F.col("remaining_km")).alias("predicted_seconds"),
    )
