"""Entry points that train and apply the models on the tables in a data directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skytally.models import centres, corridors, durations, forecast, imputation
from skytally.operators.clean import clean_flights
from skytally.operators.lookups import airport_dimension
from skytally.sources.tables import read_table, read_tables

# Default cutoffs between training and prediction data, for the stored history and the ingested feed.
HISTORY_CUTOFF = datetime(2024, 1, 15, tzinfo=UTC)
FEED_CUTOFF = datetime(2024, 2, 1, tzinfo=UTC)

_TRIP_TABLES = ("positions", "flight_details", "airports")


def fit_duration_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a base duration and a time per kilometre for each aircraft model."""
    return durations.fit_duration_by_model(*read_tables(spark, data_dir, *_TRIP_TABLES))


def predict_arrival_times(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """The predicted time until landing of flights in progress."""
    return durations.predict_arrival_times(
        *read_tables(spark, data_dir, *_TRIP_TABLES), cutoff
    )


def impute_manufacturer(
    spark: SparkSession, data_dir: str, cutoff: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Impute the manufacturer for flights with no aircraft model."""
    return imputation.impute_manufacturer(
        clean_flights(read_table(spark, data_dir, "snapshots")), cutoff
    )


def impute_destination_continent(
    spark: SparkSession, data_dir: str, cutoff: datetime = FEED_CUTOFF
) -> DataFrame:
    """Predict each flight's destination continent, whether or not its destination is known."""
    positions, airports, countries = read_tables(
        spark, data_dir, "positions", "airports", "countries"
    )
    return imputation.impute_destination_continent(
        positions, airport_dimension(airports, countries), cutoff
    )


def learn_traffic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nine cluster centres of airborne traffic as candidates for better fetch zones."""
    return centres.learn_traffic_zones(
        *read_tables(spark, data_dir, "positions", "zones")
    )


def forecast_zone_traffic(
    spark: SparkSession, data_dir: str, start: datetime = HISTORY_CUTOFF
) -> DataFrame:
    """Forecast one week of observation counts per zone and two-hour slot."""
    return forecast.forecast_zone_traffic(
        clean_flights(read_table(spark, data_dir, "snapshots")), start
    )


def unusual_flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score flights by their deviation from the route's baseline corridor and pace."""
    return corridors.unusual_flight_tracks(*read_tables(spark, data_dir, *_TRIP_TABLES))
