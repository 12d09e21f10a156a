"""Entry points that run the traffic reports against the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.operators import answers
from skytally.operators.clean import clean_flights, is_airborne
from skytally.sources.tables import read_table
from skytally.sources.workspace import new_folder
from skytally.traffic import breakdowns, questions, sketches, trends


def _load_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_flights(read_table(spark, data_dir, "snapshots"))


def _with_active_only_flag(flights: DataFrame) -> DataFrame:
    """Emit all rows with ``active_only`` false and airborne rows again with true, so both variants share one scan."""
    exploded = flights.withColumn("active_only", F.expr("explode(array(false, true))"))
    return exploded.filter(~F.col("active_only") | is_airborne())


def busiest_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The airline with the most flights in progress."""
    return questions.busiest_airline(_load_clean_flights(spark, data_dir))


def regional_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the airlines with the most flights within each continent, with and without aircraft on the ground."""
    return questions.regional_leaders(
        _with_active_only_flag(_load_clean_flights(spark, data_dir)), by=["active_only"]
    )


def longest_active_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the longest active flight by duration and by distance."""
    return questions.longest_active_flight(_load_clean_flights(spark, data_dir))


def mean_distance_by_continent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean flight distance by origin continent and by destination continent."""
    return questions.mean_distance_by_continent(_load_clean_flights(spark, data_dir))


def top_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manufacturer with the most flights, with and without aircraft on the ground."""
    return questions.top_manufacturer(
        _with_active_only_flag(_load_clean_flights(spark, data_dir)), by=["active_only"]
    )


def count_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The league table of airlines by flights in progress."""
    return questions.count_by_airline(_load_clean_flights(spark, data_dir))


def regional_airline_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all airlines within each continent by regional flight count."""
    return questions.rank_in_continent(
        questions.count_regional(_load_clean_flights(spark, data_dir))
    )


def count_by_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each difference of departure and arrival occurs among flights in progress."""
    return questions.count_by_duration(_load_clean_flights(spark, data_dir))


def count_by_manufacturer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank aircraft manufacturers by flight count."""
    return questions.count_by_manufacturer(_load_clean_flights(spark, data_dir))


def headline_column_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column-wise maxima that legacy reports used as headlines, alongside the actual counts."""
    return questions.headline_column_maxima(_load_clean_flights(spark, data_dir))


def answers_by_distinct_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five answers, counting each flight once regardless of how many observations it has."""
    return answers.answers_by_distinct_flight(_load_clean_flights(spark, data_dir))


def zone_traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic by zone and day, with month and zone subtotals and a grand total."""
    return breakdowns.zone_traffic_rollup(_load_clean_flights(spark, data_dir))


def continent_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic and mean flight distance for each origin-destination continent pair."""
    return breakdowns.continent_flow_matrix(_load_clean_flights(spark, data_dir))


def airline_fleet_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each manufacturer's share of flights per airline."""
    return breakdowns.airline_fleet_mix(_load_clean_flights(spark, data_dir))


def airline_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airline's daily rank and seven-day share of airborne traffic."""
    return trends.airline_share_trend(_load_clean_flights(spark, data_dir))


def zone_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each zone's traffic per two-hour window against the same hours of the preceding week."""
    return trends.zone_traffic_anomalies(_load_clean_flights(spark, data_dir))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flight counts per zone and period from stored daily sketches."""
    path = new_folder(spark, "daily-sketches")
    sketches.store_daily_sketches(_load_clean_flights(spark, data_dir), path)
    return sketches.estimate_distinct_flights(spark, path)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate flight distance percentiles per origin continent."""
    return sketches.distance_quantiles(_load_clean_flights(spark, data_dir))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: airline and route combinations that account for at least 0.1% of the feed."""
    return sketches.heavy_routes(read_table(spark, data_dir, "positions"))


def approx_shared_zone_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of flights shared by each pair of zones."""
    return sketches.shared_zone_flights(read_table(spark, data_dir, "snapshots"))
