"""Airspace queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.airspace import density, proximity, tracks
from skytally.operators.clean import clean_flights
from skytally.sources.tables import read_table, read_tables


def flight_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each flight's time span, observed track length and longest reporting gap."""
    return tracks.flight_tracks(read_table(spark, data_dir, "positions"))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that are implausibly far from the flight's previous position."""
    return tracks.position_jumps(read_table(spark, data_dir, "positions"))


def zone_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flight transitions between zones."""
    return tracks.zone_transitions(
        clean_flights(read_table(spark, data_dir, "snapshots"))
    )


def run_to_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, continuing, returning and disappeared flights per run."""
    return tracks.run_to_run_changes(read_table(spark, data_dir, "positions"))


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a global heat map of airborne traffic in grid cells of 1, 5 and 20 degrees."""
    return density.traffic_density_grid(read_table(spark, data_dir, "positions"))


def traffic_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of dense airborne traffic, with one row per grid cell."""
    return density.traffic_hotspots(read_table(spark, data_dir, "positions"))


def nearest_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest airport to each grounded aircraft, ignoring the feed's airport codes."""
    return proximity.nearest_airport(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def airport_ground_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dwell times per airport and count aircraft parked a day or more, which inflate observation counts."""
    return proximity.airport_ground_times(
        *read_tables(spark, data_dir, "positions", "airports")
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other flights within ten kilometres and one minute of each airborne flight."""
    return proximity.close_encounters(read_table(spark, data_dir, "positions"))
