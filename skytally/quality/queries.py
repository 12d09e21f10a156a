"""Entry points that run the data quality checks on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from skytally.operators.payloads import parse_payloads, zone_ingest_status
from skytally.plans.lookup_tables import load_lookups
from skytally.quality import feed, repair, snapshots
from skytally.sources.tables import read_table, read_tables


def zone_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive runs in which a zone sent no valid data."""
    payloads, zones = read_tables(spark, data_dir, "payloads", "zones")
    return feed.zone_outages(zone_ingest_status(parse_payloads(payloads), zones))


def zone_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic the zone bounding boxes miss or count more than once."""
    return feed.zone_coverage(*read_tables(spark, data_dir, "positions", "zones"))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report airline and airport codes that enrichment cannot resolve, with the traffic they affect."""
    lookups = load_lookups(spark, data_dir)
    return feed.lookup_miss_report(read_table(spark, data_dir, "positions"), lookups)


def feed_health_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports in each run that are duplicated, late, or missing a timestamp, location or details."""
    return feed.feed_health_by_run(
        *read_tables(spark, data_dir, "positions", "flight_details")
    )


def report_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile report arrival delays to help choose a lateness threshold for the streaming jobs."""
    return feed.report_delay_profile(read_table(spark, data_dir, "positions"))


def repair_position_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return positions with malformed codes normalized and blank codes filled in from the same flight."""
    return repair.repair_position_codes(
        *read_tables(spark, data_dir, "positions", "airports", "airlines")
    )


def snapshot_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and unparseable values in the stored history, per zone and column."""
    return snapshots.quality_profile(read_table(spark, data_dir, "snapshots"))


def history_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files and rows per zone and month directory, including non-snapshot files and rows in the wrong month."""
    return snapshots.history_inventory(read_table(spark, data_dir, "snapshots"))


def model_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored spelling of an aircraft model to its most frequent variant."""
    return snapshots.model_spelling_groups(read_table(spark, data_dir, "snapshots"))
