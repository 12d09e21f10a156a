"""Transformations for fetched flight details: actual departure, actual arrival and aircraft model."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import ColumnOrName, as_column, reusable
from skytally.functions.times import epoch_to_timestamp, time_difference
from skytally.operators.joins import join_skewed

DETAIL_VALUE_COLUMNS = ("depart", "arrival", "model")
FLIGHT_RUN_KEY = ("id", "run_at")


def flatten_details(details: DataFrame) -> DataFrame:
    """Flatten each document into one row. Times stay in epoch seconds; missing fields and empty models become null."""
    return details.selectExpr(
        *FLIGHT_RUN_KEY,
        "fetch_id",
        "time.real.departure as depart",
        "time.real.arrival as arrival",
        "nullif(aircraft.model.text, '') as model",
    )


def convert_epoch_timestamps(df: DataFrame) -> DataFrame:
    """Convert ``depart`` and ``arrival`` from epoch seconds to timestamps."""
    return df.withColumns(
        {name: epoch_to_timestamp(name) for name in ("depart", "arrival")}
    )


def get_latest_fetch_per_run(flat_details: DataFrame) -> DataFrame:
    """Deduplicate flattened details, keeping the latest fetch for each flight and run."""
    latest_fetch = F.max(F.struct("fetch_id", *DETAIL_VALUE_COLUMNS)).alias("last")
    return (
        flat_details.groupBy(*FLIGHT_RUN_KEY)
        .agg(latest_fetch)
        .select(*FLIGHT_RUN_KEY, "last.*")
    )


def join_details(positions: DataFrame, details: DataFrame) -> DataFrame:
    """Join each position to the details fetched in the same run, so that data from later runs cannot leak in."""
    return join_skewed(
        positions, get_latest_fetch_per_run(flatten_details(details)), FLIGHT_RUN_KEY
    )


@reusable
def dated(fact: ColumnOrName) -> Column:
    """Wrap a non-null value in a struct ordered by run and fetch, so that ``max`` selects the latest value."""
    fact = as_column(fact)
    return F.when(fact.isNotNull(), F.struct("run_at", "fetch_id", fact.alias("value")))


def latest_facts(details: DataFrame) -> DataFrame:
    """Return the latest non-null ``depart``, ``arrival`` and ``model`` per flight, each selected independently."""
    return (
        flatten_details(details)
        .groupBy("id")
        .agg(
            *(F.max(dated(name))["value"].alias(name) for name in DETAIL_VALUE_COLUMNS)
        )
    )


def build_change_history(details: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each flight's details, with validity intervals based on run times.

    The windows process one row per flight and run, so their size is bounded by the run count, not traffic volume.
    """
    run_window = Window.partitionBy("id").orderBy("run_at")
    tracked_values = F.struct(*DETAIL_VALUE_COLUMNS)
    runs = get_latest_fetch_per_run(flatten_details(details)).withColumns(
        {
            "is_change": ~tracked_values.eqNullSafe(
                F.lag(tracked_values).over(run_window)
            ),
            "run_number": F.row_number().over(run_window),
            "run_total": F.count("*").over(Window.partitionBy("id")),
        }
    )
    next_version_start = F.coalesce(
        F.lead("run_number").over(run_window), F.col("run_total") + 1
    )
    return convert_epoch_timestamps(runs.filter("is_change")).select(
        "id",
        F.row_number().over(run_window).alias("version"),
        *DETAIL_VALUE_COLUMNS,
        F.col("run_at").alias("valid_from"),
        F.lead("run_at").over(run_window).alias("valid_to"),
        (next_version_start - F.col("run_number")).alias("run_count"),
    )


def get_details_as_of(positions: DataFrame, details: DataFrame) -> DataFrame:
    """For each flight and run in ``positions``, return the latest document fetched in or before that run.

    This as-of join unions positions and documents into a timeline with one row per flight and run, then
    forward-fills the latest document. This avoids joining each position to every document for its flight.
    """
    document = F.struct(
        "fetch_id", F.col("run_at").alias("fetched_at"), *DETAIL_VALUE_COLUMNS
    ).alias("document")
    timeline = (
        positions.select(*FLIGHT_RUN_KEY, F.lit(True).alias("sighted"))
        .unionByName(
            flatten_details(details).select(*FLIGHT_RUN_KEY, document),
            allowMissingColumns=True,
        )
        .groupBy(*FLIGHT_RUN_KEY)
        .agg(F.max("sighted").alias("sighted"), F.max("document").alias("document"))
    )
    fill_window = (
        Window.partitionBy("id")
        .orderBy("run_at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline.withColumn(
        "document", F.last("document", ignorenulls=True).over(fill_window)
    ).filter("sighted")
    return convert_epoch_timestamps(
        filled_df.select(*FLIGHT_RUN_KEY, "document.*")
    ).select(
        *FLIGHT_RUN_KEY,
        "fetch_id",
        time_difference("run_at", "fetched_at").alias("age_seconds"),
        *DETAIL_VALUE_COLUMNS,
    )
