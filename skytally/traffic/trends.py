"""Daily traffic trends and anomaly detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.times import DAY, RUN_INTERVAL, floor_to, utc_date
from skytally.operators.clean import is_airborne
from skytally.operators.joins import distinct_values_array
from skytally.sources.workspace import materialize

WEEK_DAYS = 7


def airline_share_trend(flights: DataFrame) -> DataFrame:
    """Compute each airline's daily airborne row count, daily rank and rolling seven-day share.

    Each daily count is exploded into the seven trailing windows that contain it, so an airline with no flights on a
    given day still contributes to that day's rolling total.
    """
    daily_counts = (
        flights.filter(is_airborne() & F.isnotnull("time") & F.isnotnull("airlines"))
        .groupBy("airlines", utc_date("time").alias("flown"))
        .count()
    )
    rolling_counts = (
        daily_counts.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS - 1)))
        )
        .groupBy("airlines", F.date_add("flown", "age").alias("day"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("count"))).alias("day_count"),
            F.sum("count").alias("week_count"),
        )
    )
    day_window = Window.partitionBy("day")
    return rolling_counts.select(
        "airlines",
        "day",
        "day_count",
        F.rank()
        .over(day_window.orderBy(F.desc_nulls_last("day_count")))
        .alias("day_rank"),
        "week_count",
        (F.col("week_count") / F.sum("week_count").over(day_window)).alias(
            "week_share"
        ),
    ).filter(F.isnotnull("day_count"))


def zone_traffic_anomalies(flights: DataFrame) -> DataFrame:
    """Score each zone's flight count per two-hour slot against the same slot on the previous seven days.

    ``score`` is a z-score, and is null if the baseline has zero variance. Empty slots count as 0.
    Every day with traffic is scored once a full week of history is available.
    """
    events = flights.filter(F.isnotnull("time")).select(
        "zonename", "flightid", F.unix_seconds("time").alias("second")
    )
    by_slot = events.groupBy("zonename", floor_to("second", RUN_INTERVAL).alias("slot"))
    slot_counts = materialize(
        by_slot.agg(F.count_distinct("flightid").alias("flights")), "slot-counts"
    )

    days = slot_counts.select(floor_to("slot", DAY).alias("day")).distinct()
    day, age = F.col("day"), F.col("age")
    lagged_counts = (
        days.filter(day >= days.agg(F.min("day")).scalar() + WEEK_DAYS * DAY)
        .withColumn(
            "zonename", F.explode(distinct_values_array(slot_counts, "zonename"))
        )
        .withColumn(
            "start",
            F.explode(F.sequence(day, day + (DAY - RUN_INTERVAL), F.lit(RUN_INTERVAL))),
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(WEEK_DAYS))))
        .withColumn("slot", F.col("start") - age * DAY)
        .join(slot_counts, ["zonename", "slot"], "left")
        .fillna({"flights": 0})
    )
    current_count = F.sum(F.when(age == 0, F.col("flights")))
    prior_counts = F.when(age > 0, F.col("flights"))
    return lagged_counts.groupBy(
        "zonename", F.timestamp_seconds("start").alias("slot_start")
    ).agg(
        current_count.alias("flight_count"),
        F.avg(prior_counts).alias("baseline"),
        F.try_divide(
            current_count - F.avg(prior_counts), F.stddev_samp(prior_counts)
        ).alias("score"),
    )
