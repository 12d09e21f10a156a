"""Forecast observation counts per zone."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import DAY, RUN_INTERVAL, as_utc, floor_to
from skytally.sources.workspace import materialize


def forecast_zone_traffic(
    flights: DataFrame, start: datetime, days: int = 7
) -> DataFrame:
    """Return forecast and actual observation counts per zone and two-hour slot from ``start``, a UTC midnight.

    Each forecast is the median worldwide total for its weekday multiplied by the traffic share of that zone and time
    of day. Both factors use far more rows than the same slot of the previous week would, and the median keeps past
    outages from carrying into the forecast. Only rows before ``start`` are used for training.
    """
    start_epoch = int(as_utc(start).timestamp())
    if start_epoch % DAY:
        raise ValueError(f"start must be a UTC midnight, not {start}")
    slot = F.col("slot")
    seasonal_features = {
        "time_of_day": F.pmod(slot, DAY),
        "weekday": F.pmod(floor_to(slot, DAY), 7 * DAY),
    }
    by_zone_slot = flights.groupBy(
        "zonename", floor_to(F.unix_seconds("time"), RUN_INTERVAL).alias("slot")
    )
    counts = materialize(by_zone_slot.count(), "slot-counts")

    history = counts.filter(slot < start_epoch).withColumns(seasonal_features)
    shares = (
        history.groupBy("zonename", "time_of_day")
        .agg(F.sum("count").alias("rows"))
        .withColumn("share", F.col("rows") / history.agg(F.sum("count")).scalar())
    )
    daily_totals = history.groupBy("weekday", floor_to(slot, DAY)).agg(
        F.sum("count").alias("rows")
    )
    weekday_medians = daily_totals.groupBy("weekday").agg(
        F.median("rows").alias("day_total")
    )
    day_total = F.coalesce("day_total", daily_totals.agg(F.median("rows")).scalar())

    forecast_slots = F.sequence(
        *map(
            F.lit, (start_epoch, start_epoch + days * DAY - RUN_INTERVAL, RUN_INTERVAL)
        )
    )
    return (
        history.select("zonename")
        .distinct()
        .withColumn("slot", F.explode(forecast_slots))
        .withColumns(seasonal_features)
        .join(shares, ["zonename", "time_of_day"], "left")
        .join(weekday_medians, "weekday", "left")
        .join(counts, ["zonename", "slot"], "left")
        .fillna({"count": 0, "share": 0.0})
        .select(
            "zonename", F.timestamp_seconds(slot), "count", F.col("share") * day_total
        )
        .toDF("zonename", "slot_start", "actual_count", "forecast_count")
    )
