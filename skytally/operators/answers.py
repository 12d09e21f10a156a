"""Answer all five traffic questions from one small aggregate of the flight table.

An answer is a row of ``question``, ``continent``, ``name`` and ``value``:

- ``busiest_airline``: the airline with the most airborne rows.
- ``regional_leader``: per continent, each airline tied for the most rows that start and end there.
- ``longest_flight``: the airborne flight with the longest trip, in seconds.
- ``mean_distance_origin`` and ``mean_distance_destination``: the mean known distance per continent.
- ``top_manufacturer``: the manufacturer with the most rows.

``by`` lists grouping columns, such as month or zone. Answers are computed separately for each group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions import reusable
from skytally.functions.times import time_difference
from skytally.operators.clean import (
    CONTINENT_COLUMNS,
    is_airborne,
    is_known,
    is_regional,
    known_distance,
)
from skytally.operators.ranking import top_row

BUSIEST_AIRLINE = "busiest_airline"
REGIONAL_LEADER = "regional_leader"
LONGEST_FLIGHT = "longest_flight"
MEAN_DISTANCE_ORIGIN = "mean_distance_origin"
MEAN_DISTANCE_DESTINATION = "mean_distance_destination"
TOP_MANUFACTURER = "top_manufacturer"
ROWS_COUNTED = "rows_counted"

# Target partition size for deduplicating flights, which needs memory for every observation in the task.
ROWS_PER_TASK = 200_000
_SAMPLES_PER_TASK = 100

_SUBJECT_KEY = ("question", "continent", "name")
_IS_MEAN_SQL = f"question in ('{MEAN_DISTANCE_ORIGIN}', '{MEAN_DISTANCE_DESTINATION}')"

# Unpivot an aggregate row into its contribution to each question. Null amounts are ignored.
_ENTRIES_SQL = f"""stack(
    7,
    '{ROWS_COUNTED}', null, null, double(row_count),
    '{BUSIEST_AIRLINE}', null, airlines, if(airlines is not null and airborne_count > 0, double(airborne_count), null),
    '{REGIONAL_LEADER}', origin_continent, airlines, if(is_regional, if(airlines is null, 0d, row_count), null),
    '{LONGEST_FLIGHT}', null, longest.flightid, double(-longest.negated_seconds),
    '{MEAN_DISTANCE_ORIGIN}', origin_continent, null, distance_sum,
    '{MEAN_DISTANCE_DESTINATION}', destination_continent, null, distance_sum,
    '{TOP_MANUFACTURER}', null, manufacturer, if(has_manufacturer, double(row_count), null)
) as (question, continent, name, amount)"""
_VALUE_SQL = f"""case
    when question = '{LONGEST_FLIGHT}' then max(amount)
    when {_IS_MEAN_SQL} then sum(amount) / sum(distance_count)
    else sum(amount)
end as value"""
# The minimum of this sort key is the longest trip, with ties broken by the smallest flight id.
_TRIP_SORT_KEY_SQL = (
    "if(seconds is null, null, struct(-seconds as negated_seconds, flightid))"
)


@reusable
def trip_seconds() -> Column:
    """Return an airborne flight's seconds from departure to arrival, or to the observation if it has not arrived."""
    return F.when(
        is_airborne(), time_difference(F.coalesce("arrival", "time"), "depart")
    )


def _with_flight_metrics(flights: DataFrame) -> DataFrame:
    return flights.withColumns(
        {
            "seconds": trip_seconds(),
            "distance": known_distance(),
            "airborne": is_airborne(),
        }
    )


def aggregate_flights(
    flights: DataFrame, by: Sequence[str] = (), rescan: bool = False
) -> DataFrame:
    """Aggregate cleaned flights by airline, manufacturer, and origin and destination continent.

    The result is sufficient to answer every question, its size does not depend on traffic volume, and aggregates
    from several zones or batches can be combined with a union.

    Carrying a flight id forces Spark to use sort-based aggregation. With ``rescan`` the longest trip is found in a
    separate scan of fewer columns, so the counts and means need no sort. Leave it off for streams, and when the
    flights come from a join or text parsing that would then run twice.
    """
    keys = [*by, "airlines", "manufacturer", *CONTINENT_COLUMNS]
    measures = (
        "count(*) as row_count",
        "count_if(airborne) as airborne_count",
        "sum(distance) as distance_sum",
        "count(distance) as distance_count",
    )
    agg_exprs = list(map(F.expr, measures))
    longest = F.expr(f"min({_TRIP_SORT_KEY_SQL}) as longest")
    if rescan:
        trips = (
            _with_flight_metrics(flights.filter(is_airborne()))
            .groupBy(*by)
            .agg(longest)
            .filter(F.isnotnull("longest"))
        )
        return (
            _with_flight_metrics(flights)
            .groupBy(*keys)
            .agg(*agg_exprs)
            .unionByName(trips, allowMissingColumns=True)
        )
    # Sorting is much faster with a numeric leading key.
    hashed = _with_flight_metrics(flights).withColumn("key_hash", F.xxhash64(*keys))
    return hashed.groupBy("key_hash", *keys).agg(*agg_exprs, longest).drop("key_hash")


def _unpivot_aggregates(aggregates: DataFrame, keep: Sequence[str]) -> DataFrame:
    flagged = aggregates.withColumns(
        {"is_regional": is_regional(), "has_manufacturer": is_known("manufacturer")}
    )
    return flagged.select(*keep, "distance_count", F.expr(_ENTRIES_SQL)).filter(
        "amount is not null"
    )


def _select_top_ranked(entries: DataFrame, by: Sequence[str]) -> DataFrame:
    candidates = entries.groupBy(*by, *_SUBJECT_KEY).agg(F.expr(_VALUE_SQL))
    tie_break = F.expr(f"if(question = '{REGIONAL_LEADER}', null, name)")
    rank = F.rank().over(
        Window.partitionBy(*by, "question", "continent").orderBy(
            F.desc("value"), tie_break
        )
    )
    return candidates.withColumn("rank", rank).filter("rank = 1").drop("rank")


def compute_answers_with_counts(
    aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the answers for each ``by`` group, plus a ``rows_counted`` row with its observation count.

    The extra row lets a group that has observations but no answers still overwrite its saved answers.
    """
    return _select_top_ranked(_unpivot_aggregates(aggregates, by), by)


def compute_answers_from_aggregates(
    aggregates: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the answers for each ``by`` group. The input aggregates may have a finer grain."""
    return compute_answers_with_counts(aggregates, by).filter(
        F.col("question") != ROWS_COUNTED
    )


def compute_five_answers(flights: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the answers from cleaned flights, counting every observation."""
    return compute_answers_from_aggregates(aggregate_flights(flights, by), by)


def _build_flight_entries(observations: DataFrame) -> DataFrame:
    """Compute each flight's deduplicated contribution to the counts and means."""
    single_row_aggregates = observations.selectExpr(
        "*",
        "1 as row_count",
        "int(airborne) as airborne_count",
        "distance as distance_sum",
        "1 as distance_count",
        "cast(null as struct<negated_seconds: bigint, flightid: string>) as longest",
    )
    return (
        _unpivot_aggregates(single_row_aggregates, ["flightid"])
        .filter(F.col("question") != ROWS_COUNTED)
        .distinct()
        .groupBy("flightid", "distance_count", *_SUBJECT_KEY)
        .agg(F.expr(f"if({_IS_MEAN_SQL}, avg(amount), max(amount)) as amount"))
    )


def _find_skewed_flights(flights: DataFrame) -> list[int]:
    """Return the id hashes of flights estimated to exceed ``ROWS_PER_TASK``. Sampling only affects load balancing."""
    sampled = flights.select("flightid").sample(
        min(1.0, _SAMPLES_PER_TASK / ROWS_PER_TASK), seed=0
    )
    counts = (
        sampled.groupBy(F.xxhash64("flightid"))
        .count()
        .filter(F.col("count") > _SAMPLES_PER_TASK)
    )
    return [id_hash for id_hash, _ in counts.collect()]


def answers_by_distinct_flight(flights: DataFrame) -> DataFrame:
    """Compute the answers counting each flight once, regardless of how often it was observed.

    Each flight contributes the mean of its distinct distances to the mean distance. Observations are repartitioned by
    flight before deduplication, and the partition count scales with the input, so memory per task stays bounded.
    """
    row_count = flights.count()
    num_partitions = max(
        flights.sparkSession.sparkContext.defaultParallelism,
        -(-row_count // ROWS_PER_TASK),
    )
    skewed_hashes = _find_skewed_flights(flights) if row_count > ROWS_PER_TASK else []
    is_skewed = F.xxhash64("flightid").isin(skewed_hashes)
    observations = _with_flight_metrics(flights).select(
        "flightid",
        "airlines",
        "manufacturer",
        *CONTINENT_COLUMNS,
        "airborne",
        "distance",
    )
    entries = _build_flight_entries(
        observations.filter(~is_skewed).repartition(num_partitions, "flightid")
    )
    if skewed_hashes:
        entries = entries.unionByName(
            _build_flight_entries(
                observations.filter(is_skewed).repartition(num_partitions)
            )
        )
    longest = top_row(
        _with_flight_metrics(flights).filter("seconds is not null"),
        "seconds",
        "flightid",
    ).selectExpr(
        f"'{LONGEST_FLIGHT}' as question",
        "flightid as name",
        "double(seconds) as amount",
    )
    return _select_top_ranked(
        entries.unionByName(longest, allowMissingColumns=True), ()
    )
