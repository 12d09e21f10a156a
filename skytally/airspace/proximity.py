"""Proximity queries for aircraft: nearest airports on the ground and nearby flights in the air."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.airspace.tracks import POINT_COLUMNS
from skytally.functions.geo import HERE, CoordinateColumns, great_circle_km, is_located
from skytally.functions.times import DAY
from skytally.operators.clean import is_airborne
from skytally.operators.joins import join_skewed, broadcast_if_small
from skytally.operators.sequences import with_previous, with_running_total
from skytally.operators.spatial import CELL_COLUMNS, Grid
from skytally.sources.workspace import materialize

AIRPORT_RADIUS_KM = 50.0
REPORTS_PER_PIECE = 256

_GROUND_POSITION_COLUMNS = ("id", "latitude", "longitude")
_AIRPORT = CoordinateColumns("airport.")
_SPOT = CoordinateColumns("spot.")


def _filter_ground_positions(positions: DataFrame) -> DataFrame:
    return positions.filter((F.col("on_ground") == 1) & is_located())


def with_nearest_airport(
    locations: DataFrame, airports: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
) -> DataFrame:
    """Add ``iata`` and ``distance_km`` of the nearest airport within ``radius_km`` (null if none) to distinct rows."""
    grid = Grid(cell_km=2 * radius_km)
    airport_coords = airports.filter(is_located()).select(
        "iata", F.struct("latitude", "longitude").alias("airport")
    )
    airport_cells = broadcast_if_small(
        grid.with_cells_around(airport_coords, _AIRPORT, radius_km), copies=16
    )
    nearest = F.min(
        F.when(F.col("distance_km") <= radius_km, F.struct("distance_km", "iata"))
    )
    return (
        grid.with_cell(locations, HERE)
        .join(airport_cells, list(CELL_COLUMNS), "left")
        .withColumn("distance_km", great_circle_km(HERE, _AIRPORT))
        .groupBy(*locations.columns)
        .agg(nearest["iata"].alias("iata"), nearest["distance_km"].alias("distance_km"))
    )


def nearest_airport(
    positions: DataFrame, airports: DataFrame, radius_km: float = AIRPORT_RADIUS_KM
) -> DataFrame:
    """Return the nearest airport within ``radius_km``, or null, for each distinct ground position of a flight."""
    return with_nearest_airport(
        _filter_ground_positions(positions)
        .select(*_GROUND_POSITION_COLUMNS)
        .distinct(),
        airports,
        radius_km,
    )


def airport_ground_times(
    positions: DataFrame, airports: DataFrame, parked_seconds: int = DAY
) -> DataFrame:
    """Return each airport's on-ground flight count, mean and maximum stay duration, and parked flight count.

    A stay lasts from its first report to its last. It ends once the flight is reported airborne or on ground elsewhere.
    """
    timestamped = positions.filter(F.isnotnull("time"))
    ground_reports = join_skewed(
        _filter_ground_positions(timestamped),
        nearest_airport(timestamped, airports),
        _GROUND_POSITION_COLUMNS,
    ).select("id", "time", "iata")
    reports = ground_reports.unionByName(
        timestamped.filter(is_airborne()).select("id", "time"), allowMissingColumns=True
    )
    all_same_airport = (F.count("iata") == F.count("*")) & (
        F.min("iata") == F.max("iata")
    )
    deduplicated = reports.groupBy("id", "time").agg(
        F.when(all_same_airport, F.min("iata")).alias("iata")
    )
    airport_reports = with_previous(
        deduplicated, ["id"], ["time"], carry=["iata"]
    ).filter(F.isnotnull("iata"))
    flagged = airport_reports.withColumn(
        "arrives", (~F.col("iata").eqNullSafe(F.col("previous.iata"))).cast("int")
    )
    sessionized = with_running_total(
        materialize(flagged.drop("previous"), "stands"), ["id"], "time", "arrives"
    )
    stays = sessionized.groupBy("iata", "id", "running_total")
    return (
        stays.agg(F.try_subtract(F.max("time"), F.min("time")).alias("seconds"))
        .groupBy("iata")
        .agg(
            F.count_distinct("id").alias("flight_count"),
            F.avg("seconds").alias("mean_seconds"),
            F.max("seconds").alias("max_seconds"),
            F.count_distinct(
                F.when(F.col("seconds") >= parked_seconds, F.col("id"))
            ).alias("parked_count"),
        )
    )


def _join_cells(probes: DataFrame, filed: DataFrame) -> DataFrame:
    """Join on cell and period, salting dense cells in ``filed`` and replicating their ``probes`` for each salt."""
    join_keys = [*CELL_COLUMNS, "period"]
    salt_counts = filed.groupBy(join_keys).agg(
        F.ceil(F.count("*") / REPORTS_PER_PIECE).alias("pieces")
    )
    dense_cells = broadcast_if_small(
        materialize(salt_counts.filter("pieces > 1"), "dense-cells")
    )
    num_salts = F.coalesce("pieces", F.lit(1))
    salted = filed.join(dense_cells, join_keys, "left").withColumn(
        "piece", F.pmod(F.xxhash64("id", *POINT_COLUMNS), num_salts)
    )
    replicated = probes.join(dense_cells, join_keys, "left").withColumn(
        "piece", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # An explicit partition count stops Spark from coalescing the salted partitions, which look small by input size.
    num_partitions = int(filed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated, salted = (
        df.drop("pieces").repartition(num_partitions, *join_keys, "piece")
        for df in (replicated, salted)
    )
    return replicated.join(salted.hint("merge"), [*join_keys, "piece"])


def _find_nearby_flights(
    reports: DataFrame, radius_km: float, max_seconds: int
) -> DataFrame:
    """Return every ``other`` flight reported near each ``spot`` (a distinct time and position).

    All spots exclusive to one flight are merged, with that flight as ``occupant``, so repeated encounters between two
    flights produce one row. If several flights share a spot, all of them are listed with ``is_here`` set.
    """
    grid = Grid(cell_km=2 * radius_km)
    period_seconds = 2.0 * max(max_seconds, 1)
    sole_flight_id = F.when(F.min("id") == F.max("id"), F.min("id")).alias("occupant")
    spots = (
        reports.groupBy(*POINT_COLUMNS)
        .agg(sole_flight_id)
        .select(F.struct(*POINT_COLUMNS).alias("spot"), "occupant")
    )
    spot_time = F.col("spot.time").cast("double")
    periods = F.sequence(
        F.floor((spot_time - max_seconds) / period_seconds),
        F.floor((spot_time + max_seconds) / period_seconds),
    )
    probes = grid.with_cells_around(spots, _SPOT, radius_km).withColumn(
        "period", F.explode(periods)
    )
    indexed_reports = grid.with_cell(reports.distinct(), HERE).withColumn(
        "period", F.floor(F.col("time") / period_seconds)
    )
    merged_spot = F.struct(
        "occupant", F.when(F.isnull("occupant"), F.col("spot")).alias("shared")
    ).alias("merged")
    return (
        _join_cells(probes, indexed_reports)
        .filter(F.try_subtract("time", "spot.time").between(-max_seconds, max_seconds))
        .filter(~F.col("id").eqNullSafe(F.col("occupant")))
        .withColumn("km", great_circle_km(_SPOT, HERE))
        .filter(F.col("km") <= radius_km)
        .groupBy(merged_spot, "occupant", F.col("id").alias("other"))
        .agg(
            F.min("km").alias("km"),
            F.max(F.struct(*POINT_COLUMNS) == F.col("spot")).alias("is_here"),
        )
        .withColumnRenamed("merged", "spot")
    )


def _summarize_spot_neighbours(nearby_flights: DataFrame) -> DataFrame:
    """Return the neighbour count (``others``) and minimum ``km`` for each flight at each ``spot`` with neighbours."""
    neighbour_count = F.count("*") - F.max(F.isnull("occupant").cast("int"))
    spot_stats = nearby_flights.groupBy("spot").agg(
        neighbour_count.alias("others"), F.min("km").alias("km")
    )
    occupants = nearby_flights.filter(F.isnotnull("occupant") | F.col("is_here"))
    flight_spots = occupants.select(
        "spot", F.coalesce("occupant", "other").alias("id")
    ).distinct()
    return join_skewed(flight_spots, spot_stats, ["spot"], "inner")


def _count_additional_neighbours(
    flights: DataFrame, flight_spots: DataFrame, nearby_flights: DataFrame
) -> DataFrame:
    """Count the distinct neighbours of each ``itinerary`` that are not already counted at its ``busiest`` spot."""
    neighbours = nearby_flights.select("spot", "other")
    representatives = flights.groupBy("itinerary").agg(
        F.min("id").alias("id"), F.max("busiest").alias("busiest")
    )
    return (
        join_skewed(flight_spots, representatives, ["id"], "inner")
        .filter(F.col("spot") != F.col("busiest.spot"))
        .join(neighbours, "spot")
        .filter(F.col("other") != F.col("id"))
        .select("itinerary", "busiest.spot", "other")
        .join(neighbours, ["spot", "other"], "left_anti")
        .groupBy("itinerary")
        .agg(F.count_distinct("other").alias("elsewhere"))
    )


def close_encounters(
    positions: DataFrame, radius_km: float = 10.0, max_seconds: int = 60
) -> DataFrame:
    """Return each airborne flight's count of other flights reported within both limits, and the minimum distance.

    Feeds can report many flights at one spot, such as a default coordinate, so flights are never joined pairwise.
    Each flight starts from the precomputed count of its busiest spot and enumerates only the neighbours of its other
    spots, adding those not yet counted. This is computed once for flights with the same spots. No neighbour is omitted.
    """
    reports = positions.filter(
        is_airborne() & F.isnotnull("time") & is_located()
    ).select("id", *POINT_COLUMNS)
    nearby_flights = materialize(
        _find_nearby_flights(reports, radius_km, max_seconds), "neighbours"
    )
    flight_spots = materialize(_summarize_spot_neighbours(nearby_flights), "visits")
    # Use a 128-bit hash of the set of spots, as the set would be too large to collect for a long-tracked flight.
    spot_set_hash = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "spot")) for seed in range(2))
    )
    flights = flight_spots.groupBy("id").agg(
        spot_set_hash.alias("itinerary"),
        F.max(F.struct("others", "spot")).alias("busiest"),
        F.min("km").alias("km"),
    )
    encounters = join_skewed(
        flights,
        _count_additional_neighbours(flights, flight_spots, nearby_flights),
        ["itinerary"],
    )
    return (
        reports.selectExpr("id", "0L as others", "cast(null as double) as km")
        .union(
            encounters.selectExpr("id", "busiest.others + coalesce(elsewhere, 0)", "km")
        )
        .groupBy("id")
        .agg(F.max("others").alias("flights_met"), F.min("km").alias("closest_km"))
    )
