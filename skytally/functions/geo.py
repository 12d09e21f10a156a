"""Geospatial expressions for a spherical Earth. Coordinates are in degrees and distances in kilometres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import as_column, reusable

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)


class CoordinateColumns(NamedTuple):
    """A reference to the column pair ``<prefix>latitude`` and ``<prefix>longitude``."""

    prefix: str

    @property
    def latitude(self) -> Column:
        return as_column(f"{self.prefix}latitude")

    @property
    def longitude(self) -> Column:
        return as_column(f"{self.prefix}longitude")


HERE = CoordinateColumns("")
ORIGIN = CoordinateColumns("origin_")
DESTINATION = CoordinateColumns("destination_")


@reusable
def is_located(at: CoordinateColumns = HERE) -> Column:
    """Check that latitude and longitude are within their valid ranges; never true if either is null."""
    return at.latitude.between(-90.0, 90.0) & at.longitude.between(-180.0, 180.0)


@reusable
def great_circle_km(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the haversine distance, or null unless all four coordinates are finite."""
    lat_term = F.pow(F.sin(F.radians(end.latitude - start.latitude) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(end.longitude - start.longitude) / 2), 2)
    haversine = (
        lat_term
        + F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude)) * lon_term
    )
    # least() skips nulls, so without this guard a missing coordinate would yield half the Earth's circumference.
    is_finite = (
        F.abs(start.latitude + start.longitude + end.latitude + end.longitude)
        < math.inf
    )
    return F.when(
        is_finite,
        F.asin(F.sqrt(F.least(F.abs(haversine), F.lit(1.0)))) * (2 * EARTH_RADIUS_KM),
    )


@reusable
def route_distance(
    aircraft: CoordinateColumns,
    origin: CoordinateColumns,
    destination: CoordinateColumns,
) -> Column:
    """Return the route length via the aircraft's position, which is never less than the direct distance."""
    return great_circle_km(origin, aircraft) + great_circle_km(aircraft, destination)


@reusable
def bearing(start: CoordinateColumns, end: CoordinateColumns) -> Column:
    """Return the initial bearing from ``start`` to ``end`` in radians, clockwise from north, between -pi and pi."""
    from_lat = F.radians(start.latitude)
    to_lat = F.radians(end.latitude)
    delta_lon = F.radians(end.longitude - start.longitude)
    north_component = F.cos(from_lat) * F.sin(to_lat) - F.sin(from_lat) * F.cos(
        to_lat
    ) * F.cos(delta_lon)
    return F.atan2(F.sin(delta_lon) * F.cos(to_lat), north_component)


@reusable
def cross_track_km(
    aircraft: CoordinateColumns,
    origin: CoordinateColumns,
    destination: CoordinateColumns,
) -> Column:
    """Return the aircraft's signed cross-track distance from the great-circle route, positive to the right."""
    angular_distance = great_circle_km(origin, aircraft) / EARTH_RADIUS_KM
    delta_bearing = bearing(origin, aircraft) - bearing(origin, destination)
    return F.asin(F.sin(angular_distance) * F.sin(delta_bearing)) * EARTH_RADIUS_KM


def unit_vector(at: CoordinateColumns) -> dict[str, Column]:
    """Convert coordinates to ``x``, ``y`` and ``z`` on the unit sphere, so they can be summed and averaged."""
    latitude = F.radians(at.latitude)
    longitude = F.radians(at.longitude)
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }
