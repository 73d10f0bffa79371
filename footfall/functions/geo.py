"""Coordinate and distance expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that the coordinates, in degrees, are in range. Null, NaN and infinity are invalid; (0, 0) is valid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle distance in metres using the haversine formula, which stays accurate at short range."""
    latitude_term = sin(radians(latitude_b - latitude_a) / 2) ** 2
    longitude_term = sin(radians(longitude_b - longitude_a) / 2) ** 2
    haversine = (
        latitude_term
        + cos(radians(latitude_a)) * cos(radians(latitude_b)) * longitude_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))


def to_cartesian_m(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian coordinates in metres, keyed by ``AXES``.

    A grid on these coordinates has no discontinuity at the poles or the antimeridian, and two points never differ by
    more than ``distance_m`` along any axis.
    """
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    unit_vector = [
        cos(lat_rad) * cos(lon_rad),
        cos(lat_rad) * sin(lon_rad),
        sin(lat_rad),
    ]
    return {
        axis: EARTH_RADIUS_M * component for axis, component in zip(AXES, unit_vector)
    }
