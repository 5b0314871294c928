"""Distances on a spherical Earth. Coordinates are in degrees and lengths in metres."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, floor, least, lit, radians, sin, sqrt

EARTH_RADIUS = 6_371_000.0


def haversine_distance(
    latitude: Column, longitude: Column, to_latitude: Column, to_longitude: Column
) -> Column:
    """Compute the great-circle (haversine) distance, rounded to the nearest metre."""
    sin_lat = sin(radians(to_latitude - latitude) / 2)
    sin_lon = sin(radians(to_longitude - longitude) / 2)
    cos_product = cos(radians(latitude)) * cos(radians(to_latitude))
    half_chord = least(
        sqrt(sin_lat * sin_lat + cos_product * sin_lon * sin_lon), lit(1.0)
    )
    return floor(2 * EARTH_RADIUS * asin(half_chord) + 0.5)


def to_cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates.

    A grid over these coordinates is continuous at the date line and does not converge at the poles.
    """
    xy_radius = EARTH_RADIUS * cos(radians(latitude))
    return {
        "x": xy_radius * cos(radians(longitude)),
        "y": xy_radius * sin(radians(longitude)),
        "z": EARTH_RADIUS * sin(radians(latitude)),
    }
