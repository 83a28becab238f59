"""Distance calculations using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
# Coordinate columns, in degrees.
LOCATION_COLUMNS = ("latitude", "longitude")


def distance_km(
    latitude_a: Column, longitude_a: Column, latitude_b: Column, longitude_b: Column
) -> Column:
    """Return the great-circle distance using the haversine formula; exactly 0 for identical coordinates."""
    lat_term = F.sin(F.radians(latitude_b - latitude_a) / 2)
    lon_term = F.sin(F.radians(longitude_b - longitude_a) / 2)
    haversine = (
        lat_term * lat_term
        + F.cos(F.radians(latitude_a))
        * F.cos(F.radians(latitude_b))
        * lon_term
        * lon_term
    )
    return chord_to_arc_km(2 * EARTH_RADIUS_KM * F.sqrt(F.abs(haversine)))


def chord_to_arc_km(chord_km: Column) -> Column:
    """Convert a chord length to the corresponding great-circle distance."""
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.least(chord_km / (2 * EARTH_RADIUS_KM), F.lit(1.0)))
    )


def to_cartesian_km(
    latitude: Column | str, longitude: Column | str
) -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y``, ``z``, avoiding discontinuities at the poles and the antimeridian."""
    axis_distance = EARTH_RADIUS_KM * F.cos(F.radians(latitude))
    return {
        "x": axis_distance * F.cos(F.radians(longitude)),
        "y": axis_distance * F.sin(F.radians(longitude)),
        "z": EARTH_RADIUS_KM * F.sin(F.radians(latitude)),
    }
