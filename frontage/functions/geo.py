"""Geospatial functions using a spherical Earth model.

Spatial searches use Earth-centred Cartesian coordinates in metres. Chord length increases monotonically with
great-circle distance, and the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check that both coordinates are in range and non-zero (suppliers use 0 for missing). Never returns null."""
    return F.expr(
        "(abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude != 0 AND longitude != 0) IS TRUE"
    )


def to_cartesian() -> dict[str, Column]:
    """Convert latitude and longitude to Cartesian x, y and z columns."""
    latitude = F.radians("latitude")
    longitude = F.radians("longitude")
    xy_radius = F.cos(latitude) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(longitude),
        "y": xy_radius * F.sin(longitude),
        "z": F.sin(latitude) * EARTH_RADIUS_M,
    }


def chord_length(arc_m: float) -> float:
    """Convert a great-circle distance to a straight-line chord length, both in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def haversine_distance_m(
    latitude_a: str, longitude_a: str, latitude_b: str, longitude_b: str
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    return F.expr(f"""
        2 * {EARTH_RADIUS_M}D * asin(sqrt(least(1D,
            pow(sin(radians({latitude_b} - {latitude_a}) / 2), 2)
            + cos(radians({latitude_a})) * cos(radians({latitude_b}))
              * pow(sin(radians({longitude_b} - {longitude_a}) / 2), 2))))""")
