"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Earth's mean radius.
EARTH_RADIUS_M = 6_371_008.8


def great_circle_m(
    lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column
) -> Column:
    """Return the haversine distance in metres between points in degrees; null on null input."""
    lat_term = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2)
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    # Floating-point error can push the haversine slightly outside [0, 1].
    return (
        2
        * EARTH_RADIUS_M
        * F.atan2(F.sqrt(F.abs(haversine)), F.sqrt(F.abs(1 - haversine)))
    )


def to_earth_centred(longitude: Column, latitude: Column) -> dict[str, Column]:
    """Convert to Cartesian x, y, z in metres, which are continuous at the poles and date line."""
    lon = F.radians(longitude)
    lat = F.radians(latitude)
    return {
        "x": EARTH_RADIUS_M * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_M * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_M * F.sin(lat),
    }


def chord_length_m(arc_m: float) -> float:
    """Return the straight-line distance between two points `arc_m` apart on the surface."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))
