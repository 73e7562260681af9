"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlng = sin(radians(lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlng * sin_half_dlng
    )
    return chord_to_km(2 * sqrt(haversine))


def unit_vector(lat: Column, lng: Column) -> dict[str, Column]:
    """Convert to ``x``, ``y`` and ``z`` on the unit sphere, avoiding edge cases at the poles and the antimeridian."""
    cos_lat = cos(radians(lat))
    return {
        "x": cos_lat * cos(radians(lng)),
        "y": cos_lat * sin(radians(lng)),
        "z": sin(radians(lat)),
    }


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometers."""
    return 2 * EARTH_RADIUS_KM * asin(when(chord > 2, 1.0).otherwise(chord / 2))


def km_to_chord(km: float) -> float:
    """Convert kilometers to a chord length on the unit sphere; the inverse of :func:`chord_to_km`."""
    return 2 * math.sin(min(km / (2 * EARTH_RADIUS_KM), math.pi / 2))
