"""Geospatial column expressions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from areapulse.functions.values import number

EARTH_RADIUS_METRES = 6_371_000.0


def position(longitude_col: str, latitude_col: str) -> Column:
    """Return a struct of ``lng`` and ``lat`` in degrees; null if either is non-numeric, out of range or 0 (unknown)."""
    lng = number(longitude_col)
    lat = number(latitude_col)
    is_valid = (lng != 0) & (lat != 0) & (F.abs(lng) <= 180) & (F.abs(lat) <= 90)
    return F.when(is_valid, F.struct(lng.alias("lng"), lat.alias("lat")))


def great_circle_metres(origin: Column, destination: Column) -> Column:
    """Return the haversine distance between two positions, in metres."""
    sin_half_dlat = F.sin(F.radians(destination["lat"] - origin["lat"]) / 2)
    sin_half_dlng = F.sin(F.radians(destination["lng"] - origin["lng"]) / 2)
    cos_product = F.cos(F.radians(origin["lat"])) * F.cos(F.radians(destination["lat"]))
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(
            F.least(
                F.sqrt(sin_half_dlat**2 + cos_product * sin_half_dlng**2), F.lit(1.0)
            )
        )
    )


def to_cartesian(point: Column) -> Column:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these coordinates has no discontinuity at the antimeridian or the poles. Euclidean
    distances between the points never exceed great-circle distances and have the same ordering.
    """
    lng = F.radians(point["lng"])
    lat = F.radians(point["lat"])
    return F.struct(
        (EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lng)).alias("x"),
        (EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lng)).alias("y"),
        (EARTH_RADIUS_METRES * F.sin(lat)).alias("z"),
    )
