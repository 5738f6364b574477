"""Geospatial helpers.

Distances are chord lengths between 3D Cartesian positions. They sort in the same order as great-circle distances,
need no per-pair trigonometry, and require no special handling at the poles or the antimeridian.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_valid_location(
    latitude: str = "latitude", longitude: str = "longitude"
) -> Column:
    """Return whether both coordinates are in range (which excludes NaN) and are not the placeholder (0, 0)."""
    return F.expr(
        f"abs({latitude}) <= 90 AND abs({longitude}) <= 180 AND ({latitude} != 0 OR {longitude} != 0)"
    )


def position(latitude: str = "latitude", longitude: str = "longitude") -> Column:
    """Convert latitude and longitude to an Earth-centred (x, y, z) struct in kilometres."""
    axis_distance = f"{EARTH_RADIUS_KM}D * cos(radians({latitude}))"
    return F.expr(
        f"struct({axis_distance} * cos(radians({longitude})) AS x, {axis_distance} * sin(radians({longitude})) AS y,"
        f" {EARTH_RADIUS_KM}D * sin(radians({latitude})) AS z)"
    )


def to_lat_lon(x: float, y: float, z: float) -> tuple[float, float]:
    """Convert a Cartesian position, which need not lie on the surface, to latitude and longitude."""
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to a chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(arc_km / (2 * EARTH_RADIUS_KM))


def squared_chord_distance(left: str, right: str) -> Column:
    """Return the squared Euclidean distance between two position columns."""
    return F.expr(
        " + ".join(
            f"({left}.{axis} - {right}.{axis}) * ({left}.{axis} - {right}.{axis})"
            for axis in AXES
        )
    )


def is_within_radius(left: str, right: str, radius_km: float) -> Column:
    """Return whether the great-circle distance between two position columns is at most ``radius_km``."""
    return squared_chord_distance(left, right) <= chord_km(radius_km) ** 2


def grid_cell(column: str, side_km: float) -> Column:
    """Return the cell of a uniform 3D grid that contains the position in ``column``."""
    return F.expr(
        f"struct({', '.join(f'floor({column}.{axis} / {side_km!r}D) AS {axis}' for axis in AXES)})"
    )


def get_valid_locations(df: DataFrame) -> DataFrame:
    """Return the distinct valid ``latitude`` and ``longitude`` pairs in ``df``."""
    return df.filter(is_valid_location()).select("latitude", "longitude").distinct()
