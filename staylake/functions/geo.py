"""Distance calculations on a spherical Earth model.

Points use Earth-centred Cartesian coordinates (x, y, z) in metres. A grid in this space has a
uniform cell size and needs no special handling at the poles or the antimeridian.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylake.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Return whether the latitude and longitude, in degrees, are within their valid ranges."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def position(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Convert latitude and longitude to a Cartesian struct of ``x``, ``y`` and ``z``."""
    lat_rad = F.radians(latitude)
    lon_rad = F.radians(longitude)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return F.struct(
        (xy_radius * F.cos(lon_rad)).alias("x"),
        (xy_radius * F.sin(lon_rad)).alias("y"),
        (F.sin(lat_rad) * EARTH_RADIUS_M).alias("z"),
    )


def length(offsets: Iterable[Column]) -> Column:
    """Return the Euclidean norm of the x, y and z ``offsets``, in metres."""
    x, y, z = offsets
    return F.sqrt(x * x + y * y + z * z)


def chord_distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance, a cheap lower bound on the great-circle distance."""
    left, right = as_column(left), as_column(right)
    return length(left[axis] - right[axis] for axis in AXES)


def chord_to_arc_length(chord: Column) -> Column:
    """Convert a chord length to a great-circle distance in metres."""
    diameter = 2 * EARTH_RADIUS_M
    return F.asin(F.when(chord > diameter, 1.0).otherwise(chord / diameter)) * diameter


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the great-circle distance in metres, or null if either position is null."""
    return chord_to_arc_length(chord_distance(left, right))
