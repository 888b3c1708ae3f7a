"""Great-circle distance and map-grid expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.functions.columns import ColumnLike, as_column

EARTH_RADIUS_KM = 6371.0

# The published distance analyses used 3.14 for pi; their results are
# reproduced by passing this value, everything else defaults to math.pi.
LEGACY_PI = 3.14


def haversine_km(
    lat1: ColumnLike,
    lon1: ColumnLike,
    lat2: ColumnLike,
    lon2: ColumnLike,
    pi: float = math.pi,
    radius_km: float = EARTH_RADIUS_KM,
) -> Column:
    """Great-circle distance in km between two points given in degrees.

    a = sin²(Δlat/2) + cos(lat1)·cos(lat2)·sin²(Δlon/2), d = 2·R·asin(√a).
    Rounding can push `a` a hair above 1, which would make asin NaN, so it is
    clamped with a CASE (not `least`, which would skip a NULL and invent a distance).
    NULL in any coordinate gives NULL.
    """
    p = pi / 180.0
    la1, lo1, la2, lo2 = (as_column(c) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) * p / 2), 2) + F.cos(la1 * p) * F.cos(la2 * p) * F.pow(
        F.sin((lo2 - lo1) * p / 2), 2
    )
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_km) * F.asin(F.sqrt(a))


def grid_cell(coordinate: ColumnLike, cells_per_degree: float) -> Column:
    """Index of the grid cell holding a coordinate: floor(coordinate · cells_per_degree)."""
    return F.floor(as_column(coordinate) * F.lit(float(cells_per_degree))).cast("long")
