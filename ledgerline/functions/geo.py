"""Geographic helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column,
                 radius: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance on a sphere; NULL when any coordinate is NULL."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlng = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Clamp rounding overshoot above 1; NULL stays NULL (least() would skip it).
    clamped = F.when(a > F.lit(1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2 * radius) * F.asin(F.sqrt(clamped))

