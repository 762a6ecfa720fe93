"""Great-circle distance and coordinate clamping as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardsentry.config import EARTH_RADIUS_KM


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km on a sphere of radius 6371.0 km.

    ``2 R asin(sqrt(h))`` with ``h`` clamped to [0, 1] against rounding; a NaN
    input gives NaN (the clamp would otherwise turn it into a half circle).
    """
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2)
    clamped = F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))
    return F.when(F.isnan(h), F.lit(float("nan"))).otherwise(
        F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(clamped))
    )


def clamp_latitude(lat: Column) -> Column:
    """Latitude limited to [-89.9, 89.9]; null and NaN stay as they are."""
    return F.when(lat.isNull() | F.isnan(lat), lat).otherwise(F.least(F.greatest(lat, F.lit(-89.9)), F.lit(89.9)))


def wrap_longitude(lon: Column) -> Column:
    """Longitude moved into [-180, 180) only when it lies outside [-180, 180]."""
    return F.when(F.abs(lon) > 180, F.pmod(lon + 180, F.lit(360.0)) - 180).otherwise(lon)
