"""Great-circle geometry as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def coordinate_or_null(text: Column) -> Column:
    """Degrees from trimmed text, NULL when the text is not a number."""
    from procurelens.functions.values import is_number

    t = F.trim(text)
    return F.when(is_number(t), t.try_cast("double"))


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance in km; NULL when any coordinate is NULL.

    The asin argument is capped at 1 so rounding never produces NaN. The cap
    is applied with ``when`` because ``least(1, NULL)`` would be 1.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat1 - lat2)
    dlmb = F.radians(lon1 - lon2)
    h = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    root = F.sqrt(h)
    capped = F.when(root > 1.0, F.lit(1.0)).otherwise(root)
    dist = 2 * EARTH_RADIUS_KM * F.asin(capped)
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    return F.when(known, dist)


def unit_vector(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Point on the unit sphere for (lat, lon) in degrees."""
    p, l = F.radians(lat), F.radians(lon)
    return F.cos(p) * F.cos(l), F.cos(p) * F.sin(l), F.sin(p)


def chord_of_km(dist_km: Column) -> Column:
    """Straight-line distance on the unit sphere for a great-circle distance."""
    return 2 * F.sin(dist_km / (2 * EARTH_RADIUS_KM))
