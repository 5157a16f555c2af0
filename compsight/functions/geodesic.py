"""Ellipsoidal distance as built-in column arithmetic.

Lambert's formula for long lines on the WGS-84 ellipsoid: the central angle
between reduced latitudes, corrected for flattening.  Within 100 km it stays
well under a metre of the exact geodesic, and it needs no iteration, so it
runs as one fused expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563


def geodesic_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance in km; NULL without coordinates or with a latitude outside ±90."""
    f = WGS84_F
    b1 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat1)))
    b2 = F.atan(F.lit(1 - f) * F.tan(F.radians(lat2)))
    dlon = F.radians(lon2 - lon1)
    # Central angle between reduced latitudes (haversine form, stable when small).
    h = F.pow(F.sin((b2 - b1) / 2), 2) + F.cos(b1) * F.cos(b2) * F.pow(F.sin(dlon / 2), 2)
    sigma = 2 * F.asin(F.sqrt(F.least(F.greatest(h, F.lit(0.0)), F.lit(1.0))))
    p = (b1 + b2) / 2
    q = (b2 - b1) / 2
    x = (sigma - F.sin(sigma)) * F.pow(F.sin(p), 2) * F.pow(F.cos(q), 2) / F.pow(F.cos(sigma / 2), 2)
    y = (sigma + F.sin(sigma)) * F.pow(F.cos(p), 2) * F.pow(F.sin(q), 2) / F.pow(F.sin(sigma / 2), 2)
    d = F.lit(WGS84_A_KM) * (sigma - F.lit(f / 2) * (x + y))
    valid = (lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
             & (F.abs(lat1) <= 90) & (F.abs(lat2) <= 90))
    return (F.when(~valid, F.lit(None).cast("double"))
            .when(sigma == 0, F.lit(0.0))
            .when(F.abs(sigma - F.lit(math.pi)) < 1e-12, F.lit(None).cast("double"))
            .otherwise(d))
