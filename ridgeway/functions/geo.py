"""Great-circle distance."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in kilometres used by the haversine distance.
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_km(lon1, lat1, lon2, lat2) -> Column:
    """Haversine distance in km between two points given in degrees, longitude first.

    ``a = sin^2(dlat/2) + cos(lat1) cos(lat2) sin^2(dlon/2)`` is capped at 1 so that
    rounding never pushes ``asin`` outside its domain (which would give NaN).  The
    cap is written with ``when`` rather than ``least`` because ``least`` skips
    nulls: a null coordinate must give a null distance, not the antipodal one.
    """
    lon1, lat1, lon2, lat2 = (_col(c) for c in (lon1, lat1, lon2, lat2))
    rlat1, rlat2 = F.radians(lat1), F.radians(lat2)
    half_dlat = F.radians(lat1 - lat2) / 2
    half_dlon = F.radians(lon1 - lon2) / 2
    a = F.pow(F.sin(half_dlat), 2) + F.cos(rlat1) * F.cos(rlat2) * F.pow(F.sin(half_dlon), 2)
    capped = F.when(~F.isnan(a) & (a > 1.0), F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(capped))
