"""Column expressions shared by the jobs; all run inside the JVM."""

from ridgeway.functions.calendar import calendar_columns
from ridgeway.functions.geo import EARTH_RADIUS_KM, haversine_km
from ridgeway.functions.logistic import linear_margin, sigmoid
from ridgeway.functions.random import seeded_uniform

__all__ = [
    "EARTH_RADIUS_KM",
    "calendar_columns",
    "haversine_km",
    "linear_margin",
    "seeded_uniform",
    "sigmoid",
]
