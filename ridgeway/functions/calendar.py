"""Calendar parts of a wall-clock timestamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY_CODINGS = ("monday0", "sunday1")


def weekday(ts: Column, coding: str = "monday0") -> Column:
    """Day of the week: ``monday0`` gives Monday 0 .. Sunday 6, ``sunday1`` Sunday 1 .. Saturday 7."""
    if coding == "monday0":
        return F.weekday(ts)
    if coding == "sunday1":
        return F.dayofweek(ts)
    raise ValueError(f"weekday coding must be one of {WEEKDAY_CODINGS}, got {coding!r}")


def calendar_columns(ts: Column, weekday_coding: str = "monday0") -> dict[str, Column]:
    """Hour 0-23, weekday, month 1-12 and day of year 1-366 of ``ts``.

    ``ts`` should be a ``timestamp_ntz`` column: wall-clock times with no zone, so
    the session time zone never shifts the parts.  A null time gives null parts.
    """
    return {
        "hour": F.hour(ts),
        "weekday": weekday(ts, weekday_coding),
        "month": F.month(ts),
        "day_of_year": F.dayofyear(ts),
    }
