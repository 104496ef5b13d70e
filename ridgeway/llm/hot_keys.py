"""Joins whose keys may be held by a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Most keys that are sent to every task.  A key is hot if it has more than this part of all rows.
HOT_KEYS = 10_000


def join_unique(many: DataFrame, unique: DataFrame, keys: Sequence[str], uses: str, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``many`` with ``unique``, which has one row for each of its ``keys``.

    ``uses`` is a column of ``unique`` that counts a key's rows in ``many``.  Keys with more
    than one in ``hot_keys`` of all rows, of which there cannot be more than ``hot_keys``, are
    broadcast, so that their rows stay where they are.  The other rows meet in a shuffle in
    which no key is large.  Both tables are read twice and should be written ones.
    """
    keys = list(keys)
    total = unique.agg(F.sum(uses)).first()[0] or 0
    is_hot = F.col(uses) > total / hot_keys
    if not unique.where(is_hot).take(1):
        return many.join(unique, keys)
    hot = F.broadcast(unique.where(is_hot))
    return many.join(hot, keys).unionByName(many.join(hot.select(*keys), keys, "left_anti").join(unique.where(~is_hot), keys))
