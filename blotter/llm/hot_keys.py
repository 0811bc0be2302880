"""Joins on keys of which a few may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many of all rows is hot; there can't be more hot keys than this.
HOT_KEYS = 1000


def join_with_hot_keys(rows: DataFrame, values: DataFrame, key: str, size: str, total: int, how: str = "inner") -> DataFrame:
    """``rows`` joined with one row of ``values`` per ``key``; ``size`` says how many of the ``total`` rows have the key.

    The values of hot keys go to every task, at most ``HOT_KEYS`` of them, so rows of one key never meet in one task.
    """
    hot, others = values.where(F.col(size) * HOT_KEYS > total), values.where(F.col(size) * HOT_KEYS <= total)
    rest = rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(others, key, how)
    return rows.join(F.broadcast(hot), key).unionByName(rest)
