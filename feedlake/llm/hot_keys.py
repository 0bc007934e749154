"""Joins on keys of which a few may hold much of the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys that are broadcast at most.
HOT_KEYS = 1000


def join_counted(rows: DataFrame, values: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Inner join with ``values``, which has one row for each key and the number of its ``rows``.

    The keys with the most rows are broadcast, so their rows are joined where
    they lie; all others are shuffled.  ``count`` is left out of the result.
    """
    hot = F.broadcast(values.orderBy(F.desc(count), key).limit(HOT_KEYS))
    rest = rows.join(hot.select(key), key, "left_anti").join(values, key)
    return rows.join(hot, key).unionByName(rest).drop(count)
