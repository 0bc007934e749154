"""First-seen dedup of articles across polls and restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_seen_stream(articles: DataFrame, key: str = "id", horizon: str | None = None) -> DataFrame:
    """Pass each article the first time its key appears; later sightings never pass.

    The seen keys live in the query's checkpointed state, so they survive
    restarts.  Without ``horizon`` the state keeps every key for ever (as the
    guarantee requires); with a horizon on ``event_time`` it keeps a key
    only that long, using ``dropDuplicatesWithinWatermark``.
    """
    kept = articles.where(F.col(key).isNotNull() & (F.col(key) != ""))
    if horizon is None:
        return kept.dropDuplicates([key])
    return kept.withWatermark("event_time", horizon).dropDuplicatesWithinWatermark([key])
