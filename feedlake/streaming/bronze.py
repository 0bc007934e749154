"""Bronze: land the feed topics as raw envelopes, stamped with landing time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import config
from feedlake.config import Layout
from feedlake.sources import land_bronze, read_topics
from feedlake.sources.fs import path_exists


def bronze_stream(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = config.FEED_TOPICS,
    starting: str = "latest",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelopes of the subscribed topics with ``ingested_at``, the micro-batch's landing time."""
    envelopes = read_topics(spark, source, topics, starting, options, max_files_per_trigger)
    return envelopes.withColumn("ingested_at", F.current_timestamp())


def start_bronze_ingest(
    spark: SparkSession,
    source: str,
    layout: Layout,
    topics: Sequence[str] = config.FEED_TOPICS,
    starting: str = "latest",
    trigger: dict | None = None,
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append the topics to the bronze table, partitioned by topic, exactly once.

    With ``starting='latest'`` the first start skips what the source already
    holds.  Kafka does that through ``startingOffsets``; for envelope files
    the first start records the existing files in the checkpoint with an
    empty batch, and later runs pick up only files added afterwards.
    """
    checkpoint = layout.checkpoint("bronze", "messages")
    if starting == "latest" and source != "kafka" and not path_exists(spark, f"{checkpoint}/offsets"):
        prime = bronze_stream(spark, source, topics, "earliest", options).where(F.lit(False))
        q = land_bronze(prime, layout.bronze, checkpoint, layout.fmt, {"availableNow": True})
        q.awaitTermination()
    stream = bronze_stream(spark, source, topics, starting, options, max_files_per_trigger)
    return land_bronze(stream, layout.bronze, checkpoint, layout.fmt, trigger)
