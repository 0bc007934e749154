"""The message source and sink: keyed JSON messages on topics.

With a Kafka connector on the classpath, ``source='kafka'`` reads and writes
topics directly.  Without one, messages are envelope files:
``(key, value, topic, partition, offset, timestamp, timestampType)`` rows that
a file stream follows as they are added.  Both branches produce the same columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import config, schemas
from feedlake.functions import encode_json, message_key
from feedlake.sources.message_log import newest_batch, publish_batch, read_log
from feedlake.sources.tables import stream_table


def kafka_source_options(
    bootstrap: str, topics: Sequence[str], starting: str = "latest"
) -> dict[str, str]:
    """Options of a Kafka subscription to several topics."""
    return {
        "kafka.bootstrap.servers": bootstrap,
        "subscribe": ",".join(topics),
        "startingOffsets": starting,
    }


def read_topics(
    spark: SparkSession,
    source: str,
    topics: Sequence[str] = config.FEED_TOPICS,
    starting: str = "latest",
    options: Mapping[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One envelope stream over several topics; other topics are left out.

    ``source`` is ``'kafka'`` (with ``options['kafka.bootstrap.servers']``) or
    the location of envelope files.  With ``starting='latest'`` the first
    start skips the backlog: for Kafka through ``startingOffsets``; for files
    the caller primes the checkpoint (see ``streaming.bronze``).
    """
    if source == "kafka":
        opts = dict(options or {})
        opts.update(kafka_source_options(opts.pop("kafka.bootstrap.servers"), topics, starting))
        stream = spark.readStream.format("kafka").options(**opts).load()
        return stream.select(*schemas.ENVELOPE.fieldNames())
    stream = stream_table(spark, source, schemas.BRONZE, max_files_per_trigger=max_files_per_trigger)
    return stream.select(*schemas.ENVELOPE.fieldNames()).where(F.col("topic").isin(list(topics)))


def to_messages(
    df: DataFrame,
    topic: str,
    key: Column | str | None,
    value_cols: Sequence[str] | None = None,
    carry: Sequence[Column | str] = (),
) -> DataFrame:
    """Rows as keyed JSON messages ``(topic, key, value)``; null fields are kept.

    ``key`` is a column whose UTF-8 bytes form the message key (null stays
    null); ``value_cols`` are the fields of the JSON value (default: all).
    ``carry`` are columns to keep beside the message, such as its order.
    """
    cols = list(value_cols) if value_cols is not None else df.columns
    key_col = F.lit(None).cast("binary") if key is None else message_key(key)
    return df.select(
        F.lit(topic).alias("topic"),
        key_col.alias("key"),
        encode_json(*[F.col(c) for c in cols]).alias("value"),
        *carry,
    )


def publish_messages(
    messages: DataFrame,
    sink: str,
    options: Mapping[str, str] | None = None,
    batch: int | None = None,
    order: Sequence[str] = (),
) -> None:
    """Publish ``(topic, key, value)`` messages to Kafka or to the message log at ``sink``.

    The log gives each message its full envelope.  ``batch`` numbers the
    publication (default: the next number); see ``message_log`` for what a
    repeated batch does, and for ``order``.
    """
    if sink == "kafka":
        messages.select("topic", "key", "value").write.format("kafka").options(**dict(options or {})).save()
        return
    if batch is None:
        newest = newest_batch(messages.sparkSession, sink)
        batch = 0 if newest is None else newest + 1
    publish_batch(messages, sink, batch, order)


def read_messages(spark: SparkSession, sink: str) -> DataFrame:
    """The messages of the log at ``sink``, without their envelopes."""
    return read_log(spark, sink).select("topic", "key", "value")
