"""A message log in files: topics with partitions, whose offsets have no gaps.

Each publication is a numbered batch.  Its messages are written aside and
moved into the log as one folder, so a reader sees a batch whole or not at
all, and publishing a batch again changes nothing.  A batch's offsets start
where those of the batch before ended, and a batch that broke off gets the
same offsets when it is repeated.

Batches are published in order by one writer at a time.  The storage must
move folders atomically, as HDFS and local disks do.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.sources.fs import move_folder, names_in, path_exists

# Partitions of each topic; messages with the same key share one.
TOPIC_PARTITIONS = 8

# The log's mark for a timestamp set by the producer.
CREATE_TIME = 0

_ENDS = "topic string, partition int, end long"


def _name(batch: int) -> str:
    return f"batch-{batch:012d}"


def batch_path(log: str, batch: int | None = None) -> str:
    """Where a batch's envelopes lie; without a number, a pattern for all batches."""
    return f"{log}/messages/{'*' if batch is None else _name(batch)}"


def is_published(spark: SparkSession, log: str, batch: int) -> bool:
    """Whether the log holds the batch."""
    return path_exists(spark, batch_path(log, batch))


def newest_batch(spark: SparkSession, log: str, until: int | None = None) -> int | None:
    """The number of the newest batch, or of the newest up to ``until``; null for an empty log.

    Batches that follow each other are found without listing the log.
    """
    if until is not None:
        for batch in (until, until - 1):
            if batch >= 0 and is_published(spark, log, batch):
                return batch
    numbers = [int(name.rpartition("-")[2]) for name in names_in(spark, f"{log}/messages")]
    return max((n for n in numbers if until is None or n <= until), default=None)


def _numbered(messages: DataFrame, order: Sequence[str], staged: str) -> DataFrame:
    """Messages with their partition and their ``place`` in it.

    They are dealt by range, so a partition that takes much of a batch is
    numbered by many tasks: each task's first place follows from the counts
    of the tasks before it.
    """
    spark = messages.sparkSession
    partition = F.pmod(F.xxhash64(F.coalesce("key", "value")), F.lit(TOPIC_PARTITIONS)).cast("int")
    keys = ["topic", "partition", *order, "key", "value"]
    dealt = messages.withColumn("partition", partition).repartitionByRange(*keys).sortWithinPartitions(*keys)
    dealt.select("topic", "key", "value", "partition", F.monotonically_increasing_id().alias("row")).write.parquet(staged)
    rows = spark.read.parquet(staged).withColumn("task", F.shiftright("row", 33))
    tasks = rows.groupBy("topic", "partition", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("topic", "partition").orderBy("task")) - F.col("n")
    starts = tasks.select("topic", "partition", "task", (before - F.col("first")).alias("shift"))
    return rows.join(F.broadcast(starts), ["topic", "partition", "task"]).withColumn("place", F.col("row") + F.col("shift"))


def publish_batch(messages: DataFrame, log: str, batch: int, order: Sequence[str] = ()) -> None:
    """Append ``(topic, key, value)`` messages to the log as batch number ``batch``.

    Within a partition, messages stand by the ``order`` columns, then by key
    and value.  A batch that the log already holds is left as it is.
    """
    spark = messages.sparkSession
    newest = newest_batch(spark, log, until=batch)
    if newest == batch:
        return
    run = f"{log}/staging/{_name(batch)}-{uuid.uuid4().hex}"
    placed = _numbered(messages, order, f"{run}/numbered")
    ends = spark.createDataFrame([], _ENDS) if newest is None else spark.read.schema(_ENDS).parquet(f"{log}/ends/{_name(newest)}")
    offsets = placed.join(F.broadcast(ends), ["topic", "partition"], "left").select(
        "key",
        "value",
        "topic",
        "partition",
        (F.coalesce("end", F.lit(0)) + F.col("place")).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(CREATE_TIME).alias("timestampType"),
    )
    offsets.write.parquet(f"{run}/messages")
    reached = spark.read.schema(schemas.ENVELOPE).parquet(f"{run}/messages").select("topic", "partition", (F.col("offset") + 1).alias("end"))
    reached.union(ends).groupBy("topic", "partition").agg(F.max("end").alias("end")).coalesce(1).write.mode("overwrite").parquet(f"{log}/ends/{_name(batch)}")
    move_folder(spark, f"{run}/messages", batch_path(log, batch))


def read_log(spark: SparkSession, log: str, batch: int | None = None) -> DataFrame:
    """Full envelopes of the whole log or of one batch."""
    return spark.read.schema(schemas.ENVELOPE).parquet(batch_path(log, batch))
