"""Table reads and writes by location, in batch and as streams.

The table format is a parameter (default Parquet).  A streaming file sink
keeps its own commit log in the table folder, so readers go through Spark
(which honours that log) and never glob the folder's files.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from feedlake.config import prepare_streaming, table_path
from feedlake.sources.fs import is_file, path_exists


def scan_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch snapshot of the table stored at ``path``."""
    return spark.read.format(fmt).load(path)


def read_sink(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table written by a streaming sink, read through its commit log.

    The schema is given, so a sink that has committed only empty batches
    reads as an empty table instead of failing schema inference.
    """
    return spark.read.schema(schema).format(fmt).load(path)


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A stored input table by name inside a folder of tables."""
    return scan_path(spark, table_path(tables_dir, name), fmt)


def stream_table(
    spark: SparkSession,
    path: str,
    schema: StructType,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A table's existing rows, then each append, as a stream.

    A table stored as a single file is followed through a one-file glob, since
    a file stream source lists a folder or a pattern.
    """
    reader = spark.readStream.format(fmt).schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        head, _, name = path.rstrip("/").rpartition("/")
        path = f"{head}/[{name[0]}]{name[1:]}"
    return reader.load(path)


# Session setting: shuffle partitions, and so state stores per operator, of new stateful queries.
STATE_PARTITIONS = "spark.feedlake.statePartitions"


def state_partitions(spark: SparkSession) -> int:
    """Shuffle partitions for a new stateful query: ``STATE_PARTITIONS``, else the session's count.

    A streaming query keeps this number for life (it is recorded in the
    checkpoint), so choose it for the data to come, not for what is there at
    the first start.
    """
    return int(spark.conf.get(STATE_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply SQL settings to what starts inside the block, then restore the previous values."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession, n: int | None):
    """Use ``n`` shuffle partitions for what starts inside the block (no change for ``None``)."""
    return session_settings(spark, {} if n is None else {"spark.sql.shuffle.partitions": str(n)})


def write_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a batch table at ``path`` (overwrite by default)."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def _stream_writer(
    stream: DataFrame,
    checkpoint: str,
    trigger: dict | None,
    output_mode: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
    query_name: str | None = None,
) -> DataStreamWriter:
    writer = stream.writeStream.format(fmt).outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True}))


def append_table(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    partition_by: Sequence[str] = (),
    query_name: str | None = None,
    settings: dict[str, str] | None = None,
) -> StreamingQuery:
    """Append a stream to the table at ``path``, exactly once through ``checkpoint``.

    ``trigger`` takes ``DataStreamWriter.trigger`` keywords; the default
    processes everything available and stops, so repeated runs on the same
    checkpoint continue where the last one ended.  A first start takes its
    state partitions from the session (see ``state_partitions``).  ``settings`` are SQL settings the
    query is started with (a new query records them in its checkpoint).
    """
    spark = stream.sparkSession
    prepare_streaming(spark)
    writer = _stream_writer(stream, checkpoint, trigger, "append", partition_by, fmt, query_name)
    start_settings = dict(settings or {})
    if not path_exists(spark, f"{checkpoint}/offsets"):
        start_settings["spark.sql.shuffle.partitions"] = str(state_partitions(spark))
    with session_settings(spark, start_settings):
        return writer.start(path)


def land_bronze(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append raw envelopes to the bronze table, partitioned by topic.

    Partitioning by topic lets each silver feed read only its own folders.
    """
    return append_table(stream, path, checkpoint, fmt, trigger, partition_by=("topic",), query_name=None)
