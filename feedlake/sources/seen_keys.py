"""Keys that were handled before, in buckets, so that a check reads only the buckets it needs.

The index outlasts runs.  Each batch adds its keys to their buckets; a batch
added twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.sources.fs import mark, names_in, path_exists

BUCKETS = 256


def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).alias("bucket")


def unseen(rows: DataFrame, key: str, index: str) -> DataFrame:
    """The rows whose ``key`` no batch has added to the index."""
    spark = rows.sparkSession
    touched = {f"bucket={row.bucket}" for row in rows.select(_bucket(key)).distinct().collect()}
    paths = [f"{index}/keys/{name}" for name in names_in(spark, f"{index}/keys") if name in touched]
    if not paths:
        return rows
    return rows.join(spark.read.schema("seen string").parquet(*paths), F.col(key) == F.col("seen"), "left_anti")


def is_remembered(rows: DataFrame, index: str, batch: int) -> bool:
    return path_exists(rows.sparkSession, f"{index}/batches/{batch}")


def remember(rows: DataFrame, key: str, index: str, batch: int) -> None:
    """Add the keys of a batch to the index, one file for each bucket that they touch."""
    if is_remembered(rows, index, batch):
        return
    keys = rows.select(F.col(key).alias("seen"), _bucket(key)).repartition("bucket")
    keys.write.mode("append").partitionBy("bucket").parquet(f"{index}/keys")
    mark(rows.sparkSession, f"{index}/batches/{batch}")
