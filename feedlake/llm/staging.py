"""Intermediate tables in the session's shared folder, read back as DataFrames.

A written table cuts the lineage: a lost executor costs the tasks it ran, not
the stages before them.  Each table is a new folder, removed when the
application ends.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from feedlake.config import storage_root, table_path


def new_folder(spark: SparkSession, name: str) -> str:
    """A location for a new table in the shared storage, removed when the application ends."""
    path = f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(location)
    fs.deleteOnExit(location)
    return path


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared storage and return it as stored there."""
    path = f"{new_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored input table by name."""
    return spark.read.parquet(table_path(tables_dir, name))
