"""File-system questions about storage locations, through Spark's Hadoop configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a location exists."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a location is a single file (rather than a folder)."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in a folder, sorted; none if it doesn't exist."""
    fs, hpath = _fs_and_path(spark, path)
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath)) if fs.exists(hpath) else []


def move_folder(spark: SparkSession, path: str, target: str) -> None:
    """Give a finished folder its place; readers of the target see all of it or nothing."""
    fs, hpath = _fs_and_path(spark, path)
    to = _fs_and_path(spark, target)[1]
    fs.mkdirs(to.getParent())
    if fs.exists(to) or not fs.rename(hpath, to):
        raise OSError(f"cannot move {path} to {target}")


def mark(spark: SparkSession, path: str) -> None:
    """Leave an empty folder as a mark."""
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)
