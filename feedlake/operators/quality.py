"""Data tests and source freshness checks.

A data test returns its failing rows: an empty result means the test passes.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlake import config


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-null values of ``col`` found in more than one row, with ``n_rows``."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is null, all columns unchanged."""
    return df.where(F.col(col).isNull())


def column_test_outcomes(model_name: str, df: DataFrame, col: str) -> DataFrame:
    """The unique and not-null tests of one model column as rows
    ``(model, test, failures, status)``, computed in one pass."""
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    stats = per_value.agg(
        F.coalesce(F.sum(F.when(F.col(col).isNotNull() & (F.col("n") > 1), 1).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("unique"),
        F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("n")).otherwise(0)), F.lit(0))
        .cast("long")
        .alias("not_null"),
    )
    rows = stats.select(
        F.explode(
            F.array(
                F.struct(F.lit("unique").alias("test"), F.col("unique").alias("failures")),
                F.struct(F.lit("not_null").alias("test"), F.col("not_null").alias("failures")),
            )
        ).alias("t")
    )
    return rows.select(
        F.lit(model_name).alias("model"),
        F.col("t.test").alias("test"),
        F.col("t.failures").alias("failures"),
        F.when(F.col("t.failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


# ``as_of`` value that measures every table against the freshest of them.
FRESHEST = "freshest"


def _as_of(as_of: _dt.datetime | Column | str | None) -> Column:
    if as_of is None:
        return F.current_timestamp()
    if isinstance(as_of, Column):
        return as_of
    if as_of == FRESHEST:
        return F.max("newest").over(Window.partitionBy())
    return F.lit(as_of).cast("timestamp")


def source_freshness(
    sources: Mapping[str, tuple[DataFrame, str]],
    as_of: _dt.datetime | Column | str | None = None,
    warn_minutes: float = config.FRESHNESS_WARN_MINUTES,
    error_minutes: float = config.FRESHNESS_ERROR_MINUTES,
) -> DataFrame:
    """Per table, the newest load time and its age against the warn and error limits.

    ``sources`` maps a table name to ``(DataFrame, load-time column)``.
    ``as_of`` is a time, ``None`` for now, or ``"freshest"`` to measure each
    table against the newest load time of all of them (a relative check that
    needs no clock).  An empty table is an error; exactly 30 and 60 minutes
    give pass and warn.
    Each table costs one global ``max``, which Spark computes per partition
    before a one-row merge.
    """
    parts = []
    for name, (df, col) in sources.items():
        parts.append(df.agg(F.max(col).alias("newest")).select(F.lit(name).alias("table_name"), "newest"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    out = out.withColumn("__as_of", _as_of(as_of))
    age = (F.unix_micros("__as_of") - F.unix_micros(F.col("newest"))) / F.lit(60_000_000.0)
    out = out.withColumn("age_minutes", age)
    status = (
        F.when(F.col("newest").isNull() | (F.col("age_minutes") > error_minutes), F.lit("error"))
        .when(F.col("age_minutes") > warn_minutes, F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return out.select("table_name", "newest", "age_minutes", status.alias("status"))
