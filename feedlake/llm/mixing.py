"""Mixing sources to target weights by Poisson replication.

Each source has a repetition rate: its target share of the output over its
share of the input.  Every document is repeated a Poisson-distributed number
of times with that mean, found by inverting the distribution at a number
hashed from the seed and the document's id, so that a rerun, or a task that
runs again, repeats the same documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written

# A rate above this is drawn as the sum of several draws with smaller means;
# the table of a draw ends where less than 1e-25 of the distribution is left.
LARGEST_MEAN = 16
TABLE_LENGTH = 90


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 hashed from the parts."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(2.0**52)


def repetition_rates(docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, output_ratio: float = 1.0) -> DataFrame:
    """Each source's mean number of repetitions, with the table to draw from.

    Sizes are counted in characters, plus one for each document.  ``weights``
    are relative target shares by source (a source that is missing gets
    none); without them a source's target is its size to the power
    ``flatten``, which gives small sources more room.  ``output_ratio`` is
    the expected size of the output over that of the input.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + F.lit(1.0)).alias("size"))
    if weights is None:
        target = sizes.withColumn("weight", F.pow("size", F.lit(flatten)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "name string, weight double")
        target = sizes.join(given, F.col("source").eqNullSafe(F.col("name")), "left").select("source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight"))
    target = written(target, "sources")
    total = target.agg(F.sum("size").alias("total"), F.sum("weight").alias("weights"))
    rate = F.coalesce(F.try_divide(F.col("weight") * F.col("total") * F.lit(output_ratio), F.col("weights") * F.col("size")), F.lit(0.0))
    log_factorials = F.array(*(F.lit(math.lgamma(k + 1)) for k in range(TABLE_LENGTH)))
    return (
        target.join(F.broadcast(total))
        .select("source", rate.alias("rate"))
        .withColumn("draws", F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int"))
        .withColumn("mean", F.col("rate") / F.col("draws"))
        .withColumn("exactly", F.transform(log_factorials, lambda f, k: F.when(F.col("mean") > 0, F.exp(k * F.log("mean") - F.col("mean") - f)).otherwise((k == 0).cast("double"))))
        .withColumn("at_most", F.transform(F.sequence(F.lit(1), F.lit(TABLE_LENGTH)), lambda n: F.aggregate(F.slice("exactly", F.lit(1), n), F.lit(0.0), lambda a, x: a + x)))
        .select("source", "rate", "draws", "at_most")
    )


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, flatten: float = 0.7, output_ratio: float = 1.0, seed: int = 17, copy_column: str | None = None
) -> DataFrame:
    """Documents repeated to their source's target weight, in random order.

    Takes the parameters of ``repetition_rates``.  Returns the columns of
    ``docs``; ``copy_column`` adds each repetition's number, from 1, in place
    of a column of that name.  Null is a source of its own.  Rows that repeat a doc_id are repeated equally
    often.  An empty table, or weights that are all zero, give no rows.
    """
    rates = written(repetition_rates(docs, weights, flatten, output_ratio), "rates").withColumnRenamed("source", "name")
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.col("source").alias("origin"))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("draws")),
        F.lit(0),
        lambda n, draw: n + F.size(F.filter("at_most", lambda p: p < _uniform(F.lit(seed), F.col("id"), draw))),
    )
    repeated = (
        rows.join(rates, F.col("origin").eqNullSafe(F.col("name")))
        .withColumn("times", drawn)
        .where("times > 0")
        .select("row", "id", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("copy"))
        .withColumn("place", F.xxhash64(F.lit(seed + 1), "id", "copy"))
    )
    shuffled = repeated.repartition("place").sortWithinPartitions("place")
    if copy_column is None:
        return shuffled.select("row.*")
    kept = [F.col("row")[c].alias(c) for c in docs.columns if c.lower() != copy_column.lower()]
    return shuffled.select(*kept, F.col("copy").alias(copy_column))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents repeated so that small sources weigh more, each repetition numbered."""
    return mix_sources(table(spark, tables_dir, "documents"), copy_column="copy")
