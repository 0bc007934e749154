"""Connected components of an edge table, by alternating star contraction.

Every round replaces each vertex's edges by edges to its smallest neighbour
(Kiveris et al., *Connected Components in MapReduce and Beyond*, 2014).  The
number of rounds grows with the logarithm of the largest component, and no
vertex's neighbours are ever gathered in one place: the minimum is combined
before the shuffle and joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.staging import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the smallest of u and all its v as ``low``."""
    lowest = pairs.groupBy("u").agg(F.min("v").alias("low")).withColumn("low", F.least("u", "low"))
    return pairs.join(lowest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """Every vertex of ``edges`` (columns a, b) with the smallest vertex it is connected to.

    Returns (id, component).  Self-loops keep a lone vertex in the result;
    rows with a null end are left out.
    """
    edges = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("a is not null and b is not null")
    edges = written(edges.distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        large = _to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        loops = edges.where("u = v")
        large = large.union(loops).distinct()
        small = _to_smallest(large)
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(small.select("u", F.col("low").alias("v")))
        edges = written(small.distinct(), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.groupBy("u").agg(F.min("v").alias("component")).withColumnRenamed("u", "id")
        before = state
