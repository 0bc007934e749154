"""A Merkle manifest of a dataset: one root hash, and a proof for every row.

Rows are hashed to leaves and stand in order within their part of the
dataset.  Every run of consecutive nodes is hashed to its parent until one
node is left; the nodes of all parts are the leaves of one last tree.

The children of a run are spread into one column each by conditional
aggregates.  Those columns joined are what the parent hashes; joined without a
child's own column, they are its siblings.  Proofs are handed down from the
root, so a run carries the path above it once for all its children.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [(F.col(value) if isinstance(value, str) else value).cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Number the rows of each ``part`` from 0 in ``order`` (``at``) and count them (``size``).

    Rows are dealt by range, so a part that holds much of the data is spread
    over many tasks; only the number of its rows in each task is added up.
    """
    keys = ["part", *order]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", F.monotonically_increasing_id())
    dealt = written(dealt.withColumn("task", F.shiftright("place", 33)), "leaves")
    met = dealt.groupBy("part", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    part = Window.partitionBy("part")
    before = F.sum("n").over(part.orderBy("task")) - F.col("n")
    starts = written(met.select("part", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(part).alias("size")), "starts")
    return dealt.join(starts, ["part", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("place", "task", "shift")


def _proven(leaves: DataFrame, fanout: int, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to every leaf (part, at, size, digest).

    ``above`` takes the roots of the trees (part, digest) and returns what
    lies over them: part, subroot, root and path.
    """
    slots = [F.max(F.when(F.col("at") % fanout == k, F.col("digest"))) for k in range(fanout)]
    parent = F.expr(f"at div {fanout}")
    levels, height = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while height > 1:
        runs = levels[-1].where("size > 1").groupBy("part", parent.alias("at"), F.ceil(F.col("size") / fanout).alias("size")).agg(F.array(*slots).alias("children"))
        levels.append(written(runs.withColumn("digest", F.sha2(F.array_join("children", ""), 256)), "runs"))
        height = -(-height // fanout)
    tops = [level.where("size = 1").select("part", "digest") for level in levels]
    roots = written(above(reduce(DataFrame.union, tops)), "roots")

    own = (F.col("at") % fanout).cast("int")
    left, right = F.array_join(F.slice("siblings", 1, own), ""), F.array_join(F.slice("siblings", own + 2, fanout), "")
    step = F.array(F.struct(left.alias("left"), right.alias("right")))
    proven = None
    for level in reversed(levels):
        down = level.where("size = 1").join(roots, "part")
        if proven is not None:
            over = proven.select("part", F.col("at").alias("parent"), F.col("children").alias("siblings"), "subroot", "root", F.col("path").alias("rest"))
            below = level.where("size > 1").withColumn("parent", parent).join(over, ["part", "parent"])
            down = down.unionByName(below.withColumn("path", F.concat(step, "rest")).select(down.columns))
        proven = down
    return proven


def merkle_proofs(rows: DataFrame, part: str, order: list[str], digest: str, fanout: int = 16) -> DataFrame:
    """Add to every row the root of its part, the root of the dataset and the path between.

    ``digest`` names the column of leaf hashes.  Rows stand by ``order`` within
    equal values of ``part``, then by their hash; parts stand in byte order, a
    null first.  ``path`` holds, from the leaf up, the hashes to the left and
    right of the node in its run; ``folded_root`` goes up it.  Rows that repeat
    are leaves of their own.  An empty dataset has no rows and no root.
    """
    nothing = F.array().cast("array<struct<left:string,right:string>>").alias("path")

    def dataset(subroots: DataFrame) -> DataFrame:
        parts = _numbered(subroots.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"])
        over = _proven(parts, fanout, lambda top: top.select("part", F.col("digest").alias("subroot"), F.col("digest").alias("root"), nothing))
        return over.select(F.col("name").alias("part"), F.col("digest").alias("subroot"), "root", "path")

    name = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    keys = [f"key{k}" for k in range(len(order))]
    leaves = rows.select(name.alias("part"), F.col(digest).alias("digest"), *(F.col(c).alias(k) for c, k in zip(order, keys)), F.struct("*").alias("row"))
    proven = _proven(_numbered(leaves, [*keys, "digest"]).drop(*keys), fanout, dataset)
    return proven.select("row.*", "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf hash leads to with the siblings of ``path``."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step.left, node, step.right), 256))


def verified_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against the root, a fifth of them after their text was put in lower case."""
    docs = table(spark, tables_dir, "documents")
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf_digest(*fields, F.translate("text", CAPITALS, CAPITALS.lower())))
    leaves = docs.select("doc_id", "source", leaf_digest(*fields, "text").alias("leaf"), changed.alias("changed"))
    proven = merkle_proofs(leaves, "source", ["doc_id"], "leaf")
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step.left, step.right)), "")
    proven = proven.withColumn("folded_root", folded_root(F.coalesce("changed", "leaf"), F.col("path")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
