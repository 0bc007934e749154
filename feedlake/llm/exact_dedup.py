"""Exact deduplication of texts that stays even when one text fills much of the corpus.

A Misra-Gries summary of the text digests names the few digests that may be
frequent.  Their groups are counted exactly, combined in each task before the
shuffle, and the winners are broadcast, so the rows of a frequent text are
settled where they lie.  All other digests are settled by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.llm.staging import table, written

# Frequent digests that are broadcast at most, and counters of the summary.
FREQUENT_DIGESTS = 1000
COUNTERS = 8192


def _text_digest(text: Column) -> Column:
    """SHA-256 of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), " \t\n\x0b\x0c\r", "").cast("binary"), 256)


def _winners(rows: DataFrame) -> DataFrame:
    """Each digest's group size and the row that stays: the longest text, then the smallest doc_id."""
    return rows.groupBy("text_sha256").agg(
        F.count("*").alias("group_size"), F.max(F.struct("n_chars", (-F.col("doc_id")).alias("id"), (-F.col("row")).alias("row"))).alias("best")
    )


def find_copies(docs: DataFrame) -> DataFrame:
    """For every document, the one of its equal texts that stays.

    Texts are equal when identical after deleting the space and U+0009 to
    U+000D; a null text counts as empty.  The text with the most characters
    stays, of these the smallest doc_id.  Returns one row per input row:
    doc_id, keep_id, group_size, kept, text_sha256, n_chars.  Of rows that
    repeat a doc_id and its text one is kept; a row without doc_id stays only
    if no equal text of that length has one.
    """
    digests = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            _text_digest(F.col("text")).alias("text_sha256"),
            F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "digests",
    )
    frequent = digests.select(F.explode(F.expr(f"approx_top_k(text_sha256, {FREQUENT_DIGESTS}, {COUNTERS})")).alias("top")).select(
        F.col("top.item").alias("text_sha256")
    )
    settled = _winners(digests.join(F.broadcast(frequent), "text_sha256", "left_semi")).where("group_size > 1")
    settled = F.broadcast(written(settled, "frequent"))
    heavy = digests.join(settled, "text_sha256")
    rest = digests.join(settled, "text_sha256", "left_anti")
    light = rest.join(_winners(rest), "text_sha256")
    return heavy.unionByName(light).select(
        "doc_id",
        (-F.col("best.id")).alias("keep_id"),
        "group_size",
        (F.col("row") == -F.col("best.row")).alias("kept"),
        "text_sha256",
        "n_chars",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, all columns unchanged; ``find_copies`` says which row stays."""
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), "text_sha256", "n_chars"]
    kept = find_copies(docs).where("kept").select(*key)
    rows = docs.select(
        F.struct("*").alias("row"), "doc_id", _text_digest(F.col("text")).alias("text_sha256"), F.length(F.coalesce("text", F.lit(""))).alias("n_chars")
    ).select("row", *key)
    first = F.row_number().over(Window.partitionBy("id", "text_sha256", "n_chars").orderBy(F.lit(1)))
    return rows.join(kept, ["id", "text_sha256", "n_chars"], "left_semi").withColumn("first", first).where("first = 1").select("row.*")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies of another one, and which one stays."""
    return find_copies(table(spark, tables_dir, "documents"))
