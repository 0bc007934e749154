"""Latest-bar and newest-article selections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlake.functions import parse_iso_timestamp

BAR_COLUMNS = ["ticker", "bar_time", "open", "high", "low", "close", "volume", "polled_at"]


def latest_bar(bars: DataFrame) -> DataFrame:
    """The newest bar of each symbol, in its latest revision.

    Per ticker (compared exactly as stored), the row with the greatest
    ``bar_time``, then ``polled_at``, then ``close``, then ``volume``, nulls
    last; full ties go to the greatest open, high and low, so the pick is
    deterministic.  A grouped ``max_by`` combines on the map side, so a ticker with a
    large share of the bars is reduced before the shuffle.
    """
    timed = bars.where(F.col("bar_time").isNotNull())
    others = [c for c in BAR_COLUMNS if c != "ticker"]
    order = F.struct("bar_time", "polled_at", "close", "volume", "open", "high", "low")
    best = timed.groupBy("ticker").agg(F.max_by(F.struct(*others), order).alias("__bar"))
    return best.select("ticker", *[F.col(f"__bar.{c}").alias(c) for c in others])


def newest_articles(news: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` articles with the latest publication times, rank 1 newest.

    An article is an id; its time is the latest parsed ``published_at`` among
    its rows.  Ties go to the smaller id.  The global top-k is taken per
    partition and merged, so only ``k`` rows per task reach the final sort.
    """
    parsed = news.select("id", parse_iso_timestamp("published_at").alias("published_at"))
    articles = (
        parsed.where(F.col("id").isNotNull() & F.col("published_at").isNotNull())
        .groupBy("id")
        .agg(F.max("published_at").alias("published_at"))
    )
    top = articles.orderBy(F.col("published_at").desc(), F.col("id").asc()).limit(k)
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("published_at").desc(), F.col("id").asc()))
    )
    return ranked.select("id", "published_at", F.col("rank").cast("int").alias("rank"))


def newest_articles_per_poll(articles: DataFrame, k: int = 20) -> DataFrame:
    """Within each news poll, the ``k`` newest articles by publication time.

    Ties go to the smaller id, then item index.  A ranking window with a
    ``rank <= k`` filter lets Spark cut each poll to ``k`` rows before the
    final sort.
    """
    parsed = articles.select(
        "response_id", "id", "item_index", parse_iso_timestamp("published_at").alias("published_at")
    ).where(F.col("published_at").isNotNull())
    order = Window.partitionBy("response_id").orderBy(
        F.col("published_at").desc(), F.col("id").asc(), F.col("item_index").asc()
    )
    ranked = parsed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("response_id", F.col("rank").cast("int").alias("rank"), "id", "published_at")
