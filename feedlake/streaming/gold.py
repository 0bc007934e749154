"""Gold streams: windowed aggregates of the silver streams, emitted once per closed window.

Watermarks do not travel between tables (and a watermark delay stored in a
column's metadata would make a downstream append aggregate silently emit
nothing), so every stream read from a table sets its watermark again.  The
query's watermark is the minimum over its inputs: an idle feed holds all
output back rather than dropping the other feed's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import config, schemas
from feedlake.config import Layout
from feedlake.operators import gold, windows
from feedlake.sources import append_table, stream_table
from feedlake.streaming.silver import with_lateness


def gold_stream(stocks: DataFrame, news: DataFrame, lateness: str = config.LATENESS, width: str = config.WINDOW) -> DataFrame:
    """Per ticker and window, price averages joined with the window's news sentiment.

    Exact copies count once (deduplicated within the watermark; news by a
    fingerprint of the row, so state holds no article text), then each
    side is aggregated per window and the two are joined on the window with a
    left outer stream-stream join; a window is written when it closes.
    """
    timed = F.col("event_time").isNotNull()  # a row without a time is in no window and would stay in state for ever
    s = with_lateness(stocks.where(timed), lateness).dropDuplicates()
    n = gold.distinct_news(with_lateness(news.where(timed), lateness))
    joined = gold.join_sentiment(windows.stock_windows(s, width, flat=False), windows.sentiment_windows(n, width, flat=False))
    return gold.flatten_gold_windows(joined)


def fx_gold_stream(fx: DataFrame, lateness: str = config.LATENESS, width: str = config.WINDOW) -> DataFrame:
    """Average rate per currency pair and window, written when the window closes."""
    deduped = with_lateness(fx.where("event_time is not null"), lateness).dropDuplicates()
    return windows.fx_windows(deduped, width)


def start_gold(
    spark: SparkSession,
    layout: Layout,
    stocks_path: str | None = None,
    news_path: str | None = None,
    trigger: dict | None = None,
    watermark_policy: str = "min",
) -> StreamingQuery:
    """Stream silver stocks and news into the gold ``stock_prices`` table.

    ``watermark_policy`` is how the two feeds' watermarks combine: ``min``
    (the default) holds output back while one feed is idle and loses no
    row; ``max`` keeps emitting from the busier feed but may drop the
    slower feed's rows as late.
    """
    stocks_path = stocks_path or layout.silver("stocks")
    news_path = news_path or layout.silver("news_posts")
    stocks = stream_table(spark, stocks_path, schemas.SILVER_STOCKS, layout.fmt)
    news = stream_table(spark, news_path, schemas.SILVER_NEWS, layout.fmt)
    return append_table(
        gold_stream(stocks, news),
        layout.gold("stock_prices"),
        layout.checkpoint("gold", "stock_prices"),
        layout.fmt,
        trigger,
        settings={"spark.sql.streaming.multipleWatermarkPolicy": watermark_policy},
    )


def start_fx_gold(
    spark: SparkSession, layout: Layout, fx_path: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Stream silver FX rates into the gold ``fx_rates`` table."""
    fx_path = fx_path or layout.silver("fx_rates")
    fx = stream_table(spark, fx_path, schemas.SILVER_FX, layout.fmt)
    return append_table(
        fx_gold_stream(fx),
        layout.gold("fx_rates"),
        layout.checkpoint("gold", "fx_rates"),
        layout.fmt,
        trigger,
    )


run_gold = start_gold
