"""Batch gold jobs over the stored refined tables.

Each job takes the session and the folder holding the input tables, and
returns the result DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import config
from feedlake.operators import gold, windows
from feedlake.plans.reference import mean_sql, ts_from_micros
from feedlake.sources import read_table, write_table


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    config.prepare_session(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def stock_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average close and volume per ticker and 5-minute window, every row counting."""
    (stocks,) = _inputs(spark, tables_dir, "stocks")
    return windows.stock_windows(stocks)


def sentiment_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market-wide average news polarity and subjectivity per 5-minute window."""
    (news,) = _inputs(spark, tables_dir, "news_posts")
    return windows.sentiment_windows(news)


def fx_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average rate per currency pair and 5-minute window, written as its own gold table."""
    (fx,) = _inputs(spark, tables_dir, "fx_rates")
    layout = config.new_layout(spark, "fx-windows")
    write_table(windows.fx_windows(fx), layout.gold("fx_rates"))
    return spark.read.parquet(layout.gold("fx_rates"))


def join_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price windows left-joined with sentiment windows on the window alone."""
    stocks, news = _inputs(spark, tables_dir, "stocks", "news_posts")
    return gold.join_sentiment(windows.stock_windows(stocks), windows.sentiment_windows(news))


def flatten_gold_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold rows in the written form (window struct) reshaped to flat window bounds."""
    stocks, news = _inputs(spark, tables_dir, "stocks", "news_posts")
    written = gold.join_sentiment(
        windows.stock_windows(stocks, flat=False), windows.sentiment_windows(news, flat=False)
    )
    return gold.flatten_gold_windows(written)


def gold_stock_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: per ticker and window, price averages with that window's news sentiment."""
    stocks, news = _inputs(spark, tables_dir, "stocks", "news_posts")
    return gold.gold_stock_sentiment(stocks, news)


def approx_median_close_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median close per ticker and 5-minute window."""
    (stocks,) = _inputs(spark, tables_dir, "stocks")
    return windows.median_close_windows(stocks)


def approx_distinct_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct article count per outlet and UTC day, for feed-volume monitoring.

    HyperLogLog++ keeps a fixed-size sketch per group, so a busy outlet costs
    no more memory than a quiet one.
    """
    (news,) = _inputs(spark, tables_dir, "news_posts")
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    kept = news.where(F.col("id").isNotNull() & F.col("event_time").isNotNull())
    out = kept.groupBy("source", day.alias("event_day")).agg(
        F.approx_count_distinct("id", rsd=0.01).cast("double").alias("approx_articles")
    )
    return out


# Reference SQL (DuckDB, over the input tables as views named after them).

WINDOW_MICROS = 300_000_000


def _windowed_sql(table: str, where: str = "event_time IS NOT NULL") -> str:
    return (
        f"SELECT *, (epoch_us(event_time) // {WINDOW_MICROS}) * {WINDOW_MICROS} AS w "
        f"FROM {table} WHERE {where}"
    )


def _bounds_sql() -> str:
    return f"{ts_from_micros('w')} AS window_start, {ts_from_micros(f'w + {WINDOW_MICROS}')} AS window_end"


STOCK_WINDOWS_SQL = f"""
SELECT ticker, {_bounds_sql()}, {mean_sql('close')} AS avg_close, {mean_sql('volume')} AS avg_volume
FROM ({_windowed_sql("stocks")}) GROUP BY ticker, w
"""

SENTIMENT_WINDOWS_SQL = f"""
SELECT {_bounds_sql()}, {mean_sql('sentiment_polarity')} AS avg_sentiment,
       {mean_sql('sentiment_subjectivity')} AS avg_subjectivity
FROM ({_windowed_sql("news_posts")}) GROUP BY w
"""

FX_WINDOWS_SQL = f"""
SELECT base, target, {_bounds_sql()}, {mean_sql('rate')} AS avg_rate
FROM ({_windowed_sql("fx_rates")}) GROUP BY base, target, w
"""


def gold_sql(stocks: str, news: str) -> str:
    """Gold over two relations: price windows left-joined with sentiment windows."""
    return f"""
WITH s AS (
  SELECT ticker, w, {mean_sql('close')} AS avg_close, {mean_sql('volume')} AS avg_volume
  FROM ({_windowed_sql(stocks)}) GROUP BY ticker, w),
n AS (
  SELECT w, {mean_sql('sentiment_polarity')} AS avg_sentiment, {mean_sql('sentiment_subjectivity')} AS avg_subjectivity
  FROM ({_windowed_sql(news)}) GROUP BY w)
SELECT s.ticker, {ts_from_micros("s.w")} AS window_start, {ts_from_micros(f"s.w + {WINDOW_MICROS}")} AS window_end,
       s.avg_close, s.avg_volume, n.avg_sentiment, n.avg_subjectivity
FROM s LEFT JOIN n ON s.w = n.w
"""


JOIN_SENTIMENT_SQL = gold_sql("stocks", "news_posts")
FLATTEN_GOLD_WINDOWS_SQL = JOIN_SENTIMENT_SQL
GOLD_STOCK_SENTIMENT_SQL = gold_sql("(SELECT DISTINCT * FROM stocks)", "(SELECT DISTINCT * FROM news_posts)")

REFERENCE_SQL = {
    "stock_windows": STOCK_WINDOWS_SQL,
    "sentiment_windows": SENTIMENT_WINDOWS_SQL,
    "fx_windows": FX_WINDOWS_SQL,
    "join_sentiment": JOIN_SENTIMENT_SQL,
    "flatten_gold_windows": FLATTEN_GOLD_WINDOWS_SQL,
    "gold_stock_sentiment": GOLD_STOCK_SENTIMENT_SQL,
}
