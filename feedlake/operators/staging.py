"""Staging models over the silver tables, and the starter models.

Each staging model is a list of SQL select expressions, so the same text
serves ``DataFrame.selectExpr`` and a stored ``CREATE VIEW``.  A view
re-reads its table on every read, so rows appended to silver show up on the
next read, and ``dbt_loaded_at`` is the time of that read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions.keys import NULL_PLACEHOLDER, SEPARATOR
from feedlake.functions.timefmt import ISO_DATETIME, MAX_EPOCH_MILLIS


def surrogate_key_sql(*cols: str) -> str:
    """SQL text of ``surrogate_key`` over named columns."""
    parts = ", ".join(f"coalesce(cast({c} as string), '{NULL_PLACEHOLDER}')" for c in cols)
    return f"md5(concat_ws('{SEPARATOR}', {parts}))"


def millis_timestamp_sql(col: str) -> str:
    """SQL text of ``epoch_to_timestamp(col, 'ms')``: null when out of range."""
    return f"CASE WHEN abs({col}) <= {MAX_EPOCH_MILLIS} THEN timestamp_millis({col}) END"


def iso_timestamp_sql(col: str) -> str:
    """SQL text of ``parse_iso_timestamp``."""
    pattern = ISO_DATETIME.replace("\\", "\\\\")
    return f"CASE WHEN {col} RLIKE '{pattern}' THEN try_cast({col} AS TIMESTAMP) END"


STG_STOCK_PRICES = [
    f"{surrogate_key_sql('ticker', 'timestamp')} AS stock_id",
    "ticker",
    "open",
    "high",
    "low",
    "close",
    "try_cast(volume AS DOUBLE) AS volume",
    f"{millis_timestamp_sql('timestamp')} AS timestamp",
    "current_timestamp() AS dbt_loaded_at",
]
STG_STOCK_PRICES_FILTER = "ticker IS NOT NULL"

STG_NEWS_POSTS = [
    f"{surrogate_key_sql('id', 'published_at')} AS news_id",
    "id",
    "title",
    "description",
    "content",
    "author",
    "source",
    "url",
    "image_url AS url_to_image",
    f"{iso_timestamp_sql('published_at')} AS published_at",
    "sentiment_polarity AS sentiment_score",
    "sentiment_subjectivity",
    "current_timestamp() AS dbt_loaded_at",
]
STG_NEWS_POSTS_FILTER = "id IS NOT NULL"

STG_FX_RATES = [
    f"{surrogate_key_sql('base', 'target', 'timestamp')} AS fx_rate_id",
    "base AS base_currency",
    "target AS target_currency",
    "rate",
    f"{millis_timestamp_sql('timestamp')} AS timestamp",
    "current_timestamp() AS dbt_loaded_at",
]
STG_FX_RATES_FILTER = "base IS NOT NULL AND target IS NOT NULL"

# Staging models: name -> (silver table, select expressions, required keys).
STAGING_MODELS = {
    "stg_stock_prices": ("stocks", STG_STOCK_PRICES, STG_STOCK_PRICES_FILTER),
    "stg_news_posts": ("news_posts", STG_NEWS_POSTS, STG_NEWS_POSTS_FILTER),
    "stg_fx_rates": ("fx_rates", STG_FX_RATES, STG_FX_RATES_FILTER),
}

# The starter models: a bag union of a literal 1 and an untyped null, and the
# rows of the first whose id is 1.
STARTER_UNION_SQL = "SELECT 1 AS id UNION ALL SELECT NULL AS id"


def starter_filtered_sql(source: str) -> str:
    return f"SELECT * FROM {source} WHERE id = 1"


def staging_sql(model: str, source: str) -> str:
    """The ``SELECT`` of a staging model over a named source table."""
    _, exprs, where = STAGING_MODELS[model]
    return f"SELECT {', '.join(exprs)} FROM {source} WHERE {where}"


def stage(model: str, silver: DataFrame) -> DataFrame:
    """A staging model applied to a silver DataFrame."""
    _, exprs, where = STAGING_MODELS[model]
    return silver.where(where).selectExpr(*exprs)


def stg_stock_prices(stocks: DataFrame) -> DataFrame:
    return stage("stg_stock_prices", stocks)


def stg_news_posts(news: DataFrame) -> DataFrame:
    return stage("stg_news_posts", news)


def stg_fx_rates(fx: DataFrame) -> DataFrame:
    return stage("stg_fx_rates", fx)


def require_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose key columns are all non-null; empty strings count as present."""
    return df.dropna(how="any", subset=list(cols))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Bag union by column name; an untyped null column takes the other side's type."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=False)
    return out


def filter_model(model: DataFrame, predicate: str) -> DataFrame:
    """A model defined on another by a filter; rows where it is not true drop out."""
    return model.where(F.expr(predicate))
