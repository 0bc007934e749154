"""DataFrame-to-DataFrame operators of the pipeline, shared by batch and streams."""

from feedlake.operators.feeds import (
    failures,
    first_sightings,
    match_articles,
    normalize_articles,
    normalize_fx,
    normalize_quotes,
    safe_bar_casts,
    split_responses,
)
from feedlake.operators.quality import check_not_null, check_unique, source_freshness
from feedlake.operators.ranking import latest_bar, newest_articles, newest_articles_per_poll
from feedlake.operators.sentiment import load_lexicon, score_sentiment
from feedlake.operators.silver import (
    dedup_events,
    first_arrival,
    late_arrivals,
    parse_fx,
    parse_news,
    parse_stocks,
    quarantine,
    route_topic,
    silver_table,
    topic_volume,
)
from feedlake.operators.staging import (
    filter_model,
    require_keys,
    stg_fx_rates,
    stg_news_posts,
    stg_stock_prices,
    union_all,
)
from feedlake.operators.windows import fx_windows, median_close_windows, sentiment_windows, stock_windows

__all__ = [
    "check_not_null",
    "check_unique",
    "dedup_events",
    "failures",
    "filter_model",
    "first_arrival",
    "first_sightings",
    "fx_windows",
    "late_arrivals",
    "latest_bar",
    "load_lexicon",
    "match_articles",
    "median_close_windows",
    "newest_articles",
    "newest_articles_per_poll",
    "normalize_articles",
    "normalize_fx",
    "normalize_quotes",
    "parse_fx",
    "parse_news",
    "parse_stocks",
    "quarantine",
    "require_keys",
    "route_topic",
    "safe_bar_casts",
    "score_sentiment",
    "sentiment_windows",
    "silver_table",
    "source_freshness",
    "split_responses",
    "stg_fx_rates",
    "stg_news_posts",
    "stg_stock_prices",
    "stock_windows",
    "topic_volume",
    "union_all",
]
