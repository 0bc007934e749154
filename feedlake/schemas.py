"""Schemas of the messages, envelopes and refined tables.

Messages are JSON documents as the producers send them; their ``timestamp``
is a double of epoch seconds.  The refined (silver) tables store
``timestamp`` as a long of epoch milliseconds plus ``event_time``, the same
instant as a timestamp.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Message-broker envelope as the bronze table stores it.
ENVELOPE = _struct(
    ("key", BinaryType()),
    ("value", BinaryType()),
    ("topic", StringType()),
    ("partition", IntegerType()),
    ("offset", LongType()),
    ("timestamp", TimestampType()),
    ("timestampType", IntegerType()),
)
BRONZE = StructType(ENVELOPE.fields + [StructField("ingested_at", TimestampType(), True)])

# JSON payloads.  The quote producer sends ``price``; some senders use
# ``close``.  ``volume`` is sent as a double.
STOCK_MESSAGE = _struct(
    ("ticker", StringType()),
    ("price", DoubleType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", DoubleType()),
    ("timestamp", DoubleType()),
    ("currency", StringType()),
)
NEWS_MESSAGE = _struct(
    ("id", StringType()),
    ("title", StringType()),
    ("subnews", StringType()),
    ("score", DoubleType()),
    ("description", StringType()),
    ("content", StringType()),
    ("author", StringType()),
    ("source", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
    ("published_at", StringType()),
    ("timestamp", DoubleType()),
    ("sentiment_polarity", DoubleType()),
    ("sentiment_subjectivity", DoubleType()),
)
FX_MESSAGE = _struct(
    ("timestamp", DoubleType()),
    ("base", StringType()),
    ("target", StringType()),
    ("rate", DoubleType()),
)

# Refined tables.
SILVER_STOCKS = _struct(
    ("ticker", StringType()),
    ("open", DoubleType()),
    ("high", DoubleType()),
    ("low", DoubleType()),
    ("close", DoubleType()),
    ("volume", LongType()),
    ("timestamp", LongType()),
    ("event_time", TimestampType()),
)
SILVER_NEWS = _struct(
    ("id", StringType()),
    ("title", StringType()),
    ("subnews", StringType()),
    ("score", DoubleType()),
    ("sentiment_polarity", DoubleType()),
    ("sentiment_subjectivity", DoubleType()),
    ("timestamp", LongType()),
    ("event_time", TimestampType()),
    ("description", StringType()),
    ("content", StringType()),
    ("author", StringType()),
    ("source", StringType()),
    ("url", StringType()),
    ("image_url", StringType()),
    ("published_at", StringType()),
)
SILVER_FX = _struct(
    ("base", StringType()),
    ("target", StringType()),
    ("rate", DoubleType()),
    ("timestamp", LongType()),
    ("event_time", TimestampType()),
)

# Dedup keys of the silver tables, without the event time they all add.
SILVER_KEYS = {
    "stocks": ["ticker"],
    "news_posts": ["id"],
    "fx_rates": ["base", "target"],
}

GOLD_COLUMNS = [
    "ticker",
    "window_start",
    "window_end",
    "avg_close",
    "avg_volume",
    "avg_sentiment",
    "avg_subjectivity",
]

# Landed API responses, one per poll.
API_RESPONSES = _struct(
    ("response_id", LongType()),
    ("feed", StringType()),
    ("request_key", StringType()),
    ("fetched_at", TimestampType()),
    ("http_status", IntegerType()),
    ("body", StringType()),
)

# Response bodies, with leaves read as the API sends them.
# Elements are read as text first and parsed one by one, so that a bad element spoils only itself.
QUOTE_BODY = "struct<values: array<string>>"
QUOTE_BAR = "datetime string, open string, high string, low string, close string, volume string"
NEWS_BODY = "struct<articles: array<string>>"
NEWS_ARTICLE = (
    "source struct<id: string, name: string>, author string, title string, description string, url string, "
    "urlToImage string, publishedAt string, content string, language string"
)
FX_BODY = "array<string>"
FX_RATE = "base string, quote string, rate double"
