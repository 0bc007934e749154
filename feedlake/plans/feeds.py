"""Batch jobs over the landed API responses: validation, producers, enrichment.

The producers turn polls into keyed JSON messages on the three topics.  They
run as Spark jobs over landed responses: failed ones are kept in a failure
table with their reason, and the news producer remembers the article URLs it
has published in an index that outlasts its runs, so each article is
published once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import config
from feedlake.config import Layout
from feedlake.functions import (
    article_text,
    encode_json,
    epoch_micros_to_millis,
    epoch_seconds,
    exact_mean,
    message_key,
    surrogate_key,
)
from feedlake.operators import feeds, gold, ranking, sentiment, windows
from feedlake.plans.reference import mean_sql, ts_from_micros
from feedlake.sources import publish_messages, read_messages, read_table, to_messages, write_table
from feedlake.sources.fs import path_exists
from feedlake.sources.message_log import newest_batch, read_log
from feedlake.sources.seen_keys import is_remembered, remember, unseen

NEWS_FIELDS = [
    "id",
    "title",
    "description",
    "content",
    "author",
    "source",
    "url",
    "image_url",
    "published_at",
    "timestamp",
    "sentiment_polarity",
    "sentiment_subjectivity",
]

# Order of an article's sightings among matched articles: earliest poll time, then position in the poll.
MATCH_ORDER = ("fetched_at", "item_index", "response_id")


def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.prepare_session(spark)
    return read_table(spark, tables_dir, "api_responses")


def split_responses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed response marked usable or failed, with the failure reason."""
    out = feeds.split_responses(_responses(spark, tables_dir))
    return out.select("response_id", "feed", "ok", "reason")


def normalize_quotes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One quote record per usable quote response, for all tickers."""
    return feeds.normalize_quotes(_responses(spark, tables_dir))


def normalize_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per article with a URL in each usable news response."""
    return feeds.normalize_articles(_responses(spark, tables_dir))


def normalize_fx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One rate record per currency pair of each usable FX response."""
    return feeds.normalize_fx(_responses(spark, tables_dir))


def safe_casts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest bar of each quote response, typed, with null for unreadable fields."""
    return feeds.safe_bar_casts(_responses(spark, tables_dir))


def match_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """English articles mentioning a market search term in title or description."""
    out = feeds.match_articles(feeds.normalize_articles(_responses(spark, tables_dir)))
    return out.select("response_id", "item_index", "id", "title", "description", "language")


def first_seen_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per article URL, the poll where it was first seen, and how often it was seen."""
    articles = feeds.normalize_articles(_responses(spark, tables_dir))
    first = feeds.first_sightings(articles.select("id", "response_id", "fetched_at", "item_index"))
    return first.select("id", "response_id", "fetched_at", "item_index", "sightings")


def newest_articles_per_poll_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Within each news poll, the 20 newest articles by publication time."""
    return ranking.newest_articles_per_poll(feeds.normalize_articles(_responses(spark, tables_dir)))


def newest_articles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most recently published distinct articles of the refined news table."""
    config.prepare_session(spark)
    return ranking.newest_articles(read_table(spark, tables_dir, "news_posts"))


def latest_bar_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest one-minute bar of each symbol, in its latest revision."""
    config.prepare_session(spark)
    return ranking.latest_bar(read_table(spark, tables_dir, "minute_bars"))


def score_sentiment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every refined article."""
    config.prepare_session(spark)
    news = read_table(spark, tables_dir, "news_posts")
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    scored = sentiment.score_sentiment(news, lexicon)
    return scored.select("id", "timestamp", "sentiment_polarity", "sentiment_subjectivity")


def article_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text each article is scored on: title and description."""
    config.prepare_session(spark)
    news = read_table(spark, tables_dir, "news_posts")
    return news.select("id", article_text("title", "description").alias("article_text"))


def message_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each article's message key: its outlet name, or ``news``."""
    config.prepare_session(spark)
    news = read_table(spark, tables_dir, "news_posts")
    return news.select("id", message_key("source", "news").alias("key"))


def encode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each refined article as a UTF-8 JSON document that keeps null fields."""
    config.prepare_session(spark)
    news = read_table(spark, tables_dir, "news_posts")
    return news.select("id", encode_json(*news.columns).alias("value"))


def surrogate_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging row key of each quote over (ticker, timestamp)."""
    config.prepare_session(spark)
    stocks = read_table(spark, tables_dir, "stocks")
    return stocks.select("ticker", "timestamp", surrogate_key("ticker", "timestamp").alias("row_key"))


def publish_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX rates published as keyed JSON messages to envelope files, then read back."""
    config.prepare_session(spark)
    fx = read_table(spark, tables_dir, "fx_rates")
    layout = config.new_layout(spark, "publish-fx")
    publish_messages(to_messages(fx, config.FX_TOPIC, "base"), layout.table("messages", "out"))
    return read_messages(spark, layout.table("messages", "out"))


# Producers.

# What puts the messages of one publication in order.
SENT = "sent"


def _sent(index: Column | str = "item_index") -> Column:
    return F.struct("timestamp", "response_id", F.col(index) if isinstance(index, str) else index.alias("item_index")).alias(SENT)


def quote_messages(responses: DataFrame) -> DataFrame:
    """stock-prices messages, keyed by ticker, one per usable quote response, with their order."""
    return quote_record_messages(feeds.normalize_quotes(responses))


def quote_record_messages(quotes: DataFrame) -> DataFrame:
    """Quote records as stock-prices messages."""
    fields = ["ticker", "price", "open", "high", "low", "volume", "timestamp", "currency"]
    return to_messages(quotes, config.STOCK_TOPIC, "ticker", fields, [_sent(F.lit(0))])


def fx_messages(responses: DataFrame) -> DataFrame:
    """fx-rates messages, keyed by base currency, one per currency pair, with their order."""
    rates = feeds.normalize_fx(responses)
    return to_messages(rates, config.FX_TOPIC, "base", ["timestamp", "base", "target", "rate"], [_sent()])


def news_messages(records: DataFrame) -> DataFrame:
    """news-posts messages keyed by outlet name (``news`` when missing), with their order."""
    return records.select(
        F.lit(config.NEWS_TOPIC).alias("topic"),
        message_key("source", "news").alias("key"),
        encode_json(*NEWS_FIELDS).alias("value"),
        _sent(),
    )


def message_log(layout: Layout) -> str:
    """Where the producers of a deployment publish."""
    return layout.table("messages", "out")


def _seen_urls(layout: Layout) -> str:
    return layout.table("feeds", "seen_urls")


def stage_new_articles(responses: DataFrame, lexicon: DataFrame | sentiment.Lexicon, layout: Layout, batch: int) -> DataFrame:
    """First sightings of article URLs that were never published, scored and stored for the batch."""
    first = feeds.first_sightings(feeds.normalize_articles(responses)).drop("sightings").persist()
    try:
        new = unseen(first, "id", _seen_urls(layout)).withColumn("timestamp", epoch_seconds("fetched_at"))
        staged = f"{layout.table('feeds', 'new_articles')}/batch_id={batch}"
        write_table(sentiment.score_sentiment(new, lexicon), staged)
    finally:
        first.unpersist()
    return responses.sparkSession.read.parquet(staged)


def _remember_published(spark: SparkSession, layout: Layout, batch: int) -> None:
    """Take the articles of a published batch into the index of seen URLs."""
    news = read_log(spark, message_log(layout), batch).where(F.col("topic") == config.NEWS_TOPIC)
    remember(news.select(F.get_json_object(F.col("value").cast("string"), "$.id").alias("id")), "id", _seen_urls(layout), batch)


def is_settled(spark: SparkSession, layout: Layout, batch: int) -> bool:
    """Whether a batch is published; the newest batch's articles are remembered first.

    A run that broke off between publishing and remembering is made up for
    here, before the next one looks for new articles.
    """
    newest = newest_batch(spark, message_log(layout), until=batch)
    if newest is not None:
        _remember_published(spark, layout, newest)
    return newest == batch


def publish_responses(
    responses: DataFrame, lexicon: DataFrame | sentiment.Lexicon, layout: Layout, batch: int, producers: Sequence[str] = ("quotes", "news", "fx")
) -> None:
    """Publish landed responses as one numbered batch of the message log.

    ``producers`` says whose messages are made.  Running a batch again
    publishes nothing more, wherever the first run ended.
    """
    spark = responses.sparkSession
    if is_settled(spark, layout, batch):
        return
    checked = feeds.split_responses(responses).persist()
    try:
        write_table(feeds.failures(checked), f"{layout.table('feeds', 'failures')}/batch_id={batch}")
        made = {
            "quotes": lambda: quote_messages(checked),
            "news": lambda: news_messages(stage_new_articles(checked, lexicon, layout, batch)),
            "fx": lambda: fx_messages(checked),
        }
        messages = reduce(DataFrame.unionByName, [made[producer]() for producer in producers])
        publish_messages(messages, message_log(layout), batch=batch, order=[SENT])
    finally:
        checked.unpersist()
    _remember_published(spark, layout, batch)


def publish_to_kafka(responses: DataFrame, lexicon: DataFrame | sentiment.Lexicon, layout: Layout, batch: int, options: Mapping[str, str]) -> None:
    """Publish landed responses to Kafka topics.

    Kafka has no transaction across a whole batch here: a batch that breaks off is sent again.
    """
    index = _seen_urls(layout)
    if is_remembered(responses, index, batch):
        return
    checked = feeds.split_responses(responses).persist()
    try:
        write_table(feeds.failures(checked), f"{layout.table('feeds', 'failures')}/batch_id={batch}")
        articles = stage_new_articles(checked, lexicon, layout, batch)
        publish_messages(quote_messages(checked).unionByName(fx_messages(checked)).unionByName(news_messages(articles)), "kafka", options)
    finally:
        checked.unpersist()
    remember(articles, "id", index, batch)


def publish_new_articles(spark: SparkSession, responses: DataFrame, lexicon, layout: Layout) -> DataFrame:
    """Run the news producer once more on its memory; returns the messages of this run."""
    newest = newest_batch(spark, message_log(layout))
    batch = 0 if newest is None else newest + 1
    publish_responses(responses, lexicon, layout, batch, ["news"])
    return read_log(spark, message_log(layout), batch).select("topic", "key", "value")


def _published_job(spark: SparkSession, tables_dir: str, producer: str) -> DataFrame:
    """Run one producer over all landed responses and read its messages back."""
    layout = config.new_layout(spark, f"{producer}-producer")
    lexicon = sentiment.load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon")) if producer == "news" else None
    publish_responses(_responses(spark, tables_dir), lexicon, layout, 0, [producer])
    return read_messages(spark, message_log(layout))


def quote_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote producer: one stock-prices message per usable quote response."""
    return _published_job(spark, tables_dir, "quotes")


def fx_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX producer: one fx-rates message per currency pair of each usable response."""
    return _published_job(spark, tables_dir, "fx")


def news_producer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """News producer: each new article once, scored with the lexicon, to news-posts."""
    return _published_job(spark, tables_dir, "news")


def run_daily_news(responses: DataFrame, lexicon: DataFrame | sentiment.Lexicon, layout: Layout, day: dt.date) -> None:
    """One daily run of the news producer over the responses fetched on a UTC date.

    Days must run in order; running one again changes nothing.  A report row
    (run_date, articles, published, repeats) is kept for each day that had
    articles.
    """
    spark, batch = responses.sparkSession, (day - dt.date(1970, 1, 1)).days
    landed = responses.where((F.col("fetched_at") >= F.lit(day)) & (F.col("fetched_at") < F.lit(day + dt.timedelta(days=1))))
    publish_responses(landed, lexicon, layout, batch, ["news"])
    published = read_log(spark, message_log(layout), batch).agg(F.count("*").alias("published"))
    articles = feeds.normalize_articles(landed).agg(F.countDistinct("id").alias("articles")).where("articles > 0")
    report = articles.join(F.broadcast(published)).select(
        F.lit(day).alias("run_date"), "articles", "published", (F.col("articles") - F.col("published")).alias("repeats")
    )
    write_table(report.coalesce(1), f"{layout.table('feeds', 'runs')}/batch_id={batch}")


def news_producer_runs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news producer run once for each day, on a memory of published URLs that outlasts the runs."""
    responses = _responses(spark, tables_dir)
    lexicon = sentiment.load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))
    layout = config.new_layout(spark, "news-producer-runs")
    days = responses.where("feed = 'news'").select(F.to_date("fetched_at").alias("day")).distinct().orderBy("day")
    for row in days.collect():
        run_daily_news(responses, lexicon, layout, row.day)
    runs = "run_date date, articles bigint, published bigint, repeats bigint"
    if not path_exists(spark, layout.table("feeds", "runs")):
        return spark.createDataFrame([], runs)
    return spark.read.schema(runs).parquet(f"{layout.table('feeds', 'runs')}/*")


def topic_sentiment_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sentiment per 5-minute window of newly seen English articles on market topics."""
    responses = _responses(spark, tables_dir)
    lexicon = read_table(spark, tables_dir, "sentiment_lexicon")
    matched = feeds.match_articles(feeds.normalize_articles(responses))
    first = feeds.first_sightings(matched, MATCH_ORDER)
    scored = sentiment.score_sentiment(first, lexicon).withColumn("event_time", F.col("fetched_at"))
    return windows.tumbling_agg(
        scored,
        config.WINDOW,
        [],
        [
            F.count(F.lit(1)).alias("articles"),
            exact_mean("sentiment_polarity").alias("avg_sentiment"),
            exact_mean("sentiment_subjectivity").alias("avg_subjectivity"),
        ],
    )


def responses_to_gold_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """End to end from landed responses: publish, refine, window and join.

    Quotes take the poll time rounded to the millisecond as event time, and
    records of one ticker in one millisecond count once; articles are the
    news producer's (first sighting, lexicon sentiment).  Normalized quote
    records are staged once, and both the messages and the silver quotes are
    derived from the staged table, so each response body is parsed once.
    """
    layout = config.new_layout(spark, "responses-to-gold")
    lexicon = sentiment.load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))
    responses = feeds.split_responses(_responses(spark, tables_dir)).persist()
    write_table(feeds.failures(responses), layout.table("feeds", "failures"))
    staged_quotes = layout.table("feeds", "quote_records")
    write_table(feeds.normalize_quotes(responses, carry=["fetched_at"]), staged_quotes)
    records = spark.read.parquet(staged_quotes)
    articles = stage_new_articles(responses, lexicon, layout, 0)
    messages = quote_record_messages(records).unionByName(fx_messages(responses)).unionByName(news_messages(articles))
    publish_messages(messages, message_log(layout), batch=0, order=[SENT])
    responses.unpersist()

    quotes = (
        records.withColumn("ms", epoch_micros_to_millis("fetched_at"))
        .groupBy("ticker", "ms")
        .agg(F.min_by(F.struct("price", "open", "high", "low", "volume"), F.col("response_id")).alias("q"))
        .select(
            "ticker",
            F.col("q.open").alias("open"),
            F.col("q.high").alias("high"),
            F.col("q.low").alias("low"),
            F.col("q.price").alias("close"),
            F.col("q.volume").alias("volume"),
            F.col("ms").alias("timestamp"),
            F.timestamp_millis("ms").alias("event_time"),
        )
    )
    news = articles.withColumn("timestamp", epoch_micros_to_millis("fetched_at")).withColumn(
        "event_time", F.timestamp_millis("timestamp")
    )
    write_table(quotes.withColumn("volume", F.col("volume").try_cast("long")), layout.silver("stocks"))
    write_table(news.drop("fetched_at", "response_id", "item_index", "language"), layout.silver("news_posts"))
    result = gold.join_sentiment(windows.stock_windows(quotes), windows.sentiment_windows(news))
    write_table(result, layout.gold("stock_prices"))
    return spark.read.parquet(layout.gold("stock_prices"))


# Reference SQL (DuckDB, over the input tables as views named after them).

_REASON_SQL = """CASE
  WHEN feed IN ('news', 'fx') AND http_status >= 400 THEN 'http_error'
  WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
  WHEN feed = 'quotes' AND (json_type(body) <> 'OBJECT' OR NOT list_contains(json_keys(body), 'values')) THEN 'no_values'
  WHEN feed = 'news' AND (json_type(body) <> 'OBJECT' OR coalesce(json_extract_string(body, '$.status') <> 'ok', true))
    THEN 'status_not_ok'
  WHEN feed = 'fx' AND json_type(body) <> 'ARRAY' THEN 'not_a_list'
END"""

SPLIT_RESPONSES_SQL = f"""
SELECT response_id, feed, reason IS NULL AS ok, reason
FROM (SELECT *, {_REASON_SQL} AS reason FROM api_responses)
"""


def _usable_sql(feed: str) -> str:
    return f"(SELECT * FROM (SELECT *, {_REASON_SQL} AS reason FROM api_responses WHERE feed = '{feed}') WHERE reason IS NULL)"


_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
_EPOCH_SECONDS = "epoch_us(fetched_at) / 1000000.0"

NORMALIZE_QUOTES_SQL = f"""
SELECT response_id, request_key AS ticker, CAST(bar->>'close' AS DOUBLE) AS price,
       CAST(bar->>'open' AS DOUBLE) AS open, CAST(bar->>'high' AS DOUBLE) AS high,
       CAST(bar->>'low' AS DOUBLE) AS low, CAST(bar->>'volume' AS DOUBLE) AS volume,
       {_EPOCH_SECONDS} AS timestamp, 'USD' AS currency
FROM (SELECT *, json_extract(body, '$.values[0]') AS bar FROM {_usable_sql("quotes")})
WHERE {" AND ".join(f"regexp_matches(coalesce(bar->>'{c}', ''), '{_DECIMAL}')" for c in ("open", "high", "low", "close", "volume"))}
"""

ARTICLES_SQL = f"""
SELECT response_id, fetched_at, CAST(i AS INTEGER) AS item_index, e->>'url' AS id, e->>'title' AS title,
       e->>'description' AS description, e->>'content' AS content, e->>'author' AS author,
       e->'source'->>'name' AS source, e->>'url' AS url, e->>'urlToImage' AS image_url,
       e->>'publishedAt' AS published_at, e->>'language' AS language
FROM (SELECT response_id, fetched_at, i, json_extract(body, '$.articles[' || i || ']') AS e
      FROM {_usable_sql("news")} AS r,
           LATERAL (SELECT unnest(range(CAST(coalesce(json_array_length(r.body, '$.articles'), 0) AS BIGINT))) AS i))
WHERE e->>'url' IS NOT NULL AND e->>'url' <> ''
"""
NORMALIZE_ARTICLES_SQL = ARTICLES_SQL

NORMALIZE_FX_SQL = f"""
SELECT response_id, CAST(i AS INTEGER) AS item_index, e->>'base' AS base, e->>'quote' AS target,
       CASE WHEN json_type(e, '$.rate') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN CAST(e->'rate' AS DOUBLE) END AS rate,
       {_EPOCH_SECONDS} AS timestamp
FROM (SELECT response_id, fetched_at, i, json_extract(body, '$[' || i || ']') AS e
      FROM {_usable_sql("fx")} AS r, LATERAL (SELECT unnest(range(CAST(json_array_length(r.body) AS BIGINT))) AS i))
"""

SAFE_CASTS_SQL = f"""
SELECT response_id, try_strptime((bar->>'datetime') || ' +0000', '%Y-%m-%d %H:%M:%S %z') AS bar_time,
       TRY_CAST(bar->>'open' AS DOUBLE) AS open, TRY_CAST(bar->>'high' AS DOUBLE) AS high,
       TRY_CAST(bar->>'low' AS DOUBLE) AS low, TRY_CAST(bar->>'close' AS DOUBLE) AS close,
       TRY_CAST(bar->>'volume' AS DOUBLE) AS volume
FROM (SELECT *, json_extract(body, '$.values[0]') AS bar FROM api_responses
      WHERE feed = 'quotes' AND json_valid(body) AND json_type(body) = 'OBJECT'
        AND json_type(body, '$.values') = 'ARRAY' AND json_array_length(body, '$.values') > 0)
"""

_TERMS = "|".join(t.replace(" ", " ") for t in feeds.MARKET_TERMS)
_TERMS_RE = rf"(?i)(^|[^\pL\p{{Nd}}])({_TERMS})([^\pL\p{{Nd}}]|$)"

MATCH_ARTICLES_SQL = f"""
SELECT response_id, item_index, id, title, description, language FROM ({ARTICLES_SQL})
WHERE language = 'en' AND (coalesce(regexp_matches(title, '{_TERMS_RE}'), false)
                           OR coalesce(regexp_matches(description, '{_TERMS_RE}'), false))
"""

FIRST_SEEN_ARTICLES_SQL = f"""
SELECT id, response_id, fetched_at, item_index, count(*) OVER (PARTITION BY id) AS sightings
FROM ({ARTICLES_SQL})
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at, response_id, item_index) = 1
"""

_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


_ZONE = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)$"


def iso_sql(col: str) -> str:
    """ISO-8601 text as an instant; text without a zone is read as UTC."""
    zoned = f"CASE WHEN regexp_matches({col}, '{_ZONE}') THEN {col} ELSE {col} || '+00:00' END"
    return f"CASE WHEN regexp_matches({col}, '{_ISO}') THEN TRY_CAST({zoned} AS TIMESTAMPTZ) END"


NEWEST_ARTICLES_PER_POLL_SQL = f"""
SELECT response_id, CAST(rank AS INTEGER) AS rank, id, published_at FROM (
  SELECT *, row_number() OVER (PARTITION BY response_id ORDER BY published_at DESC, id, item_index) AS rank
  FROM (SELECT response_id, id, item_index, {iso_sql("published_at")} AS published_at FROM ({ARTICLES_SQL}))
  WHERE published_at IS NOT NULL)
WHERE rank <= 20
"""

NEWEST_ARTICLES_SQL = f"""
SELECT id, published_at, CAST(row_number() OVER (ORDER BY published_at DESC, id) AS INTEGER) AS rank
FROM (SELECT id, max({iso_sql("published_at")}) AS published_at FROM news_posts
      WHERE id IS NOT NULL GROUP BY id HAVING max({iso_sql("published_at")}) IS NOT NULL)
ORDER BY published_at DESC, id LIMIT 20
"""

LATEST_BAR_SQL = """
SELECT ticker, bar_time, open, high, low, close, volume, polled_at FROM minute_bars
WHERE bar_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY bar_time DESC, polled_at DESC NULLS LAST,
                                                    close DESC NULLS LAST, volume DESC NULLS LAST,
                                                    open DESC NULLS LAST, high DESC NULLS LAST,
                                                    low DESC NULLS LAST) = 1
"""

ARTICLE_TEXT_SQL = "SELECT id, concat_ws(' ', nullif(title, ''), nullif(description, '')) AS article_text FROM news_posts"
MESSAGE_KEYS_SQL = "SELECT id, encode(coalesce(nullif(source, ''), 'news')) AS key FROM news_posts"
SURROGATE_KEYS_SQL = """
SELECT ticker, timestamp,
       md5(concat_ws('-', coalesce(CAST(ticker AS VARCHAR), '_null_'), coalesce(CAST(timestamp AS VARCHAR), '_null_'))) AS row_key
FROM stocks
"""

RESPONSES_TO_GOLD_PRICES_SQL = f"""
WITH q AS (
  SELECT ticker, ms, arg_min(price, response_id) AS price, arg_min(volume, response_id) AS volume
  FROM (SELECT *, (epoch_us(fetched_at) + 500) // 1000 AS ms
        FROM ({NORMALIZE_QUOTES_SQL.replace("SELECT response_id,", "SELECT response_id, fetched_at,", 1)}))
  GROUP BY ticker, ms)
SELECT ticker, {ts_from_micros("(ms * 1000 // 300000000) * 300000000")} AS window_start,
       {ts_from_micros("(ms * 1000 // 300000000) * 300000000 + 300000000")} AS window_end,
       {mean_sql('price')} AS avg_close, {mean_sql('volume')} AS avg_volume
FROM q GROUP BY ALL
"""

REFERENCE_SQL = {
    "split_responses": SPLIT_RESPONSES_SQL,
    "normalize_quotes": NORMALIZE_QUOTES_SQL,
    "normalize_articles": NORMALIZE_ARTICLES_SQL,
    "normalize_fx": NORMALIZE_FX_SQL,
    "safe_casts": SAFE_CASTS_SQL,
    "match_articles": MATCH_ARTICLES_SQL,
    "first_seen_articles": FIRST_SEEN_ARTICLES_SQL,
    "newest_articles": NEWEST_ARTICLES_SQL,
    "newest_articles_per_poll": NEWEST_ARTICLES_PER_POLL_SQL,
    "latest_bar": LATEST_BAR_SQL,
    "article_text": ARTICLE_TEXT_SQL,
    "message_keys": MESSAGE_KEYS_SQL,
    "surrogate_keys": SURROGATE_KEYS_SQL,
}

PARTIAL_SQL = {
    "responses_to_gold": (
        RESPONSES_TO_GOLD_PRICES_SQL,
        ["ticker", "window_start", "window_end", "avg_close", "avg_volume"],
    ),
}
