"""Batch jobs over the raw message log: parsing, backfills, audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from feedlake import config, schemas
from feedlake.functions import decode_json
from feedlake.operators import gold, silver, staging
from feedlake.plans.reference import ts_from_micros
from feedlake.sources import read_table, write_table


def _bronze(spark: SparkSession, tables_dir: str) -> DataFrame:
    config.prepare_session(spark)
    return read_table(spark, tables_dir, "bronze_messages")


def read_topics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes of the three feed topics from the message log; other topics left out."""
    return silver.read_topics_filter(_bronze(spark, tables_dir))


def route_topic_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The news-posts feed of the bronze table, unparsed."""
    return silver.route_topic(_bronze(spark, tables_dir), config.NEWS_TOPIC)


def decode_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX payloads decoded permissively into a typed struct (a row of nulls when undecodable)."""
    fx = silver.route_topic(_bronze(spark, tables_dir), config.FX_TOPIC)
    return fx.select("topic", "partition", "offset", decode_json("value", schemas.FX_MESSAGE).alias("payload"))


def parse_stocks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """stock-prices messages as typed quotes; the log's timestamps are epoch seconds."""
    return silver.parse_stocks(_bronze(spark, tables_dir), time_unit="s")


def parse_news_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """news-posts messages as typed articles."""
    return silver.parse_news(_bronze(spark, tables_dir), time_unit="s")


def parse_fx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """fx-rates messages as typed rates."""
    return silver.parse_fx(_bronze(spark, tables_dir), time_unit="s")


def _backfill(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    bronze = _bronze(spark, tables_dir)
    layout = config.new_layout(spark, f"silver-{table}")
    write_table(silver.silver_table(bronze, table, time_unit="s"), layout.silver(table))
    return spark.read.parquet(layout.silver(table))


def silver_stocks_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver stocks from the whole log: first arrival per (ticker, event_time)."""
    return _backfill(spark, tables_dir, "stocks")


def silver_news_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver news_posts: first arrival per (id, event_time)."""
    return _backfill(spark, tables_dir, "news_posts")


def silver_news_first_seen_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver news_posts with each article URL once, at its first event time."""
    layout = config.new_layout(spark, "silver-first-seen")
    write_table(silver.first_seen_news(_bronze(spark, tables_dir), time_unit="s"), layout.silver("news_posts"))
    return spark.read.parquet(layout.silver("news_posts"))


def silver_fx_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill silver fx_rates: first arrival per (base, target, event_time)."""
    return _backfill(spark, tables_dir, "fx_rates")


def bronze_to_gold_batch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild silver and gold from the raw log in one batch, writing both layers.

    Silver rows are unique by key, so gold skips the exact-copy pass.
    """
    bronze = _bronze(spark, tables_dir)
    layout = config.new_layout(spark, "bronze-to-gold")
    for table in ("stocks", "news_posts"):
        write_table(silver.silver_table(bronze, table, time_unit="s"), layout.silver(table))
    stocks = spark.read.parquet(layout.silver("stocks"))
    news = spark.read.parquet(layout.silver("news_posts"))
    write_table(gold.gold_stock_sentiment(stocks, news, distinct=False), layout.gold("stock_prices"))
    return spark.read.parquet(layout.gold("stock_prices"))


def quarantine_bad_messages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed messages that cannot be placed in time, written to a quarantine table."""
    bronze = _bronze(spark, tables_dir)
    layout = config.new_layout(spark, "quarantine")
    path = layout.table("bronze", "quarantine")
    write_table(silver.quarantine(bronze), path)
    return spark.read.parquet(path)


def topic_volume_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly message volume per feed topic, with distinct messages and bad payloads, for feed monitoring."""
    return silver.topic_volume(_bronze(spark, tables_dir))


def late_arrivals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages a 2-minute watermark would drop, each landing time taken as one micro-batch."""
    return silver.late_arrivals(_bronze(spark, tables_dir))


def dedup_events_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refined quotes deduplicated on ticker and event time."""
    config.prepare_session(spark)
    stocks = read_table(spark, tables_dir, "stocks")
    return silver.dedup_events(stocks, ["ticker", "event_time"])


def union_all_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored silver quotes and freshly parsed log quotes, as one bag."""
    bronze = _bronze(spark, tables_dir)
    stocks = read_table(spark, tables_dir, "stocks")
    return staging.union_all(stocks, silver.parse_stocks(bronze, time_unit="s"))


# Reference SQL (DuckDB, over the input tables as views named after them).

_NUMBER_TYPES = "('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')"


def _num(path: str) -> str:
    return f"CASE WHEN json_type(v, '{path}') IN {_NUMBER_TYPES} THEN CAST(json_extract(v, '{path}') AS DOUBLE) END"


def _str(path: str) -> str:
    return f"CASE WHEN json_type(v, '{path}') = 'VARCHAR' THEN json_extract_string(v, '{path}') END"


def _payload_sql(topic: str) -> str:
    """Rows of one topic with ``v``, the payload text when it is a JSON object, else null."""
    return f"""(SELECT *, CASE WHEN json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS v
  FROM (SELECT *, decode(value) AS txt FROM bronze_messages WHERE topic = '{topic}'))"""


_MILLIS = f"CAST(round({_num('$.timestamp')} * 1000) AS BIGINT)"
_ARRIVAL = 'ingested_at, "partition", "offset"'

PARSED_STOCKS_SQL = f"""
SELECT {_ARRIVAL}, {_str('$.ticker')} AS ticker, {_num('$.open')} AS open, {_num('$.high')} AS high,
       {_num('$.low')} AS low, coalesce({_num('$.close')}, {_num('$.price')}) AS close,
       CAST(trunc({_num('$.volume')}) AS BIGINT) AS volume, {_MILLIS} AS timestamp,
       {ts_from_micros(f"{_MILLIS} * 1000")} AS event_time
FROM {_payload_sql(config.STOCK_TOPIC)}
"""

PARSED_NEWS_SQL = f"""
SELECT {_ARRIVAL}, {_str('$.id')} AS id, {_str('$.title')} AS title, {_str('$.subnews')} AS subnews,
       {_num('$.score')} AS score, {_num('$.sentiment_polarity')} AS sentiment_polarity,
       {_num('$.sentiment_subjectivity')} AS sentiment_subjectivity, {_MILLIS} AS timestamp,
       {ts_from_micros(f"{_MILLIS} * 1000")} AS event_time, {_str('$.description')} AS description,
       {_str('$.content')} AS content, {_str('$.author')} AS author, {_str('$.source')} AS source,
       {_str('$.url')} AS url, {_str('$.image_url')} AS image_url, {_str('$.published_at')} AS published_at
FROM {_payload_sql(config.NEWS_TOPIC)}
"""

PARSED_FX_SQL = f"""
SELECT {_ARRIVAL}, {_str('$.base')} AS base, {_str('$.target')} AS target, {_num('$.rate')} AS rate,
       {_MILLIS} AS timestamp, {ts_from_micros(f"{_MILLIS} * 1000")} AS event_time
FROM {_payload_sql(config.FX_TOPIC)}
"""


def _columns(schema) -> str:
    return ", ".join(schema.fieldNames())


def _first_arrival_sql(parsed: str, keys: list[str], schema) -> str:
    return f"""
SELECT {_columns(schema)} FROM ({parsed})
QUALIFY row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {_ARRIVAL}) = 1
"""


PARSE_STOCKS_SQL = f"SELECT {_columns(schemas.SILVER_STOCKS)} FROM ({PARSED_STOCKS_SQL})"
PARSE_NEWS_SQL = f"SELECT {_columns(schemas.SILVER_NEWS)} FROM ({PARSED_NEWS_SQL})"
PARSE_FX_SQL = f"SELECT {_columns(schemas.SILVER_FX)} FROM ({PARSED_FX_SQL})"
SILVER_STOCKS_BATCH_SQL = _first_arrival_sql(PARSED_STOCKS_SQL, ["ticker", "event_time"], schemas.SILVER_STOCKS)
SILVER_NEWS_BATCH_SQL = _first_arrival_sql(
    f"SELECT * REPLACE (CAST(NULL AS VARCHAR) AS subnews, CAST(NULL AS DOUBLE) AS score) FROM ({PARSED_NEWS_SQL})",
    ["id", "event_time"],
    schemas.SILVER_NEWS,
)
SILVER_NEWS_FIRST_SEEN_SQL = f"""
SELECT {_columns(schemas.SILVER_NEWS)}
FROM (SELECT * REPLACE (CAST(NULL AS VARCHAR) AS subnews, CAST(NULL AS DOUBLE) AS score) FROM ({PARSED_NEWS_SQL}))
WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time NULLS LAST, {_ARRIVAL}) = 1
"""
SILVER_FX_BATCH_SQL = _first_arrival_sql(PARSED_FX_SQL, ["base", "target", "event_time"], schemas.SILVER_FX)


def _gold_over_silver_sql() -> str:
    from feedlake.plans.gold import gold_sql

    return gold_sql(f"({SILVER_STOCKS_BATCH_SQL})", f"({SILVER_NEWS_BATCH_SQL})")


BRONZE_TO_GOLD_BATCH_SQL = _gold_over_silver_sql()

READ_TOPICS_SQL = f"SELECT * FROM bronze_messages WHERE topic IN {tuple(config.FEED_TOPICS)}"
ROUTE_TOPIC_SQL = f"SELECT * FROM bronze_messages WHERE topic = '{config.NEWS_TOPIC}'"

DECODE_MESSAGES_SQL = f"""
SELECT topic, "partition", "offset",
       struct_pack(timestamp := {_num('$.timestamp')}, base := {_str('$.base')},
                   target := {_str('$.target')}, rate := {_num('$.rate')}) AS payload
FROM {_payload_sql(config.FX_TOPIC)}
"""

QUARANTINE_BAD_MESSAGES_SQL = f"""
SELECT DISTINCT topic, "partition", "offset",
  CASE WHEN value IS NULL THEN 'null_value'
       WHEN NOT json_valid(txt) OR json_type(txt) <> 'OBJECT' THEN 'invalid_json'
       WHEN coalesce(json_type(txt, '$.timestamp') NOT IN {_NUMBER_TYPES}, true) THEN 'no_timestamp' END AS reason
FROM (SELECT *, decode(value) AS txt FROM bronze_messages WHERE topic IN {tuple(config.FEED_TOPICS)})
WHERE reason IS NOT NULL
"""

LATE_ARRIVALS_SQL = f"""
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", ingested_at,
         {ts_from_micros("CAST(round(CAST(json_extract(txt, '$.timestamp') AS DOUBLE) * 1000) AS BIGINT) * 1000")} AS event_time
  FROM (SELECT *, decode(value) AS txt FROM bronze_messages WHERE topic IN {tuple(config.FEED_TOPICS)})
  WHERE json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.timestamp') IN {_NUMBER_TYPES}),
t AS (SELECT ingested_at, row_number() OVER (ORDER BY ingested_at) AS batch FROM (SELECT DISTINCT ingested_at FROM bronze_messages)),
b AS (SELECT topic, batch, max(event_time) AS m FROM r JOIN t USING (ingested_at) GROUP BY topic, batch),
wm AS (SELECT topic, batch,
         max(m) OVER (PARTITION BY topic ORDER BY batch RANGE BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
           - INTERVAL 2 MINUTE AS watermark FROM b)
SELECT r.topic, r."partition", r."offset", r.event_time, wm.watermark
FROM r JOIN t USING (ingested_at) JOIN wm USING (topic, batch) WHERE r.event_time <= wm.watermark
QUALIFY row_number() OVER (PARTITION BY r.topic, r."partition", r."offset" ORDER BY batch) = 1
"""

DEDUP_EVENTS_SQL = """
SELECT DISTINCT ON (ticker, event_time) * FROM stocks
ORDER BY ticker, event_time, open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
         volume NULLS FIRST, timestamp NULLS FIRST
"""

UNION_ALL_SQL = f"SELECT {_columns(schemas.SILVER_STOCKS)} FROM stocks UNION ALL {PARSE_STOCKS_SQL}"

TOPIC_VOLUME_SQL = f"""
WITH m AS (
  SELECT topic, "partition", "offset", epoch_us(ingested_at) // 3600000000 AS h, count(*) AS copies,
         max(CASE WHEN value IS NULL OR NOT json_valid(txt) OR json_type(txt) <> 'OBJECT'
                       OR coalesce(json_type(txt, '$.timestamp') NOT IN {_NUMBER_TYPES}, true)
                  THEN 1 ELSE 0 END) AS bad
  FROM (SELECT *, decode(value) AS txt FROM bronze_messages WHERE topic IN {tuple(config.FEED_TOPICS)})
  GROUP BY ALL)
SELECT topic, {ts_from_micros("h * 3600 * 1000000")} AS hour, sum(copies)::BIGINT AS messages,
       count(*) AS distinct_messages, sum(bad)::BIGINT AS bad_messages
FROM m GROUP BY topic, h
"""

REFERENCE_SQL = {
    "topic_volume": TOPIC_VOLUME_SQL,
    "parse_stocks": PARSE_STOCKS_SQL,
    "parse_news": PARSE_NEWS_SQL,
    "parse_fx": PARSE_FX_SQL,
    "silver_stocks_batch": SILVER_STOCKS_BATCH_SQL,
    "silver_news_batch": SILVER_NEWS_BATCH_SQL,
    "silver_fx_batch": SILVER_FX_BATCH_SQL,
    "silver_news_first_seen_batch": SILVER_NEWS_FIRST_SEEN_SQL,
    "bronze_to_gold_batch": BRONZE_TO_GOLD_BATCH_SQL,
    "read_topics": READ_TOPICS_SQL,
    "route_topic": ROUTE_TOPIC_SQL,
    "decode_messages": DECODE_MESSAGES_SQL,
    "quarantine_bad_messages": QUARANTINE_BAD_MESSAGES_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "dedup_events": DEDUP_EVENTS_SQL,
    "union_all": UNION_ALL_SQL,
    "silver_stocks_stream": SILVER_STOCKS_BATCH_SQL,
    "silver_news_stream": SILVER_NEWS_BATCH_SQL,
    "silver_fx_stream": SILVER_FX_BATCH_SQL,
}
