"""Streaming jobs over a folder of stored tables.

Each job streams its inputs from the stored tables with a one-shot trigger
(everything available, then stop), writes its sink table and checkpoint
under a fresh layout in the shared storage root, and returns the sink read
back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import config, schemas
from feedlake.config import table_path
from feedlake.operators.sentiment import load_lexicon
from feedlake.sources import append_table, read_messages, read_sink, read_table, stream_table, write_table
from feedlake.sources.fs import move_folder, names_in
from feedlake.sources.tables import STATE_PARTITIONS, session_settings
from feedlake.streaming.bronze import start_bronze_ingest
from feedlake.streaming.first_seen import first_seen_stream
from feedlake.streaming.gold import start_fx_gold, start_gold
from feedlake.streaming.pipeline import run_from_responses, run_pipeline
from feedlake.streaming.producers import start_publisher
from feedlake.streaming.silver import SILVER_TABLES, run_silver, start_silver
from feedlake.streaming.supervise import await_all, counting_dropped_rows


SILVER_SCHEMAS = {"stocks": schemas.SILVER_STOCKS, "news_posts": schemas.SILVER_NEWS, "fx_rates": schemas.SILVER_FX}
GOLD_SCHEMA = (
    "ticker string, window_start timestamp, window_end timestamp, avg_close double, avg_volume double, "
    "avg_sentiment double, avg_subjectivity double"
)
FX_GOLD_SCHEMA = "base string, target string, window_start timestamp, window_end timestamp, avg_rate double"


def prepare_replay(spark: SparkSession) -> None:
    """Settings for streaming a stored table once: one state partition per core unless chosen otherwise."""
    config.prepare_session(spark)
    if not spark.conf.get(STATE_PARTITIONS, None):
        spark.conf.set(STATE_PARTITIONS, str(spark.sparkContext.defaultParallelism))


def _read_bronze(spark: SparkSession, path: str) -> DataFrame:
    return read_sink(spark, path, schemas.BRONZE).select(*schemas.BRONZE.fieldNames())


def bronze_ingest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the three feed topics of the message log into a topic-partitioned bronze table."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "bronze-ingest")
    q = start_bronze_ingest(spark, table_path(tables_dir, "bronze_messages"), layout, starting="earliest")
    await_all(spark, [q])
    return _read_bronze(spark, layout.bronze)


def _silver_stream_job(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    prepare_replay(spark)
    layout = config.new_layout(spark, f"silver-stream-{table}")
    q = start_silver(spark, layout, table, bronze_path=table_path(tables_dir, "bronze_messages"))
    await_all(spark, [q])
    return read_sink(spark, layout.silver(table), SILVER_SCHEMAS[table])


def silver_stocks_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze stock-prices messages streamed into the deduplicated silver stocks table."""
    return _silver_stream_job(spark, tables_dir, "stocks")


def silver_news_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze news-posts messages streamed into the deduplicated silver news table."""
    return _silver_stream_job(spark, tables_dir, "news_posts")


def silver_fx_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze fx-rates messages streamed into the deduplicated silver FX table."""
    return _silver_stream_job(spark, tables_dir, "fx_rates")


def silver_fanout_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three silver streams run together from one bronze table; rows written per table."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "silver-fanout")
    run_silver(spark, layout, bronze_path=table_path(tables_dir, "bronze_messages"))
    counts = [
        read_sink(spark, layout.silver(t), SILVER_SCHEMAS[t]).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in SILVER_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def gold_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stocks and news streamed into gold; each closed window written once."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "gold-stream")
    q = start_gold(spark, layout, table_path(tables_dir, "stocks"), table_path(tables_dir, "news_posts"))
    await_all(spark, [q])
    return read_sink(spark, layout.gold("stock_prices"), GOLD_SCHEMA).select(*schemas.GOLD_COLUMNS)


def fx_windows_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver FX rates streamed into the gold table of 5-minute average rates."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "fx-gold-stream")
    q = start_fx_gold(spark, layout, table_path(tables_dir, "fx_rates"))
    await_all(spark, [q])
    return read_sink(spark, layout.gold("fx_rates"), FX_GOLD_SCHEMA)


def first_seen_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Articles streamed through checkpointed first-seen dedup on their URL."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "first-seen-stream")
    source = table_path(tables_dir, "news_posts")
    news = stream_table(spark, source, schemas.SILVER_NEWS)
    sink = layout.table("feeds", "first_seen")
    q = append_table(first_seen_stream(news), sink, layout.checkpoint("feeds", "first_seen"))
    await_all(spark, [q])
    return read_sink(spark, sink, schemas.SILVER_NEWS)


def publish_feeds_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses streamed through the three producers into keyed messages."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "publish-feeds-stream")
    lexicon = load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))
    q, publisher = start_publisher(spark, table_path(tables_dir, "api_responses"), layout, lexicon)
    await_all(spark, [q])
    return read_messages(spark, publisher.messages_path)


def responses_to_gold_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed responses streamed through producers, bronze and silver into gold, each stage on its own checkpoint."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "responses-to-gold-stream")
    lexicon = load_lexicon(read_table(spark, tables_dir, "sentiment_lexicon"))
    run_from_responses(spark, table_path(tables_dir, "api_responses"), layout, lexicon)
    return read_sink(spark, layout.gold("stock_prices"), GOLD_SCHEMA).select(*schemas.GOLD_COLUMNS)


def resume_after_stop_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze and silver run on the first half of the message log, stop, and go on with the rest."""
    prepare_replay(spark)
    layout = config.new_layout(spark, "resume-after-stop")
    bronze = read_table(spark, tables_dir, "bronze_messages")
    cut = bronze.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    first = F.unix_micros("ingested_at") < F.lit(cut)
    source = layout.table("source", "envelopes")
    for half in (first, ~first):
        write_table(bronze.where(half).select(*schemas.ENVELOPE.fieldNames()), source, mode="append")
        run_pipeline(spark, source, layout, starting="earliest", with_gold=False)
    stocks = read_sink(spark, layout.silver("stocks"), schemas.SILVER_STOCKS)
    return stocks.groupBy("ticker", "event_time").agg(F.count(F.lit(1)).alias("occurrences"))


def late_drop_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that each silver stream drops as late when the log arrives one landing day at a time.

    The streams run throughout.  Each day is written by many tasks and then
    moved into their source as one folder, so it is one micro-batch.
    """
    prepare_replay(spark)
    layout = config.new_layout(spark, "late-drop-metrics")
    by_day = layout.table("source", "by_day")
    bronze = read_table(spark, tables_dir, "bronze_messages")
    write_table(bronze.withColumn("landing_day", F.to_date("ingested_at")), by_day, partition_by=["landing_day"])
    landed = layout.table("source", "landed")
    # A batch without data would move the watermark on.
    with counting_dropped_rows(spark) as dropped, session_settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        running = {t: start_silver(spark, layout, t, bronze_path=f"{landed}/*", trigger={"processingTime": "0 seconds"}) for t in SILVER_TABLES}
        try:
            for number, day in enumerate(name for name in names_in(spark, by_day) if name.startswith("landing_day=")):
                move_folder(spark, f"{by_day}/{day}", f"{landed}/day-{number:06d}")
                for query in running.values():
                    query.processAllAvailable()
        finally:
            for query in running.values():
                query.stop()
        counts = [(t, dropped.of(query)) for t, query in running.items()]
    return spark.createDataFrame(counts, "table_name string, rows_dropped bigint")


# Reference SQL (DuckDB, over the input tables as views named after them).


def _closed_windows_sql() -> str:
    from feedlake.plans.gold import gold_sql

    final_mark = (
        "(SELECT least((SELECT max(event_time) FROM stocks), (SELECT max(event_time) FROM news_posts))"
        " - INTERVAL 2 MINUTE)"
    )
    body = gold_sql("(SELECT DISTINCT * FROM stocks)", "(SELECT DISTINCT * FROM news_posts)")
    return f"SELECT * FROM ({body}) WHERE window_end <= {final_mark}"


def _closed_fx_windows_sql() -> str:
    from feedlake.plans.gold import FX_WINDOWS_SQL

    body = FX_WINDOWS_SQL.replace("FROM fx_rates", "FROM (SELECT DISTINCT * FROM fx_rates)")
    mark = "(SELECT max(event_time) - INTERVAL 2 MINUTE FROM fx_rates)"
    return f"SELECT * FROM ({body}) WHERE window_end <= {mark}"


def _silver_counts_sql() -> str:
    from feedlake.plans.silver import SILVER_FX_BATCH_SQL, SILVER_NEWS_BATCH_SQL, SILVER_STOCKS_BATCH_SQL

    return f"""
SELECT 'stocks' AS table_name, count(*) AS row_count FROM ({SILVER_STOCKS_BATCH_SQL})
UNION ALL SELECT 'news_posts', count(*) FROM ({SILVER_NEWS_BATCH_SQL})
UNION ALL SELECT 'fx_rates', count(*) FROM ({SILVER_FX_BATCH_SQL})
"""


REFERENCE_SQL = {
    "gold_stream": _closed_windows_sql(),
    "fx_windows_stream": _closed_fx_windows_sql(),
    "silver_fanout": _silver_counts_sql(),
}

# Landing time and the choice among one id's rows are open; the rest is stated.
PARTIAL_SQL = {
    "bronze_ingest": (
        "SELECT * FROM bronze_messages WHERE topic IN ('stock-prices', 'news-posts', 'fx-rates')",
        ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"],
    ),
    "first_seen_stream": ("SELECT DISTINCT id FROM news_posts WHERE id IS NOT NULL AND id <> ''", ["id"]),
}
