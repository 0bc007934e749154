"""Streaming scenarios: duplicates and late rows, bounded state, join flush, idle feed, restart.

Inputs are small invented rows written one file per micro-batch, so each
file is read as its own batch in order.  Event times are epoch seconds.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.config import Layout
from feedlake.sources import append_table, read_sink, stream_table
from feedlake.streaming.bronze import start_bronze_ingest
from feedlake.streaming.first_seen import first_seen_stream
from feedlake.streaming.gold import start_gold
from feedlake.streaming.silver import run_silver, start_silver
from feedlake.streaming.supervise import await_all, dropped_by_watermark

EPOCH = dt.datetime(1970, 1, 1)


def _stock_message(ticker, seconds, close=1.0):
    return json.dumps({"ticker": ticker, "price": close, "volume": 10.0, "timestamp": float(seconds)})


def _write_envelopes(spark, path, docs, topic="stock-prices", start_offset=0):
    rows = [
        (b"k", d.encode(), topic, 0, start_offset + i, dt.datetime(2024, 1, 1), 0, dt.datetime(2024, 1, 1))
        for i, d in enumerate(docs)
    ]
    spark.createDataFrame(rows, schemas.BRONZE).coalesce(1).write.mode("append").parquet(path)


def _silver_stock_rows(spark, seconds_list, ticker="AAA", close=1.0):
    return [
        (ticker, None, None, None, close, 10, s * 1000, EPOCH + dt.timedelta(seconds=s)) for s in seconds_list
    ]


def _write_stocks(spark, path, seconds_list, close=1.0):
    df = spark.createDataFrame(_silver_stock_rows(spark, seconds_list, close=close), schemas.SILVER_STOCKS)
    df.coalesce(1).write.mode("append").parquet(path)


def _write_news(spark, path, items):
    rows = [
        (i, None, None, None, p, s, t * 1000, EPOCH + dt.timedelta(seconds=t), None, None, None, None, i, None, None)
        for i, t, p, s in items
    ]
    spark.createDataFrame(rows, schemas.SILVER_NEWS).coalesce(1).write.mode("append").parquet(path)


def test_duplicates_and_late_rows_lag_a_batch(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    source = str(tmp_path / "bronze")
    offset = 0
    for batch in ([1000, 1000], [2000], [1001], [1002, 3000]):
        _write_envelopes(spark, source, [_stock_message("AAA", s) for s in batch], start_offset=offset)
        offset += len(batch)
    q = start_silver(spark, layout, "stocks", bronze_path=source, max_files_per_trigger=1)
    await_all(spark, [q])
    times = sorted(r.timestamp // 1000 for r in spark.read.parquet(layout.silver("stocks")).collect())
    assert times == [1000, 1001, 2000, 3000]
    assert dropped_by_watermark(q) == 1
    state_rows = q.lastProgress["stateOperators"][0]["numRowsTotal"]
    assert state_rows == 1


def test_first_arrival_wins_whatever_file_it_is_in(spark, tmp_path):
    """The earliest messages lie in the smallest file, which Spark reads last."""
    layout, source = Layout(str(tmp_path / "run")), str(tmp_path / "bronze")
    for first, close, seconds in ((500, 3.0, range(1, 400)), (200, 2.0, range(1, 200)), (0, 1.0, range(1, 100))):
        _write_envelopes(spark, source, [_stock_message("AAA", s, close) for s in seconds], start_offset=first)
    for _ in range(2):
        await_all(spark, [start_silver(spark, layout, "stocks", bronze_path=source)])
        got = {r.timestamp // 1000: r.close for r in spark.read.parquet(layout.silver("stocks")).collect()}
        assert got == {s: 1.0 if s < 100 else 2.0 if s < 200 else 3.0 for s in range(1, 400)}
        _write_envelopes(spark, source, [_stock_message("AAA", s, 9.0) for s in range(399, 280, -1)], start_offset=1000)


def _gold_rows(spark, layout):
    path = layout.gold("stock_prices")
    try:
        return {r.window_start: r for r in spark.read.parquet(path).collect()}
    except Exception:
        return {}


def test_join_flushes_closed_windows_only(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    stocks, news = str(tmp_path / "stocks"), str(tmp_path / "news")
    _write_stocks(spark, stocks, [310, 320, 610])
    _write_news(spark, news, [("n1", 330, 0.5, 0.25)])
    _write_stocks(spark, stocks, [9000])
    _write_news(spark, news, [("n2", 9000, 0.0, 0.0)])
    q = start_gold(spark, layout, stocks, news)
    await_all(spark, [q])
    rows = _gold_rows(spark, layout)
    w300, w600 = EPOCH + dt.timedelta(seconds=300), EPOCH + dt.timedelta(seconds=600)
    assert set(rows) == {w300, w600}
    assert (rows[w300].avg_sentiment, rows[w300].avg_subjectivity) == (0.5, 0.25)
    assert rows[w600].avg_sentiment is None and rows[w600].avg_close == 1.0


def test_idle_feed_holds_output_back(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    stocks, news = str(tmp_path / "stocks"), str(tmp_path / "news")
    _write_stocks(spark, stocks, [310, 320, 610])
    _write_news(spark, news, [("n1", 330, 0.5, 0.25)])
    _write_stocks(spark, stocks, [9000])
    q = start_gold(spark, layout, stocks, news)
    await_all(spark, [q])
    assert _gold_rows(spark, layout) == {}


def test_restart_passes_each_row_once(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    source = str(tmp_path / "source")
    _write_envelopes(spark, source, [_stock_message("AAA", s) for s in (1000, 1010, 1020)])
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="earliest")])
    run_silver(spark, layout)
    _write_envelopes(spark, source, [_stock_message("AAA", 1020), _stock_message("AAA", 1030)], start_offset=3)
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="earliest")])
    run_silver(spark, layout)
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="earliest")])
    run_silver(spark, layout)
    bronze = spark.read.parquet(layout.bronze)
    assert bronze.count() == 5
    silver = spark.read.parquet(layout.silver("stocks"))
    counts = {r.timestamp // 1000: r["count"] for r in silver.groupBy("timestamp").count().collect()}
    assert counts == {1000: 1, 1010: 1, 1020: 1, 1030: 1}
    stamps = bronze.groupBy("ingested_at").count().collect()
    assert len(stamps) == 2


def test_latest_start_skips_the_backlog(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    source = str(tmp_path / "source")
    _write_envelopes(spark, source, [_stock_message("AAA", 1000)])
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="latest")])
    assert read_sink(spark, layout.bronze, schemas.BRONZE).count() == 0
    _write_envelopes(spark, source, [_stock_message("AAA", 2000)], start_offset=1)
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="latest")])
    assert [r.offset for r in spark.read.parquet(layout.bronze).collect()] == [1]


def test_other_topics_stay_out_of_bronze(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    source = str(tmp_path / "source")
    _write_envelopes(spark, source, [_stock_message("AAA", 1000)])
    _write_envelopes(spark, source, ['{"alive": true}'], topic="heartbeat", start_offset=1)
    await_all(spark, [start_bronze_ingest(spark, source, layout, starting="earliest")])
    assert [r.topic for r in spark.read.parquet(layout.bronze).collect()] == ["stock-prices"]


def test_first_seen_never_passes_a_repeat_across_restarts(spark, tmp_path):
    news = str(tmp_path / "news")
    sink, checkpoint = str(tmp_path / "out"), str(tmp_path / "ckpt")
    _write_news(spark, news, [("u1", 100, 0.1, 0.1), ("", 101, 0.0, 0.0)])
    for _ in range(2):
        stream = stream_table(spark, news, schemas.SILVER_NEWS, max_files_per_trigger=1)
        await_all(spark, [append_table(first_seen_stream(stream), sink, checkpoint)])
        _write_news(spark, news, [("u1", 5000, 0.9, 0.9), ("u2", 50, 0.2, 0.2)])
    ids = sorted(r.id for r in spark.read.parquet(sink).collect())
    assert ids == ["u1", "u2"]
    first = spark.read.parquet(sink).where(F.col("id") == "u1").first()
    assert first.timestamp == 100_000


@pytest.mark.parametrize("table,keys", [("fx_rates", ["base", "target"]), ("news_posts", ["id"])])
def test_stream_equals_batch_in_one_micro_batch(spark, tmp_path, table, keys):
    import os

    from feedlake.operators import silver as silver_ops
    from feedlake.sources import read_table

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    layout = Layout(str(tmp_path / "run"))
    bronze_file = os.path.join(folder, "bronze_messages.parquet")
    await_all(spark, [start_silver(spark, layout, table, bronze_path=bronze_file)])
    streamed = spark.read.parquet(layout.silver(table))
    batch = silver_ops.silver_table(read_table(spark, folder, "bronze_messages"), table)
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_producer_stream_publishes_each_article_once_across_batches_and_restarts(spark, tmp_path):
    import os

    from feedlake.operators import feeds
    from feedlake.operators.sentiment import load_lexicon
    from feedlake.sources import read_messages, read_table
    from feedlake.streaming.producers import start_publisher

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    responses = read_table(spark, folder, "api_responses")
    cut = responses.approxQuantile("response_id", [0.5], 0.0)[0]
    source = str(tmp_path / "responses")
    responses.where(F.col("response_id") <= cut).coalesce(1).write.parquet(source)
    layout = Layout(str(tmp_path / "run"))
    lexicon = load_lexicon(read_table(spark, folder, "sentiment_lexicon"))
    q, publisher = start_publisher(spark, source, layout, lexicon, max_files_per_trigger=1)
    await_all(spark, [q])
    responses.where(F.col("response_id") > cut).coalesce(1).write.mode("append").parquet(source)
    q, publisher = start_publisher(spark, source, layout, lexicon, max_files_per_trigger=1)
    await_all(spark, [q])
    messages = read_messages(spark, publisher.messages_path)
    news_ids = [json.loads(m.value)["id"] for m in messages.where(F.col("topic") == "news-posts").collect()]
    expected_ids = {r.id for r in feeds.normalize_articles(responses).select("id").distinct().collect()}
    assert len(news_ids) == len(set(news_ids)) == len(expected_ids)
    assert set(news_ids) == expected_ids
    failures = spark.read.parquet(publisher.failures_path)
    assert failures.count() == feeds.failures(responses).count()
    assert messages.where(F.col("topic") == "stock-prices").count() == feeds.normalize_quotes(responses).count()


def test_a_failing_query_stops_the_group(spark, tmp_path):
    def explode(batch, batch_id):
        raise RuntimeError("made-up failure for the test")

    rates = spark.readStream.format("rate").option("rowsPerSecond", 5).load()
    failing = rates.writeStream.foreachBatch(explode).option("checkpointLocation", str(tmp_path / "a")).start()
    healthy = (
        rates.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "b"))
        .trigger(processingTime="1 second").start()
    )
    with pytest.raises(Exception):
        await_all(spark, [failing, healthy])
    assert not healthy.isActive and not failing.isActive


def test_pipeline_resumes_to_the_same_gold(spark, tmp_path):
    from feedlake.streaming.pipeline import resume_pipeline, run_pipeline

    source = str(tmp_path / "source")
    docs = [_stock_message("AAA", s, close=float(s)) for s in (1000, 1100, 1400)]
    _write_envelopes(spark, source, docs)
    news = json.dumps({"id": "u", "timestamp": 1010.0, "sentiment_polarity": 0.5, "sentiment_subjectivity": 0.5})
    _write_envelopes(spark, source, [news], topic="news-posts", start_offset=10)
    layout = Layout(str(tmp_path / "run"))
    run_pipeline(spark, source, layout, starting="earliest")
    closing = json.dumps({"id": "z", "timestamp": 9000.0, "sentiment_polarity": 0.0, "sentiment_subjectivity": 0.0})
    _write_envelopes(spark, source, [_stock_message("AAA", 9000)], start_offset=20)
    _write_envelopes(spark, source, [closing], topic="news-posts", start_offset=21)
    resume_pipeline(spark, source, layout)
    resume_pipeline(spark, source, layout)
    rows = sorted(spark.read.parquet(layout.gold("stock_prices")).collect(), key=lambda r: r.window_start)
    assert [(r.window_start, r.avg_close, r.avg_sentiment) for r in rows] == [
        (EPOCH + dt.timedelta(seconds=900), 1050.0, 0.5),
        (EPOCH + dt.timedelta(seconds=1200), 1400.0, None),
    ]
    assert spark.read.parquet(layout.silver("stocks")).count() == 4


def test_max_watermark_policy_emits_despite_an_idle_feed(spark, tmp_path):
    layout = Layout(str(tmp_path / "run"))
    stocks, news = str(tmp_path / "stocks"), str(tmp_path / "news")
    _write_stocks(spark, stocks, [310, 320, 610])
    _write_news(spark, news, [("n1", 330, 0.5, 0.25)])
    _write_stocks(spark, stocks, [9000])
    q = start_gold(spark, layout, stocks, news, watermark_policy="max")
    await_all(spark, [q])
    assert set(_gold_rows(spark, layout)) == {EPOCH + dt.timedelta(seconds=300), EPOCH + dt.timedelta(seconds=600)}
    assert spark.conf.get("spark.sql.streaming.multipleWatermarkPolicy", None) in (None, "min")
