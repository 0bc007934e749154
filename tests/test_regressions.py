"""Regressions for stage mismatches a market-data pipeline like this one is prone to."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from feedlake import config, schemas
from feedlake.config import Layout
from feedlake.operators import feeds, silver, staging
from feedlake.plans import feeds as feed_jobs


def _bronze(spark, docs, topic):
    rows = [
        (None, json.dumps(d).encode(), topic, 0, i, dt.datetime(2024, 1, 1), 0, dt.datetime(2024, 1, 1))
        for i, d in enumerate(docs)
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_float_seconds_are_not_lost_in_a_long_field(spark):
    df = _bronze(spark, [{"ticker": "A", "price": 1.0, "timestamp": 1704067200.5}], "stock-prices")
    assert silver.parse_stocks(df, time_unit="s").first().event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 500000)


def test_price_only_quotes_still_have_a_close(spark):
    df = _bronze(spark, [{"ticker": "A", "price": 3.5, "timestamp": 1.0}], "stock-prices")
    assert silver.parse_stocks(df, time_unit="s").first().close == 3.5


def test_fractional_volume_is_kept_as_a_long(spark):
    df = _bronze(spark, [{"ticker": "A", "volume": 12.9, "timestamp": 1.0}], "stock-prices")
    assert silver.parse_stocks(df, time_unit="s").first().volume == 12


def test_news_holds_sent_and_declared_fields(spark):
    doc = {"id": "u", "title": "t", "author": "a", "source": "s", "url": "u", "image_url": "i",
           "published_at": "2024-01-01T00:00:00Z", "timestamp": 1.0, "subnews": "x", "score": 2.0}
    row = silver.parse_news(_bronze(spark, [doc], "news-posts"), time_unit="s").first()
    assert (row.author, row.image_url, row.subnews, row.score) == ("a", "i", "x", 2.0)
    assert row.title == "t" and row.published_at == "2024-01-01T00:00:00Z"


def test_staging_reads_epoch_milliseconds(spark):
    rows = [("A", 1.0, 1.0, 1.0, 1.0, 5, 1_715_000_000_000, dt.datetime(2024, 5, 6, 12, 53, 20))]
    out = staging.stg_stock_prices(spark.createDataFrame(rows, schemas.SILVER_STOCKS)).first()
    assert out.timestamp == dt.datetime(2024, 5, 6, 12, 53, 20) and out.volume == 5.0


def test_one_layout_names_every_path():
    layout = Layout("/lake")
    assert layout.silver("stocks") == "/lake/tables/silver/stocks"
    assert layout.checkpoint("silver", "stocks") == "/lake/checkpoints/silver/stocks"
    assert layout.gold("stock_prices") == "/lake/tables/gold/stock_prices"


def test_event_time_of_a_quote_is_its_poll_time(spark):
    t = dt.datetime(2024, 5, 6, 13, 34, 49, 808886)
    body = {"values": [{"datetime": "2024-05-06 13:33:00", "open": "1", "high": "1", "low": "1", "close": "1", "volume": "1"}]}
    df = spark.createDataFrame([(1, "quotes", "A", t, 200, json.dumps(body))], schemas.API_RESPONSES)
    ts = feeds.normalize_quotes(df).first().timestamp
    assert abs(ts - t.replace(tzinfo=dt.timezone.utc).timestamp()) < 1e-6


def test_rerun_of_the_news_producer_publishes_nothing_twice(spark, tmp_path):
    from feedlake.operators.sentiment import Lexicon

    t = dt.datetime(2024, 5, 6, 9, 0)
    body = {"status": "ok", "articles": [{"url": "https://n.example/1", "title": "x", "source": {"name": None}}]}
    responses = spark.createDataFrame([(1, "news", "en", t, 200, json.dumps(body))], schemas.API_RESPONSES)
    lexicon = Lexicon({}, {}, frozenset())
    layout = Layout(str(tmp_path / "run"))
    first = feed_jobs.publish_new_articles(spark, responses, lexicon, layout).collect()
    second = feed_jobs.publish_new_articles(spark, responses, lexicon, layout).collect()
    assert len(first) == 1 and second == []
    assert first[0].key == b"news"


def test_null_source_article_is_kept_with_default_key(spark):
    t = dt.datetime(2024, 5, 6, 9, 0)
    body = {"status": "ok", "articles": [{"url": "https://n.example/1", "source": None}]}
    df = spark.createDataFrame([(1, "news", "en", t, 200, json.dumps(body))], schemas.API_RESPONSES)
    rows = feeds.normalize_articles(df).select(F.col("source")).collect()
    assert [r.source for r in rows] == [None]


def test_only_whole_and_rightly_typed_json_is_read(spark):
    """The payloads are deliberately damaged, made up for this test."""
    config.prepare_session(spark)
    values = [
        b'{"ticker": "A", "price": 1.5, "timestamp": 1}',
        b'{"ticker": 123, "price": "NaN", "timestamp": 2}',
        b'{"ticker": {"x": 1}, "price": "2.5", "timestamp": 3}',
        b'{"ticker": "B", "ticker": "C", "timestamp": 4}',
        b'{"ticker": "D", "timestamp": 5} trailing',
        b'{"ticker": "D\xff", "timestamp": 6}',
        b'{"ticker": "E", "timestamp": "Infinity"}',
        b"[1]",
        b"",
        None,
    ]
    t = dt.datetime(2024, 1, 1)
    bronze = spark.createDataFrame([(None, v, "stock-prices", 0, i, t, 0, t) for i, v in enumerate(values)], schemas.BRONZE)
    rows = silver.parse_stocks(bronze, "s", carry=["offset"]).orderBy("offset").collect()
    assert [r.ticker for r in rows] == ["A", None, None, "C", None, None, "E", None, None, None]
    assert [r.close for r in rows] == [1.5] + [None] * 9
    assert [r.timestamp for r in rows] == [1000, 2000, 3000, 4000] + [None] * 6
    reasons = {r.offset: r.reason for r in silver.quarantine(bronze).collect()}
    assert reasons == {4: "invalid_json", 5: "invalid_json", 6: "no_timestamp", 7: "invalid_json", 8: "invalid_json", 9: "null_value"}


def test_a_response_with_text_behind_its_json_fails_and_repeated_keys_pass(spark):
    config.prepare_session(spark)
    t = dt.datetime(2024, 5, 6)
    bodies = ['{"values": []} trailing', '{"values": [], "values": []}']
    df = spark.createDataFrame([(i, "quotes", "A", t, 200, b) for i, b in enumerate(bodies)], schemas.API_RESPONSES)
    assert [r.reason for r in feeds.split_responses(df).orderBy("response_id").collect()] == ["invalid_json", None]


def test_late_filter_lags_one_landing_batch_of_any_topic(spark):
    config.prepare_session(spark)
    day = dt.datetime(2024, 1, 1, 23, 58)
    landed = [("stock-prices", 0, 10_000), ("other", 1, 0), ("stock-prices", 2, 100), ("stock-prices", 3, 20_000), ("stock-prices", 4, 9_990), ("stock-prices", 5, 9_990)]
    rows = [
        (None, json.dumps({"timestamp": s}).encode(), topic, 0, i, day, 0, day + dt.timedelta(minutes=minute))
        for i, (topic, minute, s) in enumerate(landed)
    ]
    rows.append(rows[2][:7] + (day + dt.timedelta(minutes=9),))  # delivered again
    late = silver.late_arrivals(spark.createDataFrame(rows, schemas.BRONZE)).orderBy("offset").collect()
    mark = lambda s: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=s - 120)
    assert [(r.offset, r.watermark) for r in late] == [(2, mark(10_000)), (5, mark(20_000))]
