"""Malformed elements, tiny numbers and empty output: each affects only itself.

The responses and messages here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions import exact_mean, message_key
from feedlake.operators import feeds, silver
from feedlake.sources.messages import publish_messages, read_messages, to_messages

POLL = dt.datetime(2024, 5, 6, 13, 30)
BAR = '{"datetime": "2024-05-06 13:30:00", "open": "1", "high": "2", "low": "1", "close": "1.5", "volume": "10"}'


def _responses(spark, feed, *bodies):
    rows = [(k, feed, "A", POLL, 200, body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id long, feed string, request_key string, fetched_at timestamp, http_status int, body string")


def test_a_bad_element_loses_only_itself(spark):
    quotes = feeds.normalize_quotes(_responses(spark, "quotes", f'{{"values": [{BAR}, 7]}}')).collect()
    assert [r.price for r in quotes] == [1.5]
    news = feeds.normalize_articles(_responses(spark, "news", '{"status": "ok", "articles": [5, {"url": "u", "title": "t"}]}')).collect()
    assert [(r.item_index, r.url, r.title) for r in news] == [(1, "u", "t")]
    fx = feeds.normalize_fx(_responses(spark, "fx", '[5, {"base": "USD", "quote": "EUR", "rate": 0.9}]')).collect()
    assert [(r.base, r.rate) for r in fx if r.base] == [("USD", 0.9)]


def test_only_decimal_numbers_are_cast(spark):
    body = '{"values": [{"open": "NaN", "high": "Infinity", "low": "1d", "close": "1e1", "volume": "2"}]}'
    row = feeds.safe_bar_casts(_responses(spark, "quotes", body)).first()
    assert (row.open, row.high, row.low, row.close, row.volume) == (None, None, None, 10.0, 2.0)


def test_very_small_values_keep_their_mean(spark):
    mean = spark.createDataFrame([(3e-13,), (1e-13,)], "x double").agg(exact_mean("x")).first()[0]
    assert abs(mean - 2e-13) < 1e-25


def test_empty_keys_stay_and_empty_output_reads_back(spark, tmp_path):
    rows = spark.createDataFrame([("",), (None,)], "k string")
    assert [r.k for r in rows.select(message_key("k").alias("k")).collect()] == [b"", None]
    assert [r.k for r in rows.select(message_key("k", "news").alias("k")).collect()] == [b"news", b"news"]
    publish_messages(to_messages(rows.where(F.lit(False)), "t", "k"), str(tmp_path / "out"))
    assert read_messages(spark, str(tmp_path / "out")).count() == 0


def test_a_far_timestamp_does_not_fail_the_late_audit(spark):
    rows = [(b'{"timestamp": 1e14}', "fx-rates", 0, 1, POLL), (b'{"timestamp": 1.7e9}', "fx-rates", 0, 2, POLL)]
    bronze = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, ingested_at timestamp")
    assert silver.late_arrivals(bronze).count() == 0
