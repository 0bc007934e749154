"""Hand-worked cases for the gold join, the sentiment rule and the parsers' edge cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import sentiment, silver

T0 = 1_704_067_200_000  # 2024-01-01 00:00:00 UTC in epoch milliseconds


def _at(ms):
    return None if ms is None else dt.datetime(2024, 1, 1) + dt.timedelta(milliseconds=ms)


def _stocks(spark, rows):
    data = [
        (t, None, None, None, close, vol, None if ms is None else T0 + ms, _at(ms))
        for t, ms, close, vol in rows
    ]
    return spark.createDataFrame(data, schemas.SILVER_STOCKS)


def _news(spark, rows):
    data = [
        (i, None, None, None, p, s, T0 + ms, _at(ms), None, None, None, None, i, None, None)
        for i, ms, p, s in rows
    ]
    return spark.createDataFrame(data, schemas.SILVER_NEWS)


GOLDEN_LEXICON = sentiment.Lexicon(
    words={"good": (0.5, 0.5), "weak": (-0.25, 0.75)},
    intensifiers={"very": 1.5},
    negators=frozenset({"not"}),
)

SENTIMENT_CASES = [
    ("Good quarter", 0.5, 0.5),
    ("not good", -0.25, 0.5),
    ("very weak", -0.375, 1.0),
    ("not very good", -0.375, 0.75),
    ("good sales, weak outlook", 0.125, 0.625),
    ("Markets open", 0.0, 0.0),
    ("", 0.0, 0.0),
    (None, 0.0, 0.0),
]


@pytest.mark.parametrize("text,polarity,subjectivity", SENTIMENT_CASES)
def test_sentiment_golden_cases(spark, text, polarity, subjectivity):
    df = spark.createDataFrame([(text,)], "t string")
    row = sentiment.sentiment_scores(df, F.col("t"), GOLDEN_LEXICON, "s").first()["s"]
    assert row["polarity"] == pytest.approx(polarity)
    assert row["subjectivity"] == pytest.approx(subjectivity)
    assert sentiment.score_text_python(text, GOLDEN_LEXICON) == pytest.approx((polarity, subjectivity))


def test_sentiment_lexicon_from_table(spark):
    rows = [
        ("good", "word", 0.5, 0.5, None),
        ("weak", "word", -0.25, 0.75, None),
        ("very", "intensifier", None, None, 1.5),
        ("not", "negator", None, None, None),
    ]
    table = spark.createDataFrame(rows, "word string, kind string, polarity double, subjectivity double, factor double")
    assert sentiment.load_lexicon(table) == GOLDEN_LEXICON


def _envelope(spark, values, topic="stock-prices"):
    rows = [
        (None, None if v is None else v.encode("utf-8"), topic, 0, i, dt.datetime(2024, 1, 1), 0, dt.datetime(2024, 1, 1))
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_parse_stocks_seconds_close_fallback_and_volume(spark):
    doc = json.dumps({"ticker": "AAA", "price": 10.5, "volume": 7.9, "timestamp": 1704067200.25})
    row = silver.parse_stocks(_envelope(spark, [doc]), time_unit="s").first()
    assert (row.ticker, row.close, row.volume, row.timestamp) == ("AAA", 10.5, 7, 1704067200250)
    assert row.event_time == dt.datetime(2024, 1, 1, 0, 0, 0, 250000)


def test_parse_rounds_half_millisecond_up(spark):
    doc = json.dumps({"ticker": "A", "timestamp": 1715003035.2115})
    assert silver.parse_stocks(_envelope(spark, [doc]), time_unit="s").first().timestamp == 1715003035212


def test_millisecond_unit_is_never_guessed(spark):
    seconds = json.dumps({"ticker": "A", "timestamp": 1704067200.25})
    millis = json.dumps({"ticker": "A", "timestamp": 1704067200250})
    rows = silver.parse_stocks(_envelope(spark, [seconds, millis]), time_unit="ms").collect()
    assert [r.timestamp for r in rows] == [None, 1704067200250]


@pytest.mark.parametrize("value", ["{oops", "{}", None, '{"ticker": "A", "price": 1', "[1, 2]"])
def test_bad_payloads_give_a_row_of_nulls(spark, value):
    rows = silver.parse_stocks(_envelope(spark, [value]), time_unit="s").collect()
    assert len(rows) == 1 and all(v is None for v in rows[0])


def test_wrongly_typed_field_is_null_and_others_kept(spark):
    doc = json.dumps({"ticker": "A", "volume": "lots", "price": 2.0, "timestamp": 1.0})
    row = silver.parse_stocks(_envelope(spark, [doc]), time_unit="s").first()
    assert (row.ticker, row.volume, row.close, row.timestamp) == ("A", None, 2.0, 1000)


def test_quarantine_reasons(spark):
    values = [None, "{oops", "[1]", '{"ticker": "A"}', '{"timestamp": "soon"}', '{"timestamp": 5}']
    rows = {r.offset: r.reason for r in silver.quarantine(_envelope(spark, values)).collect()}
    assert rows == {0: "null_value", 1: "invalid_json", 2: "invalid_json", 3: "no_timestamp", 4: "no_timestamp"}


def test_first_arrival_takes_lowest_arrival_order(spark):
    rows = [
        (b"k", json.dumps({"ticker": "A", "price": p, "timestamp": 1.0}).encode(), "stock-prices", part, off,
         dt.datetime(2024, 1, 1), 0, dt.datetime(2024, 1, 1, 0, 0, sec))
        for p, part, off, sec in [(3.0, 1, 9, 5), (1.0, 0, 7, 5), (2.0, 0, 3, 6)]
    ]
    bronze = spark.createDataFrame(rows, schemas.BRONZE)
    out = silver.silver_table(bronze, "stocks").collect()
    assert [(r.ticker, r.close) for r in out] == [("A", 1.0)]


def test_dedup_events_is_idempotent(spark):
    stocks = _stocks(spark, [("A", 1, 1.0, 1), ("A", 1, 2.0, 2), (None, None, None, None), (None, None, None, None)])
    once = silver.dedup_events(stocks, ["ticker", "event_time"])
    twice = silver.dedup_events(once, ["ticker", "event_time"])
    assert once.count() == 2
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
