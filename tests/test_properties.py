"""Properties over generated inputs: dedup idempotence, JSON round trips, join row counts, score ranges."""

from __future__ import annotations

import datetime as dt
import json
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.operators import sentiment, silver

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

tickers = st.sampled_from(["AAA", "BBB", "", " c ", None])
seconds = st.one_of(st.none(), st.integers(min_value=0, max_value=3_000))
prices = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False))
volumes = st.one_of(st.none(), st.integers(min_value=0, max_value=10**9))
quote_rows = st.lists(st.tuples(tickers, seconds, prices, volumes), max_size=25)

EPOCH = dt.datetime(1970, 1, 1)


def _stocks(spark, rows):
    data = [
        (t, None, None, None, c, v, None if s is None else s * 1000, None if s is None else EPOCH + dt.timedelta(seconds=s))
        for t, s, c, v in rows
    ]
    return spark.createDataFrame(data, schemas.SILVER_STOCKS)


@SETTINGS
@given(rows=quote_rows)
def test_dedup_is_idempotent(spark, rows):
    once = silver.dedup_events(_stocks(spark, rows), ["ticker", "event_time"])
    twice = silver.dedup_events(once, ["ticker", "event_time"])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    assert once.count() == len({(t, s) for t, s, _, _ in rows})


text_parts = st.one_of(st.none(), st.text(max_size=40))


@SETTINGS
@given(values=st.lists(st.tuples(text_parts, text_parts, st.one_of(st.none(), st.floats(allow_nan=False, width=32))), max_size=10))
def test_json_round_trip_keeps_nulls_and_text(spark, values):
    df = spark.createDataFrame(values, "title string, description string, score double")
    from feedlake.functions import decode_json, encode_json

    encoded = df.select(encode_json("title", "description", "score").alias("v"))
    for row, original in zip(encoded.collect(), values):
        doc = json.loads(row.v)
        assert set(doc) == {"title", "description", "score"}
        assert (doc["title"], doc["description"]) == original[:2]
    back = encoded.select(decode_json("v", "title string, description string, score double").alias("r")).select("r.*")
    expected = [(title, text, score if score is not None and math.isfinite(score) else None) for title, text, score in values]  # JSON has no infinity
    assert sorted(map(tuple, back.collect()), key=str) == sorted(expected, key=str)


LEXICON = sentiment.Lexicon(
    words={"good": (0.9, 0.8), "bad": (-0.9, 0.9), "flat": (0.0, 0.1)},
    intensifiers={"very": 2.0, "slightly": 0.5},
    negators=frozenset({"not", "never"}),
)
vocabulary = st.sampled_from(["good", "bad", "flat", "very", "slightly", "not", "never", "market", "Good", "NOT", "it's"])


@SETTINGS
@given(texts=st.lists(st.lists(vocabulary, max_size=12).map(" ".join), min_size=1, max_size=8))
def test_scores_stay_in_range_and_equal_the_python_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = sentiment.sentiment_scores(df, F.col("t"), LEXICON, "s").collect()
    for row in rows:
        p, s = row.s["polarity"], row.s["subjectivity"]
        assert -1.0 <= p <= 1.0 and 0.0 <= s <= 1.0
        ep, es = sentiment.score_text_python(row.t, LEXICON)
        assert abs(p - ep) < 1e-12 and abs(s - es) < 1e-12
