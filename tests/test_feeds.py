"""Feed jobs checked against brute-force Python over the same tables, and round trips."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import tables
from feedlake import config, schemas
from feedlake.operators import feeds, sentiment
from feedlake.plans import feeds as feed_jobs
from feedlake.plans import gold as gold_jobs
from feedlake.plans import silver as silver_jobs
from feedlake.sources import read_table

SCALES = ("sf0.001", "odd")


def _lexicon(spark, folder):
    return sentiment.load_lexicon(read_table(spark, folder, "sentiment_lexicon"))


@pytest.mark.parametrize("scale", SCALES)
def test_score_sentiment_equals_python_rule(spark, scale):
    folder = tables(scale)
    lex = _lexicon(spark, folder)
    news = read_table(spark, folder, "news_posts")
    scored = feed_jobs.score_sentiment_job(spark, folder).collect()
    texts = news.select(
        F.concat_ws(" ", F.nullif("title", F.lit("")), F.nullif("description", F.lit(""))).alias("t")
    ).collect()
    expected = Counter(sentiment.score_text_python(r.t, lex) for r in texts)
    got = Counter((r.sentiment_polarity, r.sentiment_subjectivity) for r in scored)
    assert sum(got.values()) == sum(expected.values())
    e = sorted(expected.elements())
    g = sorted(got.elements())
    assert all(math.isclose(a, b, abs_tol=1e-12) for x, y in zip(e, g) for a, b in zip(x, y))


def test_python_scoring_matches_expressions(spark):
    folder = tables("sf0.001")
    lex = _lexicon(spark, folder)
    news = read_table(spark, folder, "news_posts").select("id", "title", "description")
    inline = sentiment.score_sentiment(news, lex).select("sentiment_polarity", "sentiment_subjectivity")
    shipped = sentiment.score_sentiment(news, lex, method="python").select("sentiment_polarity", "sentiment_subjectivity")
    a = sorted(tuple(r) for r in inline.collect())
    b = sorted(tuple(r) for r in shipped.collect())
    assert len(a) == len(b)
    assert all(math.isclose(x, y, abs_tol=1e-12) for ra, rb in zip(a, b) for x, y in zip(ra, rb))


def test_joined_word_list_gives_the_same_scores(spark):
    """A list of 100,000 words, most of them made up for the test, and texts with every kind of modifier."""
    folder = tables("odd")
    words = read_table(spark, folder, "sentiment_lexicon")
    lex = sentiment.load_lexicon(words)
    boost, no, good = next(iter(lex.intensifiers)), next(iter(lex.negators)), max(lex.words, key=lambda w: abs(lex.words[w][0]))
    made = [(f"{no} {boost} {good} {good}",), (f"{no.upper()} {good}! {boost} {boost} {good}",), (f"{no} x {good}",), (f"{boost} {good}",), ("",), (None,)]
    news = read_table(spark, folder, "news_posts").select("title", "description").union(spark.createDataFrame(made, "title string").withColumn("description", F.lit(None)))
    filler = spark.range(100_000).selectExpr("concat('zz', translate(string(id), '0123456789', 'abcdefghij')) as word", "'word' as kind", "0.5d as polarity", "0.5d as subjectivity", "cast(null as double) as factor")
    inline = sentiment.score_sentiment(news, lex)
    joined = sentiment.score_sentiment(news, words.unionByName(filler), method="join")
    assert joined.columns == inline.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, inline.collect()))


def _split(spark, rows):
    df = spark.createDataFrame(rows, "response_id long, feed string, request_key string, fetched_at timestamp, http_status int, body string")
    return {r.response_id: r.reason for r in feeds.split_responses(df).collect()}


def test_split_responses_reasons(spark):
    t = dt.datetime(2024, 5, 6, 13, 30)
    rows = [
        (1, "quotes", "A", t, 200, '{"status": "error", "message": "x"}'),
        (2, "news", "en", t, 200, '{"status": "error"}'),
        (3, "fx", "USD", t, 500, "[]"),
        (4, "quotes", "A", t, 503, "<html>busy</html>"),
        (5, "quotes", "A", t, 200, '{"values": []}'),
        (6, "fx", "USD", t, 200, '{"base": "USD"}'),
        (7, "news", "en", t, 200, '{"status": "ok", "articles": []}'),
        (8, "quotes", "A", t, 429, '{"values": [{"close": "1"}]}'),
        (9, "news", "en", t, 200, None),
        (10, "fx", "USD", t, 200, '[{"base": "USD", "quote": "EUR", "rate": 0.9}'),
    ]
    assert _split(spark, rows) == {
        1: "no_values", 2: "status_not_ok", 3: "http_error", 4: "invalid_json", 5: None,
        6: "not_a_list", 7: None, 8: None, 9: "invalid_json", 10: "invalid_json",
    }


def test_normalize_quotes_rejects_bad_bars(spark):
    t = dt.datetime(2024, 5, 6, 13, 30, 0, 250000)
    bar = {"datetime": "2024-05-06 13:29:00", "open": "1.5", "high": "2", "low": "1", "close": "1.75", "volume": "100"}
    rows = [
        (1, "quotes", "A", t, 200, json.dumps({"values": [bar]})),
        (2, "quotes", "B", t, 200, json.dumps({"values": []})),
        (3, "quotes", "C", t, 200, json.dumps({"values": [dict(bar, close="n/a")]})),
        (4, "quotes", "D", t, 200, json.dumps({"values": [{k: v for k, v in bar.items() if k != "volume"}]})),
        (5, "quotes", "E", t, 200, json.dumps({"values": [bar, dict(bar, close="9")]})),
    ]
    df = spark.createDataFrame(rows, schemas.API_RESPONSES)
    out = {r.ticker: r for r in feeds.normalize_quotes(df).collect()}
    assert sorted(out) == ["A", "E"]
    assert (out["A"].price, out["A"].volume, out["A"].currency) == (1.75, 100.0, "USD")
    assert out["A"].timestamp == pytest.approx(t.replace(tzinfo=dt.timezone.utc).timestamp())
    assert out["E"].price == 1.75
    assert feeds.normalize_quotes(df, tickers=["E"]).count() == 1


def test_normalize_articles_keeps_null_source_and_skips_missing_urls(spark):
    t = dt.datetime(2024, 5, 6, 9, 0)
    articles = [
        {"source": None, "title": "a", "url": "https://n.example/1", "language": "en"},
        {"source": {"id": None, "name": None}, "title": "b", "url": "https://n.example/2"},
        {"source": {"name": "Outlet"}, "title": "c", "url": ""},
        {"source": {"name": "Outlet"}, "title": "d", "url": None},
        {"source": {"name": "Outlet"}, "title": "e é", "url": "https://n.example/3"},
    ]
    df = spark.createDataFrame(
        [(1, "news", "en", t, 200, json.dumps({"status": "ok", "articles": articles}))], schemas.API_RESPONSES
    )
    out = feeds.normalize_articles(df).collect()
    assert [(r.item_index, r.id, r.source, r.title) for r in out] == [
        (0, "https://n.example/1", None, "a"),
        (1, "https://n.example/2", None, "b"),
        (4, "https://n.example/3", "Outlet", "e é"),
    ]
    records = (
        feeds.normalize_articles(df)
        .withColumn("timestamp", F.lit(1.0))
        .withColumn("sentiment_polarity", F.lit(0.0))
        .withColumn("sentiment_subjectivity", F.lit(0.0))
    )
    keys = feed_jobs.news_messages(records).collect()
    assert [k.key for k in keys] == [b"news", b"news", b"Outlet"]


@pytest.mark.parametrize("scale", SCALES)
def test_news_producer_publishes_first_sightings_once(spark, scale):
    folder = tables(scale)
    messages = feed_jobs.news_producer_job(spark, folder).collect()
    articles = feeds.normalize_articles(read_table(spark, folder, "api_responses")).collect()
    first = {}
    for a in sorted(articles, key=lambda a: (a.fetched_at, a.response_id, a.item_index)):
        first.setdefault(a.id, a)
    lex = _lexicon(spark, folder)
    assert len(messages) == len(first)
    for m in messages:
        value = json.loads(m.value)
        a = first[value["id"]]
        assert m.topic == config.NEWS_TOPIC
        assert m.key == ((a.source or "news") if a.source != "" else "news").encode()
        assert value["timestamp"] == pytest.approx(a.fetched_at.replace(tzinfo=dt.timezone.utc).timestamp())
        text = " ".join(p for p in (a.title, a.description) if p)
        assert (value["sentiment_polarity"], value["sentiment_subjectivity"]) == pytest.approx(
            sentiment.score_text_python(text, lex)
        )
        assert set(value) == set(feed_jobs.NEWS_FIELDS)


@pytest.mark.parametrize("scale", SCALES)
def test_quote_and_fx_messages_round_trip(spark, scale):
    folder = tables(scale)
    quotes = {json.loads(m.value)["ticker"] + str(json.loads(m.value)["timestamp"]): m
              for m in feed_jobs.quote_producer_job(spark, folder).collect()}
    records = feeds.normalize_quotes(read_table(spark, folder, "api_responses")).collect()
    assert len(quotes) == len(records)
    for r in records:
        m = quotes[r.ticker + str(r.timestamp)]
        assert m.key == r.ticker.encode() and m.topic == config.STOCK_TOPIC
        assert json.loads(m.value) == {k: r[k] for k in ("ticker", "price", "open", "high", "low", "volume", "timestamp", "currency")}
    fx = feed_jobs.fx_producer_job(spark, folder).collect()
    rates = feeds.normalize_fx(read_table(spark, folder, "api_responses")).collect()
    got = Counter((m.key, json.dumps(json.loads(m.value), sort_keys=True)) for m in fx)
    want = Counter(
        (None if r.base is None else r.base.encode(),
         json.dumps({"timestamp": r.timestamp, "base": r.base, "target": r.target, "rate": r.rate}, sort_keys=True))
        for r in rates
    )
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_encoded_articles_decode_back_to_rows(spark, scale):
    folder = tables(scale)
    encoded = feed_jobs.encode_messages_job(spark, folder)
    decoded = encoded.select(F.from_json(F.col("value").cast("string"), schemas.SILVER_NEWS).alias("r")).select("r.*")
    original = read_table(spark, folder, "news_posts")
    assert sorted(map(tuple, decoded.collect()), key=str) == sorted(map(tuple, original.collect()), key=str)
    sample = json.loads(encoded.first().value)
    assert set(sample) == set(schemas.SILVER_NEWS.fieldNames())


@pytest.mark.parametrize("scale", SCALES)
def test_published_fx_messages_read_back_as_rows(spark, scale):
    folder = tables(scale)
    messages = feed_jobs.publish_messages_job(spark, folder)
    back = messages.select("key", F.from_json(F.col("value").cast("string"), schemas.SILVER_FX).alias("r"))
    original = read_table(spark, folder, "fx_rates")
    assert sorted(map(tuple, back.select("r.*").collect()), key=str) == sorted(map(tuple, original.collect()), key=str)
    assert all((r.key is None) == (r.r.base is None) for r in back.collect())


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_approx_distinct_articles_within_five_percent(spark, scale):
    folder = tables(scale)
    got = {(r.source, r.event_day): r.approx_articles for r in gold_jobs.approx_distinct_articles_job(spark, folder).collect()}
    exact = defaultdict(set)
    for r in read_table(spark, folder, "news_posts").where("id IS NOT NULL AND event_time IS NOT NULL").collect():
        exact[(r.source, r.event_time.date())].add(r.id)
    assert set(got) == set(exact)
    for key, ids in exact.items():
        assert abs(got[key] - len(ids)) <= 0.05 * len(ids)
        if len(ids) == 1:
            assert got[key] == 1.0


@pytest.mark.parametrize("scale", ("sf0.01", "odd"))
def test_approx_median_close_rank_within_one_percent(spark, scale):
    folder = tables(scale)
    got = {(r.ticker, r.window_start): r.median_close for r in gold_jobs.approx_median_close_job(spark, folder).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, folder, "stocks").where("event_time IS NOT NULL AND close IS NOT NULL").collect():
        minute = r.event_time.replace(second=0, microsecond=0)
        start = minute - dt.timedelta(minutes=minute.minute % 5)
        groups[(r.ticker, start)].append(r.close)
    assert set(got) == set(groups)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        target = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == got[key]]
        assert ranks and min(abs(rk - target) for rk in ranks) <= n // 100


@pytest.mark.parametrize("scale", SCALES)
def test_topic_sentiment_windows_equal_python(spark, scale):
    folder = tables(scale)
    lex = _lexicon(spark, folder)
    matched = feeds.match_articles(feeds.normalize_articles(read_table(spark, folder, "api_responses"))).collect()
    first = {}
    for a in sorted(matched, key=lambda a: (a.fetched_at, a.item_index, a.response_id)):
        first.setdefault(a.id, a)
    groups = defaultdict(list)
    for a in first.values():
        t = a.fetched_at
        start = t.replace(minute=t.minute - t.minute % 5, second=0, microsecond=0)
        groups[start].append(sentiment.score_text_python(" ".join(p for p in (a.title, a.description) if p), lex))
    got = {r.window_start: r for r in feed_jobs.topic_sentiment_windows_job(spark, folder).collect()}
    assert set(got) == set(groups)
    for start, scores in groups.items():
        r = got[start]
        assert r.articles == len(scores)
        assert r.avg_sentiment == pytest.approx(sum(s[0] for s in scores) / len(scores))
        assert r.avg_subjectivity == pytest.approx(sum(s[1] for s in scores) / len(scores))


def test_silver_batch_results_are_unique_by_key(spark):
    folder = tables("odd")
    for job, keys in ((silver_jobs.silver_stocks_batch_job, ["ticker", "event_time"]),
                      (silver_jobs.silver_fx_batch_job, ["base", "target", "event_time"])):
        df = job(spark, folder)
        assert df.count() == df.select(*keys).distinct().count()


def test_safe_casts_keep_a_null_first_bar_as_a_row_of_nulls(spark):
    t = dt.datetime(2024, 5, 6, 13, 30)
    bar = {"datetime": "2024-05-06 13:29:00", "open": "n/a", "high": "2", "low": None, "close": "1.75"}
    rows = [
        (1, "quotes", "A", t, 200, json.dumps({"values": [None, bar]})),
        (2, "quotes", "B", t, 200, json.dumps({"values": [bar]})),
        (3, "quotes", "C", t, 200, json.dumps({"values": []})),
        (4, "quotes", "D", t, 503, "<html>busy</html>"),
    ]
    df = spark.createDataFrame(rows, schemas.API_RESPONSES)
    out = {r.response_id: r for r in feeds.safe_bar_casts(df).collect()}
    assert sorted(out) == [1, 2]
    assert all(v is None for k, v in out[1].asDict().items() if k != "response_id")
    b = out[2]
    assert (b.bar_time, b.open, b.high, b.low, b.close, b.volume) == (dt.datetime(2024, 5, 6, 13, 29), None, 2.0, None, 1.75, None)
