"""The message log, the memory of published URLs, and the chain from landed responses to gold."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.config import Layout
from feedlake.operators import feeds
from feedlake.operators.sentiment import Lexicon, load_lexicon
from feedlake.plans import feeds as feed_jobs
from feedlake.sources import message_log, read_table
from feedlake.sources.tables import session_settings
from feedlake.streaming import jobs

DAY = dt.date(2024, 5, 6)


def articles(spark, *polls):
    """News responses made up for the test: a day, then the URLs of one poll."""
    rows = []
    for k, (day, *urls) in enumerate(polls):
        body = {"status": "ok", "articles": [{"url": u, "title": u, "source": {"name": "outlet"}} for u in urls]}
        rows.append((k, "news", "en", dt.datetime(2024, 5, 6 + day, 9, 0, k), 200, json.dumps(body)))
    return spark.createDataFrame(rows, schemas.API_RESPONSES)


def test_offsets_have_no_gaps_and_a_repeated_batch_changes_nothing(spark, tmp_path, monkeypatch):
    log = str(tmp_path / "log")
    messages = spark.range(500).selectExpr("if(id < 450, 'a', 'b') as topic", "encode(if(id % 3 = 0, 'hot', string(id % 40)), 'UTF-8') as key", "encode(string(id), 'UTF-8') as value", "id as at")
    message_log.publish_batch(messages.where("id % 2 = 0"), log, 0, ["at"])
    move = message_log.move_folder
    monkeypatch.setattr(message_log, "move_folder", lambda *a: (_ for _ in ()).throw(OSError("made-up failure for the test")))
    with pytest.raises(OSError):
        message_log.publish_batch(messages.where("id % 2 = 1"), log, 1, ["at"])
    monkeypatch.setattr(message_log, "move_folder", move)
    for _ in range(2):
        message_log.publish_batch(messages.where("id % 2 = 1"), log, 1, ["at"])
    message_log.publish_batch(messages.limit(0), log, 2, ["at"])
    message_log.publish_batch(messages.where("topic = 'b'"), log, 7, ["at"])
    rows = message_log.read_log(spark, log).collect()
    assert len(rows) == 550
    parts = {}
    for r in sorted(rows, key=lambda r: (r.topic, r.partition, r.offset)):
        parts.setdefault((r.topic, r.partition), []).append(r)
        assert r.timestamp is not None and r.timestampType == 0
    for (topic, _), part in parts.items():
        assert [r.offset for r in part] == list(range(len(part)))
        values = [int(r.value) for r in part if topic == "a"]
        assert values == sorted(values, key=lambda v: (v % 2, v))


def test_published_urls_are_remembered_after_a_break(spark, tmp_path, monkeypatch):
    layout, lexicon = Layout(str(tmp_path / "run")), Lexicon({}, {}, frozenset())
    polls = articles(spark, (0, "u1", "u2"), (0, "u2", "u3"), (1, "u3"), (2, "u1", "u4"))
    remember = feed_jobs._remember_published
    monkeypatch.setattr(feed_jobs, "_remember_published", lambda *a: (_ for _ in ()).throw(OSError("made-up failure for the test")))
    with pytest.raises(OSError):
        feed_jobs.run_daily_news(polls, lexicon, layout, DAY)
    monkeypatch.setattr(feed_jobs, "_remember_published", remember)
    for day in (0, 1, 2, 2):
        feed_jobs.run_daily_news(polls, lexicon, layout, DAY + dt.timedelta(days=day))
    runs = spark.read.parquet(f"{layout.table('feeds', 'runs')}/*").orderBy("run_date").collect()
    assert [tuple(r) for r in runs] == [(DAY, 3, 3, 0), (DAY + dt.timedelta(days=1), 1, 0, 1), (DAY + dt.timedelta(days=2), 2, 1, 1)]
    sent = [json.loads(m.value)["id"] for m in message_log.read_log(spark, feed_jobs.message_log(layout)).collect()]
    assert sorted(sent) == ["u1", "u2", "u3", "u4"]


def test_daily_runs_together_publish_what_one_run_does(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    runs = feed_jobs.news_producer_runs_job(spark, folder).collect()
    records = feeds.normalize_articles(read_table(spark, folder, "api_responses"))
    by_day = {r.day: r.n for r in records.groupBy(F.to_date("fetched_at").alias("day")).agg(F.countDistinct("id").alias("n")).collect()}
    assert {r.run_date: r.articles for r in runs} == by_day
    assert sum(r.published for r in runs) == records.select("id").distinct().count()
    assert all(r.repeats == r.articles - r.published for r in runs)


def test_streams_stopped_half_way_write_each_quote_once(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = jobs.resume_after_stop_job(spark, folder).collect()
    assert rows and all(r.occurrences == 1 for r in rows)


def test_late_drops_of_all_landing_days_count(spark, tmp_path):
    """More landing days than Spark keeps updates of one run; the messages are made up, and that of the fourth day comes too late."""
    rows = [
        (b"k", json.dumps({"ticker": "AAA", "price": 1.0, "volume": 1.0, "timestamp": float(s)}).encode(), "stock-prices", 0, k, None, 0, dt.datetime(2024, 1, 1 + k))
        for k, s in enumerate([1000, 2000, 1001, 1002, 3000, 4000, 5000])
    ]
    spark.createDataFrame(rows, schemas.BRONZE).write.parquet(str(tmp_path / "bronze_messages.parquet"))
    with session_settings(spark, {"spark.sql.streaming.numRecentProgressUpdates": "3"}):
        got = jobs.late_drop_metrics_job(spark, str(tmp_path)).collect()
    assert {r.table_name: r.rows_dropped for r in got} == {"stocks": 1, "news_posts": 0, "fx_rates": 0}
