"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlake.functions import (
    article_text,
    decode_json,
    epoch_to_timestamp,
    json_field,
    load_time,
    message_key,
    parse_iso_timestamp,
    safe_cast,
    surrogate_key,
)


def test_json_field_reads_nested_fields_and_elements(spark):
    df = spark.createDataFrame([('{"values": [{"close": "1.5"}, {"close": "2"}]}',), ("{}",), (None,)], "b string")
    parsed = decode_json("b", "struct<values: array<struct<close: string>>>")
    rows = df.select(json_field(parsed, "values[1].close").alias("c"), json_field(parsed, "values[5].close").alias("d")).collect()
    assert [(r.c, r.d) for r in rows] == [("2", None), (None, None), (None, None)]


def test_load_time_is_fixed_when_given(spark):
    now = dt.datetime(2024, 5, 6, 12, 0)
    row = spark.range(3).select(load_time(now).alias("t"), load_time().alias("u")).collect()
    assert {r.t for r in row} == {now}
    assert len({r.u for r in row}) == 1


def test_safe_cast_gives_null_for_bad_text(spark):
    df = spark.createDataFrame([("1.5",), ("n/a",), ("",), (None,), ("2024-05-06 13:00:00",)], "s string")
    rows = df.select(safe_cast("s", "double").alias("d"), safe_cast("s", "timestamp").alias("t")).collect()
    assert [r.d for r in rows] == [1.5, None, None, None, None]
    assert rows[4].t == dt.datetime(2024, 5, 6, 13, 0)


def test_message_key_defaults_null_and_empty(spark):
    df = spark.createDataFrame([("Börse Blick",), ("",), (None,), (" ",)], "s string")
    keys = [r.k for r in df.select(message_key("s", "news").alias("k")).collect()]
    assert keys == ["Börse Blick".encode("utf-8"), b"news", b"news", b" "]


def test_surrogate_key_is_null_safe_and_accepts_known_collisions(spark):
    df = spark.createDataFrame([("a-b", "c"), ("a", "b-c"), (None, "x"), ("_null_", "x"), ("a", None)], "p string, q string")
    keys = [r.k for r in df.select(surrogate_key("p", "q").alias("k")).collect()]
    assert keys[0] == keys[1] and keys[2] == keys[3]
    assert all(len(k) == 32 and k == k.lower() for k in keys)
    import hashlib

    assert keys[4] == hashlib.md5(b"a-_null_").hexdigest()


def test_article_text_skips_null_and_empty_parts_only(spark):
    df = spark.createDataFrame([("T", "D"), ("", "D"), ("T", None), (None, None), ("  ", "D")], "t string, d string")
    texts = [r.x for r in df.select(article_text("t", "d").alias("x")).collect()]
    assert texts == ["T D", "D", "T", "", "   D"]


def test_iso_timestamps_and_epochs(spark):
    df = spark.createDataFrame(
        [("2024-05-06T09:57:41Z",), ("2024-05-06T09:57:41.123+02:00",), ("2024-05-06 09:57",), ("06/05/2024 09:57",), ("2024-05-06",)],
        "p string",
    )
    rows = [r.t for r in df.select(parse_iso_timestamp("p").alias("t")).collect()]
    assert rows == [
        dt.datetime(2024, 5, 6, 9, 57, 41),
        dt.datetime(2024, 5, 6, 7, 57, 41, 123000),
        dt.datetime(2024, 5, 6, 9, 57),
        None,
        None,
    ]
    epochs = spark.createDataFrame([(1704067200.0005,), (None,), (float("nan"),), (1e300,)], "s double")
    got = [r.t for r in epochs.select(epoch_to_timestamp("s", "s").alias("t")).collect()]
    assert got == [dt.datetime(2024, 1, 1, 0, 0, 0, 1000), None, None, None]
    assert spark.range(1).select(epoch_to_timestamp(F.lit(10**18), "ms").alias("t")).first().t is None
