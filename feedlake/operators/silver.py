"""Bronze envelopes to typed, deduplicated event-time rows.

The parsers are stateless projections shared by the batch backfill and the
silver streams.  Bad payloads become rows of nulls, as Spark's permissive
JSON reader gives them; the later window and key filters remove them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from feedlake import config, schemas
from feedlake.functions import computed_once, decode_json, epoch_to_timestamp, is_json_object, json_document, seconds_to_millis, typed_field

# Arrival order of a bronze row: landing time, then broker partition and offset.
ARRIVAL_ORDER = ("ingested_at", "partition", "offset")


def route_topic(bronze: DataFrame, topic: str) -> DataFrame:
    """One feed of the bronze table.  The filter is on the partition column,
    so a topic-partitioned table is pruned to that topic's folders."""
    return bronze.where(F.col("topic") == F.lit(topic))


def read_topics_filter(bronze: DataFrame, topics: Sequence[str] = config.FEED_TOPICS) -> DataFrame:
    """Envelopes of the subscribed topics only; topic names are case-sensitive."""
    return bronze.where(F.col("topic").isin(list(topics)))


def _millis(payload_ts: Column, time_unit: str) -> Column:
    if time_unit == "s":
        return seconds_to_millis(payload_ts)
    if time_unit == "ms":
        return payload_ts
    raise ValueError(f"unknown time unit {time_unit!r}")


def _payload_schema(schema: StructType, time_unit: str) -> StructType:
    """The message schema, with ``timestamp`` read as a long for milliseconds."""
    if time_unit == "s":
        return schema
    return StructType(
        [StructField(f.name, LongType(), True) if f.name == "timestamp" else f for f in schema.fields]
    )


def with_present(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``value`` as column ``name``, keeping only rows where it is not null.

    The value comes out of a generator, so it is computed once per row: a
    plain filter on it would be pushed below the projection and evaluate an
    expensive expression (a JSON parse) a second time.
    """
    return df.select("*", F.explode(F.filter(F.array(value), lambda v: v.isNotNull())).alias(name))


def parse_stocks(bronze: DataFrame, time_unit: str = "ms", carry: Sequence[str] = ()) -> DataFrame:
    """stock-prices envelopes to typed quotes with ``event_time``.

    ``close`` falls back to ``price`` (the quote producer sends only
    ``price``); ``volume`` arrives as a double and is truncated toward zero.
    ``carry`` names envelope columns to keep (such as the arrival order).
    """
    schema = _payload_schema(schemas.STOCK_MESSAGE, time_unit)
    parsed = route_topic(bronze, config.STOCK_TOPIC).select(
        *carry, decode_json("value", schema).alias("data")
    )
    return parsed.select(
        *carry,
        F.col("data.ticker").alias("ticker"),
        F.col("data.open").alias("open"),
        F.col("data.high").alias("high"),
        F.col("data.low").alias("low"),
        F.coalesce(F.col("data.close"), F.col("data.price")).alias("close"),
        F.col("data.volume").try_cast("long").alias("volume"),
        _millis(F.col("data.timestamp"), time_unit).alias("timestamp"),
    ).withColumn("event_time", epoch_to_timestamp("timestamp", "ms"))


def parse_news(bronze: DataFrame, time_unit: str = "ms", carry: Sequence[str] = ()) -> DataFrame:
    """news-posts envelopes to typed articles with ``event_time``.

    Holds both the fields the news producer sends and the two declared ones
    nobody sends (``subnews``, ``score``), which stay null unless present.
    """
    schema = _payload_schema(schemas.NEWS_MESSAGE, time_unit)
    parsed = route_topic(bronze, config.NEWS_TOPIC).select(
        *carry, decode_json("value", schema).alias("data")
    )

    def d(name: str) -> Column:
        return F.col(f"data.{name}").alias(name)

    return parsed.select(
        *carry,
        d("id"),
        d("title"),
        d("subnews"),
        d("score"),
        d("sentiment_polarity"),
        d("sentiment_subjectivity"),
        _millis(F.col("data.timestamp"), time_unit).alias("timestamp"),
        d("description"),
        d("content"),
        d("author"),
        d("source"),
        d("url"),
        d("image_url"),
        d("published_at"),
    ).select(
        *carry,
        *[
            epoch_to_timestamp("timestamp", "ms").alias("event_time") if c == "event_time" else F.col(c)
            for c in schemas.SILVER_NEWS.fieldNames()
        ],
    )


def parse_fx(bronze: DataFrame, time_unit: str = "ms", carry: Sequence[str] = ()) -> DataFrame:
    """fx-rates envelopes to typed rates with ``event_time``."""
    schema = _payload_schema(schemas.FX_MESSAGE, time_unit)
    parsed = route_topic(bronze, config.FX_TOPIC).select(
        *carry, decode_json("value", schema).alias("data")
    )
    return parsed.select(
        *carry,
        F.col("data.base").alias("base"),
        F.col("data.target").alias("target"),
        F.col("data.rate").alias("rate"),
        _millis(F.col("data.timestamp"), time_unit).alias("timestamp"),
    ).withColumn("event_time", epoch_to_timestamp("timestamp", "ms"))


PARSERS = {
    "stocks": parse_stocks,
    "news_posts": parse_news,
    "fx_rates": parse_fx,
}


def first_arrival(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ARRIVAL_ORDER,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key (nulls equal): the row that comes first by ``order``.

    A grouped ``min_by`` rather than a ranking window: the aggregate combines
    on the map side, so a key holding a large share of the rows (a hot ticker,
    or a message replayed many times) is reduced before the shuffle instead of
    landing whole in one task.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c not in order]
    others = [c for c in columns if c not in keys]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(best.alias("__row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in columns])


def dedup_events(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per distinct key (nulls equal), deterministic and idempotent.

    Where rows of a key differ, the smallest row (by column order) wins, so
    rerunning on the output, or on a different split, gives the same table.
    """
    others = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in others])).alias("__row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns])


def refine(parsed: DataFrame, table: str) -> DataFrame:
    """Parsed rows in the silver shape: the declared news fields nobody sends stay null."""
    if table != "news_posts":
        return parsed
    return parsed.withColumn("subnews", F.lit(None).cast("string")).withColumn("score", F.lit(None).cast("double"))


def silver_table(bronze: DataFrame, table: str, time_unit: str = "s") -> DataFrame:
    """Batch silver rows of one feed: parsed, then first arrival per key and event time."""
    parsed = refine(PARSERS[table](bronze, time_unit, carry=ARRIVAL_ORDER), table)
    keys = schemas.SILVER_KEYS[table] + ["event_time"]
    columns = {
        "stocks": schemas.SILVER_STOCKS,
        "news_posts": schemas.SILVER_NEWS,
        "fx_rates": schemas.SILVER_FX,
    }[table].fieldNames()
    return first_arrival(parsed, keys, columns=columns)


def first_seen_news(bronze: DataFrame, time_unit: str = "s") -> DataFrame:
    """Batch silver news with each article id once: its earliest event time, then its first arrival.

    Articles without an id are left out, and a row without an event time
    counts as the latest.
    """
    parsed = refine(parse_news(bronze, time_unit, carry=ARRIVAL_ORDER), "news_posts").where("id <> ''")
    ranked = parsed.withColumn("untimed", F.col("event_time").isNull())
    order = ("untimed", "event_time", *ARRIVAL_ORDER)
    return first_arrival(ranked, ["id"], order, schemas.SILVER_NEWS.fieldNames())


def _message_time(doc: Column) -> Column:
    """The numeric ``timestamp`` of a message, in epoch seconds; null when it has none."""
    return typed_field(doc, "timestamp", DoubleType())


def quarantine(bronze: DataFrame, topics: Sequence[str] = config.FEED_TOPICS) -> DataFrame:
    """Feed messages that cannot be placed in time, with the reason.

    ``null_value``: no payload; ``invalid_json``: not a JSON object (cut-off
    text included); ``no_timestamp``: an object without a numeric
    ``timestamp``.  A replayed message appears once.
    """
    reason = F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(
        computed_once(
            json_document("value"),
            lambda doc: F.when(~is_json_object(doc), F.lit("invalid_json")).when(_message_time(doc).isNull(), F.lit("no_timestamp")),
        )
    )
    feeds = read_topics_filter(bronze, topics).select("topic", "partition", "offset", "value")
    bad = with_present(feeds, "reason", reason).drop("value")
    return bad.dropDuplicates(["topic", "partition", "offset"])


def topic_volume(bronze: DataFrame, topics: Sequence[str] = config.FEED_TOPICS) -> DataFrame:
    """Messages landed per topic and UTC hour, with distinct messages and bad payloads.

    Replayed copies count in ``messages`` but once in ``distinct_messages``;
    ``bad_messages`` are the distinct messages ``quarantine`` sets aside.
    Two partial aggregations: per message (collapsing copies map-side, so
    a message replayed many times is one row before the shuffle), then per
    topic and hour.
    """
    bad = computed_once(json_document("value"), _message_time).isNull()
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("ingested_at") / 3600) * 3600)
    rows = read_topics_filter(bronze, topics).select(
        "topic", "partition", "offset", hour.alias("hour"), bad.alias("bad")
    )
    per_message = rows.groupBy("topic", "hour", "partition", "offset").agg(
        F.count(F.lit(1)).alias("copies"), F.max(F.col("bad").cast("int")).alias("bad")
    )
    return per_message.groupBy("topic", "hour").agg(
        F.sum("copies").alias("messages"),
        F.count(F.lit(1)).alias("distinct_messages"),
        F.sum("bad").cast("long").alias("bad_messages"),
    )


def late_arrivals(
    bronze: DataFrame,
    lateness: str = config.LATENESS,
    topics: Sequence[str] = config.FEED_TOPICS,
) -> DataFrame:
    """Messages a watermark would drop, taking each landing time as one micro-batch.

    Every distinct landing time of the log is a micro-batch, whatever its
    topics.  The late filter lags one micro-batch: a row's watermark is the
    newest event time of its topic that landed at least two micro-batches
    earlier, minus the allowed lateness.  A message delivered more than once
    is reported once, for the first delivery that would be dropped.

    The running maximum is taken in two levels, within a landing day and
    over the days before it, so no task holds a whole topic's history.
    """
    envelopes = read_topics_filter(bronze, topics).select("topic", "partition", "offset", "ingested_at", "value")
    rows = (
        with_present(envelopes, "ms", F.unix_millis(epoch_to_timestamp(computed_once(json_document("value"), _message_time), "s")))
        .drop("value")
        .dropDuplicates(["topic", "partition", "offset", "ingested_at"])
        .withColumn("event_time", F.timestamp_millis("ms"))
    )
    newest = rows.groupBy("topic", "ingested_at").agg(F.max("event_time").alias("newest"))
    landings = bronze.select("ingested_at").distinct().withColumn("topic", F.explode(F.array(*[F.lit(t) for t in topics])))
    day = F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))
    batches = landings.join(newest, ["topic", "ingested_at"], "left").withColumn("day", day)

    start = Window.unboundedPreceding
    in_day = Window.partitionBy("topic", "day").orderBy("ingested_at")
    placed = batches.select(
        "topic",
        "day",
        "ingested_at",
        "newest",
        F.max("newest").over(in_day.rowsBetween(start, -2)).alias("earlier"),
        (F.row_number().over(in_day) == 1).alias("opens_day"),
        F.lead("ingested_at").over(in_day).isNull().alias("ends_day"),
    )
    by_day = Window.partitionBy("topic").orderBy("day")
    days = (
        placed.groupBy("topic", "day")
        .agg(F.max("newest").alias("all"), F.max(F.when(~F.col("ends_day"), F.col("newest"))).alias("all_but_last"))
        .select(
            "topic",
            "day",
            F.max("all").over(by_day.rowsBetween(start, -1)).alias("before"),
            F.greatest(F.max("all").over(by_day.rowsBetween(start, -2)), F.lag("all_but_last").over(by_day)).alias("before_last"),
        )
    )
    prior = F.when(F.col("opens_day"), F.col("before_last")).otherwise(F.col("before"))
    marks = placed.join(days, ["topic", "day"]).select(
        "topic", "ingested_at", (F.greatest("earlier", prior) - F.expr(f"INTERVAL {lateness}")).alias("watermark")
    )
    late = rows.join(marks, ["topic", "ingested_at"]).where(F.col("event_time") <= F.col("watermark"))
    return first_arrival(late, ["topic", "partition", "offset"], ["ingested_at"], ["topic", "partition", "offset", "event_time", "watermark"])
