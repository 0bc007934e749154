"""Landed API responses to producer records.

Each poll of the quote, news and FX APIs lands as one row
``(response_id, feed, request_key, fetched_at, http_status, body)``.  These
operators validate the responses and shape the records the producers
publish, as Spark jobs over the whole landed table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import schemas
from feedlake.functions import computed_once, epoch_seconds, is_decimal_text, is_json_object, json_document

# Search terms of the market news feed.
MARKET_TERMS = (
    "stock market",
    "investing",
    "finance",
    "NASDAQ",
    "NYSE",
    "Apple",
    "Microsoft",
    "Tesla",
    "Amazon",
    "Google",
)

# Currency of every quote record.
QUOTE_CURRENCY = "USD"


def split_responses(responses: DataFrame) -> DataFrame:
    """Every response with ``ok`` and, for a failure, its ``reason``.

    Checks run in order and the first failing one wins: news and FX fail with
    ``http_error`` on a status of 400 or more; any feed fails with
    ``invalid_json`` on a null or unparsable body; quotes fail with
    ``no_values`` unless the body is an object with a ``values`` field;
    news fail with ``status_not_ok`` unless ``status`` is exactly ``ok``; FX
    fail with ``not_a_list`` unless the body is a JSON array.  Quote
    responses are not judged by their HTTP status.

    The body is parsed once into a variant, which comes out of a generator so
    the checks reuse it instead of re-parsing the text for each.
    """
    parsed = responses.select("*", F.explode_outer(F.array(json_document("body"))).alias("__doc"))
    doc = F.col("__doc")
    feed = F.col("feed")
    fields = F.try_variant_get(doc, "$", "map<string,variant>")
    status = F.try_variant_get(doc, "$.status", "string")
    is_list = F.try_variant_get(doc, "$", "array<variant>").isNotNull()
    reason = (
        F.when(feed.isin("news", "fx") & (F.col("http_status") >= 400), F.lit("http_error"))
        .when(doc.isNull(), F.lit("invalid_json"))
        .when(
            (feed == "quotes") & ~F.coalesce(F.array_contains(F.map_keys(fields), "values"), F.lit(False)),
            F.lit("no_values"),
        )
        .when(
            (feed == "news") & (fields.isNull() | ~F.coalesce(status == "ok", F.lit(False))),
            F.lit("status_not_ok"),
        )
        .when((feed == "fx") & ~is_list, F.lit("not_a_list"))
    )
    rest = [c for c in responses.columns if c not in ("response_id", "feed")]
    return parsed.select("response_id", "feed", reason.isNull().alias("ok"), reason.alias("reason"), *rest)


def _checked(responses: DataFrame) -> DataFrame:
    """The responses after ``split_responses``; a table that has its columns is taken as it is."""
    return responses if {"ok", "reason"} <= set(responses.columns) else split_responses(responses)


def usable(responses: DataFrame, feed: str) -> DataFrame:
    """The responses of one feed that pass ``split_responses``."""
    return _checked(responses.where(F.col("feed") == feed)).where("ok").drop("ok", "reason")


def failures(responses: DataFrame) -> DataFrame:
    """Failed responses with their reason, for the failure table."""
    return _checked(responses).where(~F.col("ok")).select(
        "response_id", "feed", "request_key", "fetched_at", "http_status", "reason"
    )


def _first_bar() -> Column:
    """The text of a quote body's first bar, in an array that is empty without one."""
    return F.slice(F.from_json("body", schemas.QUOTE_BODY).getField("values"), 1, 1)


def newest_bar_fields(responses: DataFrame, valid=None) -> DataFrame:
    """The first (newest) bar of each quote response with a non-empty list, as text.

    The body is parsed once per row: the bar comes out of a generator, so
    checks on it (``valid``, a function of the bar column) run on the parsed
    value instead of being pushed below the parse and parsing it again.
    """
    first = F.transform(_first_bar(), lambda b: F.from_json(b, schemas.QUOTE_BAR))
    kept = F.filter(first, lambda b: b.isNotNull() & (valid(b) if valid is not None else F.lit(True)))
    return responses.select("*", F.explode(kept).alias("bar"))


def safe_bar_casts(responses: DataFrame) -> DataFrame:
    """Typed newest bar of each quote response with a non-empty ``values`` list.

    The body must be one whole JSON object.  Bad text gives null for that
    field only; a null first bar gives a row of nulls.
    """
    quotes = responses.where((F.col("feed") == "quotes") & computed_once(json_document("body"), is_json_object))
    bars = quotes.select("*", F.explode(_first_bar()).alias("text")).withColumn("bar", F.from_json("text", schemas.QUOTE_BAR))
    return bars.select(
        "response_id",
        F.try_to_timestamp(F.col("bar.datetime"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("bar_time"),
        *[F.when(is_decimal_text(f"bar.{c}"), F.col(f"bar.{c}").try_cast("double")).alias(c) for c in QUOTE_NUMBERS],
    )


QUOTE_NUMBERS = ("open", "high", "low", "close", "volume")


def normalize_quotes(
    responses: DataFrame, tickers: Sequence[str] | None = None, carry: Sequence[str] = ()
) -> DataFrame:
    """One quote record per usable response: its newest bar, close as ``price``.

    All five numbers must be present and read as decimal numbers, else the
    response gives no record.  ``timestamp`` is the poll time in epoch
    seconds: the quote's event time is when it was fetched.  ``carry`` names
    response columns to keep alongside.
    """
    quotes = usable(responses, "quotes")
    if tickers is not None:
        quotes = quotes.where(F.col("request_key").isin(list(tickers)))

    def complete(bar: Column) -> Column:
        checks = [is_decimal_text(bar[c]) for c in QUOTE_NUMBERS]
        out = checks[0]
        for c in checks[1:]:
            out = out & c
        return out

    bars = newest_bar_fields(quotes, complete)
    return bars.select(
        "response_id",
        F.col("request_key").alias("ticker"),
        F.col("bar.close").cast("double").alias("price"),
        F.col("bar.open").cast("double").alias("open"),
        F.col("bar.high").cast("double").alias("high"),
        F.col("bar.low").cast("double").alias("low"),
        F.col("bar.volume").cast("double").alias("volume"),
        epoch_seconds("fetched_at").alias("timestamp"),
        F.lit(QUOTE_CURRENCY).alias("currency"),
        *carry,
    )


def normalize_articles(responses: DataFrame) -> DataFrame:
    """One record per article with a URL in each usable news response.

    ``id`` and ``url`` are the URL; ``source`` is the outlet name (null when
    the source or its name is null); text is kept exactly as sent.  An
    article repeated across polls gives one record per poll.
    """
    news = usable(responses, "news")
    articles = news.select(
        "response_id",
        "fetched_at",
        F.posexplode(F.from_json("body", schemas.NEWS_BODY).getField("articles")).alias("item_index", "text"),
    ).withColumn("a", F.from_json("text", schemas.NEWS_ARTICLE))
    kept = articles.where(F.col("a.url").isNotNull() & (F.col("a.url") != ""))
    return kept.select(
        "response_id",
        "fetched_at",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("a.url").alias("id"),
        F.col("a.title").alias("title"),
        F.col("a.description").alias("description"),
        F.col("a.content").alias("content"),
        F.col("a.author").alias("author"),
        F.col("a.source.name").alias("source"),
        F.col("a.url").alias("url"),
        F.col("a.urlToImage").alias("image_url"),
        F.col("a.publishedAt").alias("published_at"),
        F.col("a.language").alias("language"),
    )


def normalize_fx(responses: DataFrame) -> DataFrame:
    """One rate record per element of each usable FX response; ``quote`` becomes ``target``."""
    fx = usable(responses, "fx")
    items = fx.select(
        "response_id",
        "fetched_at",
        F.posexplode(F.from_json("body", schemas.FX_BODY)).alias("item_index", "text"),
    ).withColumn("q", F.from_json("text", schemas.FX_RATE))
    return items.select(
        "response_id",
        F.col("item_index").cast("int").alias("item_index"),
        F.col("q.base").alias("base"),
        F.col("q.quote").alias("target"),
        F.col("q.rate").alias("rate"),
        epoch_seconds("fetched_at").alias("timestamp"),
    )


def terms_pattern(terms: Sequence[str] = MARKET_TERMS) -> str:
    """Regex for any term as a whole phrase, ignoring case, not inside a word."""
    alternatives = "|".join(re.escape(t) for t in terms)
    return rf"(?iu)(?<![\p{{L}}\p{{Nd}}])(?:{alternatives})(?![\p{{L}}\p{{Nd}}])"


def match_articles(articles: DataFrame, terms: Sequence[str] = MARKET_TERMS, language: str = "en") -> DataFrame:
    """Articles in ``language`` whose title or description mentions a term."""
    pattern = terms_pattern(terms)
    hit = F.coalesce(F.col("title").rlike(pattern), F.lit(False)) | F.coalesce(
        F.col("description").rlike(pattern), F.lit(False)
    )
    return articles.where((F.col("language") == language) & hit)


def first_sightings(
    articles: DataFrame, order: Sequence[str] = ("fetched_at", "response_id", "item_index")
) -> DataFrame:
    """Per article URL, the record of its first sighting, with the number of sightings.

    A grouped ``min_by`` over the sighting order, which combines on the map
    side, so an article re-polled very often is reduced before the shuffle.
    """
    others = [c for c in articles.columns if c != "id"]
    best = F.min_by(F.struct(*[F.col(c) for c in others]), F.struct(*[F.col(c) for c in order]))
    out = articles.groupBy("id").agg(best.alias("__first"), F.count(F.lit(1)).alias("sightings"))
    return out.select("id", *[F.col(f"__first.{c}").alias(c) for c in others], "sightings")
