"""Tumbling event-time windows over the refined tables.

Windows are epoch-aligned ``[start, end)`` intervals; a time equal to a
window's end belongs to the next window, and a row without event time forms
no window.  The same functions serve batch jobs and streams (with a
watermark set upstream, a stream emits each window once when it closes).

Means are taken over non-null values only and summed exactly (see
``exact_mean``), so a window's figures do not depend on how its rows were
split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake import config
from feedlake.functions import exact_mean

# Rank accuracy of the approximate median: at most 1/ACCURACY of the group's
# rows away from the true median rank.
MEDIAN_ACCURACY = 10_000


def tumbling_agg(
    df: DataFrame,
    width: str,
    keys: Sequence[str | Column],
    aggs: Sequence[Column],
    time_col: str = "event_time",
    flat: bool = True,
) -> DataFrame:
    """Group rows by tumbling window of ``time_col`` plus ``keys`` and aggregate.

    With ``flat`` the window comes out as ``window_start`` and ``window_end``
    columns ahead of the keys' aggregates; otherwise as the ``window`` struct.
    """
    timed = df.where(F.col(time_col).isNotNull())
    grouped = timed.groupBy(F.window(time_col, width).alias("window"), *keys).agg(*aggs)
    if not flat:
        return grouped
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *rest,
    )


def stock_windows(stocks: DataFrame, width: str = config.WINDOW, flat: bool = True) -> DataFrame:
    """Average close and volume per ticker and window; a null ticker is its own group."""
    out = tumbling_agg(
        stocks,
        width,
        ["ticker"],
        [exact_mean("close").alias("avg_close"), exact_mean("volume").alias("avg_volume")],
        flat=flat,
    )
    if flat:
        return out.select("ticker", "window_start", "window_end", "avg_close", "avg_volume")
    return out.select("window", "ticker", "avg_close", "avg_volume")


def sentiment_windows(news: DataFrame, width: str = config.WINDOW, flat: bool = True) -> DataFrame:
    """Market-wide average polarity and subjectivity per window, across all sources."""
    return tumbling_agg(
        news,
        width,
        [],
        [
            exact_mean("sentiment_polarity").alias("avg_sentiment"),
            exact_mean("sentiment_subjectivity").alias("avg_subjectivity"),
        ],
        flat=flat,
    )


def fx_windows(fx: DataFrame, width: str = config.WINDOW, flat: bool = True) -> DataFrame:
    """Average rate per currency pair and window; null codes form their own groups."""
    out = tumbling_agg(fx, width, ["base", "target"], [exact_mean("rate").alias("avg_rate")], flat=flat)
    if flat:
        return out.select("base", "target", "window_start", "window_end", "avg_rate")
    return out


def median_close_windows(stocks: DataFrame, width: str = config.WINDOW) -> DataFrame:
    """Approximate lower median close per ticker and window.

    ``percentile_approx`` keeps a bounded quantile summary per group, so a
    hot ticker's window costs memory by accuracy, not by row count; groups of
    fewer than ``MEDIAN_ACCURACY`` values get the exact lower median.
    """
    with_close = stocks.where(F.col("close").isNotNull())
    out = tumbling_agg(
        with_close,
        width,
        ["ticker"],
        [F.percentile_approx("close", 0.5, MEDIAN_ACCURACY).alias("median_close")],
    )
    return out.select("ticker", "window_start", "window_end", "median_close")
