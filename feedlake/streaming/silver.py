"""Silver streams: parse each feed, set the lateness watermark, deduplicate.

Each feed's dedup key includes ``event_time``, the watermarked column, so
state for a key is evicted once the watermark passes it; a key without the
event time would keep every key in state for ever.  Rows of nulls (an
undecodable payload) have no event time, pass once and are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlake import config, schemas
from feedlake.config import Layout
from feedlake.operators import silver
from feedlake.sources import append_table, stream_table
from feedlake.streaming.supervise import await_all, stop_all_when_one_ends

SILVER_TABLES = ("stocks", "news_posts", "fx_rates")


def with_lateness(stream: DataFrame, delay: str = config.LATENESS, time_col: str = "event_time") -> DataFrame:
    """Event-time watermark: the next stateful operator drops rows behind it."""
    return stream.withWatermark(time_col, delay)


# Spark refuses every ranking on a stream, since ranks over an endless input have no end.  The one
# below ranks the rows of one micro-batch only, so the silver streams start with that check off.
RANKING_SETTINGS = {"spark.sql.streaming.unsupportedOperationCheck": "false"}


def dedup_stream(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first arrival per key plus event time; state is bounded by the watermark.

    The state passes the first row it meets, so each micro-batch is first
    reduced to its first arrival per key.  Start the query with
    ``RANKING_SETTINGS``.
    """
    unique = keys + ["event_time"]
    arrival = F.row_number().over(Window.partitionBy(*unique).orderBy(*silver.ARRIVAL_ORDER))
    first = stream.withColumn("arrival", arrival).where("arrival = 1")
    return first.drop("arrival", *silver.ARRIVAL_ORDER).dropDuplicates(unique)


def silver_stream(bronze: DataFrame, table: str, time_unit: str = "s", lateness: str = config.LATENESS) -> DataFrame:
    """One feed of a bronze stream as its typed, watermarked, deduplicated silver rows."""
    parsed = silver.refine(silver.PARSERS[table](bronze, time_unit, carry=silver.ARRIVAL_ORDER), table)
    return dedup_stream(with_lateness(parsed, lateness), schemas.SILVER_KEYS[table])


def start_silver(
    spark: SparkSession,
    layout: Layout,
    table: str,
    bronze_path: str | None = None,
    time_unit: str = "s",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start one silver stream from the bronze table into its own table and checkpoint."""
    source = bronze_path or layout.bronze
    bronze = stream_table(spark, source, schemas.BRONZE, layout.fmt, max_files_per_trigger)
    return append_table(
        silver_stream(bronze, table, time_unit),
        layout.silver(table),
        layout.checkpoint("silver", table),
        layout.fmt,
        trigger,
        settings=RANKING_SETTINGS,
    )


def run_silver(
    spark: SparkSession,
    layout: Layout,
    bronze_path: str | None = None,
    time_unit: str = "s",
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> list[StreamingQuery]:
    """Fan bronze out to the three silver streams as independent queries.

    Each reads bronze itself and has its own checkpoint.  With a one-shot
    trigger the call returns when all three have processed their input;
    with a continuous trigger it runs until one ends and then stops the
    others.  A failing query stops the others either way.
    """
    queries = [
        start_silver(spark, layout, t, bronze_path, time_unit, trigger, max_files_per_trigger)
        for t in SILVER_TABLES
    ]
    if trigger is None or trigger.get("availableNow") or trigger.get("once"):
        await_all(spark, queries)
    else:
        stop_all_when_one_ends(spark, queries)
    return queries
