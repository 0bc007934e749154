"""The whole streaming chain: producers, bronze ingest, the three silver streams, and gold.

Every query has its own stable checkpoint under the layout, so running the
chain again after a stop (or a crash) continues each query where it ended:
nothing is lost and nothing is written twice.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake.config import Layout
from feedlake.operators.sentiment import Lexicon
from feedlake.sources.message_log import batch_path
from feedlake.streaming.bronze import start_bronze_ingest
from feedlake.streaming.gold import start_fx_gold, start_gold
from feedlake.streaming.producers import start_publisher
from feedlake.streaming.silver import SILVER_TABLES, run_silver, start_silver
from feedlake.streaming.supervise import await_all, stop_all_when_one_ends


def _one_shot(trigger: dict | None) -> bool:
    return trigger is None or bool(trigger.get("availableNow") or trigger.get("once"))


def start_pipeline(
    spark: SparkSession,
    source: str,
    layout: Layout,
    starting: str,
    trigger: dict,
    options: Mapping[str, str] | None = None,
    with_gold: bool = True,
) -> list[StreamingQuery]:
    """Start bronze, silver and (optionally) gold side by side."""
    queries = [start_bronze_ingest(spark, source, layout, starting=starting, trigger=trigger, options=options)]
    queries += [start_silver(spark, layout, t, trigger=trigger) for t in SILVER_TABLES]
    if with_gold:
        queries += [start_gold(spark, layout, trigger=trigger), start_fx_gold(spark, layout, trigger=trigger)]
    return queries


def run_pipeline(
    spark: SparkSession,
    source: str,
    layout: Layout,
    starting: str = "latest",
    trigger: dict | None = None,
    options: Mapping[str, str] | None = None,
    with_gold: bool = True,
) -> None:
    """Run bronze, silver and (optionally) gold on their checkpoints.

    With a one-shot trigger the stages run one after another, each over
    everything its input holds, and the call returns when all are done.
    With a continuous trigger all queries run together until one ends; the
    others are then stopped.
    """
    if _one_shot(trigger):
        await_all(spark, [start_bronze_ingest(spark, source, layout, starting=starting, options=options)])
        run_silver(spark, layout)
        if with_gold:
            await_all(spark, [start_gold(spark, layout), start_fx_gold(spark, layout)])
        return
    stop_all_when_one_ends(spark, start_pipeline(spark, source, layout, starting, trigger, options, with_gold))


def resume_pipeline(
    spark: SparkSession,
    source: str,
    layout: Layout,
    trigger: dict | None = None,
    options: Mapping[str, str] | None = None,
    with_gold: bool = True,
) -> None:
    """Restart the chain after a stop; each query resumes from its own checkpoint."""
    run_pipeline(spark, source, layout, starting="latest", trigger=trigger, options=options, with_gold=with_gold)


def run_from_responses(spark: SparkSession, responses_path: str, layout: Layout, lexicon: Lexicon, trigger: dict | None = None) -> None:
    """Run the producers and the whole chain behind them on landed API responses.

    Each stage reads only what the stage before it stored: the message log,
    bronze, silver, gold.  Calling it again continues every stage from its
    own checkpoint, wherever the last run stopped.  With a continuous trigger
    all queries run until one ends.
    """
    publisher, feed = start_publisher(spark, responses_path, layout, lexicon, trigger)
    source = batch_path(feed.messages_path)
    if _one_shot(trigger):
        await_all(spark, [publisher])
        run_pipeline(spark, source, layout, starting="earliest")
        return
    stop_all_when_one_ends(spark, [publisher, *start_pipeline(spark, source, layout, "earliest", trigger)])
