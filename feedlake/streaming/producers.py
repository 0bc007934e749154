"""Producers as a stream: landed API responses to keyed messages on the three topics.

Each micro-batch is one numbered publication (see ``plans.feeds``): a replayed
one publishes nothing twice, and a news URL passes once, whatever the
micro-batch or restart it comes in.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedlake import schemas
from feedlake.config import Layout
from feedlake.operators.sentiment import Lexicon
from feedlake.plans.feeds import message_log, publish_responses, publish_to_kafka
from feedlake.sources import stream_table
from feedlake.sources.fs import path_exists
from feedlake.sources.tables import shuffle_partitions, state_partitions


class FeedPublisher:
    """``foreachBatch`` function publishing one micro-batch of landed responses."""

    def __init__(self, layout: Layout, lexicon: Lexicon, kafka: Mapping[str, str] | None = None):
        self.layout = layout
        self.lexicon = lexicon
        self.kafka = kafka

    @property
    def messages_path(self) -> str:
        return message_log(self.layout)

    @property
    def failures_path(self) -> str:
        return self.layout.table("feeds", "failures")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self.kafka is None:
            publish_responses(batch, self.lexicon, self.layout, batch_id)
        else:
            publish_to_kafka(batch, self.lexicon, self.layout, batch_id, self.kafka)


def start_publisher(
    spark: SparkSession,
    responses_path: str,
    layout: Layout,
    lexicon: Lexicon,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
    kafka: Mapping[str, str] | None = None,
) -> tuple[StreamingQuery, FeedPublisher]:
    """Stream landed responses through the three producers.

    Messages go to the layout's message log, or with ``kafka`` (connection
    options) to Kafka.
    """
    responses = stream_table(spark, responses_path, schemas.API_RESPONSES, layout.fmt, max_files_per_trigger)
    publisher = FeedPublisher(layout, lexicon, kafka)
    checkpoint = layout.checkpoint("feeds", "publisher")
    writer = (
        responses.writeStream.foreachBatch(publisher)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    fresh = not path_exists(spark, f"{checkpoint}/offsets")
    with shuffle_partitions(spark, state_partitions(spark) if fresh else None):
        query = writer.start()
    return query, publisher
