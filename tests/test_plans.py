"""Plan shapes the pipeline relies on at scale."""

from __future__ import annotations

import pytest

from conftest import tables
from feedlake import config
from feedlake.operators import silver
from feedlake.sources import read_table
from feedlake.sources.messages import kafka_source_options

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def partitioned_bronze(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("bronze") / "messages")
    read_table(spark, tables("sf0.001"), "bronze_messages").write.partitionBy("topic").parquet(path)
    return spark.read.parquet(path)


@pytest.mark.parametrize("table,topic", [("stocks", config.STOCK_TOPIC), ("news_posts", config.NEWS_TOPIC), ("fx_rates", config.FX_TOPIC)])
def test_silver_reads_only_its_topic_partition(partitioned_bronze, table, topic):
    plan = _plan(silver.silver_table(partitioned_bronze, table))
    assert "PartitionFilters: [isnotnull(topic" in plan
    assert "(topic#" in plan and f"= {topic})" in plan


def test_first_arrival_combines_before_the_shuffle(spark):
    bronze = read_table(spark, tables("sf0.001"), "bronze_messages")
    plan = _plan(silver.silver_table(bronze, "stocks"))
    assert "partial_min_by" in plan


def test_kafka_subscription_options():
    opts = kafka_source_options("broker:9092", config.FEED_TOPICS)
    assert opts == {
        "kafka.bootstrap.servers": "broker:9092",
        "subscribe": "stock-prices,news-posts,fx-rates",
        "startingOffsets": "latest",
    }
