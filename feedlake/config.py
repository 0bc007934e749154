"""Session settings and the storage layout every job derives its paths from.

All tables, checkpoints and catalog databases a job writes live under one root:
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that
folder is shared storage, so a job that loses an executor (or is restarted on
another machine) finds its checkpoints and tables again.  Only a local session
without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Parameters shared by every layer of the pipeline.
WINDOW = "5 minutes"
LATENESS = "2 minutes"
FRESHNESS_WARN_MINUTES = 30
FRESHNESS_ERROR_MINUTES = 60

# The three feed topics the producers publish to.
STOCK_TOPIC = "stock-prices"
NEWS_TOPIC = "news-posts"
FX_TOPIC = "fx-rates"
FEED_TOPICS = (STOCK_TOPIC, NEWS_TOPIC, FX_TOPIC)

# The catalog databases: silver tables and stored models, and finished gold tables.
DATABASE = "markets"
GOLD_DATABASE = "markets_gold"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs' semantics depend on.

    Event times are UTC; calendar days and text timestamps without a zone are
    read in UTC.  Adaptive execution stays on so shuffles are coalesced and
    small sides are broadcast only after their real size is known.  A JSON
    object may repeat a key; its last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


# State store for streaming dedups, aggregates and joins.  RocksDB keeps state
# off the JVM heap and on local disk, so a large key set (first-seen URLs, a
# busy window) does not bound the executors' memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def prepare_streaming(spark: SparkSession) -> SparkSession:
    """Use the RocksDB state store for new streaming queries unless a provider was chosen.

    A query keeps the provider recorded in its checkpoint, so restarts of
    existing queries are unaffected.  An explicit setting, even of Spark's
    default provider, is left alone.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, ROCKSDB_STATE_STORE)
        spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return spark


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local session without that
    setting gets a new temporary folder, which is then also set as the
    checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder for tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="feedlake-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@dataclass(frozen=True)
class Layout:
    """Every path of one pipeline deployment, derived from a single root.

    Writers and readers of a table take its path from here, so the silver
    writer, the gold reader and the catalog always agree on locations.
    """

    root: str
    fmt: str = "parquet"

    def table(self, layer: str, name: str) -> str:
        return f"{self.root}/tables/{layer}/{name}"

    def checkpoint(self, layer: str, name: str) -> str:
        return f"{self.root}/checkpoints/{layer}/{name}"

    @property
    def bronze(self) -> str:
        return self.table("bronze", "messages")

    def silver(self, name: str) -> str:
        return self.table("silver", name)

    def gold(self, name: str) -> str:
        return self.table("gold", name)

    @property
    def warehouse(self) -> str:
        return f"{self.root}/warehouse"


def new_layout(spark: SparkSession, name: str, fmt: str = "parquet") -> Layout:
    """A fresh layout for one run of a job, under the shared storage root."""
    run = f"{name}-{uuid.uuid4().hex[:12]}"
    return Layout(root=f"{storage_root(spark)}/feedlake/{run}", fmt=fmt)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a stored input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
