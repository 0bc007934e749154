"""Catalog registration, the SQL model build, and data tests.

The model build registers the silver tables as external tables in the
``markets`` database, stores the staging models as views in
``markets_staging``, and stores the starter models (a table, and a view on
it) in ``markets_example``, so ``markets`` lists only the pipeline's tables.
Views re-read their tables on every read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlake import config
from feedlake.config import table_path
from feedlake.operators import gold, quality, staging
from feedlake.plans.reference import ts_from_micros
from feedlake.sources import catalog, read_table, scan_path, write_table

SILVER_TABLES = ("stocks", "news_posts", "fx_rates")
STAGING_SCHEMA = f"{config.DATABASE}_staging"
EXAMPLE_SCHEMA = f"{config.DATABASE}_example"
STARTER_UNION = "starter_union_model"
STARTER_FILTERED = "starter_filtered_model"
GOLD_TABLE = "stock_prices"


def catalog_warehouse(spark: SparkSession) -> str:
    """The folder catalog databases are created in, under the shared storage root.

    A persistent metastore keeps databases across applications, so their
    folder is fixed.  A session's in-memory catalog starts empty, so each
    application gets its own folder and never meets tables it cannot see.
    """
    base = f"{config.storage_root(spark)}/feedlake/warehouse"
    if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "hive":
        return base
    return f"{base}/{spark.sparkContext.applicationId}"


def register_silver(spark: SparkSession, tables_dir: str) -> None:
    """Register the stored silver tables by location (idempotent).

    A table already registered at another location is pointed at the given
    one, so the catalog always reads the tables this job was given.
    """
    config.prepare_session(spark)
    locations = {t: table_path(tables_dir, t) for t in SILVER_TABLES}
    catalog.register_tables(spark, config.DATABASE, locations, catalog_warehouse(spark), repoint=True)


def store_staging_views(spark: SparkSession) -> None:
    """Store the staging models as views, replacing earlier definitions."""
    catalog.create_database(spark, STAGING_SCHEMA, catalog_warehouse(spark))
    for model, (table, _, _) in staging.STAGING_MODELS.items():
        source = f"`{config.DATABASE}`.`{table}`"
        catalog.materialize_view(spark, model, staging.staging_sql(model, source), STAGING_SCHEMA)


def build_models(spark: SparkSession, tables_dir: str) -> None:
    """Register the silver tables, then store the staging and starter models."""
    register_silver(spark, tables_dir)
    store_staging_views(spark)
    catalog.create_database(spark, EXAMPLE_SCHEMA, catalog_warehouse(spark))
    catalog.materialize_table(spark.sql(staging.STARTER_UNION_SQL), f"{EXAMPLE_SCHEMA}.{STARTER_UNION}")
    catalog.materialize_view(
        spark,
        STARTER_FILTERED,
        staging.starter_filtered_sql(f"`{EXAMPLE_SCHEMA}`.`{STARTER_UNION}`"),
        EXAMPLE_SCHEMA,
    )


def refresh_sql_layer(spark: SparkSession, tables_dir: str, as_of: Column | None = None) -> DataFrame:
    """Bring the SQL layer up to date after a load and report on its tables.

    The new gold version is written in full to a folder of its own first.  Only
    then the catalog changes: silver and gold are registered and the staging
    views replaced, each in one step, so a query reads the old gold table or
    the new one, never part of it.  A refresh that breaks off leaves the old
    version in place and can be run again.

    Returns per table its rows, those of its staging view, and its freshness
    at ``as_of`` (default: the newest event in the silver tables).
    """
    config.prepare_session(spark)
    silver = {t: read_table(spark, tables_dir, t) for t in SILVER_TABLES}
    version = config.new_layout(spark, "sql-layer").gold(GOLD_TABLE)
    write_table(gold.gold_stock_sentiment(silver["stocks"], silver["news_posts"]), version)

    register_silver(spark, tables_dir)
    catalog.register_tables(spark, config.GOLD_DATABASE, {GOLD_TABLE: version}, catalog_warehouse(spark), repoint=True)
    store_staging_views(spark)

    sources = {t: (catalog.scan_source(spark, "silver", t), "event_time") for t in SILVER_TABLES}
    if as_of is None:
        newest = [df.agg(F.unix_micros(F.max(time)).alias("t")) for df, time in sources.values()]
        as_of = F.timestamp_micros(F.lit(reduce(DataFrame.union, newest).agg(F.max("t")).first()[0]).cast("long"))
    sources[GOLD_TABLE] = (catalog.scan_source(spark, "gold", GOLD_TABLE), "window_end")
    views = {table: spark.table(f"`{STAGING_SCHEMA}`.`{model}`") for model, (table, _, _) in staging.STAGING_MODELS.items()}
    counts = [df.agg(F.count("*").alias("row_count")).withColumn("table_name", F.lit(t)) for t, (df, _) in sources.items()]
    modelled = [df.agg(F.count("*").alias("model_rows")).withColumn("table_name", F.lit(t)) for t, df in views.items()]
    report = reduce(DataFrame.union, counts).join(reduce(DataFrame.union, modelled), "table_name", "left")
    return report.join(quality.source_freshness(sources, as_of), "table_name").select(
        "table_name", "row_count", "model_rows", "newest", "age_minutes", "status"
    )


def refresh_sql_layer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SQL layer refreshed from the stored silver tables, with rows and freshness per table."""
    return refresh_sql_layer(spark, tables_dir)


def register_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create ``markets`` if missing, register the silver tables, and list them."""
    register_silver(spark, tables_dir)
    return catalog.show_tables(spark, config.DATABASE).select("namespace", "tableName", "isTemporary")


def list_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases and their tables after registration."""
    register_silver(spark, tables_dir)
    return catalog.list_catalog(spark)


def scan_path_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored news table read by its location."""
    config.prepare_session(spark)
    return scan_path(spark, table_path(tables_dir, "news_posts"))


def scan_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver stocks read by logical source name through the catalog."""
    register_silver(spark, tables_dir)
    return catalog.scan_source(spark, "silver", "stocks")


def materialize_view_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The FX staging model stored as a view in the staging schema, then read."""
    register_silver(spark, tables_dir)
    catalog.create_database(spark, STAGING_SCHEMA, catalog_warehouse(spark))
    sql = staging.staging_sql("stg_fx_rates", f"`{config.DATABASE}`.`fx_rates`")
    catalog.materialize_view(spark, "stg_fx_rates", sql, STAGING_SCHEMA)
    return spark.table(f"`{STAGING_SCHEMA}`.`stg_fx_rates`")


def materialize_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship result stored as ``markets.stock_prices``, replacing earlier contents."""
    config.prepare_session(spark)
    catalog.create_database(spark, config.DATABASE, catalog_warehouse(spark))
    stocks = read_table(spark, tables_dir, "stocks")
    news = read_table(spark, tables_dir, "news_posts")
    catalog.materialize_table(gold.gold_stock_sentiment(stocks, news), f"{config.DATABASE}.stock_prices")
    return spark.table(f"`{config.DATABASE}`.`stock_prices`")


def _staged(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    build_models(spark, tables_dir)
    return spark.table(f"`{STAGING_SCHEMA}`.`{model}`")


def stg_stock_prices_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view over silver stocks."""
    return _staged(spark, tables_dir, "stg_stock_prices")


def stg_news_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view over silver news."""
    return _staged(spark, tables_dir, "stg_news_posts")


def stg_fx_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging view over silver FX rates."""
    return _staged(spark, tables_dir, "stg_fx_rates")


def starter_union_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starter table model (ids 1 and null), from the model build."""
    build_models(spark, tables_dir)
    return spark.table(f"`{EXAMPLE_SCHEMA}`.`{STARTER_UNION}`")


def starter_filtered_model_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The starter view model (ids equal to 1), from the model build."""
    build_models(spark, tables_dir)
    return spark.table(f"`{EXAMPLE_SCHEMA}`.`{STARTER_FILTERED}`")


def starter_model_tests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The declared unique and not-null tests of both starter models."""
    build_models(spark, tables_dir)
    union = spark.table(f"`{EXAMPLE_SCHEMA}`.`{STARTER_UNION}`")
    filtered = spark.table(f"`{EXAMPLE_SCHEMA}`.`{STARTER_FILTERED}`")
    return quality.column_test_outcomes(STARTER_UNION, union, "id").unionByName(
        quality.column_test_outcomes(STARTER_FILTERED, filtered, "id")
    )


def check_unique_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uniqueness test of the news id: ids in more than one row."""
    config.prepare_session(spark)
    return quality.check_unique(read_table(spark, tables_dir, "news_posts"), "id")


def check_not_null_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Not-null test of the quote ticker: the rows without one."""
    config.prepare_session(spark)
    return quality.check_not_null(read_table(spark, tables_dir, "stocks"), "ticker")


def require_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FX rates with both currency codes present."""
    config.prepare_session(spark)
    return staging.require_keys(read_table(spark, tables_dir, "fx_rates"), ["base", "target"])


def source_freshness_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Freshness of the three silver tables, each measured against the freshest."""
    config.prepare_session(spark)
    sources = {t: (read_table(spark, tables_dir, t), "event_time") for t in SILVER_TABLES}
    return quality.source_freshness(sources, as_of=quality.FRESHEST)


# Reference SQL (DuckDB, over the input tables as views named after them).


def _key_sql(*cols: str) -> str:
    parts = ", ".join(f"coalesce(CAST({c} AS VARCHAR), '_null_')" for c in cols)
    return f"md5(concat_ws('-', {parts}))"


def _iso_sql(col: str) -> str:
    from feedlake.plans.feeds import iso_sql

    return iso_sql(col)


STG_STOCK_PRICES_SQL = f"""
SELECT {_key_sql("ticker", "timestamp")} AS stock_id, ticker, open, high, low, close,
       CAST(volume AS DOUBLE) AS volume, {ts_from_micros("timestamp * 1000")} AS timestamp
FROM stocks WHERE ticker IS NOT NULL
"""

STG_NEWS_POSTS_SQL = f"""
SELECT {_key_sql("id", "published_at")} AS news_id, id, title, description, content, author, source, url,
       image_url AS url_to_image, {_iso_sql("published_at")} AS published_at,
       sentiment_polarity AS sentiment_score, sentiment_subjectivity
FROM news_posts WHERE id IS NOT NULL
"""

STG_FX_RATES_SQL = f"""
SELECT {_key_sql("base", "target", "timestamp")} AS fx_rate_id, base AS base_currency, target AS target_currency,
       rate, {ts_from_micros("timestamp * 1000")} AS timestamp
FROM fx_rates WHERE base IS NOT NULL AND target IS NOT NULL
"""

SOURCE_FRESHNESS_SQL = """
WITH t AS (
  SELECT 'stocks' AS table_name, max(event_time) AS newest FROM stocks
  UNION ALL SELECT 'news_posts', max(event_time) FROM news_posts
  UNION ALL SELECT 'fx_rates', max(event_time) FROM fx_rates),
a AS (SELECT *, (epoch_us(max(newest) OVER ()) - epoch_us(newest)) / 60000000.0 AS age_minutes FROM t)
SELECT table_name, newest, age_minutes,
       CASE WHEN newest IS NULL OR age_minutes > 60 THEN 'error' WHEN age_minutes > 30 THEN 'warn' ELSE 'pass' END AS status
FROM a
"""


def _refresh_sql() -> str:
    tables = {
        "stocks": ("stocks", "event_time", STG_STOCK_PRICES_SQL),
        "news_posts": ("news_posts", "event_time", STG_NEWS_POSTS_SQL),
        "fx_rates": ("fx_rates", "event_time", STG_FX_RATES_SQL),
        GOLD_TABLE: (f"({_gold_sql()})", "window_end", None),
    }
    rows = " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {table}) AS row_count, "
        f"{f'(SELECT count(*) FROM ({model}))' if model else 'CAST(NULL AS BIGINT)'} AS model_rows, (SELECT max({time}) FROM {table}) AS newest"
        for name, (table, time, model) in tables.items()
    )
    return f"""
WITH t AS ({rows}),
a AS (SELECT *, (epoch_us(max(newest) FILTER (table_name <> '{GOLD_TABLE}') OVER ()) - epoch_us(newest)) / 60000000.0 AS age_minutes FROM t)
SELECT *, CASE WHEN newest IS NULL OR age_minutes > 60 THEN 'error' WHEN age_minutes > 30 THEN 'warn' ELSE 'pass' END AS status FROM a
"""


def _gold_sql() -> str:
    from feedlake.plans.gold import GOLD_STOCK_SENTIMENT_SQL

    return GOLD_STOCK_SENTIMENT_SQL


REFERENCE_SQL = {
    "check_unique": "SELECT id, count(*) AS n_rows FROM news_posts WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1",
    "check_not_null": "SELECT * FROM stocks WHERE ticker IS NULL",
    "require_keys": "SELECT * FROM fx_rates WHERE base IS NOT NULL AND target IS NOT NULL",
    "scan_path": "SELECT * FROM news_posts",
    "scan_source": "SELECT * FROM stocks",
    "starter_union_model": "SELECT 1 AS id UNION ALL SELECT CAST(NULL AS INTEGER) AS id",
    "starter_filtered_model": "SELECT 1 AS id",
    "starter_model_tests": """
SELECT * FROM (VALUES ('starter_union_model', 'unique', 0::BIGINT, 'pass'),
                      ('starter_union_model', 'not_null', 1::BIGINT, 'fail'),
                      ('starter_filtered_model', 'unique', 0::BIGINT, 'pass'),
                      ('starter_filtered_model', 'not_null', 0::BIGINT, 'pass')) AS t(model, test, failures, status)
""",
    "source_freshness": SOURCE_FRESHNESS_SQL,
    "materialize_table": _gold_sql(),
    "refresh_sql_layer": _refresh_sql(),
}

# Staging views carry a load-time column (the time of each read) that no SQL
# can reproduce, so their reference covers every other column.
PARTIAL_SQL = {
    "stg_stock_prices": (STG_STOCK_PRICES_SQL, ["stock_id", "ticker", "open", "high", "low", "close", "volume", "timestamp"]),
    "stg_news_posts": (
        STG_NEWS_POSTS_SQL,
        ["news_id", "id", "title", "description", "content", "author", "source", "url", "url_to_image",
         "published_at", "sentiment_score", "sentiment_subjectivity"],
    ),
    "stg_fx_rates": (STG_FX_RATES_SQL, ["fx_rate_id", "base_currency", "target_currency", "rate", "timestamp"]),
    "materialize_view": (STG_FX_RATES_SQL, ["fx_rate_id", "base_currency", "target_currency", "rate", "timestamp"]),
}
