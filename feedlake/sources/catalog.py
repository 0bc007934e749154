"""Catalog registration, logical sources, views and stored models.

Tables are registered as external tables over their storage locations:
nothing is copied, and registering twice is harmless.  Databases get an
explicit location under the deployment's warehouse folder, so a session
without a metastore never writes into its working directory.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from feedlake import config

# Logical source names and the database each resolves to.
SOURCES = {
    "silver": config.DATABASE,
    "gold": config.GOLD_DATABASE,
}


def _quote(path: str) -> str:
    return path.replace("\\", "\\\\").replace("'", "\\'")


def create_database(spark: SparkSession, db: str, warehouse: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{_quote(warehouse)}/{db}.db'")


def table_location(spark: SparkSession, db: str, name: str) -> str:
    """Where a registered table is stored."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{db}`.`{name}`").where("col_name = 'Location'")
    return described.first()["data_type"]


def register_tables(
    spark: SparkSession,
    db: str,
    locations: Mapping[str, str],
    warehouse: str,
    fmt: str = "parquet",
    repoint: bool = False,
) -> None:
    """Create ``db`` if missing, and an external table per location if missing.

    A table that is registered at another location is an error, unless
    ``repoint`` is set: then it is pointed at the given one, in one step for
    its readers.
    """
    create_database(spark, db, warehouse)
    for name, location in locations.items():
        qualified = f"`{db}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING {fmt} LOCATION '{_quote(location)}'")
        current = table_location(spark, db, name)
        if current.rstrip("/").removeprefix("file:") != location.rstrip("/").removeprefix("file:"):
            if not repoint:
                raise ValueError(f"{qualified} is registered at {current}, not at {location}")
            spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{_quote(location)}'")
        spark.sql(f"REFRESH TABLE {qualified}")


def show_tables(spark: SparkSession, db: str) -> DataFrame:
    """``SHOW TABLES`` of one database, without temporary views."""
    return spark.sql(f"SHOW TABLES IN `{db}`").where("NOT isTemporary")


CATALOG_LISTING = StructType(
    [StructField("database_name", StringType(), True), StructField("table_name", StringType(), True)]
)


def list_catalog(spark: SparkSession, databases: Sequence[str] | None = None) -> DataFrame:
    """One row per table of each database; a database without tables gives a null table name.

    This reads catalog metadata only, so walking the databases on the driver
    is a handful of metastore calls, not data movement.
    """
    names = list(databases) if databases is not None else [d.name for d in spark.catalog.listDatabases()]
    rows = []
    for db in names:
        tables = sorted(t.name for t in spark.catalog.listTables(db) if not t.isTemporary)
        if not tables:
            rows.append(Row(database_name=db, table_name=None))
        for t in tables:
            rows.append(Row(database_name=db, table_name=t))
    return spark.createDataFrame(rows, CATALOG_LISTING)


def scan_source(spark: SparkSession, source: str, table: str) -> DataFrame:
    """A batch scan by logical source name; unknown sources and tables raise."""
    if source not in SOURCES:
        raise KeyError(f"unknown source {source!r}")
    return spark.table(f"`{SOURCES[source]}`.`{table}`")


def materialize_view(spark: SparkSession, name: str, sql: str, schema: str | None = None) -> None:
    """Store a model as a view, replacing any earlier definition.

    A stored view cannot refer to a temporary view, so ``sql`` must read
    catalog tables (register them first).
    """
    target = f"`{schema}`.`{name}`" if schema else f"`{name}`"
    spark.sql(f"CREATE OR REPLACE VIEW {target} AS {sql}")


def materialize_table(df: DataFrame, name: str) -> None:
    """Store a model as a catalog table, replacing earlier contents and schema."""
    df.write.mode("overwrite").option("overwriteSchema", "true").saveAsTable(name)
