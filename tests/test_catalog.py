"""Catalog registration, views, stored models and freshness checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import tables
from feedlake import config, schemas
from feedlake.operators import quality
from feedlake.plans import models
from feedlake.sources import catalog


def test_register_twice_is_harmless_and_reads_the_locations(spark):
    folder = tables("sf0.001")
    first = sorted(r.tableName for r in models.register_catalog_job(spark, folder).collect())
    second = models.register_catalog_job(spark, folder).collect()
    assert {"stocks", "news_posts", "fx_rates"} <= set(first)
    assert sorted(r.tableName for r in second) == first
    assert all(r.namespace == config.DATABASE and r.isTemporary is False for r in second)
    stored = spark.read.parquet(config.table_path(folder, "stocks"))
    assert spark.table("markets.stocks").count() == stored.count()


def test_registration_follows_a_new_location(spark):
    models.register_silver(spark, tables("sf0.001"))
    small = spark.table("markets.fx_rates").count()
    models.register_silver(spark, tables("odd"))
    assert spark.table("markets.fx_rates").count() == spark.read.parquet(
        config.table_path(tables("odd"), "fx_rates")
    ).count()
    models.register_silver(spark, tables("sf0.001"))
    assert spark.table("markets.fx_rates").count() == small


def test_unknown_source_or_table_is_an_error(spark):
    models.register_silver(spark, tables("sf0.001"))
    with pytest.raises(KeyError):
        catalog.scan_source(spark, "bronze", "stocks")
    with pytest.raises(Exception):
        catalog.scan_source(spark, "silver", "no_such_table").collect()


def test_view_reads_rows_appended_later(spark, tmp_path):
    location = str(tmp_path / "fx")
    base = spark.read.parquet(config.table_path(tables("sf0.001"), "fx_rates"))
    base.write.parquet(location)
    catalog.register_tables(spark, "viewcheck", {"fx_rates": location}, str(tmp_path / "wh"))
    sql = models.staging.staging_sql("stg_fx_rates", "`viewcheck`.`fx_rates`")
    catalog.materialize_view(spark, "stg_fx_rates", sql, "viewcheck")
    catalog.materialize_view(spark, "stg_fx_rates", sql, "viewcheck")
    before = spark.table("viewcheck.stg_fx_rates").count()
    extra = spark.createDataFrame(
        [("USD", "EUR", 0.9, 1_715_000_000_000, dt.datetime(2024, 5, 6, 12, 53, 20))], schemas.SILVER_FX
    )
    extra.write.mode("append").parquet(location)
    spark.sql("REFRESH TABLE viewcheck.fx_rates")
    assert spark.table("viewcheck.stg_fx_rates").count() == before + 1
    loaded = spark.table("viewcheck.stg_fx_rates").select("dbt_loaded_at").distinct().count()
    assert loaded == 1


def test_materialize_table_twice_keeps_one_copy(spark):
    folder = tables("sf0.001")
    first = models.materialize_table_job(spark, folder).count()
    second = models.materialize_table_job(spark, folder).count()
    assert first == second == spark.table("markets.stock_prices").count()


def test_starter_models_and_their_tests(spark):
    folder = tables("sf0.001")
    assert sorted((r.id for r in models.starter_union_model_job(spark, folder).collect()), key=str) == [1, None]
    assert [r.id for r in models.starter_filtered_model_job(spark, folder).collect()] == [1]
    outcomes = {(r.model, r.test): (r.failures, r.status) for r in models.starter_model_tests_job(spark, folder).collect()}
    assert outcomes == {
        ("starter_union_model", "unique"): (0, "pass"),
        ("starter_union_model", "not_null"): (1, "fail"),
        ("starter_filtered_model", "unique"): (0, "pass"),
        ("starter_filtered_model", "not_null"): (0, "pass"),
    }
    assert spark.sql("SHOW TABLES IN markets_staging").where("NOT isTemporary").count() == 3


def test_list_catalog_gives_a_null_row_for_an_empty_database(spark, tmp_path):
    catalog.create_database(spark, "emptydb", str(tmp_path))
    rows = catalog.list_catalog(spark, ["emptydb"]).collect()
    assert [(r.database_name, r.table_name) for r in rows] == [("emptydb", None)]


def test_freshness_limits(spark):
    as_of = dt.datetime(2024, 5, 6, 12, 0)
    ages = {"a": 30, "b": 31, "c": 60, "d": 61}
    sources = {
        name: (spark.createDataFrame([(as_of - dt.timedelta(minutes=m),)], "event_time timestamp"), "event_time")
        for name, m in ages.items()
    }
    sources["e"] = (spark.createDataFrame([], "event_time timestamp"), "event_time")
    rows = {r.table_name: (r.age_minutes, r.status) for r in quality.source_freshness(sources, as_of).collect()}
    assert rows == {"a": (30.0, "pass"), "b": (31.0, "warn"), "c": (60.0, "warn"), "d": (61.0, "error"), "e": (None, "error")}


def test_check_helpers(spark):
    df = spark.createDataFrame([("a",), ("a",), ("A",), ("",), (None,), (None,)], "id string")
    assert {(r.id, r.n_rows) for r in quality.check_unique(df, "id").collect()} == {("a", 2)}
    assert quality.check_not_null(df, "id").count() == 2
    assert models.staging.require_keys(df, ["id"]).count() == 4
    assert df.where(F.col("id") == "").count() == 1


def test_model_build_keeps_markets_to_the_pipeline_tables(spark):
    folder = tables("sf0.001")
    models.build_models(spark, folder)
    names = {r.tableName for r in models.register_catalog_job(spark, folder).collect()}
    assert names <= {"stocks", "news_posts", "fx_rates", "stock_prices"}
    assert {"starter_union_model", "starter_filtered_model"} <= {
        r.tableName for r in spark.sql("SHOW TABLES IN markets_example").collect()
    }


def test_a_table_registered_elsewhere_is_not_silently_moved(spark, tmp_path):
    first, second = (str(tmp_path / name) for name in ("a", "b's"))
    for n, path in enumerate((first, second), 1):
        spark.range(n).write.parquet(path)
    catalog.register_tables(spark, "movecheck", {"t": first}, str(tmp_path / "wh"))
    with pytest.raises(ValueError):
        catalog.register_tables(spark, "movecheck", {"t": second}, str(tmp_path / "wh"))
    assert spark.table("movecheck.t").count() == 1
    catalog.register_tables(spark, "movecheck", {"t": second}, str(tmp_path / "wh"), repoint=True)
    assert spark.table("movecheck.t").count() == 2


def test_a_broken_refresh_leaves_the_old_gold_table(spark, monkeypatch):
    first = sorted(models.refresh_sql_layer_job(spark, tables("sf0.001")).collect())
    assert first == sorted(models.refresh_sql_layer_job(spark, tables("sf0.001")).collect())
    before = spark.table("markets_gold.stock_prices").count()
    monkeypatch.setattr(models, "write_table", lambda *a: (_ for _ in ()).throw(OSError("made-up failure for the test")))
    with pytest.raises(OSError):
        models.refresh_sql_layer_job(spark, tables("odd"))
    assert spark.table("markets_gold.stock_prices").count() == before > 0
