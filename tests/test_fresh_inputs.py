"""Reports follow changes of the raw tables within one session and read only their columns."""

from __future__ import annotations

import shutil

import pytest

from orderlens.plans import reports
from orderlens.plans.context import order_data


@pytest.fixture
def folder(tmp_path, sf0001) -> str:
    shutil.copytree(sf0001, tmp_path / "tables")
    (tmp_path / "tables").chmod(0o755)
    return str(tmp_path / "tables")


def test_summary_changes_with_the_raw_tables(spark, folder):
    before = reports.sales_summary(spark, folder).first()["total_orders"]
    items = spark.read.parquet(f"{folder}/shop_order_items.parquet")
    half = items.where("pmod(xxhash64(order_id), 2) = 0").toPandas()
    path = f"{folder}/shop_order_items.parquet"
    shutil.move(path, f"{folder}/../old_items.parquet")
    spark.createDataFrame(half, items.schema).coalesce(1).write.parquet(path)
    after = reports.sales_summary(spark, folder).first()["total_orders"]
    assert 0 < after < before


def test_fact_reports_read_only_their_columns(spark, folder):
    plan = reports.average_rating(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<review_score:double>" in plan


def test_unchanged_tables_share_their_inputs(spark, folder):
    assert order_data(spark, folder) is order_data(spark, folder + "/")
