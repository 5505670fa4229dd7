"""The order lines saved by month: one month's report reads that month's files only."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlens.plans.context import order_data
from orderlens.plans.monthly import MONTH, lines_of, save_by_month
from orderlens.sources.warehouse import Warehouse


def test_months_are_read_alone_and_disappear(spark, odd):
    fact, wh = order_data(spark, odd).fact, Warehouse.of(spark, "monthly_test_db")
    table = save_by_month(wh, fact, "lines")
    assert table.count() == fact.count() and dict(table.dtypes)[MONTH] == "string"
    one = lines_of(wh, "lines", "2018-01", "2018-01")
    want = fact.where("order_purchase_timestamp >= '2018-01-01' and order_purchase_timestamp < '2018-02-01'")
    assert one.count() == want.count() > 0
    files = [r[0] for r in one.select(F.input_file_name()).distinct().collect()]
    assert files and all(f"{MONTH}=2018-01/" in f for f in files)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(purchase_month" in plan
    save_by_month(wh, fact.where("order_purchase_timestamp < '2018-01-01'"), "lines")
    assert lines_of(wh, "lines", "2018-01", "2018-12").count() == 0 < wh.load("lines").count()
