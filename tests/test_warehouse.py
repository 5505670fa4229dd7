"""Published reports replace their warehouse tables whole."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from orderlens.plans import jobs, reports
from orderlens.sources.warehouse import Warehouse

PUBLISHED = ["sales_summary", "category_revenue", "top_products", "seller_performance", "delivery_performance",
             "monthly_sales", "state_sales", "payment_analysis", "delay_summary", "high_risk_sellers",
             "category_delay"]


@pytest.mark.parametrize("name", PUBLISHED)
def test_report_writes_its_table(spark, sf0001, sf001, name):
    wh = Warehouse.of(spark)
    getattr(reports, name)(spark, sf001)
    rows = getattr(reports, name)(spark, sf0001).collect()
    saved = wh.load(name).collect()
    assert Counter(map(tuple, saved)) == Counter(map(tuple, rows))


def test_saved_tables_load_from_a_new_session(spark, sf0001):
    jobs.descriptive_report(spark, sf0001)
    loaded = jobs.load_summary_tables(spark.newSession())
    assert loaded["sales_summary"].count() == 1
    assert loaded["category_revenue"].count() == reports.category_revenue(spark, sf0001).count()


def test_a_save_keeps_readers_of_the_old_version(spark):
    wh = Warehouse.of(spark, "versions_test_db")
    first = wh.save(spark.range(3), "numbers")
    second = wh.save(first.where("id > 0"), "numbers")
    assert first.count() == 3
    assert sorted(r.id for r in second.collect()) == [1, 2]
    assert wh.load("numbers").count() == spark.table(wh.qualified("numbers")).count() == 2


def test_the_newest_complete_version_is_found_without_the_catalog(spark):
    wh = Warehouse.of(spark, "pointer_test_db")
    for n in range(1, 12):
        wh.save(spark.range(n), "numbers")
    spark.sql(f"DROP VIEW {wh.qualified('numbers')}")
    spark.range(99).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(wh._next("numbers"))
    assert wh.load("numbers").count() == 11
    with pytest.raises(LookupError, match="missing"):
        wh.load("missing")


def test_a_reader_always_finds_a_table(spark):
    wh = Warehouse.of(spark, "readers_test_db")
    wh.save(spark.range(50), "numbers")
    with ThreadPoolExecutor(1) as pool:
        writing = pool.submit(lambda: [wh.save(spark.range(50), "numbers") for _ in range(8)])
        seen = [wh.load("numbers").count()]
        while not writing.done():
            seen += [wh.load("numbers").count(), spark.table(wh.qualified("numbers")).count()]
        writing.result()
    assert set(seen) == {50}
