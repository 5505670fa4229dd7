"""Typed catalog scans and the catalog reports on hand-made rows."""

from __future__ import annotations

import datetime as dt

from orderlens.operators import catalog
from orderlens.sources.catalog import LISTING_COLUMNS, scan_crawl_catalog, scan_listing_catalog


def test_listing_numbers_parse_only_plain_decimals(spark):
    # Listing rows made up for the test.
    rows = [("a1", "t", "i", "u", " 4.3 ", "1,234", "N/A", "0.00", "12", "True", None),
            ("a2", "t", "i", "u", "0.0", "12.0", "", "19.99", "12.5", "False", "50+"),
            ("a3", "t", "i", "u", "-1.", "99999999999", "+3.50", ".5", "7", "True", ""),
            ("a4", "t", "i", "u", "1" + "0" * 400, "-0", "1e5", "-2.0", "7.00", "True", "")]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    got = [r.asDict() for r in scan_listing_catalog(raw).orderBy("asin").collect()]
    assert (got[3]["stars"], got[3]["reviews"], got[3]["price"], got[3]["listPrice"], got[3]["category_id"]) == \
        (None, 0, None, -2.0, 7)
    assert (got[0]["stars"], got[0]["reviews"], got[0]["price"], got[0]["listPrice"], got[0]["category_id"]) == \
        (4.3, None, None, 0.0, 12)
    assert (got[1]["reviews"], got[1]["price"], got[1]["category_id"], got[1]["boughtInLastMonth"]) == \
        (12, None, None, "50+")
    assert (got[2]["stars"], got[2]["reviews"], got[2]["price"], got[2]["listPrice"]) == (None, None, 3.5, None)


def test_listing_reports(spark):
    rows = [("a1", "t", "i", "u", "4.0", "10", "8.00", "10.00", "1", "True", None),
            ("a1", "t", "i", "u", "4.0", "10", "8.00", "10.00", "1", "True", None),   # identical repeat
            ("a2", "t", "i", "u", "4.0", "30", "5.00", "0.00", "1", "False", None),
            ("a3", "t", "i", "u", "4.0", "30", "N/A", "10.00", "1", "False", None),
            ("a4", "t", "i", "u", "4.0", "20", "6.00", "12.00", "1", "False", None),
            ("a5", "t", "i", "u", "4.0", "20", "6.00", "12.00", None, "False", None)]
    listings = scan_listing_catalog(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in LISTING_COLUMNS)))
    per = {r.category_id: r.asDict() for r in catalog.listing_discount_by_category(listings).collect()}
    assert per[1]["listings"] == 4 and per[1]["discounted"] == 2 and per[1]["best_sellers"] == 1
    assert abs(per[1]["avg_discount"] - (0.2 + 0.5) / 2) < 1e-12
    top = [(r.rank, r.asin) for r in catalog.listing_top_reviewed_per_category(listings).orderBy("rank").collect()]
    assert top == [(1, "a2"), (2, "a3"), (3, "a4")]


CRAWL = ["uniq_id", "crawl_timestamp", "product_url", "product_name", "product_category_tree", "pid",
         "retail_price", "discounted_price", "image", "is_FK_Advantage_product", "description", "product_rating",
         "overall_rating", "brand", "product_specifications"]


def crawl_row(uid, ts, pid, tree, retail, disc, brand, spec, rating="No rating available"):
    return (uid, ts, "u", "n", tree, pid, retail, disc, "[]", "false", "d", rating, rating, brand, spec)


def test_crawl_reports(spark):
    # Crawl rows made up for the test.
    spec = '{"product_specification"=>[{"key"=>"Color", "value"=>"Red"}, {"key"=>"Size", "value"=>"M"}]}'
    rows = [crawl_row("u1", "2016-03-25 22:59:23 +0000", "P1", '["A >> B >> C"]', "100", "80", " Acme ", spec),
            crawl_row("u2", "2016-03-26 10:00:00 +0000", "P1", '["A >> B >> C"]', "100", "90", "ACME", spec),
            crawl_row("u3", "2016-03-26 10:00:00 +0000", "P1", '["A >> B >> C"]', "100", "95", "acme", None),
            crawl_row("u4", "2016-01-01 00:00:00 +0530", "P2", '["A >> D"]', "No", "10", None,
                      '{"product_specification"=>[{"key"=>"Color", "value"=>"Blue"}]}', "4.5"),
            crawl_row("u5", "2016-01-01 00:00:00 +0000", "P3", '["E"]', "50", None, "  ", None)]
    crawl = scan_crawl_catalog(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in CRAWL)))
    latest = {r.pid: r.asDict() for r in catalog.crawl_latest_per_pid(crawl).collect()}
    assert latest["P1"]["uniq_id"] == "u3" and latest["P1"]["crawls"] == 3
    assert latest["P1"]["crawl_time"] == dt.datetime(2016, 3, 26, 10, 0)
    assert latest["P2"]["crawl_time"] == dt.datetime(2015, 12, 31, 18, 30) and latest["P2"]["retail_price"] is None
    roots = {r.root_category: (r.products, r.max_depth) for r in catalog.crawl_category_roots(crawl).collect()}
    assert roots == {"A": (2, 3), "E": (1, 1)}
    brands = {r.brand_key: (r.products, r.avg_discount) for r in catalog.crawl_brand_summary(crawl).collect()}
    assert list(brands) == ["acme"] and brands["acme"][0] == 1
    assert abs(brands["acme"][1] - (0.2 + 0.1 + 0.05) / 3) < 1e-12
    keys = {r.spec_key: (r.products, r.mentions) for r in catalog.crawl_spec_keys(crawl).collect()}
    assert keys == {"Color": (2, 3), "Size": (1, 2)}
