"""CSV exports with the awkward cases real exports have."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

from orderlens.sources.csv_ingest import matching_rows, read_csv_table


def write(folder, name, text, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(("﻿" if bom else "") + text)
    return path


def test_lookup_with_byte_order_mark_and_no_final_newline(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = write(folder, "lookup.csv", "product_category_name,product_category_name_english\r\n"
                 "beleza_saude,health_beauty\r\nlivros,books", bom=True)
    rows = read_csv_table(spark, path, "shop_category_translation").orderBy("product_category_name").collect()
    assert [tuple(r) for r in rows] == [("beleza_saude", "health_beauty"), ("livros", "books")]


def test_reviews_with_line_breaks_quotes_and_bad_values(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    # Made-up review text for the test.
    text = ('review_id,order_id,review_score,review_comment_title,review_comment_message,'
            'review_creation_date,review_answer_timestamp\n'
            'r1,o1,5,,"Chegou antes,\r\nmuito ""bom""!",2018-01-02 00:00:00,2018-01-03 10:30:00.123456\n'
            'r2,o2,x,"T","ok",2018-13-40 00:00:00,\n')
    path = write(folder, "reviews.csv", text)
    rows = {r.review_id: r for r in read_csv_table(spark, path, "shop_reviews").collect()}
    assert rows["r1"].review_comment_message == 'Chegou antes,\r\nmuito "bom"!'
    assert rows["r1"].review_score == 5 and rows["r1"].review_comment_title is None
    assert rows["r1"].review_answer_timestamp == dt.datetime(2018, 1, 3, 10, 30, 0, 123456)
    assert rows["r2"].review_score is None and rows["r2"].review_creation_date is None
    assert rows["r2"].review_answer_timestamp is None


def test_items_bound_by_header_name_with_extra_columns(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    text = ("price,extra,seller_id,order_id,freight_value,product_id,order_item_id,shipping_limit_date\n"
            "10.5,zz,s1,o1,2.25,p1,1,2018-01-01 00:00:00\n"
            "NaN,zz,s1,o1,1,p2,2,2018-01-01 00:00:00\n"
            "abc,zz,s1,o1,,p3,3,2018-01-01 00:00:00\n")
    path = write(folder, "items.csv", text)
    df = read_csv_table(spark, path, "shop_order_items")
    assert df.columns == ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date",
                          "price", "freight_value"]
    rows = {r.product_id: r for r in df.collect()}
    assert (rows["p1"].order_id, rows["p1"].order_item_id, rows["p1"].price, rows["p1"].freight_value) == \
        ("o1", 1, 10.5, 2.25)
    assert math.isnan(rows["p2"].price)
    assert rows["p3"].price is None and rows["p3"].freight_value is None


def test_matching_rows_counts_copies_nulls_and_nan_and_reads_the_export_once(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "order_id,payment_sequential,payment_type,payment_installments,payment_value\n"
    path = write(folder, "payments.csv", header + "o1,1,voucher,1,NaN\n" * 3 + "o2,1,,1,\n" + "o3,1,boleto,1,2.5\n")
    read = read_csv_table(spark, path, "shop_payments")
    source = spark.createDataFrame(
        [("o1", 1, "voucher", 1, math.nan)] * 2 + [("o2", 1, None, 1, None)] * 2 + [("o3", 1, "boleto", 1, 2.75)],
        read.schema)
    counts = matching_rows(read, source)
    assert [tuple(r) for r in counts.collect()] == [(5, 3)]
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("] csv") == 1
    assert [tuple(r) for r in matching_rows(read.where("false"), source).collect()] == [(0, 0)]
    assert [tuple(r) for r in matching_rows(read.where("false"), source.where("false")).collect()] == [(0, 0)]
