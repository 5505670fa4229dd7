"""Order lines that are still under way, with the inputs of the delay model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.operators.features import add_features
from orderlens.operators.order_lines import (ORDER_COLUMNS, _first_per, fill_unknown_category, join_products,
                                             product_dimension, valid_price)
from orderlens.operators.training import attach_train_stats
from orderlens.sources.marketplace import Marketplace

# Order statuses before delivery; canceled and unavailable orders will not arrive.
UNDER_WAY = ("created", "approved", "invoiced", "processing", "shipped")


def open_order_lines(m: Marketplace) -> DataFrame:
    """One line per product of each order under way, with the fact's columns.

    Of several item rows with a valid price, the one with the lowest number
    counts.  Payments, reviews and places are not looked up: the delay model
    does not use them, and a new order has no review yet.
    """
    orders = (m.orders.where(F.col("order_delivered_customer_date").isNull() & F.col("order_status").isin(*UNDER_WAY))
              .select(*ORDER_COLUMNS).dropDuplicates(["order_id"]))
    items = (m.items.select("order_id", "product_id", "order_item_id", "seller_id", "price", "freight_value")
             .where(valid_price(F.col("price"))).join(orders.select("order_id"), "order_id", "left_semi"))
    first = _first_per(items, ["order_id", "product_id"], ["order_item_id", "seller_id", "price", "freight_value"])
    lines = fill_unknown_category(join_products(first.join(orders, "order_id"), product_dimension(m)))
    text = F.lit(None).cast("string")
    return add_features(lines.withColumns({"review_score": F.lit(None).cast("double"), "payment_type": text,
                                           "customer_state": text, "seller_city": text}))


def known_and_open(fact: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Model rows: delivered lines of the fact to train on, and the open lines to score.

    Seller and category statistics come from the delivered lines alone.
    """
    known = fact.where(F.col("order_delivered_customer_date").isNotNull()).withColumn("is_train", F.lit(True))
    return attach_train_stats(known.unionByName(open_lines.withColumn("is_train", F.lit(False))))


def daily_order_backlog(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders under way at the midnight that ends it, and those past their promised date.

    An order is under way from its purchase to its delivery; without a delivery
    time, as long as its status says so, and else not at all.  Every order
    adds one on its first day and takes one away on its day of delivery, so only
    these changes are added up, never orders times days.  The running sums go over
    one row per day.  Copies of an order count once.
    """
    bought, delivered, promised = (F.to_date(c) for c in (
        "order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"))
    days = orders.agg(F.min(bought).alias("first"), F.max(bought).alias("last"))
    known = F.col("order_delivered_customer_date").isNotNull() | F.col("order_status").isin(*UNDER_WAY)
    spans = (orders.where(known).groupBy("order_id").agg(
        F.min(bought).alias("start"), F.min(delivered).alias("end"), F.min(promised).alias("due"))
        .where("end is null or end > start").withColumn("late", F.greatest("start", "due")))

    def change(day: str, opened: int, overdue: int, when: str = "true") -> Column:
        return F.when(F.expr(f"{day} is not null and {when}"), F.struct(
            F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue")))

    late = "due is not null and (end is null or end > late)"
    changes = spans.select(F.explode(F.array_compact(F.array(
        change("start", 1, 0), change("end", -1, 0), change("late", 0, 1, late), change("end", 0, -1, late)))).alias("c"))
    every = days.select(F.explode(F.sequence("first", "last")).alias("day"))
    totals = (changes.select("c.*").groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue")))
    so_far = Window.orderBy("day")
    return every.join(totals, "day", "left").select(
        "day", *[F.sum(F.coalesce(c, F.lit(0))).over(so_far).alias(name)
                 for c, name in (("opened", "open_orders"), ("overdue", "overdue_orders"))])
