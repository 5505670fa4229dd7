"""From raw marketplace tables to clean order lines.

Two routes lead to the same cleaned rows:

* ``wide_order_lines`` followed by ``clean_order_lines`` joins everything
  first, which multiplies each order's items by its payments and reviews, and
  then filters and keeps one row per (order_id, product_id).
* ``order_lines_from_sources`` reduces items, payments and reviews to the one
  row the cleaning rules would keep *before* joining, so no fan-out is ever
  shuffled.  It is the route the fact table and every report use.

The cleaning rules: price must lie strictly between 0 and 10000 (null and NaN
dropped), the review score between 1 and 5 inclusive (null dropped, so orders
without a review vanish), and among the surviving rows of one
(order_id, product_id) the first in ascending order, nulls last, of
order_item_id, seller_id, price, freight_value, payment_sequential,
payment_type, review_id and review_score is kept.  A missing English category
becomes ``Unknown``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import nulls_last, packed, unpacked
from orderlens.sources.marketplace import Marketplace

@dataclass(frozen=True)
class CleaningRules:
    """Bounds and labels of the cleaning rules."""

    price_low: float = 0.0          # a valid item price is above this ...
    price_high: float = 10000.0     # ... and below this (both exclusive)
    score_low: int = 1              # a valid review score is at least this ...
    score_high: int = 5             # ... and at most this (both inclusive)
    unknown_category: str = "Unknown"


CLEANING = CleaningRules()
UNKNOWN_CATEGORY = CLEANING.unknown_category

# Tie-break of the one-row-per-(order_id, product_id) rule, in priority order.
KEEP_ORDER = ("order_item_id", "seller_id", "price", "freight_value",
              "payment_sequential", "payment_type", "review_id", "review_score")

WIDE_COLUMNS = [
    "order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_customer_date", "order_estimated_delivery_date", "order_item_id",
    "product_id", "seller_id", "price", "freight_value", "product_category_name",
    "customer_state", "payment_sequential", "payment_type", "review_id", "review_score",
    "seller_city", "product_category_name_english",
]

# Ids by which no rows are put in order.
PACKED = ("order_id", "product_id", "customer_id")

ORDER_COLUMNS = ["order_id", "customer_id", "order_purchase_timestamp", "order_approved_at",
                 "order_delivered_customer_date", "order_estimated_delivery_date"]


def valid_price(price: Column, rules: CleaningRules = CLEANING) -> Column:
    """0 < price < 10000 by default; null and NaN fail (NaN sorts above every number)."""
    return (price > rules.price_low) & (price < rules.price_high)


def valid_score(score: Column, rules: CleaningRules = CLEANING) -> Column:
    """1 <= score <= 5 by default; null fails."""
    return score.between(rules.score_low, rules.score_high)


def product_dimension(m: Marketplace) -> DataFrame:
    """Products with their English category (null when untranslated)."""
    return translate_category(m.products.select("product_id", "product_category_name"), m.translation)


def join_items(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders with their items; empty orders and orphan items drop out."""
    return orders.join(items, "order_id", "inner")


def join_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Attach product attributes by product_id."""
    return lines.join(products, "product_id", "left")


def join_customers(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Attach the customer's state by customer_id."""
    return lines.join(customers.select("customer_id", "customer_state"), "customer_id", "left")


def join_payments(lines: DataFrame, payments: DataFrame) -> DataFrame:
    """Attach payments by order_id; an order with several payments gives several rows."""
    return lines.join(payments.select("order_id", "payment_sequential", "payment_type"), "order_id", "left")


def join_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Attach reviews by order_id; an order with several reviews gives several rows."""
    return lines.join(reviews.select("order_id", "review_id", "review_score"), "order_id", "left")


def join_sellers(lines: DataFrame, sellers: DataFrame) -> DataFrame:
    """Attach the seller's city by seller_id."""
    return lines.join(sellers.select("seller_id", "seller_city"), "seller_id", "left")


def translate_category(lines: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach the English category name from the small fixed lookup.

    The optimizer broadcasts the lookup by its size estimate.
    """
    return lines.join(translation.select("product_category_name", "product_category_name_english"),
                      "product_category_name", "left")


def wide_order_lines(m: Marketplace) -> DataFrame:
    """Every matching combination of an order's items, payments and reviews.

    Inner join of orders and items, then left joins of products, customers,
    payments, reviews, sellers and the category translation.  Keys match only
    when equal as written and null never matches, so identical repeated input
    rows multiply matches.  Every join key belongs to the orders or items
    side, so the joins commute: dimension lookups are attached to orders and
    items before the order-level fan-out and shuffle base rows only.
    """
    orders = join_customers(m.orders.select(*ORDER_COLUMNS), m.customers)
    products = m.products.select("product_id", "product_category_name")
    items = join_sellers(
        translate_category(join_products(
            m.items.select("order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value"),
            products), m.translation),
        m.sellers)
    wide = join_reviews(join_payments(join_items(orders, items), m.payments), m.reviews)
    return wide.select(*WIDE_COLUMNS)


def cast_measures(wide: DataFrame) -> DataFrame:
    """Price, freight and review score as doubles; unreadable values become null."""
    return wide.withColumns({c: F.col(c).try_cast("double") for c in ("price", "freight_value", "review_score")})


def filter_price(lines: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Keep 0 < price < 10000; null and NaN prices drop."""
    return lines.where(valid_price(F.col("price"), rules))


def filter_review_score(lines: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Keep review scores from 1 to 5; null scores (orders without a review) drop."""
    return lines.where(valid_score(F.col("review_score"), rules))


def dedup_order_product(lines: DataFrame) -> DataFrame:
    """One row per (order_id, product_id): the first by the keep order, nulls last."""
    order = nulls_last(*[c for c in KEEP_ORDER if c in lines.columns])
    w = Window.partitionBy("order_id", "product_id").orderBy(*order)
    return lines.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def fill_unknown_category(lines: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """A null English category, missing or untranslated, becomes ``Unknown``."""
    return lines.withColumn("product_category_name_english",
                            F.coalesce("product_category_name_english", F.lit(rules.unknown_category)))


def clean_order_lines(wide: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Apply the cleaning rules to an already joined wide relation, in order."""
    return (wide.transform(cast_measures).transform(filter_price, rules).transform(filter_review_score, rules)
            .transform(dedup_order_product).transform(fill_unknown_category, rules))


def packed_ids(m: Marketplace, ids: Sequence[str] = PACKED) -> Marketplace:
    """The same tables with some ids packed, which match as before and take half the space in shuffles."""
    return Marketplace(*(df.withColumns({c: packed(c) for c in df.columns if c in ids}) for df in m.tables().values()))


def _first_per(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The first row per ``keys`` by ``order`` ascending, nulls last.

    A grouped ``min`` over a struct of (is-null, value) pairs, followed by the
    columns that do not decide.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    pairs = [F.struct(F.col(c).isNull().alias("missing"), F.col(c).alias("value")).alias(c) for c in order]
    best = df.groupBy(*keys).agg(F.min(F.struct(*pairs, *rest)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}.value").alias(c) for c in order], *[f"_best.{c}" for c in rest])


def _attach(rows: DataFrame, dimension: DataFrame, key: str, name: str) -> DataFrame:
    """Add the array ``name`` of all that ``dimension`` says about ``key``, so that the number of rows stays."""
    values = F.struct(*[c for c in dimension.columns if c != key])
    return rows.join(dimension.groupBy(key).agg(F.collect_list(values).alias(name)), key, "left")


def order_lines_from_sources(m: Marketplace, rules: CleaningRules = CLEANING) -> DataFrame:
    """Clean order lines built without the join fan-out.

    Equal, row for row, to ``clean_order_lines(wide_order_lines(m))``: because
    payments and reviews depend on the order only, the first combined row is
    the first valid item with the order's first payment and first valid
    review.

    Products and sellers are looked up for the narrow item rows and customers
    for the orders.  Then items, orders, payments and reviews each move once,
    to the task of their order, where they are reduced and joined; the wide
    lines do not move at all.  Ids that decide no order of rows move packed.
    """
    m = packed_ids(m)
    products = m.products.select("product_id", "product_category_name")
    items = (m.items.select("order_id", "product_id", "order_item_id", "seller_id", "price", "freight_value")
             .where(valid_price(F.col("price"), rules))
             .transform(_attach, products, "product_id", "_products")
             .transform(_attach, m.sellers.select("seller_id", "seller_city"), "seller_id", "_sellers"))
    first_item = _first_per(items.repartition("order_id"), ["order_id", "product_id"],
                            ["order_item_id", "seller_id", "price", "freight_value"])
    first_payment = _first_per(m.payments.select("order_id", "payment_sequential", "payment_type"),
                               ["order_id"], ["payment_sequential", "payment_type"])
    first_review = _first_per(
        m.reviews.select("order_id", "review_id", F.col("review_score").cast("double").alias("review_score"))
        .where(valid_score(F.col("review_score"), rules)),
        ["order_id"], ["review_id", "review_score"])
    customers = m.customers.select("customer_id", "customer_state")
    orders = (_attach(m.orders.select(*ORDER_COLUMNS), customers, "customer_id", "_customers")
              .dropDuplicates(["order_id"]))
    lines = (first_item
             .join(orders, "order_id", "inner")
             .join(first_review, "order_id", "inner")
             .join(first_payment, "order_id", "left"))
    for found in ("_products", "_sellers", "_customers"):
        lines = lines.select("*", F.inline_outer(found))
    lines = translate_category(lines.withColumns({c: unpacked(c) for c in PACKED}), m.translation)
    return fill_unknown_category(lines, rules).select(*WIDE_COLUMNS)


def quarantine_reason(rules: CleaningRules = CLEANING) -> Column:
    """The first cleaning rule a wide line breaks, or null when it passes."""
    price, score = F.col("price").cast("double"), F.col("review_score").cast("double")
    return (F.when(price.isNull(), "null_price")
            .when(~valid_price(price, rules), "bad_price")
            .when(score.isNull(), "null_score")
            .when(~valid_score(score, rules), "bad_score"))


def bad_line_quarantine(wide: DataFrame, rules: CleaningRules = CLEANING) -> DataFrame:
    """Wide lines rejected by the price or score rule, each with its reason."""
    return (wide.select("order_id", "order_item_id", "product_id", "seller_id",
                        F.col("price").cast("double").alias("price"),
                        F.col("review_score").cast("double").alias("review_score"),
                        quarantine_reason(rules).alias("reason"))
            .where(F.col("reason").isNotNull()))
