"""Derived columns of the order-line fact.

Thirteen columns are added to each cleaned order line: a rating band, a price
band, the purchase month and weekday, four day counts, a freight ratio, three
0/1 flags and the late-delivery label.  All are built-in column expressions
evaluated in one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.columns import bands, calendar_days, col, flag

@dataclass(frozen=True)
class FeatureRules:
    """Bands and thresholds of the derived columns."""

    # Rating bands by review score, highest first: (lowest score, label).
    rating_bands: tuple[tuple[float, str], ...] = ((4.5, "Excellent"), (4.0, "Good"), (3.0, "Average"))
    rating_otherwise: str = "Low"
    # Price bands, lowest first: (price below, label).
    price_bands: tuple[tuple[float, str], ...] = ((50.0, "Budget"), (200.0, "Mid"))
    price_otherwise: str = "Premium"
    high_freight_ratio: float = 0.2   # freight_ratio above this is high
    high_price: float = 200.0         # price above this is high
    slow_processing_days: int = 3     # approval more than this many days after purchase is slow


RULES = FeatureRules()

# Day counts and ratios that become 0 when null, after every column is derived.
ZERO_FILLED = ["delivery_days", "processing_days", "estimated_days", "delivery_pressure", "freight_ratio"]

FACT_COLUMNS = [
    "order_id", "product_id", "seller_id", "customer_id", "price", "freight_value", "review_score",
    "payment_type", "customer_state", "seller_city", "product_category_name_english",
    "order_purchase_timestamp", "order_approved_at", "order_delivered_customer_date",
    "order_estimated_delivery_date", "rating_category", "price_bucket", "order_month",
    "order_dayofweek", "delivery_days", "processing_days", "estimated_days", "delivery_pressure",
    "freight_ratio", "high_freight_flag", "high_price_flag", "slow_processing_flag", "is_delayed",
]


PURCHASE = "order_purchase_timestamp"


def rating_category(score: str | Column = "review_score", rules: FeatureRules = RULES) -> Column:
    """Excellent from 4.5, Good from 4, Average from 3, otherwise (null included) Low."""
    return bands(col(score), rules.rating_bands, rules.rating_otherwise, at_least=True)


def price_bucket(price: str | Column = "price", rules: FeatureRules = RULES) -> Column:
    """Budget below 50, Mid below 200, otherwise (null included) Premium."""
    return bands(col(price), rules.price_bands, rules.price_otherwise, at_least=False)


def order_month(ts: str | Column = PURCHASE) -> Column:
    return F.month(col(ts))


def order_dayofweek(ts: str | Column = PURCHASE) -> Column:
    """Weekday of the purchase, Sunday 1 to Saturday 7."""
    return F.dayofweek(col(ts))


def delivery_days() -> Column:
    return calendar_days(PURCHASE, "order_delivered_customer_date")


def processing_days() -> Column:
    return calendar_days(PURCHASE, "order_approved_at")


def estimated_days() -> Column:
    return calendar_days(PURCHASE, "order_estimated_delivery_date")


def delivery_pressure() -> Column:
    """Days of slack between approval and the promised date; null when either is missing."""
    return estimated_days() - processing_days()


def freight_ratio() -> Column:
    """Freight over price when the price is positive, otherwise 0."""
    return F.when(F.col("price") > 0, F.col("freight_value") / F.col("price")).otherwise(F.lit(0.0))


def high_freight_flag(rules: FeatureRules = RULES) -> Column:
    return flag(freight_ratio() > rules.high_freight_ratio)


def high_price_flag(rules: FeatureRules = RULES) -> Column:
    """Above 200; a price of exactly 200 is Premium but not flagged."""
    return flag(F.col("price") > rules.high_price)


def slow_processing_flag(rules: FeatureRules = RULES) -> Column:
    return flag(processing_days() > rules.slow_processing_days)


def is_delayed() -> Column:
    """Delivered after the promised time; undelivered lines count as on time."""
    return flag(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))


def derived_columns(rules: FeatureRules = RULES) -> dict[str, Column]:
    """The thirteen derived columns, in the order they are added."""
    return {
        "rating_category": rating_category(rules=rules), "price_bucket": price_bucket(rules=rules),
        "order_month": order_month(), "order_dayofweek": order_dayofweek(), "delivery_days": delivery_days(),
        "processing_days": processing_days(), "estimated_days": estimated_days(),
        "delivery_pressure": delivery_pressure(), "freight_ratio": freight_ratio(),
        "high_freight_flag": high_freight_flag(rules), "high_price_flag": high_price_flag(rules),
        "slow_processing_flag": slow_processing_flag(rules), "is_delayed": is_delayed(),
    }


def fill_feature_nulls(lines: DataFrame) -> DataFrame:
    """Null becomes 0 in the day counts, the pressure and the freight ratio."""
    return lines.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(lines.schema[c].dataType))
                              for c in ZERO_FILLED})


def add_features(lines: DataFrame, rules: FeatureRules = RULES) -> DataFrame:
    """Add the thirteen derived columns to cleaned order lines.

    Day counts are calendar-date differences from the purchase time.
    ``delivery_pressure`` is computed before nulls are filled, so a missing
    approval gives 0 rather than the estimated days.  Flags treat null as 0 and
    the label compares timestamps, so a delivery at 08:00 on the due date is
    late against a midnight estimate and an undelivered order is on time.
    """
    derived = lines.withColumns(derived_columns(rules))
    return fill_feature_nulls(derived).select(*FACT_COLUMNS)
