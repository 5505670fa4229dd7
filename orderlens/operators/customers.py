"""People over time: where they ordered from, and whether they come back."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "order_purchase_timestamp"
PERSON = "customer_unique_id"


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per stay: a person's consecutive orders from one zip code, with its period of validity.

    Orders are in order of purchase time, then id.  Going back to an earlier
    address opens a new stay.  City and state are as written for the stay's last
    order.  Orders of unknown customers drop; copies of an order count once.
    Windows hold one person's orders.
    """
    placed = (orders.select("order_id", "customer_id", PURCHASE).dropDuplicates(["order_id"])
              .join(customers.select("customer_id", PERSON, "customer_zip_code_prefix", "customer_city", "customer_state"),
                    "customer_id"))
    in_time = Window.partitionBy(PERSON).orderBy(PURCHASE, "order_id")
    moved = F.row_number().over(in_time) == 1
    moved |= ~F.col("customer_zip_code_prefix").eqNullSafe(F.lag("customer_zip_code_prefix").over(in_time))
    stays = (placed.withColumn("_moved", moved.cast("int")).withColumn("version", F.sum("_moved").over(in_time).cast("int"))
             .groupBy(PERSON, "version")
             .agg(F.max(F.struct(PURCHASE, "order_id", "customer_zip_code_prefix", "customer_city", "customer_state")).alias("last"),
                  F.min(PURCHASE).alias("valid_from"), F.count(F.lit(1)).alias("orders")))
    following = F.lead("valid_from").over(Window.partitionBy(PERSON).orderBy("version"))
    return (stays.withColumn("valid_to", following)
            .select(PERSON, "version", "last.customer_zip_code_prefix", "last.customer_city", "last.customer_state",
                    "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), "orders"))


def customer_cohort_retention(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per month of first purchase and months since: how many of these people ordered then.

    Each person is reduced to the set of months with an order, which the length
    of the calendar bounds.  All order statuses count; copies change nothing.
    """
    month = F.year(PURCHASE) * 12 + F.month(PURCHASE) - 1
    people = (orders.select("customer_id", month.alias("month"))
              .join(customers.select("customer_id", PERSON), "customer_id")
              .groupBy(PERSON).agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months")))
    active = (people.select("cohort", F.explode("months").alias("month"))
              .groupBy("cohort", (F.col("month") - F.col("cohort")).alias("months_since")).agg(F.count(F.lit(1)).alias("active")))
    # Everybody is active in their first month, the largest count of a cohort.
    size = F.max("active").over(Window.partitionBy("cohort"))
    name = F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1)
    return (active.withColumn("cohort_size", size)
            .select(name.alias("cohort_month"), "months_since", "cohort_size", "active",
                    (F.col("active") / F.col("cohort_size")).alias("retention")))


def _plain_name(names: pd.Series) -> pd.Series:
    """Names in lower case, without accents, and with single spaces between words."""
    def plain(name: str) -> str:
        parts = unicodedata.normalize("NFD", name.lower())
        return " ".join("".join(c for c in parts if not unicodedata.combining(c)).split())
    return names.map(plain)


def city_spellings(customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Every written city name with its ``uses``, the key of its place and the place's usual spelling.

    Names that differ only in case, accents or white space are one place.  Spark
    has no function for accents, so distinct names, counted before, pass through Python.
    """
    written = (customers.select(F.col("customer_city").alias("written_city"))
               .unionByName(sellers.select(F.col("seller_city").alias("written_city"))).where("written_city is not null"))
    names = written.groupBy("written_city").agg(F.count(F.lit(1)).alias("uses"))
    names = names.withColumn("city_key", F.pandas_udf(_plain_name, "string")("written_city"))
    spelt = F.regexp_replace("written_city", r"^(?U:\s)+|(?U:\s)+$", "")
    usual = (names.groupBy("city_key", spelt.alias("spelling")).agg(F.sum("uses").alias("held"))
             .groupBy("city_key").agg(F.min_by("spelling", F.struct(-F.col("held"), "spelling")).alias("city")))
    return names.join(usual, "city_key").select("written_city", "uses", "city_key", "city")
