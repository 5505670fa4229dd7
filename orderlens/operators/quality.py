"""Data-quality checks over the raw tables and the joined order lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.sources.marketplace import Marketplace


def quality_report(lines: DataFrame) -> DataFrame:
    """One row of counts: rows, null prices, null scores, prices <= 0, scores > 5.

    Works at any stage; all five counts come from a single pass.  NaN prices
    and scores below 1 are not counted.
    """
    price, score = F.col("price").cast("double"), F.col("review_score").cast("double")
    return lines.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(price.isNull()).alias("null_price"),
        F.count_if(score.isNull()).alias("null_review_score"),
        F.count_if(price <= 0).alias("invalid_price"),
        F.count_if(score > 5).alias("invalid_review_score"),
    )


def _missing(rows: DataFrame, key: str, table: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``key`` matches no row of ``table`` (null keys included).

    An anti-join only asks whether a match exists, so the referenced keys need
    no de-duplication (and no extra shuffle) first.
    """
    return rows.join(table.select(key), key, "left_anti")


def reference_gaps(m: Marketplace) -> DataFrame:
    """Broken references between the raw tables, one row per check.

    Each check is an anti-join against the keys of the referenced table; all
    seven counts are returned, 0 where nothing fails.
    """
    orders = m.orders.select("order_id", "customer_id")
    checks = [
        ("item_without_order", _missing(m.items.select("order_id"), "order_id", orders)),
        ("order_without_item", _missing(orders.select("order_id").distinct(), "order_id", m.items)),
        ("item_unknown_product", _missing(m.items.select("product_id"), "product_id", m.products)),
        ("item_unknown_seller", _missing(m.items.select("seller_id"), "seller_id", m.sellers)),
        ("order_unknown_customer",
         _missing(orders.dropDuplicates(["order_id"]), "customer_id", m.customers)),
        ("payment_without_order", _missing(m.payments.select("order_id"), "order_id", orders)),
        ("review_without_order", _missing(m.reviews.select("order_id"), "order_id", orders)),
    ]
    counted = [df.agg(F.count(F.lit(1)).alias("count")).select(F.lit(name).alias("check"), "count")
               for name, df in checks]
    return reduce(DataFrame.unionByName, counted)


def repeated_row_counts(m: Marketplace) -> DataFrame:
    """Per raw table: rows, distinct rows (nulls and NaN equal) and exact repeats.

    Rows are grouped on all their columns (grouping treats nulls and NaN as
    equal); the group sizes give both counts in a second, tiny aggregation.
    """
    per_table = [df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
                 .agg(F.sum("n").alias("total_rows"), F.count(F.lit(1)).alias("distinct_rows"))
                 .select(F.lit(name).alias("table_name"),
                         F.coalesce("total_rows", F.lit(0)).cast("bigint").alias("total_rows"),
                         "distinct_rows")
                 for name, df in m.tables().items()]
    return (reduce(DataFrame.unionByName, per_table)
            .withColumn("repeated_rows", F.col("total_rows") - F.col("distinct_rows")))


def untranslated_categories(m: Marketplace, lines: DataFrame) -> DataFrame:
    """Category names with no exact translation, with product and cleaned-line counts."""
    names = m.translation.select("product_category_name")
    products = (m.products.where(F.col("product_category_name").isNotNull())
                .join(names, "product_category_name", "left_anti")
                .groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products")))
    per_product = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"))
    line_counts = (per_product.join(m.products.select("product_id", "product_category_name"), "product_id")
                   .groupBy("product_category_name").agg(F.sum("lines").alias("lines")))
    return (products.join(line_counts, "product_category_name", "left")
            .select("product_category_name", "products",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def column_profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of ``table``: its gaps, about how many values it has, and their extremes.

    All columns are measured in one pass.  ``distinct_values`` comes from a
    sketch with a standard error of 1 percent.  NaN counts as one value and takes
    no part in extremes; types without an order that means something have none.
    """
    def measures(column: str, kind: str) -> Column:
        value = F.col(f"`{column}`")
        number = kind.split("(")[0] in ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
        nan = F.isnan(value) if kind in ("float", "double") else F.lit(False)
        # Adding 0 makes one value of 0.0 and -0.0.
        plain = F.when(~nan, value + 0 if kind in ("float", "double") else value)

        def extreme(which, type_: str, holds: bool, of: Column = plain) -> Column:
            return (which(of) if holds else F.lit(None)).cast(type_)
        time, text = kind.startswith("timestamp"), kind == "string"
        return F.struct(
            F.lit(column).alias("column_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(value.isNull()).alias("null_count"), F.count_if(nan).alias("nan_count"),
            (F.approx_count_distinct(plain, 0.01) + F.max(F.coalesce(nan, F.lit(False)).cast("int"))).alias("distinct_values"),
            extreme(F.min, "double", number).alias("min_number"), extreme(F.max, "double", number).alias("max_number"),
            extreme(F.min, "timestamp_ntz", time).alias("min_time"), extreme(F.max, "timestamp_ntz", time).alias("max_time"),
            extreme(F.min, "int", text, F.length(plain) if text else plain).alias("min_length"),
            extreme(F.max, "int", text, F.length(plain) if text else plain).alias("max_length"))

    found = table.agg(F.array(*[measures(c, kind) for c, kind in table.dtypes]).alias("columns"))
    return (found.select(F.lit(name).alias("table_name"), F.explode("columns").alias("c")).select("table_name", "c.*")
            .withColumn("distinct_values", F.coalesce("distinct_values", F.lit(0).cast("bigint"))))
