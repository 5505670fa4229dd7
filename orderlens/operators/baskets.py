"""Products that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Products of a basket that one task pairs with the whole basket.
SHARE = 500


def products_bought_together(items: DataFrame, share: int = SHARE) -> DataFrame:
    """Per pair of products in a common order: joint and single order counts, and ``lift``.

    A lift above 1 means that the products meet more often than by chance.
    Repeated rows and repeat units count once.  Orders with one product pair
    nothing and leave before the join.  A large order is cut into parts of about
    ``share`` products, and each part meets the whole order in a task of its own.
    """
    held = items.select("order_id", "product_id").where("order_id is not null and product_id is not null").distinct()
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("products"))
    parts = sizes.where("products > 1").select("order_id", F.ceil(F.col("products") / share).alias("parts"))
    several = held.join(parts, "order_id")
    one = several.select("order_id", F.pmod(F.hash("product_id"), F.col("parts")).alias("part"),
                         F.col("product_id").alias("product_a"))
    other = several.select("order_id", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"),
                           F.col("product_id").alias("product_b"))
    pairs = (one.join(other, ["order_id", "part"]).where("product_a < product_b")
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    alone = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        pairs = pairs.join(alone.select(F.col("product_id").alias(f"product_{side}"),
                                        F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    orders = sizes.agg(F.count(F.lit(1)).cast("double")).scalar()
    lift = F.col("orders_together") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
