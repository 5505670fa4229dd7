"""The eight marketplace tables: fixed schemas and typed loading.

Tables are read by column name, never by position, and every column is cast to
its fixed type with ``try_cast`` so a malformed value becomes null instead of
failing the job.  Columns that a table lacks come back as typed nulls and
extra columns are ignored, which keeps downstream plans stable when an export
gains or reorders columns.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, I, D, TS = T.StringType(), T.IntegerType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


# Fixed schema of each marketplace table, keyed by the table's file name.
SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "shop_order_items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D),
    ),
    "shop_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", I),
        ("customer_city", S), ("customer_state", S),
    ),
    "shop_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", I), ("seller_city", S), ("seller_state", S),
    ),
    "shop_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_length", I),
        ("product_description_length", I), ("product_photos_qty", I), ("product_weight_g", I),
        ("product_length_cm", I), ("product_height_cm", I), ("product_width_cm", I),
    ),
    "shop_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S),
    ),
    "shop_payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", D),
    ),
    "shop_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", I), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", TS), ("review_answer_timestamp", TS),
    ),
}


@dataclass(frozen=True)
class Marketplace:
    """The eight raw marketplace tables as typed DataFrames."""

    orders: DataFrame
    items: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    translation: DataFrame
    payments: DataFrame
    reviews: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The tables keyed by their file names."""
        return {name: getattr(self, f.name) for name, f in zip(SCHEMAS, fields(self))}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Bind ``df`` to ``schema`` by column name and cast each column to its type.

    Header names are matched after dropping a leading byte-order mark and outer
    spaces; a missing column becomes a typed null and unreadable values become
    null.
    """
    by_name = {c.replace("\ufeff", "").strip(): c for c in df.columns}
    out = []
    for field in schema.fields:
        src = by_name.get(field.name)
        if src is None:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        value = F.col(f"`{src}`")
        if df.schema[src].dataType != field.dataType:
            value = value.try_cast(field.dataType)
        out.append(value.alias(field.name))
    return df.select(out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one marketplace table stored as Parquet under ``folder``."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"), SCHEMAS[name])


def load_marketplace(spark: SparkSession, folder: str) -> Marketplace:
    """Load the eight marketplace tables from Parquet files named after them."""
    return Marketplace(*(read_table(spark, folder, name) for name in SCHEMAS))
