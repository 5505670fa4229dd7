"""Typed scans of the two raw product-catalog crawls.

Both crawls arrive with every field as text.  Numeric fields are converted
only when they hold a plain decimal number, so ``''``, ``N/A``, ``1,234`` and
``No rating available`` become null and no row is ever dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.columns import plain_number

# Listing columns in order, with the type of each numeric one (others stay text).
LISTING_COLUMNS = ["asin", "title", "imgUrl", "productURL", "stars", "reviews", "price", "listPrice",
                   "category_id", "isBestSeller", "boughtInLastMonth"]
LISTING_NUMERIC = {"stars": "double", "reviews": "int", "price": "double", "listPrice": "double",
                   "category_id": "int"}

# Crawl columns in order, with the type of each numeric one (others stay text).
CRAWL_COLUMNS = ["uniq_id", "crawl_timestamp", "product_url", "product_name", "product_category_tree",
                 "pid", "retail_price", "discounted_price", "image", "is_FK_Advantage_product",
                 "description", "product_rating", "overall_rating", "brand", "product_specifications"]
CRAWL_NUMERIC = {"retail_price": "double", "discounted_price": "double", "product_rating": "double"}


def _typed(raw: DataFrame, columns: list[str], numeric: dict[str, str]) -> DataFrame:
    present = set(raw.columns)
    out = []
    for c in columns:
        value = F.col(c).cast("string") if c in present else F.lit(None).cast("string")
        out.append((plain_number(value, numeric[c]) if c in numeric else value).alias(c))
    return raw.select(out)


def scan_listing_catalog(raw: DataFrame) -> DataFrame:
    """The product-listing crawl in its typed eleven-column schema."""
    return _typed(raw, LISTING_COLUMNS, LISTING_NUMERIC)


def scan_crawl_catalog(raw: DataFrame) -> DataFrame:
    """The product-page crawl in its typed fifteen-column schema."""
    return _typed(raw, CRAWL_COLUMNS, CRAWL_NUMERIC)


def read_listing_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return scan_listing_catalog(spark.read.parquet(f"{folder.rstrip('/')}/catalog_listings.parquet"))


def read_crawl_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return scan_crawl_catalog(spark.read.parquet(f"{folder.rstrip('/')}/catalog_crawl.parquet"))
