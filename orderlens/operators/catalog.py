"""Reports over the typed product-catalog crawls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import plain_number
from orderlens.sources.catalog import scan_crawl_catalog

TOP_REVIEWED = 3
TREE_SEPARATOR = " >> "
# Text between '"key"=>"' and the next quote is a specification key.
SPEC_KEY = r'"key"=>"([^"]*)"'
# Leading and trailing white space, Unicode separators included.
OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


def listing_discount_by_category(listings: DataFrame) -> DataFrame:
    """Per category: listings, discounted listings, mean discount depth and best sellers.

    Identical repeated rows count once.
    """
    rows = listings.distinct()
    discounted = (F.col("listPrice") > 0) & F.col("price").isNotNull()
    depth = (F.col("listPrice") - F.col("price")) / F.col("listPrice")
    return rows.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(discounted).alias("discounted"),
        F.avg(F.when(discounted, depth)).alias("avg_discount"),
        F.count_if(F.col("isBestSeller") == "True").alias("best_sellers"))


def listing_top_reviewed_per_category(listings: DataFrame, n: int = TOP_REVIEWED) -> DataFrame:
    """The ``n`` most-reviewed listings per category, ties by asin.

    A rank filter over a window plans with a partial per-partition top-k
    before the shuffle, so a huge category sends only its leaders.
    """
    rows = listings.where(F.col("reviews").isNotNull() & F.col("category_id").isNotNull()).distinct()
    w = Window.partitionBy("category_id").orderBy(F.col("reviews").desc(), F.col("asin").asc())
    return (rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category_id", F.col("rank").cast("int").alias("rank"), "asin", "reviews", "stars"))


def category_path(tree: Column) -> Column:
    """The parts of a crawl category tree like '["A >> B >> C"]', trimmed."""
    inner = F.regexp_replace(F.regexp_replace(tree, r'^\["', ""), r'"\]$', "")
    return F.transform(F.split(inner, TREE_SEPARATOR, -1), lambda part: F.trim(part))


def crawl_category_roots(crawl: DataFrame) -> DataFrame:
    """Distinct products and deepest path per top-level category."""
    parts = crawl.select("pid", category_path(F.col("product_category_tree")).alias("path"))
    return (parts.groupBy(F.col("path")[0].alias("root_category"))
            .agg(F.count_distinct("pid").alias("products"), F.max(F.size("path")).cast("int").alias("max_depth")))


def crawl_time(ts: Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS +hhmm' as the UTC wall-clock time, without zone."""
    local = F.substring(ts, 1, 19).try_cast("timestamp_ntz")
    offset = F.regexp_extract(ts, r"\s([+-])(\d{2})(\d{2})\s*$", 0)
    sign = F.when(F.regexp_extract(ts, r"\s([+-])\d{4}\s*$", 1) == "-", -1).otherwise(1)
    minutes = (F.regexp_extract(ts, r"\s[+-](\d{2})\d{2}\s*$", 1).try_cast("int") * 60
               + F.regexp_extract(ts, r"\s[+-]\d{2}(\d{2})\s*$", 1).try_cast("int")) * sign
    return F.when(offset != "", F.timestamp_add("MINUTE", -minutes, local))


def crawl_latest_per_pid(crawl: DataFrame) -> DataFrame:
    """The newest crawl of each product page (ties by uniq_id descending) and its crawl count.

    A grouped ``max`` over a (time, id, payload) struct: partial aggregation
    keeps a much-recrawled page from gathering all its rows in one place.
    """
    latest = F.max(F.struct(crawl_time(F.col("crawl_timestamp")).alias("crawl_time"), "uniq_id",
                            "retail_price", "discounted_price")).alias("latest")
    return (crawl.groupBy("pid").agg(latest, F.count(F.lit(1)).alias("crawls"))
            .select("pid", "latest.uniq_id", "latest.crawl_time", "latest.retail_price",
                    "latest.discounted_price", "crawls"))


def brand_key(brand: Column) -> Column:
    return F.lower(F.regexp_replace(brand, OUTER_SPACE, ""))


def crawl_brand_summary(crawl: DataFrame) -> DataFrame:
    """Distinct products and mean discount per brand, spellings merged by case and outer space."""
    keyed = crawl.withColumn("brand_key", brand_key(F.col("brand"))).where(
        F.col("brand_key").isNotNull() & (F.col("brand_key") != ""))
    priced = (F.col("retail_price") > 0) & F.col("discounted_price").isNotNull()
    return keyed.groupBy("brand_key").agg(
        F.count_distinct("pid").alias("products"),
        F.avg(F.when(priced, 1 - F.col("discounted_price") / F.col("retail_price"))).alias("avg_discount"))


def crawl_spec_keys(crawl: DataFrame) -> DataFrame:
    """Per specification key: distinct products carrying it and all mentions."""
    keys = crawl.where(F.col("product_specifications").isNotNull()).select(
        "pid", F.explode(F.regexp_extract_all("product_specifications", F.lit(SPEC_KEY), 1)).alias("spec_key"))
    return keys.groupBy("spec_key").agg(F.count_distinct("pid").alias("products"),
                                        F.count(F.lit(1)).alias("mentions"))


def unified_product_catalog(listings: DataFrame, crawl: DataFrame) -> DataFrame:
    """Both raw crawls as one table with common names: a row per listed asin and per crawled product page.

    A page crawled again counts by its newest crawl.  Numbers that cannot be read
    are null and drop no product; thousands commas in review counts are read.
    """
    def priced(source: str, *columns: Column) -> list[Column]:
        """The common columns, from key, title, category, brand, price, list price, rating and number of reviews."""
        key, title, category, brand, price, full, rating, reviews = columns
        full, rating = F.when(full > 0, full), F.when(rating > 0, rating)
        return [F.lit(source).alias("source"), key.alias("product_key"), title.alias("title"), category.alias("category"),
                F.when(brand != "", brand).alias("brand"), price.alias("price"), full.alias("list_price"),
                (1 - price / full).alias("discount"), rating.alias("rating"), reviews.alias("reviews")]

    listed = listings.select("asin", "title", "category_id", "price", "listPrice", "stars", "reviews").dropDuplicates(["asin"])
    nothing = F.lit(None).cast("string")
    own = listed.select(priced(
        "listing", F.col("asin"), F.col("title"), F.col("category_id").cast("string"), nothing, plain_number("price", "double"),
        plain_number("listPrice", "double"), plain_number("stars", "double"),
        plain_number(F.regexp_replace("reviews", ",", ""), "int")))

    newest = F.max(F.struct(crawl_time(F.col("crawl_timestamp")).alias("time"), "uniq_id", "product_name",
                            "product_category_tree", "brand", "discounted_price", "retail_price", "product_rating"))
    pages = scan_crawl_catalog(crawl).groupBy("pid").agg(newest.alias("page")).select("pid", "page.*")
    return own.unionByName(pages.select(priced(
        "crawl", F.col("pid"), F.col("product_name"), category_path(F.col("product_category_tree"))[0],
        brand_key(F.col("brand")), F.col("discounted_price"), F.col("retail_price"), F.col("product_rating"),
        F.lit(None).cast("int"))))
