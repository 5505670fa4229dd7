"""Ingest the marketplace tables from headered CSV exports.

Columns are bound by header name, never by position, so exports with
reordered or extra columns load the same; a byte-order mark before the first
header is ignored.  Fields may be quoted with doubled inner quotes.  Only the
free-text reviews table is parsed with multi-line records, since that makes a
file unsplittable; the other tables split across tasks as usual.  Values are
read as text and cast with ``try_cast``, so a malformed number or time becomes
null and never fails the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.marketplace import SCHEMAS, Marketplace, conform

# Tables whose text fields may hold line breaks.
MULTILINE_TABLES = {"shop_reviews"}

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one marketplace table from CSV at ``path`` into its fixed typed schema."""
    raw = (spark.read.options(**CSV_OPTIONS)
           .option("multiLine", str(name in MULTILINE_TABLES).lower())
           .option("inferSchema", "false")
           .csv(path))
    return conform(raw, SCHEMAS[name])


def read_marketplace_csv(spark: SparkSession, folder: str, suffix: str = ".csv") -> Marketplace:
    """Load the eight tables from ``<folder>/<table><suffix>`` CSV files or folders."""
    base = folder.rstrip("/")
    return Marketplace(*(read_csv_table(spark, f"{base}/{name}{suffix}", name) for name in SCHEMAS))


def matching_rows(read: DataFrame, source: DataFrame) -> DataFrame:
    """One row: rows read and how many equal a source row, compared as multisets.

    Equal rows of both sides meet in one group, which also treats nulls as
    equal and NaN as equal to NaN, so each side is read once.
    """
    columns = source.columns
    one, none = F.lit(1), F.lit(0)
    rows = (read.select(*columns, one.alias("_read"), none.alias("_source"))
            .unionByName(source.select(*columns, none.alias("_read"), one.alias("_source"))))
    copies = rows.groupBy(*columns).agg(F.sum("_read").alias("_read"), F.sum("_source").alias("_source"))
    return copies.agg(F.coalesce(F.sum("_read"), none).cast("bigint").alias("rows_read"),
                      F.coalesce(F.sum(F.least("_read", "_source")), none).cast("bigint").alias("rows_matching"))


def scan_csv(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """A headered CSV with every column read as text, bound by header name."""
    raw = (spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
           .option("inferSchema", "false").csv(path))
    return raw.toDF(*[c.replace("\ufeff", "").strip() for c in raw.columns])
