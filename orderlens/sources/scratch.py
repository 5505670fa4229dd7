"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import tempfile
import uuid
from functools import cache

from pyspark.sql import DataFrame, SparkSession

# Spark's setting to remove the shuffle files of a query when it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@cache
def _own_folder(application: str) -> str:
    return tempfile.mkdtemp(prefix="orderlens-scratch-")


def scratch_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``; one temporary folder per application where none is set."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (folder or _own_folder(spark.sparkContext.applicationId)).rstrip("/")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This cuts the lineage, so a lost executor costs a re-read instead of a
    rebuild, and several consumers share one computation.  Shuffle files of
    the write go when it is done, so a chain of steps needs the disk of its
    largest one.  The saved files go when the application ends.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark)}/saved-{uuid.uuid4().hex}"
    before = spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(where)
    return spark.read.schema(df.schema).parquet(path)
