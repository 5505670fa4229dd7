"""Saving and loading named tables and models in a database on shared storage.

Every save writes a new version folder below ``<root>/<database>.db/<table>``.
The newest version that is marked complete is the table: that one rule decides
for every reader, so there is always a table to read, rows computed from a
table may replace it, and a job that stops half-way leaves nothing that
counts.  ``<database>.<table>`` in the session catalog is a view of the newest
version, for SQL.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_DATABASE = "ecommerce_db"


def has_checkpoint_dir(spark: SparkSession) -> bool:
    """Whether the session has a checkpoint folder for ``checkpoint()`` and learners."""
    try:
        return bool(spark.sparkContext.getCheckpointDir())
    except Exception:
        return False


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the whole cluster for tables and checkpoints.

    The session's ``spark.checkpoint.dir`` when it is set, else its warehouse
    folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for saved tables: ``warehouse`` under the shared checkpoint folder.

    Falls back to the session's warehouse folder when no checkpoint folder is
    configured.
    """
    shared = spark.conf.get("spark.checkpoint.dir", None)
    if shared:
        return f"{shared.rstrip('/')}/warehouse"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


# Empty file that marks a version as complete; Spark's own writers leave one.
COMPLETE = "_SUCCESS"

# The last version written by this process, by table folder.
_written: dict[str, str] = {}


@dataclass(frozen=True)
class Warehouse:
    """A database of Parquet tables under one root folder."""

    spark: SparkSession
    root: str
    database: str = DEFAULT_DATABASE

    @classmethod
    def of(cls, spark: SparkSession, database: str = DEFAULT_DATABASE) -> Warehouse:
        """The warehouse of the session for ``database``, rooted at ``warehouse_root``."""
        return cls(spark, warehouse_root(spark), database)

    def path(self, table: str) -> str:
        return f"{self.root}/{self.database}.db/{table}"

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create_database(self) -> None:
        location = f"{self.root}/{self.database}.db"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{location}'")

    def _file(self, path: str):
        """The Hadoop path of ``path`` and its file system."""
        where = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return where, where.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _versions(self, table: str) -> list[str]:
        """All version folders of ``table``, complete or not, oldest first."""
        where, files = self._file(self.path(table))
        if not files.exists(where):
            return []
        return sorted(s.getPath().getName() for s in files.listStatus(where) if s.getPath().getName().startswith("v"))

    def current(self, table: str) -> str:
        """The folder of the newest complete version of ``table``."""
        for version in reversed(self._versions(table)):
            path = f"{self.path(table)}/{version}"
            where, files = self._file(f"{path}/{COMPLETE}")
            if files.exists(where):
                return path
        raise LookupError(f"{self.database}.{table} has not been saved under {self.root}")

    def _next(self, table: str) -> str:
        """A folder for a version after all others."""
        last = max([int(v[1:].split("-")[0]) for v in self._versions(table)], default=0)
        return f"{self.path(table)}/v{last + 1:010d}-{uuid.uuid4().hex[:8]}"

    def _replaced(self, table: str, path: str) -> None:
        """Have the version that this process wrote before ``path`` removed when it ends.

        Versions of other runs are left to whoever may still read them.
        """
        if old := _written.get(self.path(table)):
            where, files = self._file(old)
            files.deleteOnExit(where)
        _written[self.path(table)] = path

    def save(self, df: DataFrame, table: str, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace ``table`` whole with the rows of ``df`` and return the saved rows.

        ``df`` may be computed from the table itself.  The result keeps
        reading this version, whatever is saved later.
        """
        path = self._next(table)
        df.write.partitionBy(*partition_by).parquet(path)
        self._replaced(table, path)
        self.create_database()
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(table)} AS SELECT * FROM parquet.`{path}`")
        parts = [df.schema[c] for c in partition_by]
        return self.spark.read.schema(type(df.schema)([f for f in df.schema if f not in parts] + parts)).parquet(path)

    def load(self, table: str) -> DataFrame:
        """The newest version of a saved table."""
        return self.spark.read.parquet(self.current(table))

    def save_model(self, model: PipelineModel, name: str) -> str:
        """Save a fitted model as the newest version of ``name``; returns its folder."""
        path = self._next(name)
        model.save(path)
        where, files = self._file(f"{path}/{COMPLETE}")
        files.create(where).close()
        self._replaced(name, path)
        return path

    def load_model(self, name: str) -> PipelineModel:
        """The newest saved version of a model."""
        return PipelineModel.load(self.current(name))
