"""The differences between two states of a table."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def changed_rows(earlier: DataFrame, later: DataFrame, key: list[str]) -> DataFrame:
    """Rows that only one state has, or that differ in any column; null equals null.

    ``key`` is unique in both states, which have the same columns.  ``change``
    is 'added', 'removed' or 'changed'.  The other columns hold the later
    values, null for removed rows.  One join on the key finds all three.
    """
    others = [c for c in later.columns if c not in key]
    old = earlier.select(F.struct(*key).alias("old_key"), F.struct(*others).alias("old"))
    new = later.select(F.struct(*key).alias("new_key"), F.struct(*others).alias("new"))
    same_key = reduce(and_, [F.col(f"old_key.{c}").eqNullSafe(F.col(f"new_key.{c}")) for c in key])
    change = (F.when(F.col("old_key").isNull(), "added").when(F.col("new_key").isNull(), "removed")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return (old.join(new, same_key, "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select(*[F.coalesce("new_key", "old_key")[c].alias(c) for c in key], "change",
                    *[F.col(f"new.{c}").alias(c) for c in others]))


def apply_changes(earlier: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """The later state, from the earlier one and the rows of ``changed_rows``."""
    same_key = reduce(and_, [earlier[c].eqNullSafe(changes[c]) for c in key])
    kept = earlier.join(changes, same_key, "left_anti")
    return kept.unionByName(changes.where(F.col("change") != "removed").drop("change"))
