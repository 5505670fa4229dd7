"""How far the values of a month have moved from those of all earlier months.

The distance of two samples is the largest gap between their cumulative
shares.  Equal values of a month are counted together first, and one pass over
the values in order serves all months.  That pass runs in slices: values are
dealt out by range, and each slice starts from the sums of the slices before it,
so no task sees all values of an input.  Counts get one column for each month
only inside a slice, so what is shuffled and saved does not grow with the months.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.scratch import saved


def running_counts(counts: DataFrame, months: list[str]) -> DataFrame:
    """For each ``input`` and ``value``, the lines of each month with an equal or lower value, as ``month_0`` and so on.

    ``counts`` has one row per ``input``, ``value`` and ``purchase_month`` with its number of lines ``n``.
    """
    sliced = saved(counts.repartitionByRange("input", "value").withColumn("slice", F.spark_partition_id()))
    columns = [f"month_{i}" for i in range(len(months))]
    sums = [F.sum(F.when(F.col("purchase_month") == m, F.col("n")).otherwise(0)).alias(c) for m, c in zip(months, columns)]
    before = Window.partitionBy("input").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice, and one more for each input that begins inside a slice.
    starts = (sliced.groupBy("input", "slice").agg(*sums)
              .select("input", "slice", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_start") for c in columns]))
    upto = Window.partitionBy("input", "slice").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (sliced.repartition("input", "slice").groupBy("input", "slice", "value").agg(*sums)
            .withColumns({c: F.sum(c).over(upto) for c in columns})
            .join(F.broadcast(starts), ["input", "slice"])
            .select("input", "value", *[(F.col(c) + F.col(f"{c}_start")).alias(c) for c in columns]))


def input_drift(rows: DataFrame, inputs: list[str]) -> DataFrame:
    """For each month after the first and each input, the distance to all earlier months.

    ``rows`` has ``purchase_month`` and the ``inputs`` as doubles without
    nulls.  Rows without a month are left out.  An empty table gives no rows.
    """
    rows = rows.where(F.col("purchase_month").isNotNull())
    # Calendar months are few, whatever the number of rows.
    sizes = {r["purchase_month"]: r["count"] for r in rows.groupBy("purchase_month").count().collect()}
    months = sorted(sizes)
    if len(months) < 2:
        return rows.sparkSession.createDataFrame(
            [], "purchase_month string, input string, lines bigint, earlier_lines bigint, distance double")
    columns = [f"month_{i}" for i in range(len(months))]
    counts = (rows.unpivot("purchase_month", inputs, "input", "value").groupBy("input", "value", "purchase_month")
              .agg(F.count(F.lit(1)).alias("n")))
    shares = running_counts(counts, months)
    found = []
    for i in range(1, len(months)):
        lines, earlier = sizes[months[i]], sum(sizes[m] for m in months[:i])
        gap = F.abs(F.col(columns[i]) / lines - reduce(add, map(F.col, columns[:i])) / earlier)
        found.append(F.struct(F.lit(months[i]).alias("purchase_month"), F.lit(lines).cast("bigint").alias("lines"),
                              F.lit(earlier).cast("bigint").alias("earlier_lines"), F.max(gap).alias("distance")))
    return (shares.groupBy("input").agg(F.array(*found).alias("months"))
            .select("input", F.explode("months").alias("m"))
            .select("m.purchase_month", "input", "m.lines", "m.earlier_lines", "m.distance"))
