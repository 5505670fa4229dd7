"""Mix the sources of a corpus to target weights by repeating documents.

Sizes are added up per source, and each source gets a target by its weight.
Target by size is the source's repetition rate: each of its documents is taken
that often, rounded down, and once more with the probability of the rest.
That draw hashes the document's id, so every document decides for itself and
a rerun takes the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.scratch import saved


def alternating_weights(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), source_col: str = "source") -> DataFrame:
    """``source`` and ``weight``: the weights in turn, over the sources in code point order, null last.

    The window runs over one row per source.
    """
    place = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    return (docs.select(F.col(source_col).alias("source")).distinct()
            .select("source", F.get(F.array(*[F.lit(float(w)) for w in weights]), place).alias("weight")))


def source_targets(sizes: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to rows of ``source``, ``source_size`` and ``weight``.

    Targets share ``share`` times the total size by weight.  None passes
    ``most`` times its source's size; what is over goes to the others by
    weight.  So all targets are the weight times one common level, or the
    limit where that is less.  With the sources in the order in which they reach
    their limits, the level is the largest share that any of them would get
    after those before it are full.
    """
    limit, weight = F.col("source_size") * most, F.col("weight")
    by_limit = Window.orderBy(limit / weight, "source")
    full = F.coalesce(F.sum(limit).over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    others = F.sum(weight).over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * share
    return (sizes.withColumn("_level", (total - full) / others)
            .withColumn("_level", F.max("_level").over(Window.partitionBy()))
            .withColumn("target", F.least(limit, weight * F.col("_level"))).drop("_level"))


def copies(rate: Column, key: Column, seed: int) -> Column:
    """``rate`` rounded down, and one more with the probability of its fraction, drawn by hashing ``key``."""
    draw = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 53)) / float(1 << 53)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("bigint")


def mixed_documents(docs: DataFrame, weights: DataFrame, size: Column, share: float = 1.0, most: float = 2.0,
                    id_col: str = "doc_id", source_col: str = "source", seed: int = 42) -> DataFrame:
    """The documents with ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes each.

    ``weights`` has one row per ``source``, null included, and positive
    weights.  Sources without a weight are not taken: their target is 0.
    Null sizes count as 0, and rows with equal ids are taken equally often.
    The new columns replace columns of the same names; others stay.
    """
    sized = docs.withColumn("size", F.coalesce(size.cast("bigint"), F.lit(0).cast("bigint")))
    sizes = sized.groupBy(F.col(source_col).alias("source")).agg(F.sum("size").alias("source_size"))
    weighed = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")))
    # One small row per source: once saved, its measured size lets the join below leave the documents in place.
    targets = saved(source_targets(weighed.drop("_source"), share, most).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target")))
    rate = F.when(F.col("_target") > 0, F.col("_target") / F.col("_source_size")).otherwise(0.0)
    joined = sized.join(targets, F.col(source_col).eqNullSafe(F.col("_source")), "left")
    added = {"size": F.col("size"), "source_size": F.coalesce("_source_size", F.lit(0).cast("bigint")),
             "target": F.coalesce("_target", F.lit(0.0)), "copies": copies(rate, F.col(id_col), seed)}
    return joined.select(*[F.col(f"`{c}`") for c in docs.columns if c not in added], *[x.alias(n) for n, x in added.items()])


def repeated(mixed: DataFrame, copies_col: str = "copies") -> DataFrame:
    """Each row as often as ``copies_col`` says, with its number as ``copy``, from 1; rows taken 0 times are absent."""
    taken = mixed.where(F.col(copies_col) > 0)
    return taken.select("*", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col(copies_col))).alias("copy"))
