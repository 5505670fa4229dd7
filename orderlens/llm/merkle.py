"""Merkle manifest of a corpus: one hash that stands for all rows, and a proof for each.

Rows are the leaves of one hash tree per group, and the roots of these trees
are the leaves of a last one.  A tree is cut into blocks of neighbouring
leaves.  First every block is reduced to its top node, again and again until one
node is left.  On the way back, each block meets the outer nodes that its
leaves need and finishes their proofs.  So no task sees more than one block
and the nodes above it, however large a group is.

A proof has one part per level, parted by spaces: the hash input of the node
above, with a star in place of the node itself.
"""

from __future__ import annotations

from functools import reduce
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.scratch import saved

# Levels that a block spans: it has up to 1024 leaves.
SPAN = 10


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each as its UTF-8 length, a colon and itself; null is a minus sign."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def folded(node: str, proof: str) -> str:
    """The root that follows from a node and its proof."""
    return reduce(lambda below, level: _hash(level.replace("*", below)), proof.split(), node)


def _levels(nodes: list[str], size: int, span: int) -> list[list[str]]:
    """The nodes of a block and those of each level above them, as far as the block or its tree of ``size`` nodes goes."""
    rows = [nodes]
    for _ in range(min(span, (int(size) - 1).bit_length())):
        rows.append([_hash("".join(rows[-1][i:i + 2])) for i in range(0, len(rows[-1]), 2)])
    return rows


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Adds ``at``, a row's number in its ``tree`` from 0, and ``size``, the rows of the tree.

    Rows are sorted by ranges, so a large tree is spread over many tasks; only
    the counts per range are added up in a window.
    """
    run = F.col("_place").bitwiseAND((1 << 33) - 1)
    ranged = saved(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("_place", F.monotonically_increasing_id()))
    parts = ranged.groupBy("tree", F.shiftright("_place", 33).alias("_part")).agg(
        F.min(run).alias("_first"), F.count("*").alias("_held"))
    in_order = Window.partitionBy("tree").orderBy("_part")
    before = F.sum("_held").over(in_order) - F.col("_held")
    offsets = parts.select("tree", "_part", (before - F.col("_first")).alias("_offset"),
                           F.sum("_held").over(Window.partitionBy("tree")).alias("size"))
    return (ranged.withColumn("_part", F.shiftright("_place", 33)).join(offsets, ["tree", "_part"])
            .withColumn("at", run + F.col("_offset")).drop("_place", "_part", "_offset"))


def _tops(nodes: DataFrame, span: int) -> DataFrame:
    """The top node of each block, as the nodes of the next smaller tree."""
    def top(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        first, size = block.iloc[0], int(block["size"].iloc[0])
        return pd.DataFrame({"tree": [first["tree"]], "at": [first["at"] >> span], "size": [-(-size >> span)],
                             "node": [_levels(block["node"].tolist(), size, span)[-1][0]]})
    return (nodes.select("tree", "at", "size", "node", F.shiftright("at", span).alias("block"))
            .groupBy("tree", "block").applyInPandas(top, "tree string, at bigint, size bigint, node string"))


def _grown(nodes: DataFrame, span: int) -> list[DataFrame]:
    """``nodes`` and the ever smaller trees above, down to one node per tree."""
    levels, largest = [nodes], nodes.agg(F.max("size")).first()[0] or 0
    while largest > 1 or len(levels) == 1:
        levels.append(saved(_tops(levels[-1], span)))
        largest = -(-largest >> span)
    return levels


def _proven(nodes: DataFrame, above: DataFrame, span: int) -> DataFrame:
    """``nodes`` with ``proof`` and ``subroot``, from those of the blocks' top nodes (``above``).

    ``received`` is folded with the proof as well, to ``folded_root``.
    """
    def finish(block: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("at")
        rows, further = _levels(block["node"].tolist(), block["size"].iloc[0], span), outer["proof"].iloc[0]
        proofs = []
        for i in range(len(block)):
            own = []
            for row in rows[:-1]:
                pair = row[i & ~1:(i & ~1) + 2]
                pair[i & 1] = "*"
                own.append("".join(pair))
                i >>= 1
            proofs.append(" ".join([*own, further] if further else own))
        return block.drop(columns="block").assign(
            proof=proofs, subroot=outer["subroot"].iloc[0],
            folded_root=[folded(x, p) for x, p in zip(block["received"], proofs, strict=True)])

    blocks = nodes.withColumn("block", F.shiftright("at", span))
    tops = above.select("tree", F.col("at").alias("block"), "proof", "subroot")
    schema = nodes.withColumns({x: F.lit("") for x in ("proof", "subroot", "folded_root")}).schema
    return blocks.groupBy("tree", "block").cogroup(tops.groupBy("tree", "block")).applyInPandas(finish, schema)


def _down(levels: list[DataFrame], proven: DataFrame, span: int) -> DataFrame:
    """Proofs of the lowest of ``levels``, from those of the highest."""
    for nodes in reversed(levels[1:-1]):
        proven = _proven(nodes.withColumn("received", F.col("node")), proven, span)
    return _proven(levels[0], proven, span)


def manifest(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
             received_col: str | None = None, span: int = SPAN) -> DataFrame:
    """Per row: id, ``leaf``, ``subroot``, ``root``, ``proof``, ``folded_root`` and ``verified``.

    ``leaf_col`` holds the digest of a row.  The leaves of a group are in order
    of id, then digest; the groups' trees in byte order of the group, null
    first.  ``received_col`` may hold the digest of a copy of the row, to be
    checked against the manifest: ``folded_root`` follows from it and the
    row's proof, and ``verified`` tells whether that is the root.  Null ids
    come first, repeated rows are leaves of their own, and no rows give no manifest.
    Blocks have 2 ** ``span`` leaves; the result does not depend on it.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = saved(_numbered(rows.select(
        F.col(id_col).alias("id"), tree.alias("tree"), F.col(leaf_col).alias("node"),
        F.col(received_col or leaf_col).alias("received")), ["id", "node"]))
    groups = _grown(leaves, span)

    # The roots of the groups, numbered in order of their trees, are the leaves of one more tree.
    subroots = groups[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", F.col("node").alias("received"))
    top = _grown(saved(_numbered(subroots, ["group"])), span)
    start = top[-1].select("tree", "at", F.lit("").alias("proof"), F.col("node").alias("subroot"))
    proven = saved(_down(top, start, span).select(F.col("group").alias("tree"), F.lit(0).cast("bigint").alias("at"), "proof",
                                            F.concat_ws(" ", "node", "subroot").alias("subroot")))
    both = F.split("subroot", " ")
    return _down(groups, proven, span).select(
        F.col("id").alias(id_col), F.col("node").alias("leaf"), both[0].alias("subroot"), both[1].alias("root"), "proof",
        "folded_root", (F.col("folded_root") == both[1]).alias("verified"))
