"""The Merkle manifest against trees built in plain Python, on rows made up for the tests."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from orderlens.llm import merkle


def h(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and the siblings of every leaf on its way up."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, k in enumerate(at):
            siblings[i] += [n for j, n in enumerate(nodes[k & ~1:(k & ~1) + 2], k & ~1) if j != k]
            at[i] = k >> 1
        nodes = [h("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


@pytest.mark.parametrize("span", [1, 2, 10])
def test_proofs_equal_plain_trees(spark, span):
    groups = {"de": 1, "en": 37, "é": 2, None: 5, "": 8, "fr": 9}
    rows = [(i * 10 + k, lang, None if i % 4 == 0 else f"é{i}") for k, (lang, n) in enumerate(groups.items()) for i in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string").repartition(3)
    digest = merkle.row_digest(F.col("doc_id"), F.col("text"))
    wrong = F.when(F.col("doc_id") % 7 == 0, F.lit("0" * 64)).otherwise(digest)
    leaves = docs.select("doc_id", "lang", digest.alias("leaf"), wrong.alias("received"))
    found = {r.doc_id: r for r in merkle.manifest(leaves, received_col="received", span=span).collect()}

    leaf = {i: h(f"{len(str(i))}:{i}" + ("-" if t is None else f"{len(t.encode())}:{t}")) for i, _, t in rows}
    order = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    ids = {lang: sorted(i for i, own, _ in rows if own == lang) for lang in order}
    trees = {lang: tree([leaf[i] for i in ids[lang]]) for lang in order}
    root, upper = tree([trees[lang][0] for lang in order])
    assert len(found) == len(rows)
    for lang, above in zip(order, upper, strict=True):
        for i, own in zip(ids[lang], trees[lang][1], strict=True):
            r = found[i]
            assert (r.leaf, r.subroot, r.root) == (leaf[i], trees[lang][0], root)
            assert r.proof.replace("*", "").split() == [x for x in (*own, *above) if x]
            assert r.verified == (r.folded_root == root) == (i % 7 != 0)


def test_repeated_and_missing_rows(spark):
    rows = [(1, "x", "a"), (1, "x", "a"), (None, "x", "b"), (2, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, lang string, text string")
    made = merkle.manifest(docs.select("*", merkle.row_digest(*map(F.col, docs.columns)).alias("leaf"), F.lit(1).alias("size")))
    found = made.collect()
    assert len(found) == 4 and all(r.verified for r in found) and len({r.root for r in found}) == 1
    assert merkle.manifest(docs.where("false").withColumn("leaf", F.lit("x"))).count() == 0


def test_one_document(spark):
    made = merkle.manifest(spark.createDataFrame([(1, "x", "leaf")], "doc_id int, lang string, leaf string")).first()
    assert (made.root, made.proof, made.verified) == ("leaf", "", True)
