"""The source mix against targets worked out step by step, on rows made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderlens.llm.mixing import alternating_weights, copies, mixed_documents, repeated


def shared_out(sizes: dict, weights: dict, share: float, most: float) -> dict:
    """Targets by giving out the total again and again, until no source is above its limit."""
    limit, full = {s: most * n for s, n in sizes.items()}, set()
    while True:
        left = sum(sizes.values()) * share - sum(limit[s] for s in full)
        open_weight = sum(weights[s] for s in sizes if s not in full)
        target = {s: limit[s] if s in full else left * weights[s] / open_weight for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > limit[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("share", [0.3, 1.5, 2.0])
def test_targets_and_copies(spark, share):
    # A hot source, a null one, one without words, null sizes, a repeated row, and columns named like results.
    rows = [(i, ["b", "b", "b", "a", None, "z", "c"][i % 7], None if i % 50 == 0 else 0 if i % 7 == 5 else i % 13, "x")
            for i in range(4000)]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id int, source string, words int, target string").repartition(5)
    sizes = Counter()
    for _, source, words, _ in [*rows, rows[1]]:
        sizes[source] += words or 0
    weights = dict(zip(["a", "b", "c", "z", None], [5, 2, 1, 5, 2], strict=True))
    assert {r.source: r.weight for r in alternating_weights(docs).collect()} == weights
    want = shared_out(sizes, weights, share, 2)
    mixed = mixed_documents(docs, alternating_weights(docs), F.col("words"), share=share)
    found, taken, variance = mixed.collect(), Counter(), Counter()
    assert mixed.columns == ["doc_id", "source", "words", "size", "source_size", "target", "copies"]
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source]) and r.copies in (0, 1, 2)
        taken[r.source] += r["size"] * r.copies
        rest = want[r.source] / max(1, sizes[r.source]) % 1
        variance[r.source] += r["size"] ** 2 * rest * (1 - rest)
    assert all(abs(taken[s] - want[s]) <= 4 * variance[s] ** 0.5 + 1e-6 for s in want)
    assert sorted(found, key=str) == sorted(mixed_documents(docs.repartition(2), alternating_weights(docs), F.col("words"),
                                                            share=share).collect(), key=str)
    assert repeated(mixed).count() == sum(r.copies for r in found)


def test_a_source_without_weight_is_not_taken(spark):
    docs = spark.createDataFrame([(1, "a", 5), (2, "b", 5)], "doc_id int, source string, words int")
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    found = {r.doc_id: (r.target, r.copies) for r in mixed_documents(docs, weights, F.col("words")).collect()}
    assert found == {1: (5.0, 1), 2: (0.0, 0)}


def test_copies_follow_the_rate(spark):
    rate = F.lit(1.25)
    found = Counter(r.n for r in spark.range(20_000).select(copies(rate, F.col("id"), 1).alias("n")).collect())
    assert set(found) == {1, 2} and 0.23 < found[2] / 20_000 < 0.27


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id int, source string, words int")
    assert repeated(mixed_documents(docs, alternating_weights(docs), F.col("words"))).count() == 0
