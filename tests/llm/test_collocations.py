"""Collocations against counts in plain Python, on texts made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np

from orderlens.llm.collocations import collocations, phrase_counts

rng = np.random.default_rng(3)
WORDS = np.array(["the", "The", "of", "new", "York", "é", "San", "city", "a-b", "x", "rare", "hall"])


def made_up(n: int) -> list[tuple[str | None, str | None]]:
    rows = []
    for i in range(n):
        words = WORDS[np.minimum(rng.geometric(0.25, 40) - 1, len(WORDS) - 1)]
        text = "".join(w + str(rng.choice([" ", " ", " ", " ", "\t ", ", ", ". ", "\n", "\x0b"])) for w in words)
        rows.append((["en", "en", "de", None, "und"][i % 5], text.replace("new", "new York city hall")))
    return rows


def brute(rows, least: int, covered: int, top: int) -> list[tuple]:
    held, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").replace("T", "t").replace("Y", "y").replace("S", "s")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            held.update((lang or "und", *words[i:i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    long = {p: a for p, a in held.items() if len(p) > 2 and a >= least}
    found = []
    for (lang, *words), a in long.items():
        n = len(words)
        cuts = [(held[lang, *words[:k]], held[lang, *words[k:]]) for k in range(1, n)]
        score, _, left, right = min((2_000_000 * a // (x + y), k, x, y) for k, (x, y) in enumerate(cuts))
        around = [b for (other, *more), b in long.items() if other == lang and len(more) > n
                  and any(more[i:i + n] == words for i in range(len(more) - n + 1))]
        if not any(100 * b >= covered * a for b in around):
            found.append((lang, -score, -a, " ".join(words).encode(), left, right))
    rank, result = Counter(), []
    for lang, score, a, phrase, left, right in sorted(found):
        rank[lang] += 1
        if rank[lang] <= top:
            result.append((lang, rank[lang], phrase.decode(), -a, left, right, total[lang], -score))
    return result


def test_collocations_by_brute_force(spark):
    rows = [*made_up(300), ("en", None), ("en", ""), ("en", "long " * 5000), ("fr", "once"), *made_up(5) * 2]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(4)
    for least, top in ((5, 2000), (30, 7)):
        found = [tuple(r) for r in collocations(docs, least=least, top=top).orderBy("lang", "rank").collect()]
        assert found == brute(rows, least, 80, top) and len(found) > 20


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_phrases_are_counted_without_copies_of_rows(spark):
    docs = spark.createDataFrame([("en", "a b c d e")] * 3, "lang string, text string")
    counts = phrase_counts(docs, least=3)
    assert "Expand" not in counts._jdf.queryExecution().executedPlan().toString()
    assert {" ".join(r.words): r.n for r in counts.collect()} == {
        "": 15, **{" ".join("abcde"[i:i + k]): 3 for k in range(1, 5) for i in range(6 - k)}}
