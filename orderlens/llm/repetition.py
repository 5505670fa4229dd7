"""Quality rules on text that repeats itself, from the suffix array of each text's words.

Suffixes of a text in sorted order have their longest common prefix with a
neighbour, so the neighbours give, for every word, the longest passage that
starts there and is found elsewhere in the text.  The union of these passages
is the repeated part.  A text is rejected when too much of it is repeated, or
when one repeated passage is too long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import LETTER, Block, Rolling, mixed, small, word_blocks

SYMBOL = np.zeros(256, bool)
SYMBOL[list(b"#*$%&|<>")] = True


@dataclass(frozen=True)
class Rules:
    """Limits for a text to be kept; lengths in words."""

    min_words: int = 50
    max_short_repeats: float = 0.5  # share of words in 3-word windows that occur twice or more
    passage: int = 16  # shortest repeated passage that counts as such
    max_repeated: float = 0.3  # share of words in repeated passages
    max_passage: int = 200  # longest repeated passage


def longest_repeats(words: np.ndarray) -> np.ndarray:
    """For each word, the length of the longest passage that starts there and also starts elsewhere."""
    n = len(words)
    if n < 2:
        return np.zeros(n, np.int64)
    order = np.argsort(words)
    place, keys, rank = np.arange(n), words[order], np.zeros(n, np.int64)
    levels, step = [], 1
    while True:
        # Suffixes that agree in their first ``step`` words share the rank of their first place in the order.
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[place]] = np.maximum.accumulate(np.where(new, place, 0))
        levels.append((step, rank.copy()))
        tied = ~(new & np.append(new[1:], True))
        place = place[tied]
        if not len(place):
            break
        # Tied suffixes are sorted by their next ``step`` words, which have a rank already.
        own = order[place]
        keys = rank[own] * (n + 1) + np.where(own + step < n, rank[np.minimum(own + step, n - 1)] + 1, 0)
        again = np.argsort(keys)
        order[place], keys, step = own[again], keys[again], 2 * step
    one, two, common = order[:-1].copy(), order[1:].copy(), np.zeros(n - 1, np.int64)
    for step, rank in reversed(levels):
        # A rank stands for step words only where so many are left.
        inside = np.maximum(one, two) + step <= n
        same = inside & (rank[np.where(inside, one, 0)] == rank[np.where(inside, two, 0)])
        common += step * same
        one += step * same
        two += step * same
    longest = np.zeros(n, np.int64)
    longest[order[:-1]] = common
    longest[order[1:]] = np.maximum(longest[order[1:]], common)
    return longest


def _covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which words lie in a repeated passage of at least ``least`` words."""
    starts = np.flatnonzero(lengths >= least)
    edges = np.bincount(starts, minlength=len(lengths) + 1) - np.bincount(starts + lengths[starts], minlength=len(lengths) + 1)
    return np.cumsum(edges)[:-1] > 0


def _measures(block: Block, rules: Rules) -> dict[str, np.ndarray]:
    """Counts per text of a block; the names are those of the result columns."""
    def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[bounds])

    n_words = np.diff(block.bounds)
    # Words of different texts get different values, so no passage is found across texts.
    lengths = longest_repeats(mixed(block.hashes ^ mixed(np.repeat(np.arange(len(block), dtype=np.uint64), n_words))))
    lines = [[line for line in block.data[a:b].tobytes().split(b"\n") if line.strip()]
             for a, b in zip(block.cuts[:-1].tolist(), block.cuts[1:].tolist(), strict=True)]
    longest = np.zeros(len(block), np.int64)
    np.maximum.at(longest, np.repeat(np.arange(len(block)), n_words), lengths)
    found = {
        "n_words": n_words.astype(np.int64),
        "word_chars": per_text(LETTER[block.data] & (block.data & 0xC0 != 0x80), block.cuts),
        "n_symbols": per_text(SYMBOL[block.data], block.cuts),
        "n_dup_lines": np.array([len(x) - len(set(x)) for x in lines], np.int64),
        "n_repeat_words": per_text(_covered(lengths, 3), block.bounds),
        "n_passage_words": per_text(_covered(lengths, rules.passage), block.bounds),
        "longest_repeat": longest,
    }
    found["base_failed"] = ((n_words < rules.min_words)
                            | (found["n_repeat_words"] > rules.max_short_repeats * n_words))
    found["kept"] = ~(found["base_failed"] | (found["n_passage_words"] > rules.max_repeated * n_words)
                      | (longest > rules.max_passage))
    return found


def _of_texts(texts: pa.Array, rules: Rules, rolling: Rolling) -> dict[str, np.ndarray]:
    parts = [_measures(block, rules) for block in word_blocks(texts, rolling=rolling)]
    return {name: np.concatenate([p[name] for p in parts]) for name in parts[0]} if parts else {}


def repetition_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      rules: Rules = Rules()) -> DataFrame:
    """Id, counts and verdict (``kept``) of every text; null and wordless texts have no words and are rejected.

    Repeated rows are judged each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_passage_words", "longest_repeat")
    schema = texts.select(id_col, *[F.lit(0).cast("bigint").alias(x) for x in names],
                          F.lit(True).alias("base_failed"), F.lit(True).alias("kept")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in small(batches):
            if found := _of_texts(batch.column(1), rules, rolling):
                yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, found.values())],
                                                 [batch.schema.names[0], *found])
    return texts.mapInArrow(run, schema)


def without_repetitive(docs: DataFrame, text_col: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows of ``docs`` whose text is kept, with all their columns."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in small(batches):
            if found := _of_texts(batch[text_col], rules, rolling):
                yield batch.filter(pa.array(found["kept"]))
    return docs.mapInArrow(run, docs.schema)
