"""Find word sequences that occur together more often than their parts would suggest.

Every word of a text starts phrases of one to four words, as far as the sentence
part goes.  Equal phrases of a block of texts are counted there, so each leaves
it once, as one string with its number.

Most phrases are rare, and one with a rare pair or triple of words in it is rare
as well.  So hashes of these are counted first, and no phrase goes on past one
that is too rare.  The frequent ones are kept as bitmaps of fixed size: where two
share a bit, some rare phrases are counted as well, which changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.bitmaps import bitmap_of, holds
from orderlens.llm.words import Block, Rolling, mixed, word_blocks
from orderlens.sources.scratch import saved

# Characters that end a sentence part, and which bytes words are made of.
BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\f\r"))
LETTERS = ~BREAK
LETTERS[[9, 32]] = False

LONGEST = 4


def _blocks(batch: pa.RecordBatch, rolling: Rolling) -> Iterator[tuple[Block, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts, with each word's text number, its hash within the language, and whether the next word follows it."""
    seeds = np.array([xxhash.xxh3_64_intdigest(x) for x in batch["lang"].to_pylist()], np.uint64)
    row = 0
    for block in word_blocks(batch["text"], lower=True, rolling=rolling, letters=LETTERS, size=1 << 20):
        text = np.repeat(np.arange(row, row + len(block)), np.diff(block.bounds))
        breaks = np.cumsum(BREAK[block.data])[block.starts]
        follows = np.zeros(len(text), bool)
        follows[:-1] = (text[1:] == text[:-1]) & (breaks[1:] == breaks[:-1])
        yield block, text, mixed(block.hashes ^ seeds[text]), follows
        row += len(block)


def _leads(word: np.ndarray, follows: np.ndarray, frequent: list[np.ndarray], longest: int) -> tuple[list, list]:
    """For 1 to ``longest`` words: the hash of those that start at each place, and whether a phrase goes on so far there.

    ``frequent`` has the bitmaps of pairs, triples and so on, as far as they are known.
    """
    grams, there = [word], [np.ones(len(word), bool)]
    for k in range(1, longest):
        grams.append(mixed(grams[-1] + mixed(np.roll(word, -k), k)))
        goes_on = there[-1] & np.roll(there[-1], -1) & follows
        if k <= len(frequent):
            goes_on &= holds(frequent[k - 1], grams[-1])
        there.append(goes_on)
    return grams, there


def _frequent(texts: DataFrame, least: int, shorter: list[np.ndarray]) -> np.ndarray:
    """A bitmap of the phrases found ``least`` times that are one word longer than those of the last bitmap in ``shorter``."""
    known = texts.sparkSession.sparkContext.broadcast(shorter)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            found = [np.zeros(0, np.uint64)]
            for _, _, word, follows in _blocks(batch, rolling):
                grams, there = _leads(word, follows, known.value, len(known.value) + 2)
                found.append(grams[-1][there[-1]])
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    counted = texts.mapInArrow(count, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    return bitmap_of(counted.where(F.col("n") >= least).select("gram"))


def _phrases(texts: DataFrame, least: int) -> DataFrame:
    """Phrases of up to ``LONGEST`` words: ``lang``, ``phrase`` and ``n``, how often it was found close by.

    The empty phrase stands for all words.
    """
    bitmaps: list[np.ndarray] = []
    for _ in range(2, LONGEST):
        bitmaps.append(_frequent(texts, least, bitmaps))
    frequent = texts.sparkSession.sparkContext.broadcast(bitmaps)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            for block, text, word, follows in _blocks(batch, rolling):
                if not len(word):
                    continue
                ends = np.concatenate([[0], np.cumsum(block.ends - block.starts)]).astype(np.int32)
                words = pa.StringArray.from_buffers(len(word), pa.py_buffer(ends), pa.py_buffer(block.data[LETTERS[block.data]]))
                texts_with_words, n = np.unique(text, return_counts=True)
                found = [(texts_with_words, pa.array([""] * len(n)), n)]
                for k, (gram, there) in enumerate(zip(*_leads(word, follows, frequent.value, LONGEST))):
                    places = np.flatnonzero(there)
                    _, first, n = np.unique(gram[places], return_index=True, return_counts=True)
                    first = places[first]
                    parts = [words.take(pa.array(first + i)) for i in range(k + 1)]
                    found.append((text[first], pc.binary_join_element_wise(*parts, " "), n))
                for of, phrase, n in found:
                    yield pa.RecordBatch.from_arrays([batch["lang"].take(pa.array(of)), phrase, pa.array(n)],
                                                     ["lang", "phrase", "n"])

    return texts.mapInArrow(find, "lang string, phrase string, n bigint")


def phrase_counts(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30) -> DataFrame:
    """``lang``, ``words`` and ``n`` of all phrases of up to four words found ``least`` times; no words: all of the language."""
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    summed = _phrases(texts, least).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return (summed.where((F.col("n") >= least) | (F.col("phrase") == ""))
            .select("lang", F.array_remove(F.split("phrase", " "), "").alias("words"), "n"))


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 30,
                 covered: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that hold together best, with their ``rank``.

    Words are compared without the case of A-Z; phrases have two to four words
    and do not pass punctuation or line ends.  Cutting a phrase (found ``a``
    times) in two gives parts found ``l`` and ``r`` times and the ``score``
    2,000,000 a / (l + r), rounded down; the weakest cut counts.  A phrase goes
    when a longer one around it is found at least ``covered`` percent as often.
    ``n`` counts all words of the language.  A null language is ``und``; null
    and empty texts have no words; repeated rows count each.
    """
    counts = saved(phrase_counts(docs, lang_col, text_col, least))
    joined = F.array_join("words", " ")
    phrases = counts.where(F.size("words") > 0).select("lang", joined.alias("part"), F.col("n").alias("held"))
    long = counts.where(F.size("words") > 1).select("lang", joined.alias("phrase"), "words", F.col("n").alias("a"))

    cut = long.select("lang", "phrase", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cut = cut.join(phrases.select("lang", F.col("part").alias(side), F.col("held").alias(count)), ["lang", side])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (l + r)")
    scored = (cut.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda i: F.array_join(F.slice("words", i, n), " "))))
    around = (long.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("around")))
    own = (scored.join(around, ["lang", "phrase"], "left")
           .where(F.expr(f"around is null or cast(around as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}")))

    def best(*keys: Column | str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase"))

    # The best of each of 64 parts of a language come first, so the last ranking has a bounded number of rows.
    first = own.withColumn("rank", best("lang", F.pmod(F.hash("phrase"), F.lit(64)))).where(F.col("rank") <= top)
    totals = counts.where(size == 0).select("lang", "n")
    return (first.withColumn("rank", best("lang")).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
