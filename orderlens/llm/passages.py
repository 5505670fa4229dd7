"""Remove passages that occur more than once in a corpus, judged by windows of consecutive words.

Neighbouring windows mostly share their minimiser, the smallest hash among
the short word runs inside them, and equal windows always do.  So windows
are handled in runs that share a minimiser.  A run whose minimiser occurs
nowhere else holds no repeated window and is set aside early.  Of the others,
runs with equal words travel once, as one packed string, and their windows are
counted by hash over the whole corpus, so no frequent minimiser fills one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.words import Rolling, word_blocks
from orderlens.sources.scratch import saved

# Words in the runs that minimisers are chosen from.
INNER = 6


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of each window of ``width`` values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def _runs(texts: DataFrame, window: int) -> DataFrame:
    """Runs of windows that share a minimiser: first word, number of windows, and ``content``, a hash of all words.

    ``again`` tells that the minimiser occurs more than once close by, so that
    the run may repeat itself.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            row = 0
            for block in word_blocks(batch["text"], rolling=rolling):
                n, sizes = len(block.hashes), np.diff(block.bounds)
                text = np.repeat(np.arange(len(block)), sizes)
                if n >= window:
                    inner = rolling.windows(block.hashes, INNER)
                    least = _least(inner, window - INNER + 1)
                    whole = text[:n - window + 1] == text[window - 1:]
                    first = whole.copy()
                    first[1:] &= ~whole[:-1] | (least[1:] != least[:-1]) | (text[1:len(whole)] != text[:len(whole) - 1])
                    starts = np.flatnonzero(first)
                    # A run ends where the next begins or where windows would leave the text.
                    ends = np.minimum(np.append(starts[1:], n), block.bounds[1:][text[starts]] - window + 1)
                    ordered = np.sort(inner)
                    again = np.searchsorted(ordered, least[starts], "right") - np.searchsorted(ordered, least[starts]) > 1
                    yield pa.RecordBatch.from_arrays([
                        batch["id"].take(pa.array(row + text[starts])), pa.array(least[starts].view(np.int64)),
                        pa.array(rolling.slices(block.hashes, starts, ends + window - 1).view(np.int64)),
                        pa.array((starts - block.bounds[text[starts]]).astype(np.int32)),
                        pa.array((ends - starts).astype(np.int32)), pa.array(again),
                    ], ["id", "minimiser", "content", "start", "windows", "again"])
                row += len(block)
    return texts.mapInArrow(find, f"id {dict(texts.dtypes)['id']}, minimiser bigint, content bigint, "
                                  "start int, windows int, again boolean")


def _packed(wanted: DataFrame, window: int) -> DataFrame:
    """One string of words per run that ``wanted`` lists for a text (``runs``)."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                words = text.encode().split()
                rows += [(r["minimiser"], r["content"], r["copies"],
                          b" ".join(words[r["start"]:r["start"] + r["windows"] + window - 1]).decode()) for r in runs]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(),) * 3 + (pa.string(),), strict=False)],
                ["minimiser", "content", "copies", "packed"])
    return wanted.mapInArrow(pack, "minimiser bigint, content bigint, copies bigint, packed string")


def _windows(packed: DataFrame, window: int) -> DataFrame:
    """The windows of each packed string: hash and first word, one row each."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rolling = Rolling()
        for batch in batches:
            row = 0
            for block in word_blocks(batch["packed"], rolling=rolling):
                found = rolling.windows(block.hashes, window)
                string = np.repeat(np.arange(len(block)), np.diff(block.bounds))
                inside = np.flatnonzero(string[:len(found)] == string[window - 1:])
                rows = pa.array(row + string[inside])
                yield pa.RecordBatch.from_arrays([
                    batch["content"].take(rows), batch["copies"].take(rows), pa.array(found[inside].view(np.int64)),
                    pa.array((inside - block.bounds[string[inside]]).astype(np.int32)),
                ], ["content", "copies", "hash", "at"])
                row += len(block)
    return packed.mapInArrow(unpack, "content bigint, copies bigint, hash bigint, at int")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Id and ``spans`` (first word, number of words) of every text with repeated windows; spans may overlap."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    runs = saved(_runs(texts, window))
    shared = (runs.groupBy("minimiser").agg(F.count("*").alias("held"), F.max("again").alias("again"))
              .where("held > 1 or again").select("minimiser"))
    runs = saved(runs.join(shared, "minimiser", "left_semi").drop("again"))

    # Runs with equal words are packed once, from the first text that has them.
    content = runs.groupBy("minimiser", "content").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "windows")).alias("one"))
    wanted = content.groupBy(F.col("one.id").alias("id")).agg(F.collect_list(
        F.struct("minimiser", "content", "copies", "one.start", "one.windows")).alias("runs"))
    # Strings of a frequent minimiser are spread over tasks by content; the sums below meet again by window.
    packed = _packed(texts.join(wanted, "id"), window).repartition("minimiser", "content")
    windows = saved(_windows(packed, window))
    # Saved, so that the join below shuffles both sides and can split a window that very many strings hold.
    repeated = saved(windows.groupBy("hash").agg(F.sum("copies").alias("held")).where("held > 1").select("hash"))
    places = windows.join(repeated, "hash", "left_semi").groupBy("content").agg(F.collect_list("at").alias("places"))
    return (runs.join(places, "content")
            .select("id", F.transform("places", lambda at: F.struct(
                (F.col("start") + at).alias("start"), F.lit(window).alias("words"))).alias("spans"))
            .groupBy("id").agg(F.flatten(F.collect_list("spans")).alias("spans")).withColumnRenamed("id", id_col))


def without_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35) -> DataFrame:
    """Per text: id, ``n_words``, ``n_removed`` and ``kept``, the other words joined by one space.

    A word goes when it lies in a window of ``window`` words that starts
    anywhere else too, in the same text or another.  Null texts count as
    empty.  Ids should be unique: rows that share one lose the words that any
    of them would lose at the same place.  Rows without an id stay whole.
    Other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    marked = texts.join(repeated_spans(docs, id_col, text_col, window), id_col, "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, counts = [], []
            spans = batch["spans"]
            values, bounds = spans.values, spans.offsets.to_numpy()
            firsts, lengths = (values.field(x).to_numpy() for x in ("start", "words"))
            for text, a, b in zip(batch["text"].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                words = (text or "").encode().split()
                edges = (np.bincount(firsts[a:b], minlength=len(words) + 1)
                         - np.bincount(firsts[a:b] + lengths[a:b], minlength=len(words) + 1))
                stay = np.cumsum(edges[:len(words)]) == 0
                left = [w for w, s in zip(words, stay.tolist(), strict=True) if s] if b > a else words
                kept.append(b" ".join(left).decode())
                counts.append((len(words), len(words) - len(left)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([c[i] for c in counts], pa.int64()) for i in (0, 1)), pa.array(kept, pa.string())],
                [batch.schema.names[0], "n_words", "n_removed", "kept"])

    schema = texts.select(id_col, F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"),
                          F.lit("").alias("kept")).schema
    return marked.mapInArrow(cut, schema)
