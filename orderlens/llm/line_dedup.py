"""Drop lines that many documents share, by probing compact arrays instead of joining lines.

Frequent lines are indexed by a minimal perfect hash, built in shards: it
gives every indexed line a place of its own in an array without storing the
lines.  The arrays hold a fingerprint, the number of documents with the line
and the largest of them.  Hashes of lines that may be frequent travel to their
shard and look themselves up there.  Nearly all of them are to be dropped, so only
the numbers of those that stay come back, and only texts with such lines move to
meet them.  A shard whose lines are asked for very often is copied to several tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bitmaps import bitmap_of, holds
from orderlens.llm.words import mixed, small
from orderlens.sources.scratch import saved

# Lines that a shard indexes, and about how many a task looks up in it.
SHARD, PROBES = 250_000, 500_000

WHITE = b" \t\n\x0b\f\r"
CONTINUED = bytes(range(0x80, 0xC0))


class PerfectHash:
    """Gives each of some distinct 64-bit values a number of its own below their count.

    A value that is alone in its cell of the first table is numbered there, by
    the taken cells before it; the others try the next table.
    """

    def __init__(self, values: np.ndarray):
        self.tables: list[tuple[np.ndarray, np.ndarray]] = []
        before = 0
        while len(values):
            size = -(-2 * len(values) // 64) * 64
            cells = self._cells(values, len(self.tables), size)
            alone = np.bincount(cells, minlength=size) == 1
            bits = np.packbits(alone, bitorder="little").view(np.uint64)
            taken = np.bitwise_count(bits).astype(np.int64)
            self.tables.append((bits, before + np.cumsum(taken) - taken))
            before += int(taken.sum())
            values = values[~alone[cells]]

    @staticmethod
    def _cells(values: np.ndarray, table: int, size: int) -> np.ndarray:
        return (mixed(values, table + 1) % np.uint64(size)).astype(np.int64)

    def numbers(self, values: np.ndarray) -> np.ndarray:
        """The number of each value; any number or -1 for values that are not indexed."""
        found, left = np.full(len(values), -1), np.arange(len(values))
        for table, (bits, before) in enumerate(self.tables):
            cells = self._cells(values[left], table, 64 * len(bits))
            word, bit = bits[cells >> 6], (cells & 63).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[hit]] = (before[cells >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return found


@dataclass(frozen=True)
class Shard:
    """Arrays over the lines of one shard, in the order of their perfect-hash numbers."""

    places: PerfectHash
    fingerprints: np.ndarray
    counts: np.ndarray
    largest: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, counts: np.ndarray, largest: np.ndarray) -> Shard:
        places = PerfectHash(hashes)
        order = np.argsort(places.numbers(hashes))
        return cls(places, hashes[order], counts[order].astype(np.uint32), largest[order])

    def dropped(self, hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """Which lines are indexed and lie in another document than the largest."""
        at = self.places.numbers(hashes)
        return (at >= 0) & (self.fingerprints[at] == hashes) & (self.largest[at] != owners)


def _hash(line: bytes, min_chars: int) -> int | None:
    key = line.strip(WHITE).lower()
    if len(key) < min_chars or len(key.translate(None, CONTINUED)) < min_chars:
        return None
    return xxhash.xxh3_64_intdigest(key)


def frequent_lines(texts: DataFrame, min_chars: int, min_docs: int) -> DataFrame:
    """``hash``, ``held`` (documents) and ``largest`` (document) of every line found in ``min_docs`` documents."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            own = [{h for line in (text or "").encode().split(b"\n") if (h := _hash(line, min_chars)) is not None}
                   for text in batch["text"].to_pylist()]
            sizes = np.fromiter(map(len, own), np.int64, len(own))
            hashes = np.fromiter((h for x in own for h in x), np.uint64, int(sizes.sum()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["owner"].take(pa.array(np.repeat(np.arange(len(own)), sizes)))],
                ["hash", "owner"])

    return (texts.select("owner", "text").mapInArrow(lines, "hash bigint, owner bigint").groupBy("hash")
            .agg(F.count("*").alias("held"), F.max("owner").alias("largest")).where(F.col("held") >= min_docs))


def _shards(lines: DataFrame, n: int) -> DataFrame:
    """The pickled arrays of each of ``n`` shards, and in how many ``parts`` lines are looked up there."""
    def build(table: pa.Table) -> pa.Table:
        import pickle
        hashes, held, largest = (table[c].to_numpy() for c in ("hash", "held", "largest"))
        arrays = pickle.dumps(Shard.of(hashes.view(np.uint64), held, largest))
        return pa.table({"shard": table["shard"][:1], "parts": [int(held.sum()) // PROBES + 1], "arrays": [arrays]})
    return (lines.withColumn("shard", _shard("hash", n))
            .groupBy("shard").applyInArrow(build, "shard int, parts bigint, arrays binary"))


def _shard(hash_col: str, n: int):
    return F.pmod(hash_col, F.lit(n)).cast("int")


def _marked(texts: pa.Array, bitmap: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in it and hash of every line that may be frequent."""
    long = [(i, j, h) for i, text in enumerate(texts.to_pylist())
            for j, line in enumerate((text or "").encode().split(b"\n")) if (h := _hash(line, min_chars)) is not None]
    text, line, hashes = (np.fromiter((x[k] for x in long), t, len(long)) for k, t in enumerate((np.int64, np.int32, np.uint64)))
    may = holds(bitmap, hashes)
    return text[may], line[may], hashes[may]


def _candidates(texts: DataFrame, frequent: Broadcast, min_chars: int) -> DataFrame:
    """``hash``, ``owner``, ``digest`` and ``line`` (its number in the text) of lines that may be frequent."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            text, line, hashes = _marked(batch["text"], frequent.value, min_chars)
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch["owner"].take(rows), batch["digest"].take(rows), pa.array(line)],
                ["hash", "owner", "digest", "line"])
    return texts.select("owner", "digest", "text").mapInArrow(find, "hash bigint, owner bigint, digest bigint, line int")


def _probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
    """The lines that the arrays of the shard do not tell to drop."""
    import pickle
    if len(lines) and len(shard):
        arrays = pickle.loads(shard["arrays"][0].as_py())
        drop = arrays.dropped(lines["hash"].to_numpy().view(np.uint64), lines["owner"].to_numpy())
        lines = lines.filter(pa.array(~drop))
    return lines.select(["owner", "digest", "line"])


def staying_lines(texts: DataFrame, index: DataFrame, frequent: Broadcast, min_chars: int) -> DataFrame:
    """``stays``: numbers from 0 of lines that the bitmap of frequent lines holds but that stay, for texts that have any."""
    n = max(1, math.ceil(index.count() / SHARD))
    shards = saved(_shards(index, n))
    asked = (_candidates(texts, frequent, min_chars).withColumn("shard", _shard("hash", n))
             .join(shards.select("shard", "parts"), "shard", "left")
             .withColumn("part", F.pmod(F.xxhash64("owner", "digest", "line"), F.coalesce("parts", F.lit(1))).cast("int")))
    copies = shards.select("shard", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)).alias("part"), "arrays")
    stays = (asked.select("shard", "part", "hash", "owner", "digest", "line").groupBy("shard", "part")
             .cogroup(copies.groupBy("shard", "part")).applyInArrow(_probe, "owner bigint, digest bigint, line int"))
    return stays.groupBy("owner", "digest").agg(F.collect_set("line").alias("stays"))


def _with_stays(texts: DataFrame, stays: DataFrame) -> DataFrame:
    """The texts with their ``stays``; those that have none, as a bitmap tells, are not joined."""
    some = texts.sparkSession.sparkContext.broadcast(bitmap_of(stays.select(F.xxhash64("owner", "digest").alias("hash"))))
    hashed = texts.withColumn("hash", F.xxhash64("owner", "digest"))

    def part(joined: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(holds(some.value, batch["hash"].to_numpy().view(np.uint64)) == joined))
        return hashed.mapInArrow(pick, hashed.schema)

    alone = part(False).withColumn("stays", F.lit(None).cast("array<int>"))
    return part(True).join(stays, ["owner", "digest"], "left").select(alone.columns).union(alone)


def without_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20,
                         min_docs: int = 3, counts: bool = False) -> DataFrame:
    """The documents without the lines that at least ``min_docs`` of them share; the largest id keeps its lines.

    Lines are compared without white space at their ends and without the case
    of A-Z; lines of fewer than ``min_chars`` characters always stay.  Ids are
    integers; rows without one count as smaller than all others, and rows that
    share one count as documents of their own but keep the line together.
    Other columns stay as they are; ``counts`` adds ``n_lines`` and
    ``n_dropped``.  Null texts stay null, as one empty line.
    """
    # The row travels whole, so that no helper column can clash with one of its own.
    owner = F.coalesce(F.col(id_col).cast("bigint"), F.lit(-2**63))
    texts = docs.select(owner.alias("owner"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"),
                        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row"))
    index = saved(frequent_lines(texts, min_chars, min_docs))
    frequent = docs.sparkSession.sparkContext.broadcast(bitmap_of(index.select("hash")))
    stays = saved(staying_lines(texts, index, frequent, min_chars))
    marked = _with_stays(texts, stays).select(
        "row", "text", "stays", (F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0)) + 1).cast("bigint").alias("n_lines"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small(batches):
            texts, stays, gone = batch["text"].to_pylist(), batch["stays"].to_pylist(), defaultdict(set)
            for i, line in zip(*(x.tolist() for x in _marked(batch["text"], frequent.value, min_chars)[:2]), strict=True):
                if line not in (stays[i] or ()):
                    gone[i].add(line)
            for i, lines in gone.items():
                texts[i] = "\n".join(x for j, x in enumerate(texts[i].split("\n")) if j not in lines)
            dropped = pa.array([len(gone.get(i, ())) for i in range(len(texts))], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["row"], pa.array(texts, batch["text"].type), batch["n_lines"], dropped],
                                             ["row", "text", "n_lines", "n_dropped"])

    numbers = ["n_lines", "n_dropped"]
    done = marked.mapInArrow(cut, marked.drop("stays").withColumn("n_dropped", F.lit(0).cast("bigint")).schema)
    names = [c for c in docs.columns if not (counts and c in numbers)]
    return done.select(*[F.col("text").alias(c) if c == text_col else F.col("row").getField(c).alias(c) for c in names],
                       *(numbers if counts else []))
