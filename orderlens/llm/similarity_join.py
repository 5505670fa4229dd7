"""Exact Jaccard join of documents on word n-grams, with prefix filters under several token orders.

Sort the n-grams of two similar documents by any order that holds for all
documents: they must share one among their first few.  Candidates come from
the n-grams shared under a first order, and must share one under a second
order too, before whole sets are compared.  Both orders put n-grams that are
frequent in the corpus last, so common passages make no candidates.  What comes
before the first shared n-gram is not shared, so its place in both documents
limits how much they can have in common; most candidates end there.

Documents with equal sets stand behind one representative.  In a large bucket of
documents that share an n-gram, all are first compared with a few of them only,
and with others again as long as that connects more.  After that, comparisons are
needed just between documents that are not yet connected, so a large group of
near copies costs no comparison of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.bitmaps import bitmap_of, holds
from orderlens.llm.components import connected_components
from orderlens.llm.words import Rolling, mixed, small, word_blocks
from orderlens.sources.scratch import saved

# N-grams in at least so many documents come after all rarer ones.
COMMON = (8, 64, 512)

# Buckets up to this size are compared whole.
SMALL = 8

# N-grams that a worker counts at a time.
COUNTED = 500_000


class _Sets:
    """Turns texts into sets of n-gram hashes, one sorted array each."""

    def __init__(self, width: int):
        self.width, self.rolling = width, Rolling()

    def of(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for block in word_blocks(texts, lower=True, rolling=self.rolling):
            grams = self.rolling.windows(block.hashes, self.width)
            for start, end in zip(block.bounds[:-1].tolist(), block.bounds[1:].tolist(), strict=True):
                if end - start < self.width:
                    yield self.rolling.windows(block.hashes[start:end], max(1, end - start))
                else:
                    own = np.sort(grams[start:end - self.width + 1])
                    yield own[np.concatenate([[True], own[1:] != own[:-1]])]


def _common_grams(texts: DataFrame, width: int) -> list[np.ndarray]:
    """Bitmaps of the n-grams found in at least so many documents as ``COMMON`` says, counted over all documents.

    N-grams count together when the upper halves of their hashes are equal.
    That is rare, only touches the order, and halves what is shuffled.
    """
    def counted(found: list[np.ndarray]) -> pa.RecordBatch:
        upper = (np.concatenate([*found, np.zeros(0, np.uint64)]) >> np.uint64(32)).astype(np.uint32)
        gram, held = np.unique(upper, return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int32)), pa.array(held, pa.int32())], ["gram", "held"])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, found, size = _Sets(width), [], 0
        for batch in small(batches):
            for grams in sets.of(batch["text"]):
                found.append(grams)
                size += len(grams)
                if size >= COUNTED:
                    yield counted(found)
                    found, size = [], 0
        yield counted(found)

    # Most n-grams are rare, so a second count before the shuffle would only fill memory.
    counts = (texts.select("text").mapInArrow(tally, "gram int, held int").repartition("gram")
              .groupBy("gram").agg(F.sum("held").alias("held")))
    common = saved(counts.where(F.col("held") >= COMMON[0]).withColumn("gram", F.shiftleft(F.col("gram").cast("bigint"), 32)))
    return [bitmap_of(common.where(F.col("held") >= least).select("gram")) for least in COMMON]


def _signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size ``n``, ``digest`` of the set, and its first n-grams, in order, under two orders."""
    common = texts.sparkSession.sparkContext.broadcast(_common_grams(texts, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(width)

        def first(grams: np.ndarray, order: int) -> np.ndarray:
            keep = len(grams) - -(-percent * len(grams) // 100) + 1
            rank = sum(holds(bitmap, grams).astype(np.uint64) for bitmap in common.value)
            keys = (rank << np.uint64(57)) | (mixed(grams, order) >> np.uint64(7))
            return np.sort(np.partition(keys, keep - 1)[:keep]) if len(grams) else keys

        for batch in small(batches):
            found = [*sets.of(batch["text"])]
            yield pa.RecordBatch.from_arrays([
                batch["id"], pa.array(map(len, found), pa.int64()),
                pa.array([xxhash.xxh3_128_digest(x.tobytes()) if len(x) else None for x in found], pa.binary()),
                pa.array([first(x, 1).view(np.int64) for x in found], pa.list_(pa.int64())),
                pa.array([first(x, 2).astype(np.uint32).view(np.int32) for x in found], pa.list_(pa.int32())),
            ], ["id", "n", "digest", "first", "second"])
    return saved(texts.mapInArrow(sign, f"id {dict(texts.dtypes)['id']}, n bigint, digest binary, "
                                        "first array<bigint>, second array<int>"))


def _grams(texts: DataFrame, named: DataFrame, width: int) -> DataFrame:
    """The n-grams of the documents whose ``id`` is in ``named``, and of a few others.

    A bitmap of the ids goes to the texts, so that these stay where they are.
    """
    wanted = texts.sparkSession.sparkContext.broadcast(bitmap_of(named.select(F.xxhash64("id").alias("hash"))))

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = _Sets(width)
        for batch in small(batches):
            batch = batch.filter(pa.array(holds(wanted.value, batch["hash"].to_numpy().view(np.uint64))))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([x.view(np.int64) for x in sets.of(batch["text"])], pa.list_(pa.int64()))],
                ["id", "grams"])
    hashed = texts.select("id", "text", F.xxhash64("id").alias("hash"))
    return hashed.mapInArrow(make, f"id {dict(texts.dtypes)['id']}, grams array<bigint>")


def _similar(pairs: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) that link: sizes and second order first, then whole sets."""
    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select([F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in table.columns])

    order = signed.select("id", "n", "second")
    left = saved(pairs.join(side(order, "a"), "a").join(side(order, "b"), "b")
                 .where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent)
                        & F.arrays_overlap("second_a", "second_b"))
                 .select("a", "b", "n_a", "n_b"))
    named = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = saved(_grams(texts, named, width))
    both = F.size(F.array_intersect("grams_a", "grams_b"))
    return (left.join(side(sets, "a"), "a").join(side(sets, "b"), "b")
            .where(both * 100 >= (F.col("n_a") + F.col("n_b") - both) * percent).select("a", "b"))


def _open_buckets(buckets: DataFrame, links: DataFrame | None) -> tuple[DataFrame, DataFrame]:
    """Documents of the buckets that links have not connected whole, and these buckets.

    A document has its ``component``; a bucket has its ``largest`` component,
    the number of documents ``outside`` that, and of all (``held``).
    """
    if links is None:
        members = buckets.withColumn("component", F.col("id"))
    else:
        known = saved(connected_components(links)).withColumnRenamed("node", "id")
        members = buckets.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    parts = members.groupBy("gram", "component").agg(F.count("*").alias("part"))
    open_ = saved(parts.groupBy("gram").agg(
        F.max_by("component", F.struct("part", "component")).alias("largest"), F.max("part").alias("most"),
        F.sum("part").alias("held")).where("most < held")
        .select("gram", "largest", "held", (F.col("held") - F.col("most")).alias("outside")))
    return members.join(open_.select("gram"), "gram", "left_semi"), open_


def _enough(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether two sets with ``sizes`` elements together link when they have ``shared`` in common."""
    return shared * (100 + percent) >= sizes * percent


def _fit(one: str, two: str, percent: int) -> Column:
    """Whether two documents are in different components and may link, if this is the first n-gram that they share."""
    most = F.least(*[F.col(f"{x}.n") - F.col(f"{x}.place") for x in (one, two)])
    return ((F.col(f"{one}.component") != F.col(f"{two}.component"))
            & _enough(most, F.col(f"{one}.n") + F.col(f"{two}.n"), percent))


def _buckets(signed: DataFrame, percent: int) -> DataFrame:
    """Documents by each of their first n-grams (``gram``, at ``place``) where another one may link with them."""
    placed = signed.select("id", "n", F.posexplode("first").alias("place", "gram"))
    shared = placed.groupBy("gram").agg(F.count("*").alias("held"), F.min("n").alias("least")).where("held > 1")
    # The smallest set that could link is the easiest to have enough in common with; sizes are in hundredths.
    other = F.greatest(F.col("least") * 100, F.col("n") * percent)
    return (placed.join(shared, "gram").where(_enough((F.col("n") - F.col("place")) * 100, F.col("n") * 100 + other, percent))
            .select("gram", "id", "n", "place"))


def _both(one: str, two: str) -> list[Column]:
    return [F.least(f"{one}.id", f"{two}.id").alias("a"), F.greatest(f"{one}.id", f"{two}.id").alias("b")]


def _links(buckets: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) that connect all documents which links connect; others between these may be missing."""
    rows, links, before = buckets.count(), None, None
    members, open_ = _open_buckets(buckets, links)
    for seed in count():
        large = open_.where(F.col("held") > SMALL)
        left = large.agg(F.sum(F.col("outside").cast("double") * F.col("held"))).first()[0] or 0
        # Comparing all that is left costs no more than the buckets have rows, or comparing with a few does not help.
        if left <= rows or (before and left > before * 3 / 4):
            break
        before = left
        own = F.struct("id", "n", "place", "component")
        few = members.join(large.select("gram"), "gram", "left_semi").groupBy("gram").agg(F.array(*[
            choose(own, F.xxhash64(F.lit(2 * seed + i), "id")) for i in (0, 1) for choose in (F.min_by, F.max_by)]).alias("few"))
        chosen = few.select("gram", F.explode("few").alias("few")).select("gram", "few.*")
        pairs = (members.alias("one").join(chosen.alias("two"), "gram").where(_fit("one", "two", percent))
                 .select(*_both("one", "two")).distinct())
        found = _similar(pairs, signed, texts, width, percent)
        links = saved(found if links is None else links.union(found))
        members, open_ = _open_buckets(buckets, links)

    largest = members.join(open_.select("gram", "largest"), "gram")
    across = (largest.where("component != largest").alias("one").join(members.alias("two"), "gram")
              .where(_fit("one", "two", percent)).select(*_both("one", "two")).distinct())
    found = _similar(across, signed, texts, width, percent)
    return found if links is None else links.union(found)


def similar_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   width: int = 5, percent: int = 80) -> DataFrame:
    """Per document: id, ``n_shingles`` and ``component_id``, the smallest id it reaches over links.

    Words are compared without the case of A-Z.  Two documents link when their
    sets of ``width``-word shingles have a Jaccard similarity of at least
    ``percent`` / 100.  A shorter text is one shingle; null and wordless texts
    have none and link with nothing.  Rows without an id are left out; rows
    that share an id are grouped by each of their texts.  Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed = _signatures(texts, width, percent)
    classes = saved(signed.where("n > 0").groupBy("digest").agg(F.min("id").alias("id")))
    alone = signed.join(classes, ["digest", "id"], "left_semi")

    links = _links(saved(_buckets(alone, percent)), alone, texts, width, percent)

    joined = connected_components(links)
    named = (classes.withColumnRenamed("id", "node").join(joined, "node", "left")
             .select("digest", F.coalesce("component", "node").alias("component")))
    return signed.select("id", "n", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
