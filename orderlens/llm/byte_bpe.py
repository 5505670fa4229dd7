"""Byte-level BPE ids of whole texts, and texts from ids.

The rank file and the split pattern define the tokenizer.  Long texts are cut
into overlapping chunks whose pre-token boundaries are looked for in parallel.
A chunk may start in the middle of a pre-token, but wherever white space
follows another character, a pre-token ends, whatever came before.  The first
such boundary inside an overlap is found from both chunks; there they are
stitched, and the pieces between are encoded on their own.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.recent import Recent
from orderlens.llm.words import small

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Unicode white space, as \s in PATTERN means it.
SPACE = "\t-\r \x85\xa0  -     　"

# White space and the characters up to the next white space: whole pre-tokens, often seen before.
STRETCH = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
RESYNC = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")

CHUNK, OVERLAP = 65_536, 4_096


@cache
def _encoding(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("ranks", pat_str=pattern, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


class _Known(Recent):
    """Packed ids of each stretch."""

    def __init__(self, encoding: tiktoken.Encoding):
        super().__init__(limit=100_000)
        self.encoding = encoding

    def make(self, stretch: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(stretch)).tobytes()


@cache
def _known(ranks: bytes, pattern: str) -> _Known:
    """One store per worker process, kept from task to task."""
    return _Known(_encoding(ranks, pattern))


def _with_ids(df: DataFrame, ranks: bytes, pattern: str) -> DataFrame:
    """Replace the last column, ``piece``, by its ``ids``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _known(ranks, pattern)
        for batch in small(batches):
            ids = [b"".join(map(known.__getitem__, STRETCH.findall(x or ""))) for x in batch["piece"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(ids, pa.binary())],
                                             [*batch.schema.names[:-1], "ids"])
    return df.mapInArrow(run, df.drop("piece").withColumn("ids", F.lit(b"")).schema)


def _pieces(long: DataFrame, chunk: int, overlap: int) -> DataFrame:
    """Cut texts into overlapping chunks and stitch them where their pre-tokens agree: ``_row``, ``no``, ``piece``."""
    chunks = (long.select("_row", "text", F.explode(F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk)))
                          .alias("no"))
              .select("_row", "no", F.substring("text", (F.col("no") * chunk + 1).cast("int"), F.lit(chunk + overlap))
                      .alias("text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts, own = [], []
            for no, text in zip(batch["no"].to_pylist(), batch["text"].to_pylist(), strict=True):
                start = RESYNC.search(text, 1, overlap) if no else None
                end = RESYNC.search(text, chunk + 1, chunk + overlap) if len(text) > chunk else None
                starts.append(bool(start))
                own.append(text[start.start() if start else 0:end.start() if end else chunk])
            yield pa.RecordBatch.from_arrays([batch["_row"], batch["no"], pa.array(starts), pa.array(own, pa.string())],
                                             ["_row", "no", "starts", "own"])

    # A chunk without a meeting place in its first characters continues the piece before it.
    piece = F.sum(F.col("starts").cast("int")).over(Window.partitionBy("_row").orderBy("no"))
    return (chunks.mapInArrow(run, "_row string, no bigint, starts boolean, own string")
            .withColumn("piece_no", piece).groupBy("_row", "piece_no")
            .agg(F.expr("listagg(own, '') within group (order by no)").alias("piece")))


def encode(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """Id and ``ids`` of every text: little-endian unsigned 32-bit token ids, one after another.

    ``ranks`` is the content of a ``.tiktoken`` file.  Special tokens in texts
    are ordinary text; null and empty texts have no ids.  Repeated rows are
    encoded each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    size = F.coalesce(F.length("text"), F.lit(0))
    short = _with_ids(texts.where(size <= chunk).withColumnRenamed("text", "piece"), ranks, pattern)
    # Equal rows of id and text have equal ids, so they are encoded once and their number is kept.
    long = (texts.where(size > chunk).withColumn("_row", F.sha2(F.concat_ws("\n", F.col(id_col).cast("string"), "text"), 256)))
    encoded = (_with_ids(_pieces(long.dropDuplicates(["_row"]), chunk, overlap), ranks, pattern)
               .groupBy("_row").agg(F.expr("listagg(ids) within group (order by piece_no)").alias("ids")))
    return short.unionByName(long.select(id_col, "_row").join(encoded, "_row").select(id_col, "ids"))


def decode(encoded: DataFrame, ranks: bytes, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """Id and ``decoded``: the raw bytes of all ids, one after another; null where the ids are null."""
    rows = encoded.select(F.col(id_col), F.col(ids_col).alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = _tokens(ranks).__getitem__
        for batch in small(batches):
            texts = [None if x is None else b"".join(map(token, memoryview(x).cast("I"))) for x in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())],
                                             [batch.schema.names[0], "decoded"])
    return rows.mapInArrow(run, rows.select(id_col, F.col("ids").alias("decoded")).schema)


@cache
def _tokens(ranks: bytes) -> dict[int, bytes]:
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
