"""Pack the token ids of documents into training sequences with next to no padding.

Full sequences are cut off long documents.  The rest of each document goes
whole into the partly filled sequence that keeps the fill levels most even:
the one after which the squared numbers of open sequences per level have the
smallest sum.  This leaves few open sequences, whatever the document sizes.
At the end of a task these are cut to fill one another, and the last ids go
into sequences whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderlens.llm.byte_bpe import SPACE
from orderlens.llm.recent import Recent
from orderlens.llm.words import small

# Control characters that Python's split takes for white space and tokenizers do not.
SEPARATORS = "\x1c\x1d\x1e\x1f"


class _Pieces(Recent):
    """Packed ids of each pre-token, from the tokenizer's own model."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(limit=100_000)
        self.model = tokenizer.model

    def make(self, piece: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(piece)]).tobytes()


class WordIds(Recent):
    """Packed ids of each word, for tokenizers that drop white space."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(limit=100_000)
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        self.pieces = _Pieces(tokenizer)
        self.letters, self.plain = self._plain_words()

    def _plain_words(self) -> tuple[dict[int, str], re.Pattern]:
        """What the tokenizer makes of each Latin letter, and a pattern of words that it takes letter by letter."""
        alone = {c: self.split(self.normalize(c)) for c in map(chr, range(65, 0x180)) if c.isalpha()}
        letters = {ord(c): parts[0][0] for c, parts in alone.items() if len(parts) == 1}
        joined = "".join(map(chr, letters))
        parts = [piece for piece, _ in self.split(self.normalize(joined + ".,"))]
        # Letters must stay together and apart from the punctuation after them; otherwise no word is plain.
        holds = parts == [joined.translate(letters), ".,"]
        return letters, re.compile(f"([{joined}]+)([!-/:-@\\[-`{{-~]*)" if holds else "(?!)")

    def make(self, word: str) -> bytes:
        if plain := self.plain.fullmatch(word):
            return self.pieces[plain[1].translate(self.letters)] + (self[plain[2]] if plain[2] else b"")
        return b"".join([self.pieces[piece] for piece, _ in self.split(self.normalize(word))])

    def of(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            words = text.translate(dict.fromkeys(map(ord, SPACE.replace("\t-\r", "\t\n\x0b\f\r")), " ")).split(" ")
        else:
            words = text.split()
        return b"".join(map(self.__getitem__, words))


@cache
def _word_ids(tokenizer: bytes) -> WordIds:
    """One store per worker process, kept from task to task."""
    return WordIds(Tokenizer.from_buffer(tokenizer))


class Packer:
    """Places pieces into sequences of ``size`` ids.

    A piece is (document number, start, ids, document length).  ``done`` holds
    rows of finished sequences: a piece, its sequence and its offset there.
    """

    def __init__(self, size: int, first_sequence: int):
        self.size, self.next = size, first_sequence
        self.done: list[tuple] = []
        self.levels = np.zeros(size + 1, np.int64)  # open sequences by fill level
        self.open: dict[int, list[list[tuple]]] = {}  # their pieces, by fill level

    def _finish(self, pieces: list[tuple]) -> None:
        offset = 0
        for piece in pieces:
            self.done.append((*piece, self.next, offset))
            offset += len(piece[2])
        self.next += 1

    def add(self, doc, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.size
        for start in range(0, full, self.size):
            self._finish([(doc, start, ids[start:start + self.size], len(ids))])
        if full < len(ids):
            self._place((doc, full, ids[full:], len(ids)))

    def _place(self, piece: tuple) -> None:
        n = len(piece[2])
        # Growth of the sum of squares when a sequence moves from level h to h + n; level 0 opens a new one.
        grown = self.levels[n:] - self.levels[:self.size + 1 - n]
        grown[0] += 1
        grown[-1] -= 1
        grown[1:][self.levels[1:self.size + 1 - n] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(grown))
        pieces = self.open[level].pop() if level else []
        self.levels[level] -= level > 0
        pieces.append(piece)
        if level + n == self.size:
            self._finish(pieces)
        else:
            self.levels[level + n] += 1
            self.open.setdefault(level + n, []).append(pieces)

    def close(self) -> None:
        """Cut what is open into full sequences, and the rest into lengths that are powers of two."""
        pieces = [piece for level in sorted(self.open, reverse=True) for own in self.open[level] for piece in own]
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
            left -= room
            own = []
            while room:
                doc, start, ids, total = pieces.pop(0)
                own.append((doc, start, ids[:room], total))
                if len(ids) > room:
                    pieces.insert(0, (doc, start + room, ids[room:], total))
                room -= len(own[-1][2])
            self._finish(own)
        self.open, self.levels[:] = {}, 0


def packed_sequences(docs: DataFrame, tokenizer: bytes, id_col: str = "doc_id", text_col: str = "text",
                     size: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece: id, ``start``, ``ids``, ``doc_tokens``, ``sequence_id`` and ``offset``.

    A document is the ids of its text, without special tokens, and ``end_id``;
    null and empty texts are that id alone.  ``ids`` are little-endian unsigned
    32-bit integers, ``start`` counts the document's ids before the piece and
    ``offset`` the sequence's.  ``tokenizer`` is the content of its JSON file;
    its pre-tokenizer has to drop white space.  Repeated rows are packed each;
    other columns are ignored.
    """
    texts = docs.select(F.col(id_col), F.col(text_col).alias("text"))
    names = ["start", "ids", "doc_tokens", "sequence_id", "offset"]
    number = F.lit(0).cast("bigint")
    schema = texts.select(id_col, *[(F.lit(b"") if x == "ids" else number).alias(x) for x in names]).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_ids, end = _word_ids(tokenizer), np.array([end_id], np.uint32).tobytes()
        packer = Packer(size, TaskContext.get().partitionId() << 40)
        id_type = None

        def rows() -> pa.RecordBatch:
            done, packer.done = packer.done, []
            doc, start, ids, total, sequence, offset = zip(*done, strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(doc, id_type), pa.array(start, pa.int64()), pa.array([x.tobytes() for x in ids], pa.binary()),
                 *(pa.array(x, pa.int64()) for x in (total, sequence, offset))], [id_col, *names])

        for batch in small(batches):
            id_type = batch.column(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch["text"].to_pylist(), strict=True):
                packer.add(doc, np.frombuffer(word_ids.of(text or "") + end, np.uint32))
            if packer.done:
                yield rows()
        packer.close()
        if packer.done:
            yield rows()
    return texts.mapInArrow(run, schema)
