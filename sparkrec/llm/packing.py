"""Pack tokenized documents into fixed-length training windows, online, by sum of squares.

A document's full windows stand alone. Its rest goes to the fill level that minimises
the sum of squared counts of partly filled windows, which keeps all levels in stock and
so leaves a fitting gap for almost any later rest. Each task packs its own partition
with an array of counts by level and a bounded stock of open windows.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.tokens import TextEncoder
from sparkrec.sources.tables import table_path

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
PIECES_PER_BATCH = 2000


class WindowPacker:
    """Places pieces ``(doc, start, ids, doc_tokens)`` into windows of ``length`` ids.

    ``place`` and ``finish`` yield closed windows as lists of pieces. At most ``stock``
    windows stay open: beyond it, a piece is cut to fill the fullest window instead of
    opening another one.
    """

    def __init__(self, length: int, stock: int):
        self.length, self.stock, self.open = length, stock, 0
        self.count = np.zeros(length + 1)
        self.count[length] = -0.5  # a full window leaves the sum: 2n + 1 is 0 for it
        self.at: dict[int, list[list]] = defaultdict(list)

    def place(self, piece: tuple) -> Iterator[list]:
        doc, start, ids, total = piece
        while len(ids) >= self.length:
            yield [(doc, start, ids[:self.length], total)]
            start, ids = start + self.length, ids[self.length:]
        size = len(ids)
        if not size:
            return
        level = self._best_level(size)
        if not level and self.open >= self.stock:
            level = int(np.flatnonzero(self.count[:self.length] > 0)[-1])
            gap = self.length - level
            if size > gap:
                yield self._add(level, (doc, start, ids[:gap], total))
                yield from self.place((doc, start + gap, ids[gap:], total))
                return
        if window := self._add(level, (doc, start, ids, total)):
            yield window

    def _best_level(self, size: int) -> int:
        """The level to add ``size`` ids to; 0 opens a window. Ties go to the fullest."""
        before = self.count[1:self.length - size + 1]
        change = np.where(before > 0, 2 * (self.count[1 + size:] - before) + 2, np.inf)
        if len(change):
            best = len(change) - 1 - int(np.argmin(change[::-1]))
            if change[best] <= 2 * self.count[size] + 1:
                return best + 1
        return 0

    def _add(self, level: int, piece: tuple) -> list | None:
        window = []
        if level:
            window = self.at[level].pop()
            self.count[level] -= 1
            self.open -= 1
        window.append(piece)
        level += len(piece[2])
        if level == self.length:
            return window
        self.at[level].append(window)
        self.count[level] += 1
        self.open += 1
        return None

    def finish(self) -> Iterator[list]:
        """Fill the fullest open windows from the emptiest; cut what is left at powers of two."""
        left = [w for level in sorted(self.at) for w in self.at[level]]
        pieces: list[tuple] = []
        while left:
            window = left.pop()
            gap = self.length - sum(len(p[2]) for p in window)
            while gap and (pieces or left):
                pieces = pieces or left.pop(0)
                doc, start, ids, total = pieces.pop()
                if len(ids) > gap:
                    pieces.append((doc, start + gap, ids[gap:], total))
                    ids = ids[:gap]
                window.append((doc, start, ids, total))
                gap -= len(ids)
            if not gap:
                yield window
            else:
                pieces = window
        size = sum(len(p[2]) for p in pieces)
        while size:
            part, room = [], 1 << (size.bit_length() - 1)
            size -= room
            while room:
                doc, start, ids, total = pieces.pop()
                if len(ids) > room:
                    pieces.append((doc, start + room, ids[room:], total))
                    ids = ids[:room]
                part.append((doc, start, ids, total))
                room -= len(ids)
            yield part


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, end_id: int = 1,
                   stock: int = 2048) -> DataFrame:
    """Pack each document's ids and one ``end_id`` into sequences of at most ``length`` ids.

    ``tokenizer`` is the path of a tokenizer definition (JSON), read where the job is
    declared. Returns one row per piece: its document, first id, ids (little-endian
    unsigned 32-bit), the document's total, sequence and offset there. All sequences but
    a partition's last few are full, and those hold a power of two of ids, so none needs
    padding when such lengths are allowed. Null and empty texts are just ``end_id``,
    repeated rows are packed once each, an empty table gives no rows, and other columns
    are ignored. The same partitions in the same order give the same sequences.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TextEncoder(definition.value), WindowPacker(length, stock)
        sequence, rows = TaskContext.get().partitionId() << 33, []

        def closed(windows: Iterable[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence, rows
            for window in windows:
                offset = 0
                for doc, start, ids, total in window:
                    rows.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence += 1
                if len(rows) >= PIECES_PER_BATCH:
                    yield _batch(rows)
                    rows = []

        for batch in batches:
            ids = encoder.encode(batch.column("text"))
            for doc, found in zip(batch.column("doc_id").to_pylist(), ids, strict=True):
                found = np.append(found, np.uint32(end_id)).astype("<u4")
                yield from closed(packer.place((doc, 0, found, len(found))))
        yield from closed(packer.finish())
        if rows:
            yield _batch(rows)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)], names)


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """All documents packed into windows of 2048 ids, with a checksum of each piece's ids.

    ``tokenizer`` defaults to the byte-level BPE definition in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(root, "documents"))
    return pack_documents(docs, tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
        "sequence_id", "offset")
