"""Encode texts to byte-level BPE ids by concatenating encoded halves, and decode them.

A long text is halved until its parts are short. All parts of many texts are encoded in one
step, then neighbours are joined, level by level. Only ids near a join can be wrong: a window
around it is encoded anew and grows until it agrees with both sides.

Why that is exact: merges never cross a place that both encodings leave between two ids, so a
sequence is right if each two neighbouring ids are what their own bytes encode to. A window
that gives the id before (or after) such a place as the side does proves this for the pair
there. Where texts are split before merging depends on few characters around a place, so the
agreeing id must keep that distance from the join and from the window's end.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.llm.textarrays import CHUNK_BYTES
from sparkrec.llm.tokens import _BYTE_OF, TextEncoder
from sparkrec.sources.tables import table_path

LEAF_CHARS, WINDOW_CHARS = 2048, 64
#: Bytes of the four characters before and the two after a place that decide on a split there.
BEFORE, AFTER = 16, 8


def token_bytes(definition: dict) -> list[bytes]:
    """The bytes that each id stands for; none for numbers that are no id."""
    vocabulary = {i: bytes(map(_BYTE_OF.__getitem__, t)) if all(c in _BYTE_OF for c in t) else t.encode()
                  for t, i in definition["model"]["vocab"].items()}
    vocabulary |= {t["id"]: t["content"].encode() for t in definition.get("added_tokens", [])}
    return [vocabulary.get(i, b"") for i in range(max(vocabulary) + 1)]


class TreeEncoder:
    """Encodes texts by the byte-level BPE tokenizer that ``definition`` (its JSON text) describes."""

    def __init__(self, definition: str, leaf: int = LEAF_CHARS):
        parts = json.loads(definition)
        self.encoder, self.leaf = TextEncoder(definition), leaf
        added = parts.get("added_tokens", [])
        if (not self.encoder.by_parts or parts["model"].get("ignore_merges")
                or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added)):
            raise ValueError("the tokenizer must be plain byte-level BPE")
        self.sizes = np.array([len(b) for b in token_bytes(parts)])
        self.added = {t["content"]: np.array([t["id"]], np.int32) for t in added}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text. Strings of special tokens become their ids, as by default."""
        pieces = [self.split.split(t) if any(a in t for a in self.added) else [t] for t in texts]
        found = iter(self._encode_unsplit([p for text in pieces for p in text[::2]]))
        ids = []
        for text in pieces:
            parts = [next(found) if i % 2 == 0 else self.added[p] for i, p in enumerate(text)]
            ids.append(np.concatenate(parts) if len(parts) > 1 else parts[0])
        return ids

    def _ids(self, texts: list[str]) -> Iterator[np.ndarray]:
        for ids in self.encoder.encode(pa.array(texts, pa.string())):
            yield ids.astype(np.int32)

    def _encode_unsplit(self, texts: list[str]) -> list[np.ndarray]:
        cuts = []
        for text in texts:
            depth = (max(len(text) - 1, 0) // self.leaf).bit_length()
            cuts.append([len(text) * k >> depth for k in range((1 << depth) + 1)])
        leaves = self._ids([t[a:b] for t, c in zip(texts, cuts, strict=True) for a, b in pairwise(c)])
        nodes = [[next(leaves) for _ in c[1:]] for c in cuts]
        while long := [i for i, n in enumerate(nodes) if len(n) > 1]:
            joins = [(texts[i], *cuts[i][k:k + 3], *nodes[i][k:k + 2])
                     for i in long for k in range(0, len(nodes[i]), 2)]
            joined = iter(self._join(joins))
            for i in long:
                cuts[i] = cuts[i][::2]
                nodes[i] = [next(joined) for _ in cuts[i][1:]]
        return [n[0] for n in nodes]

    def _join(self, joins: list[tuple]) -> list[np.ndarray]:
        """Ids of each ``text[start:end]`` from those of its halves, which meet at ``middle``."""
        done: list = [None] * len(joins)
        apart, width = list(range(len(joins))), WINDOW_CHARS
        while apart:
            bounds = [(max(start, middle - width), min(end, middle + width))
                      for _, start, middle, end, _, _ in (joins[n] for n in apart)]
            windows = self._ids([joins[n][0][a:b] for n, (a, b) in zip(apart, bounds, strict=True)])
            still = []
            for n, (a, b), ids in zip(apart, bounds, windows, strict=True):
                text, start, middle, end, left, right = joins[n]
                edges = np.concatenate(([0], np.cumsum(self.sizes[ids]))) - len(text[a:middle].encode())
                before = (0, 0) if a == start else self._agreed_before(left, ids, edges)
                after = (len(right), len(ids)) if b == end else self._agreed_after(right, ids, edges)
                if before and after and before[1] <= after[1]:
                    done[n] = np.concatenate((left[:before[0]], ids[before[1]:after[1]], right[after[0]:]))
                else:
                    still.append(n)
            apart, width = still, 2 * width
        return done

    def _agreed_before(self, side: np.ndarray, ids: np.ndarray, edges: np.ndarray) -> tuple[int, int] | None:
        """How many ids of the left side and of the window end with one id that both have in one place."""
        tail = side[edges[0]:]
        starts = -np.cumsum(self.sizes[tail][::-1])[::-1]
        _, i, j = np.intersect1d(starts, edges[:-1], assume_unique=True, return_indices=True)
        fits = np.flatnonzero((tail[i] == ids[j]) & (edges[j] >= edges[0] + BEFORE) & (edges[j + 1] <= -AFTER))
        return (len(side) - len(tail) + int(i[fits[-1]]) + 1, int(j[fits[-1]]) + 1) if len(fits) else None

    def _agreed_after(self, side: np.ndarray, ids: np.ndarray, edges: np.ndarray) -> tuple[int, int] | None:
        """How many ids of the right side and of the window come before one that both have in one place."""
        head = side[:edges[-1]]
        starts = np.cumsum(self.sizes[head]) - self.sizes[head]
        _, i, j = np.intersect1d(starts, edges[:-1], assume_unique=True, return_indices=True)
        fits = np.flatnonzero((head[i] == ids[j]) & (edges[j] >= BEFORE) & (edges[j] <= edges[-1] - AFTER))
        return (int(i[fits[0]]), int(j[fits[0]])) if len(fits) else None


def _readable(column: pa.Array) -> list[str]:
    """Texts of a string column; null counts as empty, broken UTF-8 is replaced."""
    return [(t or b"").decode(errors="replace") for t in column.cast(pa.binary()).to_pylist()]


def encode_texts(docs: DataFrame, tokenizer: str, leaf: int = LEAF_CHARS) -> DataFrame:
    """Replace ``text`` by ``ids``, its token ids; other columns stay.

    ``tokenizer`` is the path of a byte-level BPE definition (JSON), read where the job is declared.
    Null and empty texts have no ids. Very long texts are encoded part by part, ``leaf`` characters
    at most. Repeated rows are encoded once each, an empty table gives no rows, and a column named
    ``ids`` is replaced.
    """
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text())
    others = [f for f in docs.schema.fields if f.name not in ("text", "ids")]

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(definition.value, leaf)
        for batch in batches:
            texts, first = _readable(batch.column(len(others))), 0
            while first < len(texts):
                last, size = first, 0
                while last < len(texts) and size < CHUNK_BYTES:
                    size, last = size + len(texts[last]), last + 1
                ids = encoder.encode(texts[first:last])
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                kept = batch.slice(first, last - first).columns[:len(others)]
                yield pa.RecordBatch.from_arrays([*kept, column], [*(f.name for f in others), "ids"])
                first = last

    schema = T.StructType([*others, T.StructField("ids", T.ArrayType(T.IntegerType()))])
    return docs.select(*[F.col(f"`{f.name}`") for f in others], "text").mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Add ``decoded``, the text of ``ids``, special tokens included; other columns stay.

    Bytes that are no UTF-8 are replaced. Null gives an empty text, and numbers that are no
    id give nothing.
    """
    names = encoded.sparkSession.sparkContext.broadcast(token_bytes(json.loads(Path(tokenizer).read_text())))
    others = [f for f in encoded.schema.fields if f.name != "decoded"]
    at = [f.name for f in others].index("ids")

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = dict(enumerate(names.value))
        for batch in batches:
            texts = [b"".join([table.get(i, b"") for i in ids or ()]).decode(errors="replace")
                     for ids in (x.as_py() for x in batch.column(at))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, "decoded"])

    schema = T.StructType([*others, T.StructField("decoded", T.StringType())])
    return encoded.select(*[F.col(f"`{f.name}`") for f in others]).mapInArrow(decode, schema)


def document_tokens(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them.

    ``tokenizer`` defaults to the byte-level BPE definition in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    found = decode_ids(encode_texts(docs, tokenizer), tokenizer)
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256)
                        .alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
