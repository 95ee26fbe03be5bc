"""Remove every byte covered by a string of fixed length that also starts earlier in the corpus.

Each window of ``LENGTH`` bytes has an anchor: the substring of ``SEED`` bytes with the
smallest hash in it. Equal windows have equal anchors, so only anchors that occur again
need a closer look. The stretch of bytes around an anchor is its context. A context seen
before is a repeat as a whole. Where one anchor has several contexts, these are
suffix-sorted from the anchor on; the common extensions tell which of their windows are
equal. All steps are exact, and each counts equal contexts before it compares them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.components import saved
from sparkrec.llm.levelfilter import BITS_PER_KEY, build_filter, levels
from sparkrec.llm.suffixes import Suffixes
from sparkrec.llm.textarrays import binary_column, byte_prefix_hashes, mix, substring_hashes, text_chunks
from sparkrec.sources.tables import table_path

LENGTH, SEED = 100, 24
#: Contexts of one anchor that are sorted together, and contexts handled by one array step.
GROUP_CONTEXTS, STEP_CONTEXTS = 4000, 5000
#: Places for hashes of contexts that a task has given; a later one takes an earlier one's place.
REMEMBERED_CONTEXTS = 1 << 17
#: Anchors take many times the memory of their text, so little text is handled at a time.
SLICE_BYTES = 1 << 18


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: first window, number of windows, anchor, its hash, context's hash."""
    empty = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return empty, empty, empty, empty.view(np.uint64), empty.view(np.uint64)
    prefix = byte_prefix_hashes(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = substring_hashes(prefix, at, at + SEED)
    # the smallest hash of each window with its place; of equal ones, the leftmost
    least = (seeds >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width, span = LENGTH - SEED + 1, 1
    while span * 2 <= width:
        least, span = np.minimum(least[:-span], least[span:]), span * 2
    if span < width:
        least = np.minimum(least[:span - width], least[width - span:])
    inside = np.ones(len(data) + 1, bool)  # windows that end within their text
    for end in offsets[1:].tolist():
        inside[max(end - LENGTH + 1, 0):end] = False
    window = np.flatnonzero(inside[:len(least)])
    least = least[window]
    new = np.ones(len(window), bool)
    new[1:] = (least[1:] != least[:-1]) | (np.diff(window) != 1)
    first = np.flatnonzero(new)
    start, count = window[first], np.diff(np.append(first, len(window)))
    anchor = (least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    # least hashes are small numbers; mixed again, keys spread evenly
    return start, count, anchor, mix(seeds[anchor]), substring_hashes(prefix, start, start + count + LENGTH - 1)


def anchor_keys(docs: DataFrame) -> DataFrame:
    """``key`` and ``context`` hash of every anchor."""
    def keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text"), SLICE_BYTES):
                *_, key, context = anchors(data, offsets)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(context.view(np.int64))],
                                                 ["key", "context"])

    return docs.select("text").mapInArrow(keys, "key long, context long")


def repeated_anchors(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """Anchors that the filter holds; those of level 2 come with the bytes of their context.

    A task gives the bytes of equal contexts once, as far as it remembers them.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given = np.zeros(REMEMBERED_CONTEXTS, np.uint64)
        for batch in batches:
            ids = batch.column("doc_id")
            for i, _, data, offsets in text_chunks(batch.column("text"), SLICE_BYTES):
                start, count, anchor, key, context = anchors(data, offsets)
                level = levels(shared.value, key, 2)
                hit = np.flatnonzero(level)
                start, count, anchor = start[hit], count[hit], anchor[hit]
                text = np.searchsorted(offsets, start, "right") - 1
                raw, content = data.tobytes(), [None] * len(hit)
                contested = np.flatnonzero(level[hit] > 1)
                found, first = np.unique(context[hit[contested]], return_index=True)
                slot = (found % np.uint64(len(given))).astype(np.int64)
                new = given[slot] != found
                given[slot[new]] = found[new]
                for n in contested[first[new]].tolist():
                    content[n] = raw[start[n]:start[n] + count[n] + LENGTH - 1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[hit].view(np.int64)), pa.array(context[hit].view(np.int64)),
                     ids.take(pa.array(i + text)), pa.array(start - offsets[text]), pa.array(count),
                     pa.array(anchor - start), pa.array(content, pa.binary())],
                    ["key", "context", "doc_id", "start", "windows", "anchor", "content"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        find, "key long, context long, doc_id long, start long, windows long, anchor long, content binary")


def equal_windows(group: np.ndarray, doc: np.ndarray, start: np.ndarray, windows: np.ndarray,
                  anchor: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of contexts in ascending groups: (context, place in it, whether an equal one starts earlier)."""
    suffixes = Suffixes(data, offsets[:-1] + anchor, np.diff(offsets) - anchor)
    order = suffixes.order(group)
    extension = np.zeros(len(order), np.int64)
    extension[1:] = np.where(group[order[1:]] == group[order[:-1]],
                             suffixes.common(order[1:], order[:-1]), -1)
    for left in range(LENGTH - SEED + 1):
        # windows with ``left`` bytes before the anchor are equal if these are and the rest is common
        place = anchor - left
        run = np.empty(len(order), np.int64)
        run[order] = np.cumsum(extension < LENGTH - left)
        has = np.flatnonzero((place >= 0) & (place < windows))
        begin = offsets[has] + place[has]
        key = mix(run[has].astype(np.uint64) + substring_hashes(suffixes.prefix, begin, begin + left))
        rank = np.lexsort((start[has], doc[has], key))
        same = np.zeros(len(has), bool)
        same[1:] = key[rank[1:]] == key[rank[:-1]]
        # hashes only propose: the bytes themselves decide
        for i in range(0, len(has), 1 << 12):
            at = np.flatnonzero(same[i:i + (1 << 12)]) + i
            if len(at):
                a, b = (data[begin[rank[x]][:, None] + np.arange(LENGTH)] for x in (at, at - 1))
                same[at] = (a == b).all(1)
        yield has[rank], place[has[rank]], same


def contested_repeats(contexts: DataFrame) -> DataFrame:
    """Windows of different contexts of one anchor that also occur in an earlier one.

    Returns doc_id, start, end and ``content``: null for repeats, which are joined where their windows
    follow each other, and two hashes for the first of equal windows where the anchor's contexts were
    too many to be sorted in one group.
    """
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(map(len, held)) >= STEP_CONTEXTS:
                table = pa.Table.from_batches(held).combine_chunks()
                key, part = table["key"].to_numpy(), table["part"].to_numpy()
                last = np.flatnonzero((key != key[-1]) | (part != part[-1]))
                if len(last):
                    yield from compare(table[:last[-1] + 1])
                    table = table[last[-1] + 1:]
                held = table.to_batches()
        if held:
            yield from compare(pa.Table.from_batches(held))

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        columns = ("key", "part", "parts", "doc_id", "start", "windows", "anchor")
        key, part, parts, doc, start, windows, anchor = (table[c].to_numpy() for c in columns)
        data, offsets = binary_column(table["content"].combine_chunks() if table["content"].num_chunks != 1
                                      else table["content"].chunk(0))
        data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
        group = np.cumsum(np.concatenate(([0], (key[1:] != key[:-1]) | (part[1:] != part[:-1]))))
        prefix = byte_prefix_hashes(data)
        found = np.zeros(len(data), bool)
        for context, place, repeated in equal_windows(group, doc, start, windows, anchor, data, offsets):
            inner = offsets[context] + place
            found[inner[repeated]] = True
            apart = ~repeated & (parts[context] > 1)
            c, inner, begin = context[apart], inner[apart], (start[context] + place)[apart]
            if len(c):
                names = np.stack([substring_hashes(prefix, inner, inner + LENGTH),
                                  substring_hashes(prefix, inner + 9, inner + LENGTH - 9)], 1)
                yield spans(doc[c], begin, begin + LENGTH, [x.tobytes() for x in names])
        # windows start well before their context ends, so no run of them reaches the next one
        first, end = np.flatnonzero(np.diff(found, prepend=False, append=False)).reshape(-1, 2).T
        c = np.searchsorted(offsets, first, "right") - 1
        moved = start[c] - offsets[c]
        yield spans(doc[c], first + moved, end + moved + LENGTH - 1, [None] * len(c))

    def spans(doc: np.ndarray, start: np.ndarray, end: np.ndarray, content: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(doc), pa.array(start), pa.array(end), pa.array(content, pa.binary())],
            ["doc_id", "start", "end", "content"])

    return contexts.mapInArrow(find, "doc_id long, start long, end long, content binary")


def repeated_spans(docs: DataFrame, max_filter_bytes: int = 64 << 20) -> DataFrame:
    """doc_id, start and end of byte spans, which may overlap, that also occur earlier."""
    keys = anchor_keys(docs).groupBy("key").agg(
        F.count("*").alias("n"), F.min("context").alias("x"), F.max("context").alias("y")).filter("n > 1")
    keys = saved(keys.select("key", F.when(F.col("x") == F.col("y"), 1).otherwise(2).alias("level")), "anchors")
    # a filter that is too small lets more anchors through, but never loses one
    size = min(max_filter_bytes, keys.count() * 2 * BITS_PER_KEY // 8 + 4096)
    found = saved(repeated_anchors(docs, build_filter(keys, size)), "repeated-anchors")
    place = F.struct("doc_id", "start")
    first = saved(found.groupBy("context").agg(F.min(place).alias("first")), "first-places")
    copies = found.select("context", "doc_id", "start", "windows").join(first, "context").filter(
        place != F.col("first")).select(
        "doc_id", "start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))

    distinct = saved(found.filter("content is not null").drop("doc_id", "start")
                     .dropDuplicates(["context"]).join(first, "context")
                     .select("*", "first.*").drop("first"), "contexts")
    groups = distinct.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1").select(
        "key", F.ceil(F.col("n") / GROUP_CONTEXTS).cast("int").alias("parts"))
    contexts = distinct.join(groups, "key").withColumn("part", F.pmod("context", "parts").cast("int"))
    compared = saved(contested_repeats(contexts.drop("context").repartition("key", "part")
                                       .sortWithinPartitions("key", "part")), "compared")
    apart = compared.filter("content is not null")
    earliest = apart.groupBy("content").agg(F.min(place).alias("first"))
    across = apart.join(earliest, "content").filter(place != F.col("first"))
    spans = ["doc_id", "start", "end"]
    return (copies.unionByName(compared.filter("content is null").select(*spans))
            .unionByName(across.select(*spans)))


def remove_repeats(docs: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Cut repeated byte spans out of every text.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts earlier: in a
    document with a smaller doc_id, or earlier in the same text. Adds ``kept`` (the remaining
    bytes), ``n_bytes``, ``n_removed`` and ``n_spans`` (runs removed) and drops ``text``; other
    columns stay. With ``whole_characters``, parts of characters left at a cut go too. Null
    counts as empty. doc_id must be unique: rows that repeat it are cut alike. An empty
    table gives an empty result.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column("text"), SLICE_BYTES):
                spans, size = batch.column("_spans").slice(i, j - i), np.diff(offsets)
                text = np.repeat(np.arange(j - i), pc.fill_null(pc.list_value_length(spans), 0).to_numpy())
                start, end = (np.clip(pc.struct_field(spans.flatten(), k).to_numpy(), 0, size[text]) + offsets[text]
                              for k in (0, 1))
                depth = np.bincount(start, minlength=len(data) + 1) - np.bincount(end, minlength=len(data) + 1)
                gone = np.cumsum(depth[:-1]) > 0
                opened = gone & np.diff(gone, prepend=False)
                texts = offsets[:-1][size > 0]
                opened[texts] = gone[texts]
                removed, runs = (np.concatenate(([0], np.cumsum(x)))[offsets] for x in (gone, opened))
                left = data[~gone].tobytes()
                kept = [left[a:b] for a, b in pairwise((offsets - removed).tolist())]
                if whole_characters:
                    kept = [x.decode(errors="ignore").encode() for x in kept]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(i, j - i) for c in others), pa.array(kept, pa.binary()),
                     *(pa.array(x) for x in (size, np.diff(removed), np.diff(runs)))],
                    [*others, "kept", "n_bytes", "n_removed", "n_spans"])

    made = ("text", "kept", "n_bytes", "n_removed", "n_spans")
    others = [c for c in docs.columns if c not in made]
    spans = (repeated_spans(docs).groupBy(F.col("doc_id").alias("_id"))
             .agg(F.collect_list(F.struct("start", "end")).alias("_spans")))
    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{c}` {kinds[c]}" for c in others]
                       + ["kept binary, n_bytes long, n_removed long, n_spans long"])
    return (docs.join(spans, F.col("doc_id") == F.col("_id"), "left")
            .select(*[F.col(f"`{c}`") for c in others], "text", "_spans").mapInArrow(cut, schema))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What remains of every document once strings of 100 bytes seen before are removed."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
