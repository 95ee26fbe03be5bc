"""Find near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's distinct word shingles fall into buckets by hash. Each bucket keeps only the
number of leading zeros and a few more bits of its smallest hash. Bands of these registers
give candidates, an estimate corrected for chance collisions drops most false ones, and
the full sets decide. Documents with equal sets count once. In a bucket of candidates all
members are compared with a few hubs at a time, and members already known to be
connected are not compared again, so a large group of copies costs about one comparison
per member. Documents still apart after that, such as those around one common passage,
are dealt to finer buckets by their rarest shingles. No step drops candidates.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.components import join_components, saved
from sparkrec.llm.levelfilter import BITS_PER_KEY, build_filter, levels
from sparkrec.llm.textarrays import SMALL_CHUNK_BYTES, mix, text_chunks, word_hashes, word_shingles
from sparkrec.sources.tables import table_path

#: A pair with similarity 0.8 shares no band with a chance of about 3 in a million.
BANDS, ROWS = 42, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Each round compares with so many times the hubs of the one before.
MORE_HUBS = 64
#: A filter of ids that is too small only lets more texts through.
MAX_FILTER_BYTES = 64 << 20
_FILLERS = mix(np.arange(7, 7 + REGISTERS, dtype=np.uint64)) | np.uint64(1)
_BAND_SEED = mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_chunks(column, SMALL_CHUNK_BYTES):
        yield from word_shingles(*word_hashes(data, offsets), size)


def compressed(fractions: np.ndarray) -> np.ndarray:
    """Leading zeros of 32-bit values, plus one, and the bits after the first one."""
    exact = fractions.astype(np.float64) + 0.5
    power = np.floor(np.log2(exact)).astype(np.int64)
    mantissa = (exact / 2.0 ** power - 1) * (1 << MANTISSA_BITS)
    return ((32 - np.maximum(power, -1)) << MANTISSA_BITS | mantissa.astype(np.int64)).astype(np.uint16)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of 64-bit hashes.

    A bucket without a hash takes the smallest of all hashes under a function of its
    own, so that small sets agree in as many registers as their similarity says.
    """
    place = (shingles >> np.uint64(32)) * np.uint64(REGISTERS)
    bucket = (place >> np.uint64(32)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    values = np.zeros(REGISTERS, np.uint64)
    values[bucket[first]] = place[first] & np.uint64(0xFFFFFFFF)
    empty = np.ones(REGISTERS, bool)
    empty[bucket[first]] = False
    if empty.any():
        own = _FILLERS[empty]
        least = np.full(len(own), ~np.uint64(0))
        for i in range(0, len(shingles), 512):
            least = np.minimum(least, (shingles[i:i + 512, None] * own).min(0))
        values[empty] = least >> np.uint64(32)
    return compressed(values)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers (one row per pair), less what chance agrees on.

    Unrelated minima of n and m hashes agree when they fall into the same cell of the
    compressed scale; the chance of that is summed over the powers of two.
    """
    equal = (a == b).mean(1)
    rates = [np.maximum(s / REGISTERS, 1.0)[:, None] for s in (size_a, size_b)]
    start = 2.0 ** -np.arange(1, 33)
    cell = start / (1 << MANTISSA_BITS)
    density = [r * np.exp(-r * 1.5 * start) for r in rates]
    chance = (density[0] * density[1] * cell ** 2 * (1 << MANTISSA_BITS)).sum(1)
    return (equal - chance) / (1 - chance)


def sketch_table(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit ``content`` key of the set (null if empty) and registers."""
    def sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count, content, registers = [], [], []
            for found in shingle_sets(batch.column("text"), size):
                count.append(len(found))
                key = np.array([found.sum(), mix(found ^ np.uint64(0x5851F42D4C957F2D)).sum()], np.uint64)
                content.append(key.tobytes() if len(found) else None)
                registers.append(sketch(found).tobytes() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(content, pa.binary()),
                 pa.array(registers, pa.binary())], ["doc_id", "n_shingles", "content", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketches, "doc_id long, n_shingles long, content binary, registers binary")


def band_members(sketches: DataFrame) -> DataFrame:
    """``id`` and ``bucket`` for every band of each sketch."""
    def bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                r = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16)
                r = r.reshape(len(batch), BANDS, ROWS).astype(np.uint64)
                key = np.broadcast_to(_BAND_SEED, r.shape[:2])
                for i in range(ROWS):
                    key = mix(key + r[:, :, i])
                ids = np.repeat(batch.column("id").to_numpy(), BANDS)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids), pa.array(key.ravel().view(np.int64))], ["id", "bucket"])

    return sketches.select("id", "registers").mapInArrow(bands, "id long, bucket long")


def _both_sides(pairs: DataFrame, values: DataFrame, columns: list[str]) -> DataFrame:
    """Attach ``columns`` of both documents of each pair (a, b)."""
    for side in ("a", "b"):
        named = values.select(F.col("id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])
        pairs = pairs.join(named, side)
    return pairs


def texts_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``text`` of the documents with the given distinct ids, once each.

    A broadcast filter of the ids drops nearly all other texts where they are, so that only
    those needed are moved for the exact join.
    """
    ids = saved(ids, "ids")
    keys = ids.select(F.xxhash64("id").alias("key"), F.lit(1).alias("level"))
    table = build_filter(keys, min(MAX_FILTER_BYTES, ids.count() * BITS_PER_KEY // 8 + 4096))
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = levels(shared.value, batch.column("key").to_numpy().view(np.uint64), 1) > 0
            yield batch.select(["id", "text"]).filter(pa.array(held))

    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").filter("id is not null")
    near = texts.withColumn("key", F.xxhash64("id")).mapInArrow(keep, "id long, text string")
    return near.join(ids, "id", "left_semi").dropDuplicates(["id"])


def confirmed_links(pairs: DataFrame, sketches: DataFrame, docs: DataFrame, size: int,
                    percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` similar."""
    def likely(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            r = [np.frombuffer(b"".join(batch.column(f"registers_{s}").to_pylist()), np.uint16)
                 .reshape(len(batch), -1) for s in "ab"]
            n = [batch.column(f"n_shingles_{s}").to_numpy() for s in "ab"]
            # six standard errors below the limit: a true link is never dropped in practice
            share = percent / 100
            least = share - 6 * np.sqrt(share * (1 - share) / np.minimum(REGISTERS, np.minimum(*n)))
            keep = ((estimated_similarity(*r, *n) >= least)
                    & (100 * np.minimum(*n) >= percent * np.maximum(*n)))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [s.tobytes() for s in shingle_sets(batch.column("text"), size)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(found, pa.binary())],
                                             ["id", "shingles"])

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    ids = "a long, b long"
    probable = saved(_both_sides(pairs, sketches, ["registers", "n_shingles"]).mapInArrow(likely, ids),
                     "likely-pairs")
    involved = probable.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    full = saved(texts_of(docs, involved).mapInArrow(sets, "id long, shingles binary"), "shingle-sets")
    return _both_sides(probable, full, ["shingles"]).mapInArrow(linked, ids)


def shared_buckets(members: DataFrame) -> DataFrame:
    """The buckets (id, bucket) with two members or more, and ``met``, how many others each id meets.

    The document that meets most others, such as the origin of many copies, makes the best hub.
    """
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    found = saved(members.join(shared, "bucket"), "buckets")
    return found.drop("size").join(found.groupBy("id").agg(F.sum("size").alias("met")), "id")


def unconnected(members: DataFrame, roots: DataFrame | None) -> DataFrame:
    """Members of the buckets that still hold more than one component, with their ``root``."""
    if roots is None:
        return members.withColumn("root", F.col("id"))
    members = (members.drop("root").join(roots, F.col("id") == F.col("node"), "left")
               .withColumn("root", F.coalesce("root", "id")).drop("node"))
    apart = members.groupBy("bucket").agg(F.min("root").alias("x"), F.max("root").alias("y"))
    return members.join(apart.filter("x < y").select("bucket"), "bucket", "left_semi")


def rare_shingles(docs: DataFrame, ids: DataFrame, size: int, percent: int) -> DataFrame:
    """``id`` and ``bucket`` for each document's rarest shingles, enough that no link is lost.

    ``n`` is the size of the document's set, and ``rest`` how many of it are no rarer than
    the bucket's shingle, itself included.

    Two similar sets of n shingles or more share at least ``percent`` of n. If a set's
    others are fewer than that, one of its rarest must be shared, and also be among the
    rarest of the other set. Documents that have only a common passage in common do not meet.
    """
    def explode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, found in enumerate(shingle_sets(batch.column("text"), size)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(found), batch.column("id")[i].as_py())),
                     pa.array(np.full(len(found), len(found))), pa.array(found.view(np.int64))],
                    ["id", "n", "bucket"])

    sets = saved(texts_of(docs, ids).mapInArrow(explode, "id long, n long, bucket long"), "shingles")
    common = sets.groupBy("bucket").agg(F.count("*").alias("texts")).filter("texts > 1")
    order = Window.partitionBy("id").orderBy("texts", "bucket")
    ranked = sets.join(common, "bucket").withColumns({
        "place": F.row_number().over(order), "shared": F.count("*").over(Window.partitionBy("id"))})
    enough = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    return ranked.filter(F.col("n") - F.col("shared") + F.col("place") <= enough).select(
        "id", "bucket", "n", (F.col("shared") - F.col("place") + 1).alias("rest"))


def may_link(percent: int) -> Column:
    """Whether a document and a hub that meet in a bucket can still be similar enough.

    In the bucket of the rarest shingle that both hold, they share no more than the smaller
    ``rest``. A pair that fails in a later bucket has been judged in that one.
    """
    return (F.least("rest", "hub_rest") * (100 + percent) >= (F.col("n") + F.col("hub_n")) * percent)


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked when the sets of their distinct ``size``-word shingles (A-Z
    lower-cased) have a Jaccard similarity of at least ``percent``; component_id is the
    smallest doc_id that links reach. A text with fewer words is one shingle. Null and
    empty texts and null ids are linked with nothing. doc_id must be unique: rows that
    repeat it get the same component. An empty table gives an empty result.
    """
    sketches = saved(sketch_table(docs, size), "sketches")
    classes = sketches.filter("content is not null").groupBy("content").agg(F.min("doc_id").alias("id"))
    members = saved(sketches.select("doc_id", "n_shingles", "content").join(classes, "content", "left")
                    .drop("content"), "classes")
    first = saved(sketches.withColumnRenamed("doc_id", "id").drop("content").join(
        members.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]), "first-sketches")

    # bands tell nothing of what two documents share, so every pair in them may be linked
    bands = band_members(first).withColumns({"n": F.lit(0), "rest": F.lit(0)})
    open_, roots, hubs = shared_buckets(bands), None, 1
    order = Window.partitionBy("bucket").orderBy(F.desc("met"), "id")
    while True:
        if hubs == MORE_HUBS:
            # what bands could not tell apart, rare shingles do
            apart = unconnected(open_, roots).select("id").distinct()
            open_ = shared_buckets(rare_shingles(docs, apart, size, percent))
        open_ = saved(unconnected(open_, roots), "open-buckets")
        if open_.isEmpty():
            break
        centres = saved(open_.withColumn("place", F.row_number().over(order))
                        .filter(F.col("place") <= hubs).drop("place"), "hubs")
        h = centres.select("bucket", *[F.col(c).alias(f"hub_{c}") for c in ("id", "root", "n", "rest")])
        pairs = (open_.join(h, "bucket").filter((F.col("hub_root") != F.col("root")) & may_link(percent))
                 .select(F.least("hub_id", "id").alias("a"), F.greatest("hub_id", "id").alias("b")).distinct())
        found = saved(confirmed_links(pairs, first, docs, size, percent), "links")
        if not found.isEmpty():
            roots = join_components(roots, found)
        # the hubs have met every member of their buckets; the others go on
        open_ = open_.join(centres, ["bucket", "id"], "left_anti")
        hubs *= MORE_HUBS
    grouped = members if roots is None else members.join(roots, F.col("id") == F.col("node"), "left")
    root = F.col("id") if roots is None else F.coalesce("root", "id")
    return grouped.select("doc_id", "n_shingles", F.coalesce(root, "doc_id").alias("component_id"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents over four-word shingles."""
    docs = spark.read.parquet(table_path(root, "documents"))
    return near_duplicate_groups(docs, size=4).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
