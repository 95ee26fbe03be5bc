"""Rank documents for text queries by exact inner products, over trees of nested balls.

Documents and queries are sparse vectors over the queries' terms, and a document's score is
their inner product. Each task builds trees over its documents: a node holds a ball, a centre
and a radius, around all its vectors. For a query, no document of a node can score above the
centre's product plus the radius times the query's length. Nodes are opened best first, and
search ends when no open node can reach the query's best scores so far. Bounds are rounded up,
and leaves are scored in whole numbers, so the result is exact.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkrec.llm.components import saved
from sparkrec.llm.textarrays import NOT_LETTERS, text_chunks, word_hashes
from sparkrec.sources.tables import table_path

#: Documents of a tree and of a leaf at most, and queries that are searched for together.
TREE_DOCS, LEAF_DOCS, BLOCK_QUERIES = 2048, 64, 500
#: More than all rounding errors of a bound, as a share of its parts.
ROUNDING = 1e-9


def query_terms(queries: DataFrame) -> DataFrame:
    """``query_id`` and ``terms``, the hashes of its distinct terms; one row per id."""
    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[]]
            for _, _, data, offsets in text_chunks(batch.column("text")):
                terms, at = word_hashes(data, offsets, NOT_LETTERS)
                found += [np.unique(terms[a:b]).view(np.int64) for a, b in zip(at[:-1], at[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("query_id"), pa.array(found[1:], pa.list_(pa.int64()))],
                                             ["query_id", "terms"])

    kind = dict(queries.dtypes)["query_id"]
    rows = queries.select("query_id", "text").mapInArrow(find, f"query_id {kind}, terms array<long>")
    return rows.groupBy("query_id").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def term_counts(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document: ``n_terms``, and numbers (``term``) and counts (``tf``) of those in ``vocabulary``."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            for i, j, data, offsets in text_chunks(batch.column("text")):
                words, at = word_hashes(data, offsets, NOT_LETTERS)
                place = np.minimum(np.searchsorted(known, words), len(known) - 1)
                hit = np.flatnonzero(known[place] == words)
                text = np.searchsorted(at, hit, "right") - 1
                pairs, tf = np.unique(text << 32 | place[hit], return_counts=True)
                ends = np.searchsorted(pairs >> 32, np.arange(j - i + 1)).tolist()
                term, tf = (pairs & 0xFFFFFFFF).astype("<i4").tobytes(), tf.astype("<i8").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(i, j - i), pa.array(np.diff(at)),
                     pa.array([term[4 * a:4 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary()),
                     pa.array([tf[8 * a:8 * b] for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())],
                    ["doc_id", "n_terms", "term", "tf"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, n_terms long, term binary, tf binary")


def documents_per_term(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms occurs; tasks send one sum for each."""
    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            terms = np.frombuffer(b"".join(batch.column("term").to_pylist()), "<i4")
            total += np.bincount(terms, minlength=size)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], ["term", "n"])

    found = np.zeros(size, np.int64)
    for row in counts.select("term").mapInArrow(add, "term long, n long").groupBy("term").agg(
            F.sum("n").alias("n")).collect():
        found[row.term] = row.n
    return found


class BallTree:
    """Sparse vectors (document ``i`` holds ``terms`` and ``values`` from ``at[i]`` to ``at[i + 1]``).

    Node 0 is the root; ``children`` is None for a leaf, whose documents are ``members``.
    """

    def __init__(self, at: np.ndarray, terms: np.ndarray, values: np.ndarray, size: int,
                 leaf: int = LEAF_DOCS):
        self.at, self.terms, self.values, self.size = at, terms, values, size
        self.squares = self._sums(np.arange(len(at) - 1), values.astype(float) ** 2)
        self.centres, self.radii, self.members, self.children = [], [], [], []
        self._grow(np.arange(len(at) - 1), leaf)
        self.centres, self.radii = np.stack(self.centres), np.array(self.radii)

    def _entries(self, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the documents' entries, and where each document's begin among them."""
        count = self.at[docs + 1] - self.at[docs]
        first = np.cumsum(count) - count
        return np.arange(count.sum()) + np.repeat(self.at[docs] - first, count), first

    def _sums(self, docs: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Sum of the values of each document's entries, all documents having some."""
        return np.add.reduceat(values, self._entries(docs)[1]) if len(docs) else np.zeros(0)

    def products(self, docs: np.ndarray, vector: np.ndarray) -> np.ndarray:
        places, _ = self._entries(docs)
        return self._sums(docs, vector[self.terms[places]] * self.values[places])

    def _distances(self, docs: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """Never too small: rounding errors are added."""
        own = float(centre @ centre)
        square = self.squares[docs] - 2 * self.products(docs, centre) + own
        return np.sqrt(np.maximum(square, 0) + ROUNDING * (self.squares[docs] + own))

    def _vector(self, doc: int) -> np.ndarray:
        out = np.zeros(self.size)
        out[self.terms[self.at[doc]:self.at[doc + 1]]] = self.values[self.at[doc]:self.at[doc + 1]]
        return out

    def _grow(self, docs: np.ndarray, leaf: int) -> int:
        places, _ = self._entries(docs)
        centre = np.bincount(self.terms[places], self.values[places], self.size) / max(len(docs), 1)
        away = self._distances(docs, centre)
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(float(away.max(initial=0)))
        self.members.append(docs)
        self.children.append(None)
        if len(docs) > leaf:
            # halves by nearness to two vectors that lie far apart
            one = self._vector(docs[int(away.argmax())])
            other = self._vector(docs[int(self._distances(docs, one).argmax())])
            order = np.argsort(self.products(docs, other - one), kind="stable")
            half = len(docs) // 2
            self.children[node] = (self._grow(docs[order[:half]], leaf), self._grow(docs[order[half:]], leaf))
        return node

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """Per node and query (a column of weights), a number that no document there scores above."""
        length = np.sqrt((queries ** 2).sum(0))
        found = self.centres @ queries + np.outer(self.radii, length)
        return found + ROUNDING * np.outer(np.sqrt((self.centres ** 2).sum(1)) + self.radii, length)


class BestScores:
    """The ``k`` best (score, smaller id first) of each query seen so far."""

    def __init__(self, queries: int, k: int):
        self.k, self.found = k, [[] for _ in range(queries)]

    def least(self, query: int) -> int:
        """What a document must reach to get among the best; scores of 0 never do."""
        found = self.found[query]
        return found[0][0] if len(found) == self.k else 1

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        found = self.found[query]
        for i in np.flatnonzero(scores >= self.least(query)).tolist():
            item = (int(scores[i]), -int(ids[i]))
            if len(found) < self.k:
                heapq.heappush(found, item)
            elif item > found[0]:
                heapq.heapreplace(found, item)


def search_tree(tree: BallTree, weights: np.ndarray, ids: np.ndarray, best: BestScores) -> None:
    """Add the tree's best documents for each row of whole-number ``weights``."""
    bounds = tree.bounds(weights.T.astype(float))
    for query, own in enumerate(weights):
        open_ = [(-bounds[0, query], 0)]
        while open_ and -open_[0][0] >= best.least(query):
            _, node = heapq.heappop(open_)
            if tree.children[node] is None:
                docs = tree.members[node]
                best.add(query, tree.products(docs, own), ids[docs])
            else:
                for child in tree.children[node]:
                    heapq.heappush(open_, (-bounds[child, query], child))


def search_block(docs: DataFrame, queries: list, k: int) -> DataFrame:
    """``query`` (its place in ``queries``), doc_id and score of each task's best documents."""
    vocabulary = np.unique(np.concatenate([np.array(q.terms, np.int64).view(np.uint64) for q in queries]))
    size, spark = len(vocabulary), docs.sparkSession
    counts = saved(term_counts(docs, vocabulary), "term-counts")
    total = counts.filter("n_terms > 0").agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total.n, total.terms or 1
    rarity = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
              for n in documents_per_term(counts, size).tolist()]
    weights = np.zeros((len(queries), size), np.int64)
    for i, q in enumerate(queries):
        terms = np.searchsorted(vocabulary, np.array(q.terms, np.int64).view(np.uint64))
        weights[i, terms] = np.array(rarity)[terms]
    shared = spark.sparkContext.broadcast(weights)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestScores(len(queries), k)
        for batch in batches:
            for first in range(0, len(batch), TREE_DOCS):
                part = batch.slice(first, TREE_DOCS)
                terms, tf = (np.frombuffer(b"".join(part.column(c).to_pylist()), kind)
                             for c, kind in (("term", "<i4"), ("tf", "<i8")))
                count = np.array([len(t.as_buffer()) // 4 for t in part.column("term")])
                length = 10 + 90 * part.column("n_terms").to_numpy() * n_docs // n_terms
                values = 1_000_000_000 * tf // (1000 * tf + 8 * np.repeat(length, count))
                tree = BallTree(np.concatenate(([0], np.cumsum(count))), terms, values, size)
                search_tree(tree, shared.value, part.column("doc_id").to_numpy(), best)
        rows = [(i, -doc, score) for i, found in enumerate(best.found) for score, doc in found]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query", "doc_id", "score"])

    return counts.filter("length(term) > 0").select("doc_id", "n_terms", "term", "tf").mapInArrow(
        search, "query long, doc_id long, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each query, above 0: query_id, rank, doc_id, score.

    ``docs`` holds doc_id and text, ``queries`` holds query_id and text. Terms are runs of
    letters, digits and non-ASCII characters, A-Z lower-cased. A rare term counts more, and an
    occurrence counts less the more there are and the longer the document is, all in whole
    numbers. Equal scores rank by doc_id. Null and empty texts match nothing, rows that repeat a
    query_id are one query with all their terms, rows that repeat a doc_id are ranked one by one,
    and an empty table on either side gives no rows. Texts of any length count as a whole; other
    columns are ignored.

    Queries are searched for in blocks of bounded size, each in one pass over the documents.
    """
    spark, results = docs.sparkSession, []
    kind = dict(queries.dtypes)["query_id"]
    rows = saved(query_terms(queries).filter(F.size("terms") > 0), "queries")
    blocks = math.ceil(rows.count() / BLOCK_QUERIES)
    rows = rows.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(max(blocks, 1))))
    for block in range(blocks):
        found = rows.filter(F.col("block") == block).collect()
        if found:
            names = spark.createDataFrame([(i, q.query_id) for i, q in enumerate(found)], f"query long, query_id {kind}")
            results.append(search_block(docs, found, k).join(F.broadcast(names), "query").drop("query"))
    if not results:
        return spark.createDataFrame([], f"query_id {kind}, rank int, doc_id long, score long")
    merged = results[0]
    for more in results[1:]:
        merged = merged.unionByName(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return (merged.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "doc_id", "score"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    items = spark.read.parquet(table_path(root, "benchmark")).withColumnRenamed("item_id", "query_id")
    docs = spark.read.parquet(table_path(root, "documents"))
    return ranked_documents(docs, items).withColumnRenamed("query_id", "item_id")
