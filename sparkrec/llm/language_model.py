"""Score texts by a word-pair language model held in a log-frequency Bloom filter.

The corpus is counted by Spark. All word pairs, and all words but the most common, enter the
filter with the logarithm of their count as level, and every task reads smoothed probabilities from it by repeated
membership probes. The filter grows with the corpus: it is cut by key into parts of bounded
size, and each part scores the tokens whose keys it holds. Next to it, the exact log
probability under single-word counts is computed: words common enough to be listed are
scored in place, the others by a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.levelfilter import BITS_PER_KEY, build_filter, levels
from sparkrec.llm.linear import bucket_of_five
from sparkrec.llm.textarrays import grouped_sums, mix, text_chunks, word_hashes
from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path

#: Stands for the end of a text, and so also for what comes before a text's first word.
END = np.uint64(0xE4D0F7E4D0F7)
#: A word is listed if it makes up one in so many tokens, so no more words can be listed.
MAX_LISTED = 1 << 20
TOKENS_PER_COUNT = 4_000_000
#: These bits of a key tell its part of the filter.
PART_BITS = 0xFFFF
#: The count that each level stands for.
COUNT_OF_LEVEL = np.array([0.0] + [np.sqrt(2.0 ** n * (2.0 ** (n + 1) - 1)) for n in range(64)])


def text_tokens(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``i:j`` at a time: their word hashes, each text closed by END, and the texts' ranges."""
    for i, j, data, offsets in text_chunks(column):
        hashes, ranges = word_hashes(data, offsets)
        yield i, j, np.insert(hashes, ranges[1:], END), ranges + np.arange(len(ranges))


def pair_keys(tokens: np.ndarray, listed: np.ndarray) -> np.ndarray:
    """Hash of each token together with the one before it.

    If the token is not ``listed``, the pair is in the same part of the filter as the token,
    so that both are read there. Such words are rare and cannot crowd a part.
    """
    before = np.concatenate(([END], tokens[:-1])).astype(np.uint64)
    keys, part = mix(before * np.uint64(0x9E3779B97F4A7C15) + tokens), np.uint64(PART_BITS)
    return np.where(listed, keys, (keys & ~part) | (tokens & part))


def listed_position(words: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """Index of each token in the sorted ``words``, or -1."""
    if not len(words):
        return np.full(len(tokens), -1)
    at = np.minimum(np.searchsorted(words, tokens), len(words) - 1)
    return np.where(words[at] == tokens, at, -1)


def count_keys(texts: DataFrame, keys) -> DataFrame:
    """Total count of each key that ``keys(tokens)`` yields over all texts."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def summed() -> pa.RecordBatch:
            found, number = grouped_sums(np.concatenate([*held, np.zeros(0, np.uint64)]))
            return pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(number.astype(np.int64))], ["key", "n"])

        for batch in batches:
            for _, _, tokens, _ in text_tokens(batch.column("text")):
                held.append(keys(tokens))
                size += len(held[-1])
                if size >= TOKENS_PER_COUNT:
                    yield summed()
                    held, size = [], 0
        yield summed()

    return (texts.select("text").mapInArrow(count, "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")))


def count_levels(n: str) -> Column:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return F.length(F.conv(F.col(n).cast("string"), 10, 2))


def filter_parts(entries: DataFrame, max_bytes: int) -> list:
    """Broadcast filters of about ``max_bytes`` at most, which hold all ``entries`` between them."""
    size = (entries.agg(F.coalesce(F.sum("level"), F.lit(0))).first()[0] * BITS_PER_KEY >> 3) + 4096
    parts = -(-size // max_bytes)
    part = F.col("key").bitwiseAND(PART_BITS) % parts
    return [entries.sparkSession.sparkContext.broadcast(
        build_filter(entries.filter(part == i), size // parts)) for i in range(parts)]


def score_documents(docs: DataFrame, training: DataFrame, max_bytes: int = 64 << 20,
                    smoothing: float = 200.0) -> DataFrame:
    """Scores of ``docs`` (doc_id, text) under a model of the texts in ``training``.

    Adds n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    ``base_score`` (exact, single words) and ``score`` (word pairs, by the filter), both sums
    of log10 probabilities. No count is left out; for each ``max_bytes`` of the filter, the
    texts are read once. Null and empty texts are one end; rows with equal doc_id
    must hold equal texts.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "word-counts")
    count_keys(training, lambda tokens: tokens).write.parquet(path)
    counts = spark.read.parquet(path)
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    divisor = total + 0.5 * (distinct + 1)
    is_listed = F.col("n") * MAX_LISTED >= total
    table = counts.filter(is_listed).toPandas()  # at most MAX_LISTED rows
    words = table["key"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    listed = spark.sparkContext.broadcast((words[order], table["n"].to_numpy(np.int64)[order]))

    path = scratch_path(spark, "filter-entries")
    pairs = count_keys(training, lambda tokens: pair_keys(
        tokens, listed_position(listed.value[0], tokens) >= 0))
    pairs.unionByName(counts.filter(~is_listed)).select(
        "key", count_levels("n").alias("level")).write.parquet(path)
    tables = filter_parts(spark.read.parquet(path), max_bytes)
    kind, rarest = dict(docs.dtypes)["doc_id"], total / MAX_LISTED

    def part_scores(part: int) -> DataFrame:
        """Per row, what the tokens add whose keys are in this part; the first adds the exact counts."""
        table, parts = tables[part], np.uint64(len(tables))

        def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            words, number = listed.value
            for batch in batches:
                rows = [np.zeros((4, 0))]
                for _, _, tokens, ranges in text_tokens(batch.column("text")):
                    at = listed_position(words, tokens)
                    known, seen = at >= 0, np.zeros(len(tokens))
                    seen[known] = number[at[known]]
                    pairs = pair_keys(tokens, known)
                    here = (pairs & np.uint64(PART_BITS)) % parts == part
                    rare = here & ~known
                    guess = seen.copy()
                    guess[rare] = COUNT_OF_LEVEL[levels(table.value, tokens[rare])]
                    # a pair is no more frequent than its words; those not listed stay below a limit
                    most = np.where(known, seen, rarest)
                    most = np.minimum(np.concatenate(([most[-1]], most[:-1])), guess)[here]
                    together = np.minimum(COUNT_OF_LEVEL[levels(table.value, pairs[here])], most)
                    # every token, the end too, comes once before another in its text
                    value = np.zeros(len(tokens))
                    value[here] = (np.log10(together + smoothing * (guess[here] + 0.5) / divisor)
                                   - np.log10(guess[here] + smoothing))
                    values = np.stack([np.ones(len(tokens)), known,
                                       np.where(known, np.log10(2 * seen + 1), 0.0), value])
                    rows.append(np.add.reduceat(values, ranges[:-1], axis=1))
                found = np.concatenate(rows, 1)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(r.astype(np.int64)) for r in found[:2]),
                     *(pa.array(r) for r in found[2:])], ["doc_id", "n_tokens", "listed", "gain", "part_score"])

        return docs.select("doc_id", "text").mapInArrow(
            score, f"doc_id {kind}, n_tokens long, listed long, gain double, part_score double")

    scored, score = part_scores(0), F.col("part_score")
    if len(tables) > 1:
        others = reduce(DataFrame.unionByName, map(part_scores, range(1, len(tables))))
        others = others.groupBy(F.col("doc_id").alias("_other")).agg(  # repeated rows have equal parts
            (F.avg("part_score") * (len(tables) - 1)).alias("_rest"))
        scored = scored.join(others, F.col("doc_id").eqNullSafe(F.col("_other")), "left")
        score = score + F.col("_rest")
    base = _exact_scores(docs, counts.filter(~is_listed), listed)
    gain = F.col("gain") + F.coalesce("rare_gain", F.lit(0.0))
    return (scored.join(base, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id", "n_tokens", (F.col("listed") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (gain - F.col("n_tokens") * float(np.log10(2 * divisor))).alias("base_score"), score.alias("score")))


def _exact_scores(docs: DataFrame, rare_counts: DataFrame, listed) -> DataFrame:
    """Per document, known tokens that are not listed, and what they add to an unseen word's score."""
    def rare_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for i, _, tokens, ranges in text_tokens(batch.column("text")):
                text = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
                rare = listed_position(listed.value[0], tokens) < 0
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(i + text[rare])), pa.array(tokens[rare].view(np.int64))],
                    ["_id", "key"])

    kind = dict(docs.dtypes)["doc_id"]
    return (docs.select("doc_id", "text").mapInArrow(rare_words, f"_id {kind}, key long")
            .join(rare_counts, "key").groupBy("_id")
            .agg(F.count("*").alias("rare"), F.sum(F.log10(2 * F.col("n") + 1)).alias("rare_gain")))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of every document; a fifth of ids is held out of training."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    held_out = F.coalesce(bucket_of_five("doc_id") == 1, F.lit(False))
    return score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
