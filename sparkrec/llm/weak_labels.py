"""Quality scores learned without labels, from heuristics that judge and contradict each other.

Each heuristic votes good, bad or nothing on every document. Expectation-maximisation over
the counts of vote patterns estimates how often each one is right, which gives every
pattern a probability of being good. A linear model over hashed words then learns these
probabilities and also judges texts on which the heuristics are silent.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.linear import SPACES_ONLY, collect_features, fit, score_texts
from sparkrec.llm.textarrays import distinct_per_text, text_chunks, word_hashes, words
from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path

_SYMBOL = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>{}[]\\^~_=+@"])
_LETTER = np.array([b >= 128 or chr(b).isalpha() for b in range(256)])
_NEW_LINE = np.arange(256) == 10
#: Heuristics: name, then the range in which it votes good and the one outside which it votes bad.
LABELLERS = {
    "word_count": ((50, np.inf), (20, np.inf)),
    "word_bytes": ((3.5, 9), (2.5, 14)),
    "symbols_per_byte": ((0, 0.005), (0, 0.03)),
    "letters_per_byte": ((0.75, 1), (0.6, 1)),
    "distinct_line_share": ((0.95, 1), (0.7, 1)),
    "distinct_word_share": ((0.3, 1), (0.15, 1)),
    "words_per_sentence": ((4, 40), (1.5, 150)),
}


def text_votes(column: pa.Array) -> np.ndarray:
    """Votes of every labeller (1 good, -1 bad, 0 none) on every text; null counts as empty."""
    found = [np.zeros((0, len(LABELLERS)), np.int8)]
    for _, _, data, offsets in text_chunks(column):
        size = np.maximum(np.diff(offsets), 1)
        per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])
        starts, ends, ranges = words(data, offsets)
        count = np.diff(ranges)
        some = np.maximum(count, 1)
        ending = np.isin(data[ends - 1], [ord(c) for c in ".?!"]) if len(ends) else np.zeros(0, bool)
        sentences = np.diff(np.concatenate(([0], np.cumsum(ending)))[ranges])
        lines, line_ranges = word_hashes(data, offsets, _NEW_LINE)
        distinct = lambda h, r: np.diff(distinct_per_text(h, r)[1]) / np.maximum(np.diff(r), 1)
        values = [count, np.diff(np.concatenate(([0], np.cumsum(ends - starts)))[ranges]) / some,
                  per_text(_SYMBOL[data]) / size, (per_text(_LETTER[data]) + count) / size,
                  distinct(lines, line_ranges), distinct(*word_hashes(data, offsets)),
                  count / np.maximum(sentences, 0.5)]
        votes = [((v >= good[0]) & (v <= good[1])).astype(np.int8) - ((v < fair[0]) | (v > fair[1]))
                 for v, (good, fair) in zip(values, LABELLERS.values(), strict=True)]
        found.append(np.stack(votes, 1).astype(np.int8))
    return np.concatenate(found)


def labeller_accuracies(votes: np.ndarray, counts: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, np.ndarray]:
    """Probability of good for each vote pattern, and P(vote | class) by class, labeller, vote.

    Starts from the majority vote, which also settles which class is the good one.
    """
    n = max(counts.sum(), 1)
    good = np.clip(0.5 + votes.sum(1) / (2.0 * votes.shape[1]), 0.05, 0.95)
    is_vote = np.stack([votes == v for v in (-1, 0, 1)], 2).astype(float)
    for _ in range(rounds):
        mass = np.stack([(1 - good) * counts, good * counts])
        chance = np.einsum("cp,plv->clv", mass, is_vote) + 1.0
        chance /= chance.sum(2, keepdims=True)
        logs = np.einsum("clv,plv->cp", np.log(chance), is_vote)
        logs += np.log((mass.sum(1) + 1.0) / (n + 2.0))[:, None]
        good = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -40, 40)))
    return good, chance


def score_quality(docs: DataFrame, max_rows: int = 10_000, keep_from: float = 0.5) -> DataFrame:
    """doc_id, ``weak_label`` (the heuristics' verdict), ``score`` (the model's) and ``kept``.

    The accuracies rest on the votes on all documents. The word model is fitted on at most
    ``max_rows`` documents, picked by a hash of their id. Null and empty texts are judged
    by the votes on an empty text and repeated rows alike; an empty table stays empty.
    """
    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = 3 ** np.arange(len(LABELLERS))
        for batch in batches:
            pattern = (text_votes(batch.column("text")) + 1) @ place
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(pattern, pa.int64())], ["doc_id", "pattern"])

    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "votes")
    kind = dict(docs.dtypes)["doc_id"]
    docs.select("doc_id", "text").mapInArrow(vote, f"doc_id {kind}, pattern long").write.parquet(path)
    votes = spark.read.parquet(path)
    seen = votes.groupBy("pattern").count().collect()  # at most 3 ** labellers rows
    patterns = np.array([r.pattern for r in seen], np.int64)
    table = patterns[:, None] // 3 ** np.arange(len(LABELLERS)) % 3 - 1
    good, _ = labeller_accuracies(table, np.array([r["count"] for r in seen], float))
    weak = spark.createDataFrame([(int(p), float(g)) for p, g in zip(patterns, good, strict=True)],
                                 "pattern long, weak_label double")
    labelled = votes.join(F.broadcast(weak), "pattern").drop("pattern")

    picked = labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample = docs.select("doc_id", "text").join(picked.dropDuplicates(["doc_id"]), "doc_id")
    rows = collect_features(sample, ["text"], ["weak_label"], SPACES_ONLY)
    model = fit([r.text for r in rows], np.array([r.weak_label for r in rows]))
    scored = score_texts(docs, model, ["doc_id"], SPACES_ONLY)
    verdicts = labelled.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "_id")
    return (scored.join(verdicts, F.col("doc_id").eqNullSafe(F.col("_id")))
            .select("doc_id", "weak_label", "score", (F.col("score") >= keep_from).alias("kept")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Weak label, model score and verdict of every document."""
    return score_quality(spark.read.parquet(table_path(root, "documents")))
