"""A linear scorer over hashed words: fitted on a bounded sample, applied to all texts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.textarrays import NOT_LETTERS, SMALL_CHUNK_BYTES, distinct_per_text, text_chunks, word_hashes

FEATURE_BITS = 18
#: Words also count by their first bytes, so that endings and compounds share evidence.
STEM_BYTES = (5, 7)
#: A word must be this many standard errors more common in one class to get a weight.
MIN_EVIDENCE = 5.0

SPACES_ONLY = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def feature_ids(column: pa.Array, parting: np.ndarray = NOT_LETTERS) -> Iterator[np.ndarray]:
    """The hashed feature numbers of each text's distinct words and word stems, lower-cased."""
    for _, _, data, offsets in text_chunks(column, SMALL_CHUNK_BYTES):
        forms, ranges = word_hashes(data, offsets, parting, STEM_BYTES)
        ids, starts = distinct_per_text(forms.ravel(), ranges * forms.shape[1])
        ids = (ids >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            yield ids[a:b]


def collect_features(sample: DataFrame, texts: list[str], keep: list[str],
                     parting: np.ndarray = NOT_LETTERS) -> list:
    """Bring a bounded sample to the driver as feature numbers, one list per text column."""
    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [pa.array([x.tobytes() for x in feature_ids(batch.column(t), parting)], pa.binary())
                     for t in texts]
            yield pa.RecordBatch.from_arrays(found + [batch.column(k) for k in keep], texts + keep)

    kinds = dict(sample.dtypes)
    schema = ", ".join([f"{t} binary" for t in texts] + [f"{k} {kinds[k]}" for k in keep])
    return sample.select(*texts, *keep).mapInArrow(features, schema).collect()


def as_matrix(features: list[bytes | np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each feature that is present."""
    found = [np.frombuffer(f, np.int32) for f in features]
    rows = np.repeat(np.arange(len(found)), [len(f) for f in found])
    return rows, np.concatenate([*found, np.zeros(0, np.int32)])


def fit(features: list[bytes], labels: np.ndarray, swaps: tuple[list[bytes], list[bytes]] = ((), ()),
        swap_penalty: float = 10.0, shrinkage: float = 1e-4, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model for ``labels`` in 0..1.

    Only words that are clearly more common in one class get weights. ``swaps`` holds the
    features of texts before and after an exchange of terms; the mean squared change of
    their scores is penalised.
    """
    size, n = 1 << FEATURE_BITS, max(len(labels), 1)
    share = float(np.clip(labels.mean() if len(labels) else 0.5, 1e-4, 1 - 1e-4))
    seen, surplus = np.zeros(size), np.zeros(size)
    for text, label in zip(features, labels, strict=True):
        ids = np.unique(np.frombuffer(text, np.int32))
        seen[ids] += 1
        surplus[ids] += label - share
    strong = np.abs(surplus) > MIN_EVIDENCE * np.sqrt(share * (1 - share) * np.maximum(seen, 1))
    rows, cols = as_matrix([f[strong[f]] for f in (np.frombuffer(t, np.int32) for t in features)])
    swapped = [as_matrix(list(s)) for s in swaps]
    changes = max(len(swaps[0]), 1)
    weights, bias = np.zeros(size), float(np.log(share / (1 - share)))
    # Adam on the whole sample: few, smooth and repeatable steps
    speed, force, speed0, force0 = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, steps + 1):
        logits = bias + np.bincount(rows, weights[cols], minlength=len(labels))
        error = 1 / (1 + np.exp(-np.clip(logits, -40, 40))) - labels
        slope = np.bincount(cols, error[rows], minlength=size) / n + shrinkage * weights
        if len(swaps[0]):
            change = sum(sign * np.bincount(r, weights[c], minlength=changes)
                         for sign, (r, c) in zip((1, -1), swapped, strict=True))
            for sign, (r, c) in zip((1, -1), swapped, strict=True):
                slope += sign * 2 * swap_penalty / changes * np.bincount(c, change[r], minlength=size)
            slope[~strong] = 0
        slope0 = float(error.sum()) / n
        speed, force = 0.9 * speed + 0.1 * slope, 0.99 * force + 0.01 * slope ** 2
        speed0, force0 = 0.9 * speed0 + 0.1 * slope0, 0.99 * force0 + 0.01 * slope0 ** 2
        rate, fade = 0.1 / (1 - 0.9 ** step), np.sqrt(1 - 0.99 ** step)
        weights -= rate * speed / (np.sqrt(force) / fade + 1e-9)
        bias -= rate * speed0 / (force0 ** 0.5 / fade + 1e-9)
    return weights.astype(np.float32), bias


def score_texts(docs: DataFrame, model: tuple[np.ndarray, float], keep: list[str],
                parting: np.ndarray = NOT_LETTERS) -> DataFrame:
    """``keep`` and the model's ``score`` (0 to 1) of every ``text``; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = shared.value
        for batch in batches:
            logits = np.array([weights[f].sum(dtype=np.float64) for f in
                               feature_ids(batch.column("text"), parting)]) + bias
            scores = 1 / (1 + np.exp(-np.clip(logits, -40, 40)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(k) for k in keep), pa.array(scores, pa.float64())], [*keep, "score"])

    kinds = dict(docs.dtypes)
    schema = ", ".join([f"`{k}` {kinds[k]}" for k in keep] + ["score double"])
    columns = keep + ["text"] * ("text" not in keep)
    return docs.select(*[F.col(f"`{c}`") for c in columns]).mapInArrow(score, schema)


def bucket_of_five(doc_id: str | Column) -> Column:
    """A fixed fold 0..4 of an id, by the CRC-32 of its decimal text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5
