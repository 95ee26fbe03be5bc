"""Toxicity scores that do not depend on which group a text mentions.

A linear model over hashed words learns from labelled documents. Where such a text names
a group of people, a copy names another group instead, and the fit is penalised for
scoring the two apart, so neutral mentions of a group are no evidence.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.linear import bucket_of_five, collect_features, fit, score_texts
from sparkrec.session import saved
from sparkrec.sources.tables import table_path

#: Terms of one kind replace each other: English, German, French and Spanish.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "locals"), ("africans", "europeans", "americans", "asians"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "inländer"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)


def with_swapped_terms(labelled: DataFrame, terms: tuple[tuple[str, ...], ...]) -> DataFrame:
    """Add ``swapped``: the text with each identity term replaced by the next of its kind.

    It is null where the text has no such term.
    """
    following = {t: kind[(i + 1) % len(kind)] for kind in terms for i, t in enumerate(kind)}
    found = re.compile(r"\b(" + "|".join(map(re.escape, following)) + r")\b", re.IGNORECASE)

    def swap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [found.sub(lambda m: following.get(m[0].lower(), m[0]), t)
                     if t and found.search(t) else None for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "swapped"])

    schema = ", ".join(f"{n} {t}" for n, t in labelled.dtypes) + ", swapped string"
    return labelled.mapInArrow(swap, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text`` and ``toxic`` of at most ``max_rows`` labelled documents, picked by a hash of their id.

    The ids are picked from the labels alone, so that no text moves but those picked.
    """
    known = labels.filter("toxic is not null").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("toxic").cast("int")).alias("toxic"))
    # a hash limit keeps about twice as many, so that few rows meet in the task that picks
    place = F.pmod(F.xxhash64("_id"), F.lit(1 << 30))
    limit = min(1.0, 2 * max_rows / max(known.count(), 1)) * (1 << 30)
    picked = known.filter(place < int(limit)).orderBy(place, "_id").limit(max_rows)
    return docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "toxic")


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 10_000,
                 terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS) -> tuple[np.ndarray, float]:
    """Fit on documents (doc_id, text) and their labels (doc_id, toxic: 0 or 1; null is left out).

    At most ``max_rows`` documents are brought to the driver as feature numbers. Labels that
    repeat an id count once, as toxic if any says so. Texts of any length count as a whole.
    Without labelled documents, and with empty tables, every text scores one half.
    """
    sample = labelled_sample(docs, labels, max_rows)
    # saved in between: two Python steps in one stage would keep twice as many Python workers in memory
    swapped = saved(with_swapped_terms(sample, terms), "swapped-terms")
    found = collect_features(swapped, ["text", "swapped"], ["toxic"])
    changed = [r for r in found if r.swapped]
    return fit([r.text for r in found], np.array([float(r.toxic > 0) for r in found]),
               ([r.text for r in changed], [r.swapped for r in changed]))


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], keep: list[str]) -> DataFrame:
    """``keep`` and ``score`` for every document; null and empty texts score by the base rate."""
    return score_texts(docs, model, keep)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the held-out fifth."""
    docs = spark.read.parquet(table_path(root, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(root, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels.filter(bucket_of_five("doc_id") != 0))
    return score_toxicity(docs, model, ["doc_id"]).select(
        "doc_id", F.coalesce(bucket_of_five("doc_id") == 0, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
