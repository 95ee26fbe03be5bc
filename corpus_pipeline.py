"""Turn raw documents into packed training sequences.

Toxic documents go, one document of each near-duplicate group stays, repeated passages
are cut, sources are mixed to target weights, and the rest is packed into sequences.
Every stage is written as Parquet, and the next one reads it from there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.llm.mixing import mix_sources
from sparkrec.llm.near_duplicates import near_duplicate_groups
from sparkrec.llm.packing import pack_documents
from sparkrec.llm.repeats import remove_repeats
from sparkrec.llm.toxicity import fit_toxicity, score_toxicity
from sparkrec.session import scratch_path
from sparkrec.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the model of all labelled ones finds less than even odds toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels")).select("doc_id", "toxic")
    model = fit_toxicity(docs, labels)
    return score_toxicity(docs, model, docs.columns).filter("score < 0.5").drop("score")


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, and all others."""
    copies = near_duplicate_groups(docs).filter("doc_id <> component_id").select(F.col("doc_id").alias("_id"))
    return docs.join(copies, F.col("doc_id") == F.col("_id"), "left_anti")


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their texts without passages that occur earlier in the corpus."""
    text = F.when(F.col("n_bytes") > 0, F.col("kept").cast("string"))
    cut = remove_repeats(docs, whole_characters=True).withColumn("text", text)
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the mix takes from each source, each as often as it is taken."""
    taken = mix_sources(docs)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 token ids."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("repeats", without_repeats),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        path = scratch_path(spark, f"stage-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
