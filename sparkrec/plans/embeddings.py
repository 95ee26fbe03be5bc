"""Item-embedding jobs: sequences, item2vec, the vector file and neighbour search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkrec.operators import embeddings as E
from sparkrec.session import saved, scratch_path
from sparkrec.sources import tables

#: Fewest liked items for each of more than four training tasks, whose vectors are averaged.
PARTITION_ITEMS = 100_000


def item_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Valid vectors of the ``item_vector_lines`` embedding file (one row per id)."""
    good, _ = E.load_vectors(tables.read_table(spark, root, "item_vector_lines"))
    return good


def item_vectors_load(spark: SparkSession, root: str) -> DataFrame:
    """Parse the embedding file into ``item_id, vector``; malformed lines are rejected."""
    return item_vectors(spark, root)


def item_vector_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The rejected lines of the embedding file, each with its reason, written as a table."""
    _, bad = E.load_vectors(tables.read_table(spark, root, "item_vector_lines"))
    out = out or scratch_path(spark, "vector-quarantine")
    bad.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def similar_items_cosine(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """For every item with a vector, its ``k`` most cosine-similar other items."""
    return E.similar_items(item_vectors(spark, root), k=k)


def nearest_items_exact(spark: SparkSession, root: str, query=E.DEFAULT_QUERY,
                        k: int = 5) -> DataFrame:
    """The ``k`` items nearest the query vector by Euclidean distance."""
    return E.nearest_exact(item_vectors(spark, root), query, k)


def nearest_items_lsh(spark: SparkSession, root: str, query=E.DEFAULT_QUERY,
                      k: int = 5) -> DataFrame:
    """Approximate nearest items through 3 random-projection tables of bucket length 0.1."""
    return E.nearest_lsh(item_vectors(spark, root), query, k)


def lsh_bucket_ids(spark: SparkSession, root: str) -> DataFrame:
    """Three random-projection bucket ids per item vector (bucket length 0.1)."""
    return E.lsh_buckets(item_vectors(spark, root))


def training_partitions(items: int, parallel: int) -> int:
    """How many tasks train on so many liked items: all that the cluster runs at once, if each gets enough."""
    return max(4, min(parallel, items // PARTITION_ITEMS))


def _trained_vectors(spark: SparkSession, root: str, out: str, seed: int, partitions: int | None) -> DataFrame:
    """Train on users' liked items, and publish ``out/vectors`` (table) and ``out/embedding_file`` (text)."""
    # training reads the sequences twice, first to count the items
    chunks = saved(E.training_chunks(tables.ratings(spark, root)), "liked-items")
    items = chunks.select(F.sum(F.size("items"))).first()[0] or 0
    model = E.train_item2vec(chunks, seed=seed, partitions=partitions or training_partitions(
        items, spark.sparkContext.defaultParallelism))
    E.model_vectors(model).write.mode("overwrite").parquet(f"{out}/vectors")
    table = spark.read.parquet(f"{out}/vectors")
    E.write_vector_file(table, f"{out}/embedding_file")
    return table


def item2vec_embeddings(spark: SparkSession, root: str, out: str | None = None, seed: int = 42,
                        partitions: int | None = None, anchor_item: int = 158) -> DataFrame:
    """Item vectors learned by skip-gram Word2Vec over users' liked-item sequences.

    Writes under ``out`` (without it, a fresh scratch folder), replacing earlier output: ``vectors``,
    ``embedding_file`` (lines ``id:v1 ... v10``), ``similar`` (the 20 items most similar to
    ``anchor_item``), ``buckets`` and ``nearest`` (approximate neighbours of the query vector).
    """
    out = out or scratch_path(spark, "embeddings")
    table = _trained_vectors(spark, root, out, seed, partitions)
    for name, found in (("similar", E.similar_to(table, anchor_item)), ("buckets", E.lsh_buckets(table)),
                        ("nearest", E.nearest_lsh(table))):
        found.write.mode("overwrite").parquet(f"{out}/{name}")
    return table


def published_vectors(spark: SparkSession, path: str, trained: DataFrame) -> DataFrame:
    """``item_id, line, vector`` of every line of an embedding file, which must hold exactly ``trained``.

    Raises ``ValueError`` if a line is rejected, missing, repeated or gives other values.
    """
    found = E.parse_vector_lines(spark.read.text(path).withColumnRenamed("value", "line"))
    both = trained.select("item_id", F.col("vector").alias("_trained")).join(found, "item_id", "full")
    same = F.col("vector").isNotNull() & F.col("vector").eqNullSafe(F.col("_trained"))
    wrong, lines = both.agg(F.count_if(~same), F.count("line")).first()
    if wrong or lines != trained.count():
        raise ValueError(f"{path} does not give back the trained vectors: {wrong} of {lines} lines differ")
    return found.select("item_id", "line", "vector")


def build_embeddings_publish(spark: SparkSession, root: str, out: str | None = None, seed: int = 42,
                             partitions: int | None = None) -> DataFrame:
    """Train item vectors, publish them as a file and return what the file gives back, once proven equal."""
    out = out or scratch_path(spark, "embeddings")
    return published_vectors(spark, f"{out}/embedding_file", _trained_vectors(spark, root, out, seed, partitions))
