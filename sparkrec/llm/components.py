"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.session import saved


def _moved(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace ``column`` by its parent where it has one."""
    p = parents.select(F.col("node").alias("_node"), F.col("parent").alias("_parent"))
    return (rows.join(p, F.col(column) == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_parent", column)).drop("_node", "_parent"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it can reach, for every node of edges (a, b).

    Each round hooks every node to its smallest neighbour, shortens the chains and keeps
    only edges between what is still apart, so the edges shrink fast and no node's
    neighbours are ever gathered.
    """
    left = saved(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                 .filter("a < b").distinct(), "edges")
    roots = left.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn(
        "root", F.col("node"))
    while not left.isEmpty():
        parents = left.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        parents = saved(_moved(_moved(saved(parents, "parents"), "parent", parents), "parent", parents),
                        "parents")
        roots = saved(_moved(roots, "root", parents), "roots")
        apart = _moved(_moved(left, "a", parents), "b", parents).filter("a <> b")
        left = saved(apart.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .distinct(), "edges")
    return roots


def join_components(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """``node`` and ``root`` after more ``links`` (a, b) between nodes of ``roots`` or new ones.

    Only the components that the links touch are joined anew.
    """
    if roots is None:
        return connected_components(links)
    known = roots.withColumnRenamed("root", "parent")
    joined = connected_components(_moved(_moved(links, "a", known), "b", known))
    new = joined.join(roots, "node", "left_anti")
    return saved(_moved(roots, "root", joined.withColumnRenamed("root", "parent")).unionByName(new), "roots")
