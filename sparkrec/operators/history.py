"""Trailing per-user windows that stay parallel when one user owns a large share of rows.

A plain ``Window.partitionBy(user)`` puts every row of a user into one task. When
one shared account holds a large fraction of all ratings, that task holds the
same fraction of the data. ``blocked_window_input`` splits the rows of heavy
users into consecutive time blocks and gives each block a *halo*: the days before
it that hold the last ``n`` rows or more. A window partitioned by ``(user, block)``
with a frame of at most ``n`` preceding rows then gives exactly the same values as
the unsplit window, because every row's frame lies inside its block plus halo.

Costs: two aggregations of the keys, and a broadcast join with the blocks of heavy
users. There is about one block for every ``block_rows`` rows, so that side stays
tiny, and the rows themselves are not shuffled for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"
HALO = "_halo"
_CELL = "_cell"


def heavy_blocks(keys: DataFrame, user: str, n: int, block_rows: int, cell_seconds: int = 86_400,
                 ts: str = "ts") -> DataFrame:
    """The time blocks of users with more than ``block_rows`` rows: ``_blk`` and three days.

    A block's own rows lie from day ``_first`` to ``_last``, its halo from ``_from`` to before ``_first``.
    """
    heavy = keys.groupBy(user).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows).select(user)
    cells = (keys.join(F.broadcast(heavy), user, "left_semi")
             .groupBy(user, F.floor(F.col(ts) / cell_seconds).alias(_CELL)).agg(F.count(F.lit(1)).alias("_n")))
    by_cell = Window.partitionBy(user).orderBy(_CELL)
    before = F.coalesce(F.sum("_n").over(by_cell.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = cells.withColumn("_before", before)
    # the last day with at least n rows from its start up to this day, or the user's first day
    reach = F.max(_CELL).over(Window.partitionBy(user).orderBy("_before").rangeBetween(Window.unboundedPreceding, -n))
    start = F.coalesce(reach, F.min(_CELL).over(by_cell))
    return placed.withColumn("_from", start).groupBy(
        user, F.floor(F.col("_before") / block_rows).alias(BLOCK)).agg(
        F.min("_from").alias("_from"), F.min(_CELL).alias("_first"), F.max(_CELL).alias("_last"))


def blocked_window_input(df: DataFrame, user: str, n: int, block_rows: int | None, cell_seconds: int = 86_400,
                         ts: str = "ts", keys: DataFrame | None = None) -> DataFrame:
    """Add ``_blk`` and halo rows (``_halo`` true) so a window by (user, _blk) is exact.

    The window must be sorted by ``ts`` first; rows of one day always fall in one block.
    ``block_rows`` is the target block size for heavy users (users with more rows than
    that); ``None`` keeps every user in block 0.

    ``keys`` is a cheaper relation with the same (user, ts) rows as ``df`` (for
    example the rows before a dimension join); rows are counted there.
    """
    if block_rows is None:
        return df.withColumn(BLOCK, F.lit(0).cast("long")).withColumn(HALO, F.lit(False))
    if block_rows < 2 * n:
        raise ValueError("block_rows must be at least twice the frame length")
    blocks = heavy_blocks((keys if keys is not None else df).select(user, ts), user, n, block_rows, cell_seconds, ts)
    blocks = blocks.withColumnRenamed(user, "_heavy")
    cell = F.floor(F.col(ts) / cell_seconds)
    inside = (F.col(user) == F.col("_heavy")) & (cell >= F.col("_from")) & (cell <= F.col("_last"))
    return df.join(F.broadcast(blocks), inside, "left").select(
        *df.columns, F.coalesce(BLOCK, F.lit(0)).cast("long").alias(BLOCK),
        F.coalesce(cell < F.col("_first"), F.lit(False)).alias(HALO))
