"""Features of each row's preceding rows, by one pass over rows sorted by user and time.

A window frame that Spark evaluates anew for every row costs as much as it is long. Here every
count over the last ``n`` rows is the difference of two running counts, and the first place of a
genre in the frame is looked up in a running minimum. Both are array operations over an Arrow
batch and the ``n`` rows before it, so memory stays at one batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrec.operators.history import BLOCK

#: Marks the rows to return; the others only count as history.
WANTED = "_wanted"
SUMS = {"_yn": T.LongType(), "_ys1": T.DoubleType(), "_ys2": T.DoubleType(),
        "_rn": T.LongType(), "_rs1": T.DoubleType(), "_rs2": T.DoubleType()}


def frame_starts(users: np.ndarray, blocks: np.ndarray, n: int) -> np.ndarray:
    """Where each row's frame begins: ``n`` rows before it, or at its user's (block's) first row."""
    rows = np.arange(len(users))
    new = np.ones(len(users), bool)
    new[1:] = (users[1:] != users[:-1]) | (blocks[1:] != blocks[:-1])
    return np.maximum(np.maximum.accumulate(np.where(new, rows, 0)), rows - n)


def frame_sums(values: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Sum of the values from each start up to the row before."""
    running = np.concatenate((np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, 0)))
    return running[rows] - running[starts[rows]]


def newest(chosen: np.ndarray, starts: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Row numbers of the ``k`` last chosen rows in each frame, newest first; -1 where there are fewer."""
    places = np.append(np.flatnonzero(chosen), -1)
    before = np.concatenate(([0], np.cumsum(chosen)))[rows]
    at = before[:, None] - 1 - np.arange(k)
    found = np.where(at >= 0, places[np.maximum(at, 0)], -1)
    return np.where(found >= starts[rows, None], found, -1)


def most_frequent(row_of: np.ndarray, tokens: np.ndarray, kinds: int, starts: np.ndarray, rows: np.ndarray,
                  k: int) -> np.ndarray:
    """The ``k`` most frequent tokens (numbers below ``kinds``) of each frame; -1 where there are fewer.

    ``row_of`` tells each token's row, ascending. Ties go to the token that comes first in the frame.
    """
    shape, none = (len(starts), max(kinds, k)), len(tokens)
    cell = row_of * shape[1] + tokens
    counts = np.bincount(cell, minlength=shape[0] * shape[1]).reshape(shape)
    first = np.full(shape[0] * shape[1], none)
    first[cell[::-1]] = np.arange(none)[::-1]
    following = np.minimum.accumulate(first.reshape(shape)[::-1], 0)[::-1]
    often = frame_sums(counts, starts, rows)
    rank = often * (none + 1) - following[starts[rows]]
    best = np.argsort(-np.where(often > 0, rank, -1 - none), 1, kind="stable")[:, :k]
    return np.where(np.take_along_axis(often, best, 1) > 0, best, -1)


def _taken(values: pa.Array, at: np.ndarray) -> pa.Array:
    return values.take(pa.array(at, mask=at < 0))


def history_columns(block: pa.Table, done: int, n: int, items: int, genres: int,
                    carried: str | None = None) -> tuple[np.ndarray, list[pa.Array]]:
    """The wanted rows after the first ``done``, and their history: items, count, sums, genres, carried values."""
    def numbers(name: str) -> np.ndarray:
        return block[name].combine_chunks().to_numpy(zero_copy_only=False)

    starts = frame_starts(numbers("user_id"), numbers(BLOCK), n)
    rows = np.flatnonzero(numbers(WANTED)[done:]) + done
    liked = numbers("label") == 1
    recent = newest(liked & ~np.isnan(numbers("item_id").astype(float)), starts, rows, items)
    ids = block["item_id"].combine_chunks()
    columns = [_taken(ids, recent[:, i]) for i in range(items)] + [pa.array(rows - starts[rows])]
    for name in ("release_year", "rating"):
        values = block[name].cast(pa.float64()).combine_chunks()
        known = values.is_valid().to_numpy(zero_copy_only=False)
        x = values.fill_null(0.0).to_numpy()
        columns += [pa.array(frame_sums(v, starts, rows)) for v in (known.astype(np.int64), x, x * x)]
    lists = block["_genres"].combine_chunks()
    size = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    coded = lists.flatten().dictionary_encode()
    row_of = np.repeat(np.arange(len(size)), size)
    counted = liked[row_of]
    top = most_frequent(row_of[counted], coded.indices.to_numpy()[counted].astype(np.int64),
                        len(coded.dictionary), starts, rows, genres)
    columns += [_taken(coded.dictionary, top[:, i]) for i in range(genres)]
    if carried:
        values = block[carried].combine_chunks()
        columns += [_taken(values, recent[:, i]) for i in range(items)]
    return rows, columns


def slide_over_history(rows: DataFrame, kept: list[str], n: int, items: int, genres: int,
                       carried: str | None = None) -> DataFrame:
    """``kept`` columns of the wanted rows, with the history over the ``n`` rows before each.

    ``rows`` must be partitioned by user and block and sorted by these and time. Adds
    ``recent_item_1..``, ``user_rating_count``, counts and sums of years and ratings (``_yn, _ys1,
    _ys2, _rn, _rs1, _rs2``) and ``user_genre_1..``. With ``carried``, a column of ``kept``, also adds
    its values in the rows of the recent items: ``recent_<carried>_1..``.
    """
    kinds = {f.name: f for f in rows.schema.fields}
    added = ([T.StructField(f"recent_item_{i + 1}", T.LongType()) for i in range(items)]
             + [T.StructField("user_rating_count", T.LongType())]
             + [T.StructField(name, kind) for name, kind in SUMS.items()]
             + [T.StructField(f"user_genre_{i + 1}", T.StringType()) for i in range(genres)]
             + [T.StructField(f"recent_{carried}_{i + 1}", kinds[carried].dataType) for i in range(items) if carried])
    schema = T.StructType([kinds[c] for c in kept] + added)

    def slide(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if before is None else [before, batch])
            found, columns = history_columns(table, len(table) - len(batch), n, items, genres, carried)
            own = table.select(kept).take(pa.array(found)).combine_chunks()
            if len(found):
                yield pa.RecordBatch.from_arrays([*(c.chunk(0) for c in own.columns), *columns], schema.names)
            before = table.slice(max(0, len(table) - n)).combine_chunks().to_batches()[0] if len(table) else None

    needed = ["user_id", BLOCK, WANTED, "label", "item_id", "release_year", "rating", "_genres"]
    return rows.select(*dict.fromkeys([*kept, *needed])).mapInArrow(slide, schema)
