"""A Bloom filter that also holds a small level per key, built in slices by Spark tasks.

A key of level n is entered n times, once with each number up to n; its level is read by
probing 1, 2, ... until a probe fails. A key's bits all lie in one slice, so each slice
is filled by one task and the whole has a size fixed in advance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkrec.llm.components import saved
from sparkrec.llm.textarrays import mix

SLICE_BITS = 6
PROBES = 4
#: Bytes of a filter that one task fills; small filters take few tasks and files.
TASK_BYTES = 1 << 19
#: Parts in which the driver reads a finished filter.
FETCHES = 4
#: Bits to allow for each entered level, for about one false probe in a hundred.
BITS_PER_KEY = 10


def _bits(keys: np.ndarray, level: int | np.ndarray, slice_bytes: int) -> np.ndarray:
    """Bit numbers within the slice, one row per probe."""
    first = mix(keys + np.uint64(0x632BE59BD9B4E019) * np.asarray(level, np.uint64))
    step = (first >> np.uint64(32)) | np.uint64(1)
    return np.stack([(first + step * np.uint64(i)) % np.uint64(8 * slice_bytes) for i in range(PROBES)])


def build_filter(keys: DataFrame, size: int) -> np.ndarray:
    """Enter ``key`` (a 64-bit hash) with ``level`` (0 enters nothing); ``size`` bytes in all."""
    slice_bytes = max(8, size >> SLICE_BITS)

    def fill(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices: dict[int, np.ndarray] = {}
        for batch in batches:
            numbers, key, level = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            key = key.view(np.uint64)
            for number in np.unique(numbers).tolist():
                bits = slices.setdefault(number, np.zeros(slice_bytes, np.uint8))
                own, top = key[numbers == number], level[numbers == number]
                for n in range(1, int(top.max()) + 1):
                    at = _bits(own[top >= n], n, slice_bytes).ravel()
                    np.bitwise_or.at(bits, at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))
        yield pa.RecordBatch.from_arrays([pa.array(slices, pa.int32()),
                                          pa.array([b.tobytes() for b in slices.values()], pa.binary())],
                                         ["slice", "bits"])

    rows = keys.select(F.shiftrightunsigned("key", 64 - SLICE_BITS).cast("int").alias("slice"), "key",
                       F.col("level").cast("int")).repartition(
        max(1, min(1 << SLICE_BITS, size // TASK_BYTES)), "slice")
    table = np.zeros((1 << SLICE_BITS, slice_bytes), np.uint8)
    # all slices are filled at once; reading them back takes few jobs, each with a bounded part of the whole
    filled = saved(rows.mapInArrow(fill, "slice int, bits binary"), "filter-slices")
    for row in filled.coalesce(FETCHES).toLocalIterator():
        table[row.slice] = np.frombuffer(row.bits, np.uint8)
    return table


def levels(table: np.ndarray, keys: np.ndarray, most: int = 64) -> np.ndarray:
    """Each key's level. Never too low; too high only by a false positive."""
    found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
    start = (keys >> np.uint64(64 - SLICE_BITS)) * np.uint64(table.shape[1])
    flat = table.reshape(-1)
    for level in range(1, most + 1):
        at = _bits(keys[left], level, table.shape[1])
        hit = np.ones(len(left), bool)
        for row in at:
            hit &= (flat[start[left] + (row >> np.uint64(3))] >> (row & np.uint64(7)).astype(np.uint8) & 1) > 0
        left = left[hit]
        if not len(left):
            break
        found[left] = level
    return found
