"""Arithmetic on whole Arrow text batches: word bounds, word hashes, shingles, byte hashes.

Texts of a batch are handled as one byte array in slices of about a megabyte, so a
task's memory does not grow with its partition. Hashes are polynomial prefix hashes
modulo 2**64 over random byte values: any substring's hash is one subtraction and one
multiplication. All values are fixed by constants, so every worker and rerun agrees.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The six characters that part words: space, tab, line feed, vertical tab, form feed, return.
SPACES = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 20
#: For work that gives something for each text: more text at once would only take more memory.
SMALL_CHUNK_BYTES = 1 << 18

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SPACES)] = True
#: All ASCII characters but letters and digits.
NOT_LETTERS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them may pick buckets."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(29))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
_BYTE_VALUE_LOWER = _BYTE_VALUE[_LOWER]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse."""
    if len(_powers[0]) < n:
        size = max(n, SMALL_CHUNK_BYTES) * 5 // 4
        for i, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.cumprod(steps)
    return _powers[0][:n], _powers[1][:n]


def prefix_hashes(values: np.ndarray) -> np.ndarray:
    """``h`` with hash(values[i:j]) = (h[j] - h[i]) * base**-i."""
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(len(values))[0], out=out[1:])
    return out


def byte_prefix_hashes(data: np.ndarray) -> np.ndarray:
    return prefix_hashes(_BYTE_VALUE[data])


def substring_hashes(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return mix((prefix[end] - prefix[start]) * powers(len(prefix))[1][start])


def binary_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and 64-bit offsets of a string or binary column; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, pa.scalar("" if pa.types.is_string(column.type) or
                                                pa.types.is_large_string(column.type) else b"",
                                                column.type))
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data or b"", np.uint8), offsets


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Rows ``i:j`` at a time: (i, j, their bytes, offsets of the texts in these bytes).

    A slice holds ``size`` bytes, or one text that is longer.
    """
    if not len(column):
        return
    data, offsets = binary_column(column)
    i, n = 0, len(column)
    while i < n:
        j = int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1
        j = min(n, max(i + 1, j))
        yield i, j, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def words(data: np.ndarray, offsets: np.ndarray,
          parting: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words in ``data``, and each text's range of word numbers.

    ``parting`` tells for each byte value whether it parts words.
    """
    solid = ~parting[data]
    bounds = np.ones(len(data) + 1, bool)
    bounds[1:-1] = solid[1:] != solid[:-1]
    bounds[offsets] = True
    starts = np.flatnonzero(solid & bounds[:-1])
    ends = np.flatnonzero(solid & bounds[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray,
                parting: np.ndarray = _IS_SPACE,
                stems: tuple[int, ...] = ()) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words, A-Z lower-cased, and each text's range of word numbers.

    With ``stems``, one row per word: its hash and those of its first so many bytes.
    """
    starts, ends, ranges = words(data, offsets, parting)
    prefix = prefix_hashes(_BYTE_VALUE_LOWER[data])
    whole = substring_hashes(prefix, starts, ends)
    if not stems:
        return whole, ranges
    parts = [substring_hashes(prefix, starts, np.minimum(ends, starts + n)) for n in stems]
    return np.stack([whole, *parts], 1), ranges


def word_shingles(hashes: np.ndarray, ranges: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``size`` words.

    A text with fewer words yields its whole word sequence as one shingle, and one
    without words yields none.
    """
    n = len(hashes)
    runs = np.zeros(n, np.uint64)
    for k in range(size):
        runs[:n - k] += hashes[k:] * np.uint64(pow(_BASE, size - k, 1 << 64))
    runs = mix(runs)
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist(), strict=True):
        if b - a >= size:
            yield np.unique(runs[a:b - size + 1])
        elif b > a:
            short = 0
            for h in hashes[a:b].tolist():
                short = ((short + h + 1) * _BASE) & _MASK
            yield mix(np.array([short ^ (b - a)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)


def distinct_per_text(hashes: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashes, laid end to end, and where the texts start in them."""
    texts = np.repeat(np.arange(len(ranges) - 1), np.diff(ranges))
    order = np.lexsort((hashes, texts))
    hashes, texts = hashes[order], texts[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (texts[1:] != texts[:-1])
    return hashes[new], np.searchsorted(texts[new], np.arange(len(ranges)))


def grouped_sums(keys: np.ndarray, values: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys and the sum of their values (or their counts)."""
    if values is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else []
    return (keys[first], np.add.reduceat(values, first)) if len(keys) else (keys, values)
