"""Texts as flat byte arrays: chunks of a column, word spans and span hashes.

The operators that look at every word of every text work on these arrays
inside Spark tasks. A batch is cut into chunks of whole texts, so memory stays
bounded by the chunk size or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BASE = np.uint64(0x5851F42D4C957F2D)
_BASE_INVERSE = np.uint64(pow(0x5851F42D4C957F2D, -1, 1 << 64))

# The white space that separates words: space, tab, newlines, form feed.
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))
_FOLDED_BYTE_VALUES = _BYTE_VALUES[_LOWER]


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_power_cache = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse; only chunk-sized tables are kept."""
    if n > len(_power_cache[0]):
        size = max(n, CHUNK_BYTES + 1)
        tables = [_powers(_BASE, size), _powers(_BASE_INVERSE, size)]
        if size > 4 * CHUNK_BYTES:
            return tables[0], tables[1]
        _power_cache[:] = tables
    return _power_cache[0], _power_cache[1]


def text_chunks(
    column: pa.Array | pa.ChunkedArray, most: int = CHUNK_BYTES
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of whole texts of about ``most`` bytes.

    A NULL counts as the empty text. ``offsets`` has one entry more than the
    run has texts and starts at 0.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that stay within one text: starts, ends, and first run per text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[1:-1] = inside[1:] != inside[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    if len(inside) == 0:
        return cuts[:0], cuts[:0], np.zeros(len(offsets), np.int64)
    keep = inside[cuts[:-1]]
    starts, ends = cuts[:-1][keep], cuts[1:][keep]
    return starts, ends, np.searchsorted(starts, offsets)


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space: starts, ends, and the first word of each text."""
    return runs(~WHITE_SPACE[data], offsets)


def span_hashes(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """64-bit hashes of spans of ``values``; equal spans have equal hashes.

    A running polynomial sum gives every span's hash from two of its entries.
    """
    powers, inverse = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def word_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold_case: bool = True
) -> np.ndarray:
    """Hashes of the words; with ``fold_case``, A-Z count as a-z."""
    return span_hashes((_FOLDED_BYTE_VALUES if fold_case else _BYTE_VALUES)[data], starts, ends)


def gram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` consecutive words; entry i covers words i to i + n - 1."""
    size = max(len(hashes) - n + 1, 0)
    out = np.zeros(size, np.uint64)
    for k in range(n):
        out = out * np.uint64(_MULTIPLIER) + hashes[k : k + size]
    return mix(out)
