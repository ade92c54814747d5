"""Whole texts as byte arrays: the UTF-8 bytes of an Arrow column, and hashes of its words.

Everything works on slices of a few megabytes, so memory follows the longest text and not
the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of unsigned 64-bit numbers."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    """base**0 .. base**(count-1) modulo 2**64."""
    out = np.full(max(count, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows of at most ``limit`` bytes, or one longer row. Null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, len(column))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def word_hashes(data: np.ndarray, offsets: np.ndarray, read_as: np.ndarray = _LOWER) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all rows in order, and where each row's words start (rows + 1 numbers).

    Words are runs of bytes other than ASCII white space, after each byte is read as ``read_as`` has it (by default, A-Z as a-z).
    """
    data = read_as[data]
    inside = ~_SPACE[data]
    starts_here = inside.copy()
    starts_here[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts_here[heads] = inside[heads]
    starts = np.flatnonzero(starts_here)
    rows = np.searchsorted(starts, offsets)
    if len(starts) == 0:
        return np.zeros(0, dtype=np.uint64), rows
    lengths = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, lengths)
    values = _BYTE_VALUE[data[starts[0] :]] * powers(int(lengths.max()))[place]
    values[~inside[starts[0] :]] = 0
    return mix(np.add.reduceat(values, starts - starts[0])), rows


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """Per row, the sorted distinct hashes of its runs of ``size`` words.

    A row with fewer words has its whole word sequence as its one shingle; one without words has none.
    """
    words, rows = word_hashes(data, offsets)
    spread = powers(size + 1, _U(0xD6E8FEB86659FD93))
    padded = np.concatenate([words, np.zeros(size, dtype=np.uint64)])
    runs = np.zeros(len(words), dtype=np.uint64)
    for k in range(size):
        runs += padded[k : k + len(words)] * spread[k + 1]
    runs = mix(runs)
    sets = []
    for a, b in zip(rows[:-1].tolist(), rows[1:].tolist(), strict=True):
        if b - a >= size:
            sets.append(np.unique(runs[a : b - size + 1]))
        elif b > a:
            sets.append(mix((words[a:b] * spread[1 : b - a + 1]).sum(dtype=np.uint64, keepdims=True) + _U(b - a)))
        else:
            sets.append(runs[:0])
    return sets
