"""Words of whole Arrow text columns as 64-bit hashes, without a Python object per word.

A word is a run of characters other than ASCII punctuation, white space and
control characters, with A-Z lower-cased; every non-ASCII character belongs to
a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
SLICE_TEXTS = 50_000
_BASE = 0x9E3779B97F4A7C17  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _fold_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    letters = np.arange(ord("A"), ord("Z") + 1)
    table[letters] += 32
    keep = np.zeros(256, dtype=bool)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        keep[first : last + 1] = True
    table[~keep] = 0
    return table


_FOLD = _fold_table()
_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


@lru_cache(maxsize=2)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(length, _BASE, dtype=np.uint64)
    down = np.full(length, _INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of whole texts of about ``limit`` bytes and ``SLICE_TEXTS`` texts at most.

    Yields ``(first row, row after the last, bytes, offsets)``.  Nulls count as
    empty; a text longer than ``limit`` forms a run of its own.
    """
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), first + SLICE_TEXTS, len(column))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, in order, and each text's first word as offsets."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    folded = _FOLD[data]
    inside = folded != 0
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    starts[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    size = 1 << int(len(data) - 1).bit_length()
    up, down = _powers(max(size, 1 << 21))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUE[folded] * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return hashes, np.searchsorted(starts, offsets)


def hash_runs(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by its first word."""
    if len(words) < length:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(words) - length + 1, dtype=np.uint64)
    for k in range(length):
        total = mix(total + words[k : k + len(total)])
    return total


def shingles(words: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """``(text, hash)`` of every run of ``length`` words inside one text.

    A text of fewer words, but not none, has one shorter run.
    """
    counts = np.diff(bounds)
    text = np.repeat(np.arange(len(counts)), counts)
    runs = hash_runs(words, length)
    whole = text[: len(runs)] == text[length - 1 : length - 1 + len(runs)]
    texts, hashes = [text[: len(runs)][whole]], [runs[whole]]
    for short in range(1, length):
        found = np.flatnonzero(counts == short)
        if len(found):
            total = np.zeros(len(found), dtype=np.uint64)
            for k in range(short):
                total = mix(total + words[bounds[found] + k])
            texts.append(found)
            hashes.append(mix(total + np.uint64(short)))
    return np.concatenate(texts), np.concatenate(hashes)
