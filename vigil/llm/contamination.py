"""Finds benchmark text inside training documents with suffix arrays.

Every slice of the documents is a shard.  Its suffix array orders the word
positions at which a benchmark window can begin; each benchmark suffix is
binary-searched in it, and neighbouring matches join into the longest verbatim
match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import hash_words, slices

WINDOW = 13
BLOCK_ITEMS = 20_000
MATCH = "array<struct<item_id:string,item_word:int,doc_word:int,n_words:int>>"


class _Suffixes:
    """The windows of a block of benchmark items, distinct and sorted as keys."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.window = window
        keys, owners = [], []
        column = pa.array([text for _, text in items], pa.large_string())
        for first, last, data, offsets in slices(column):
            words, bounds = hash_words(data, offsets)
            for k in range(last - first):
                own = words[bounds[k] : bounds[k + 1]]
                size = min(window, len(own))
                for at in range(len(own) - size + 1 if size else 0):
                    keys.append(own[at : at + size].astype(">u8").tobytes())
                    owners.append((first + k, at))
        order = sorted(range(len(keys)), key=keys.__getitem__)
        self.names = [str(name) for name, _ in items]
        self.keys: list[bytes] = []
        self.starts = [0]
        self.item = np.array([owners[k][0] for k in order], dtype=np.int64)
        self.at = np.array([owners[k][1] for k in order], dtype=np.int64)
        for n, k in enumerate(order):
            if not self.keys or self.keys[-1] != keys[k]:
                if self.keys:
                    self.starts.append(n)
                self.keys.append(keys[k])
        self.starts.append(len(order))
        width = window * 8
        self.low = np.array([key.ljust(width, b"\0") for key in self.keys], dtype=f"V{width}")
        self.high = np.array([key.ljust(width, b"\xff") for key in self.keys], dtype=f"V{width}")
        self.size = np.array([len(key) // 8 for key in self.keys], dtype=np.int64)
        first = np.frombuffer(b"".join(key[:8] for key in self.keys), dtype=">u8").astype(np.uint64)
        self.first = np.unique(first)
        self.mark = np.zeros(1 << 20, dtype=bool)
        self.mark[(self.first >> np.uint64(44)).astype(np.int64)] = True
        pairs = [key[:16] for key in self.keys if len(key) > 8]
        seconds = np.frombuffer(b"".join(pairs), dtype=">u8").astype(np.uint64).reshape(-1, 2)
        self.pair = np.zeros(1 << 20, dtype=bool)
        self.pair[_pair(seconds[:, 0], seconds[:, 1])] = True
        self.single = np.unique(first[self.size == 1])


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a * np.uint64(3) + b) >> np.uint64(44)).astype(np.int64)


def _bytes_order(keys: np.ndarray) -> np.ndarray:
    """View fixed-width keys as text so that numpy compares their bytes in order."""
    return keys.view(f"S{keys.dtype.itemsize}")


def _search(words: np.ndarray, bounds: np.ndarray, tests: _Suffixes) -> tuple[np.ndarray, np.ndarray]:
    """``(window, word position)`` of every window found in a shard."""
    none = np.zeros(0, np.int64)
    if not len(words) or not tests.keys:
        return none, none
    following = np.append(words[1:], np.uint64(0))
    can_begin = tests.mark[(words >> np.uint64(44)).astype(np.int64)]
    if len(tests.single):
        can_begin &= tests.pair[_pair(words, following)] | np.isin(words, tests.single)
    else:
        can_begin &= tests.pair[_pair(words, following)]
    begin = np.flatnonzero(can_begin)
    if not len(begin):
        return none, none
    end = bounds[np.searchsorted(bounds, begin, side="right")]
    # A suffix ends with its text: what lies beyond is filled with zeros, which sort first.
    at = begin[:, None] + np.arange(tests.window)
    matrix = np.where(at < end[:, None], words[np.minimum(at, len(words) - 1)], np.uint64(0)).astype(">u8")
    suffixes = _bytes_order(np.ascontiguousarray(matrix).view(f"V{tests.window * 8}").ravel())
    order = np.argsort(suffixes, kind="stable")
    ranked = suffixes[order]
    low = np.searchsorted(ranked, _bytes_order(tests.low), side="left")
    high = np.searchsorted(ranked, _bytes_order(tests.high), side="right")
    count = high - low
    window = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(window)) - np.repeat(np.cumsum(count) - count, count)
    position = begin[order[np.repeat(low, count) + within]]
    inside = position + tests.size[window] <= bounds[np.searchsorted(bounds, position, side="right")]
    return window[inside], position[inside]


def _longest(window: np.ndarray, position: np.ndarray, tests: _Suffixes) -> list[tuple[int, int, int, int]]:
    """Join matches of one text that continue each other into the longest verbatim ones."""
    open_, found = {}, []
    for w, p in sorted(zip(window.tolist(), position.tolist(), strict=True), key=lambda x: x[1]):
        size = int(tests.size[w])
        for n in range(tests.starts[w], tests.starts[w + 1]):
            item, at = int(tests.item[n]), int(tests.at[n])
            match = open_.get((item, p - at))
            if match and match[2] + match[3] >= p + size - 1:
                match[3] = p + size - match[2]
            else:
                match = [item, at, p, size]
                open_[item, p - at] = match
                found.append(match)
    return [tuple(match) for match in found]


def _searcher(tests: _Suffixes, text_at: int, drop_text: bool):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words = np.zeros(batch.num_rows, np.int64)
            matches = batch.column(batch.num_columns - 1).to_pylist()
            for first, last, data, offsets in slices(batch.column(text_at)):
                words, bounds = hash_words(data, offsets)
                n_words[first:last] = np.diff(bounds)
                window, position = _search(words, bounds, tests)
                text = np.searchsorted(bounds, position, side="right") - 1
                order = np.argsort(text, kind="stable")
                cuts = np.flatnonzero(np.diff(text[order])) + 1
                for part in np.split(order, cuts) if len(order) else ():
                    k = int(text[part[0]])
                    matches[first + k] += [
                        {"item_id": tests.names[i], "item_word": a, "doc_word": p, "n_words": n}
                        for i, a, p, n in _longest(window[part], position[part] - bounds[k], tests)
                    ]
            columns = [*batch.columns[:-2], pa.array(n_words), pa.array(matches, batch.schema[-1].type)]
            found = pa.RecordBatch.from_arrays(columns, schema=batch.schema)
            yield found.select([n for n in range(found.num_columns) if n != text_at]) if drop_text else found

    return search


def find_matches(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = True
) -> DataFrame:
    """Add ``n_words`` and ``matches`` to each document.

    ``matches`` lists the longest verbatim matches of at least ``window`` words
    with a benchmark item: item, first word in the item, first word in the
    document and number of words.  An item of fewer words must occur whole.
    Null and empty texts have no words; of repeated items each row matches.
    Columns of these two names are replaced, others pass through; ``text``
    does so only with ``keep_text``.

    The benchmark goes to the tasks in blocks of ``BLOCK_ITEMS`` items, one pass
    over a partition each, so a task never holds more than one block's keys.
    """
    found = documents.drop("n_words", "matches")
    text_at = found.columns.index("text")
    found = found.withColumns({"n_words": F.lit(0).cast("bigint"), "matches": F.array().cast(MATCH)})
    rows = benchmark.where("text is not null").select(F.col("item_id").cast("string"), "text")
    blocks: list[list[tuple[str, str]]] = [[]]
    for name, text in rows.toLocalIterator():
        if len(blocks[-1]) == BLOCK_ITEMS:
            blocks.append([])
        blocks[-1].append((name or "", text))
    for n, block in enumerate(blocks, 1):
        drop = n == len(blocks) and not keep_text
        schema = found.drop("text").schema if drop else found.schema
        found = found.mapInArrow(_searcher(_Suffixes(block, window), text_at, drop), schema)
    return found


#: Words of a document inside any of its matches, each counted once.
_HIT_WORDS = """aggregate(
    array_sort(transform(matches, m -> struct(m.doc_word as first, m.doc_word + m.n_words as after))),
    struct(0L as total, 0 as reach),
    (sum, m) -> struct(
        sum.total + greatest(0, m.after - greatest(m.first, sum.reach)) as total,
        greatest(sum.reach, m.after) as reach),
    sum -> sum.total)"""
_ITEMS = "array_sort(array_distinct(matches.item_id))"


def judge_documents(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, keep_text: bool = True
) -> DataFrame:
    """Count each document's words inside benchmark matches and flag contaminated ones.

    Adds to :func:`find_matches` the columns ``n_hit`` (words inside any match,
    each counted once), ``n_items``, ``items_sha256`` (of the item ids, sorted
    as text and joined by commas) and ``contaminated``: at least a twentieth of
    the words is hit.  Columns of these names are replaced.
    """
    found = find_matches(documents, benchmark, window, keep_text)
    return found.withColumns(
        {
            "n_hit": F.expr(_HIT_WORDS),
            "n_items": F.expr(f"size({_ITEMS})").cast("bigint"),
            "items_sha256": F.expr(f"sha2(array_join({_ITEMS}, ','), 256)"),
        }
    ).withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Keep the documents that are not contaminated, with all their own columns."""
    own = documents.select(F.struct("*").alias("document"), "text")
    judged = judge_documents(own, benchmark, window, keep_text=False)
    return judged.where("not contaminated").select("document.*")
