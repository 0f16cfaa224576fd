"""Finds stretches of text that repeat the same words over and over, and cuts them to one round.

A run is a stretch of words with a smallest period ``q`` (words ``q`` apart are
the same) that no neighbouring word extends.  Its first suffix and the one ``q``
words later agree until the run ends, differ in the word after it and differ in
the word before it.  So runs are maximal pairs, found in the tree of common
prefixes of the text's suffixes, built from the deepest prefix up.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.words import hash_runs, mix, slices

#: The least words of a run, and how often it holds its period at least.
SHORTEST, ROUNDS = 6, 4
#: In a run this many words at least are the same as those one period later.
SHARED = min(max(SHORTEST, ROUNDS * q) - q for q in range(1, SHORTEST + 1))
#: Bytes of text whose words are compared together.
SLICE_BYTES = 1_000_000

Run = tuple[int, int, int]  # start, length, period


def _candidates(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and piece numbers of words in pieces of text that may hold a run.

    Wherever a run is, ``SHARED`` consecutive words occur again in the same piece.
    Pieces are cut where that is not so, until this leaves nothing out any more;
    runs are never cut.
    """
    places, pieces = np.arange(len(words)), texts
    while len(places) >= SHARED:
        grams = hash_runs(words[places].astype(np.uint64), SHARED)
        first, last = pieces[: len(grams)], pieces[SHARED - 1 :]
        keyed = mix(grams + mix(first.astype(np.uint64)))
        again = pd.Series(keyed).duplicated(keep=False).to_numpy() & (first == last)
        covered = np.zeros(len(places), dtype=bool)
        for k in range(SHARED):
            covered[k : k + len(again)] |= again
        starts = covered.copy()
        starts[1:] &= ~covered[:-1] | (pieces[1:] != pieces[:-1])
        shrunk = covered.mean() < 0.95
        places, pieces = places[covered], np.cumsum(starts)[covered]
        if not shrunk:
            return places, pieces
    return places[:0], pieces[:0]


def _sort_suffixes(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all suffixes, and how many letters each shares with the one before it (the first: 0)."""
    n, width = len(letters), 1
    ranks = [np.unique(letters, return_inverse=True)[1]]
    while ranks[-1].max() + 1 < n:
        rank = ranks[-1]
        following = np.zeros(n, dtype=np.int64)
        following[: n - width] = rank[width:] + 1
        ranks.append(np.unique(rank * (n + 1) + following, return_inverse=True)[1])
        width *= 2
    order = np.argsort(ranks[-1])
    left, right = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n, dtype=np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        rank = np.append(ranks[level], -1)
        same = np.flatnonzero((rank[np.minimum(left, n)] == rank[np.minimum(right, n)]) & (left < n) & (right < n))
        shared[same + 1] += 1 << level
        left[same] += 1 << level
        right[same] += 1 << level
    return order, shared


def _merge(one: list[int], other: list[int], depth: int, before: list[int], runs: dict[tuple[int, int], int]) -> list[int]:
    """Join the places of two children of a node at ``depth`` and note the runs between them.

    Places are classed by the word before them; only places of different classes
    form a maximal pair.  Of the places after a run's first one, the next is one
    period away, so each place is paired with its neighbours only.
    """
    if len(one) < len(other):
        one, other = other, one
    reach = depth // (ROUNDS - 1)
    for place in other:
        k = bisect_left(one, place)
        for near in one[max(k - 1, 0) : k + 1]:
            start, period = min(near, place), abs(near - place)
            if period <= reach and before[near] != before[place] and depth + period >= SHORTEST:
                key = start, start + period + depth
                runs[key] = min(period, runs.get(key, period))
    if len(other) * 8 > len(one):
        return sorted(one + other)
    for place in other:
        insort(one, place)
    return one


def find_runs(letters: np.ndarray, before: list[int]) -> dict[tuple[int, int], int]:
    """The smallest period of each run by its first place and the one after its last.

    ``before`` is the letter ahead of each place; where a piece starts it occurs nowhere else.
    """
    runs: dict[tuple[int, int], int] = {}
    if not len(letters):
        return runs
    order, shared = _sort_suffixes(letters)
    open_nodes: list[tuple[int, list[int]]] = []
    child: list[int] = []
    for place, depth in zip([*order.tolist(), -1], [*shared.tolist(), 0], strict=True):
        while open_nodes and open_nodes[-1][0] > depth:
            above, places = open_nodes.pop()
            child = _merge(places, child, above, before, runs)
        if depth >= SHARED:
            if open_nodes and open_nodes[-1][0] == depth:
                child = _merge(open_nodes.pop()[1], child, depth, before, runs)
            open_nodes.append((depth, child))
        child = [place]
    return runs


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The runs of each text, given as its words, by start and period."""
    found: list[list[Run]] = [[] for _ in texts]
    sizes = np.array([len(words) for words in texts], dtype=np.int64)
    if not sizes.sum():
        return found
    number = {word: n for n, word in enumerate(set().union(*texts))}
    words = np.fromiter((number[word] for text in texts for word in text), np.int64, sizes.sum())
    starts = np.cumsum(sizes) - sizes
    places, pieces = _candidates(words, np.repeat(np.arange(len(texts)), sizes))
    # A letter is a word of one piece, so no prefix is shared between pieces.
    letters = pieces * len(number) + words[places]
    before = np.empty_like(letters)
    before[1:] = letters[:-1]
    edges = np.flatnonzero(np.diff(pieces, prepend=-1))
    before[edges] = -1 - edges
    for (first, end), period in sorted(find_runs(letters, before.tolist()).items()):
        text = int(np.searchsorted(starts, places[first], side="right")) - 1
        found[text].append((int(places[first] - starts[text]), end - first, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that any run holds after its first round, joined by one space."""
    if not runs:
        return b" ".join(words)
    stays = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    return b" ".join([words[k] for k in np.flatnonzero(stays)])


def collapse_repetitions(documents: DataFrame) -> DataFrame:
    """Find all runs in the whole text of each document, and the text without their repetitions.

    Words are what ASCII white space parts.  Runs have ``SHORTEST`` words at least
    and hold their period ``ROUNDS`` times or more.  Returns ``doc_id``, ``runs``
    (structs of ``start``, the number of the first word from 0, ``length`` and
    ``period``, by start and period) and ``text``, the words that stay joined by
    one space.  A null text counts as empty and has no runs.  Repeated rows are
    judged one by one; other columns are ignored.
    """
    rows = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, column = batch.column(0), batch.column(1)
            for first, last, data, offsets in slices(column, SLICE_BYTES):
                raw = data.tobytes()
                texts = [raw[a:b].split() for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
                runs = runs_of_texts(texts)
                kept = pa.array(map(collapse, texts, runs), pa.binary()).cast(pa.string())
                told = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, last - first), pa.array(told, run_type), kept], names=["doc_id", "runs", "text"]
                )

    return rows.mapInArrow(
        judge, f"doc_id {id_type}, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"
    )
