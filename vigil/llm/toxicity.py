"""Toxic documents found by a lexicon that also catches misspelt terms.

The lexicon is learned from labelled documents: word beginnings that toxic ones
hold much more often than clean ones.  A Levenshtein automaton runs over the trie of its terms, so a word
is compared with all terms at once.  Each hit is weighed by how well its term
and number of edits tell toxic from clean, and by its context: a term inside
quotation marks counts less than one aimed at the reader.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.labelled import fit_logistic, labelled_texts, sigmoid
from vigil.session import work_dir

MAX_EDITS = 1
MIN_TERM = 4  # bytes
MAX_TERM = 24  # bytes
WINDOW = 60  # bytes on each side of a hit that are looked at for quotation marks
QUOTED = 0.3
MISSPELT = 0.7  # of a term's weight, for each edit
LEAST_WEIGHT = 2.0
KNOWN_WORDS = 400_000

#: ASCII letters in lower case, digits and all other bytes of words; the rest are gaps.
_WORDS = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)
_OPENING = re.compile('(?:["“„«‹]|(?<![^\\s(])\')[^"“”„«»‹›\\n]*$'.encode())
_CLOSING = re.compile('^[^"“„«»‹›\\n]*?(?:["”“»›]|\'(?!\\w))'.encode())


#: Punctuation and spaces beyond ASCII: U+00A0-U+00BF and U+2000-U+203F.
_WIDE_GAPS = re.compile(rb"\xc2[\xa0-\xbf]|\xe2\x80[\x80-\xbf]")


def _spaced(text: bytes) -> bytes:
    """The text in lower case with a space for each byte between words."""
    if b"\xc2" in text or b"\xe2\x80" in text:
        text = _WIDE_GAPS.sub(lambda gap: b" " * len(gap[0]), text)
    return text.translate(_WORDS)


def words_of(text: bytes) -> list[bytes]:
    return _spaced(text).split()


class TermAutomaton:
    """Finds the term that a word begins with, up to ``edits`` insertions, deletions or substitutions.

    States are sets of (trie node, edits used).  They are made when a word first
    needs them and kept, so most words end after a few look-ups.
    """

    def __init__(self, terms: list[bytes], edits: int = MAX_EDITS):
        self.edits = edits
        self._children: list[dict[int, int]] = [{}]
        self._term: list[int | None] = [None]
        for number, term in enumerate(terms):
            node = 0
            for byte in term:
                if byte not in self._children[node]:
                    self._children[node][byte] = len(self._children)
                    self._children.append({})
                    self._term.append(None)
                node = self._children[node][byte]
            self._term[node] = number
        self._sets: list[dict[int, int]] = []
        self._numbers: dict[frozenset, int] = {}
        self._next: list[dict[int, int]] = []
        self._found: list[tuple[int, int] | None] = []
        self._start = self._state({0: 0})

    def _state(self, nodes: dict[int, int]) -> int:
        """The number of a state, with all nodes that missing letters lead to."""
        todo = list(nodes)
        while todo:
            node = todo.pop()
            used = nodes[node] + 1
            for child in self._children[node].values() if used <= self.edits else ():
                if used < nodes.get(child, self.edits + 1):
                    nodes[child] = used
                    todo.append(child)
        key = frozenset(nodes.items())
        if key not in self._numbers:
            self._numbers[key] = len(self._sets)
            self._sets.append(nodes)
            self._next.append({})
            ends = [(used, self._term[node]) for node, used in nodes.items() if self._term[node] is not None]
            self._found.append(min(ends) if ends else None)
        return self._numbers[key]

    def _step(self, state: int, byte: int) -> int:
        after: dict[int, int] = {}
        for node, used in self._sets[state].items():
            moves = [(child, used + (letter != byte)) for letter, child in self._children[node].items()]
            for target, cost in [*moves, (node, used + 1)]:
                if cost <= self.edits and cost < after.get(target, self.edits + 1):
                    after[target] = cost
        self._next[state][byte] = found = self._state(after) if after else -1
        return found

    def find(self, word: bytes) -> tuple[int, int] | None:
        """``(edits, term)`` with the fewest edits, or None."""
        state, best = self._start, None
        for byte in word:
            following = self._next[state].get(byte)
            state = self._step(state, byte) if following is None else following
            if state < 0:
                break
            found = self._found[state]
            if found and (best is None or found < best):
                best = found
                if not found[0]:
                    break
        return best


def _beginnings(words: Counter[bytes]) -> Iterator[tuple[bytes, int]]:
    return ((word[:size], n) for word, n in words.items() for size in range(MIN_TERM, min(len(word), MAX_TERM) + 1))


def _weight(in_bad: int, in_clean: int, bad: int, clean: int) -> float:
    """How much more often toxic texts hold something than clean ones, as a logarithm."""
    return log((in_bad + 0.5) / (bad + 1)) - log((in_clean + 0.5) / (clean + 1))


class WordCounts:
    """In how many clean and toxic texts each word occurs, and which words it follows in toxic ones."""

    def __init__(self):
        self.holders: tuple[Counter[bytes], Counter[bytes]] = Counter(), Counter()
        self.contexts: set[tuple[bytes, bytes]] = set()

    def add(self, text: bytes, bad: int) -> None:
        words = words_of(text)
        self.holders[bad].update(set(words))
        if bad:
            self.contexts.update(zip(words, [b"", *words], strict=False))


def _surprising(
    starts: Iterable[tuple[bytes, int, int, int]], bad: int, clean: int, candidates: int
) -> Iterator[tuple[float, bytes]]:
    """Word beginnings that toxic texts hold so much more often than clean ones that chance can't explain it.

    Each comes with the toxic texts, different words before it and clean texts.
    It counts in as many toxic texts as it follows different words at most,
    so that copies of one toxic text don't turn its harmless words into terms.
    """
    share = min(max(bad / max(1, bad + clean), 1e-3), 0.5)
    least = log(max(1, candidates) / 0.01)
    for start, n, varied, m in starts:
        n = min(n, varied)
        if n >= 3 and _weight(n, m, bad, clean) > LEAST_WEIGHT:
            # Chernoff's bound on the chance of so many toxic texts among the n + m.
            surprise = n * log(n / (n + m) / share) + (m and m * log(m / (n + m) / (1 - share)))
            if n > share * (n + m) and surprise >= least:
                yield surprise, start


def _apart(found: Iterable[tuple[float, bytes]]) -> list[bytes]:
    """The most surprising beginnings of which none begins another."""
    terms: dict[bytes, None] = {}
    begun: set[bytes] = set()
    for _, start in sorted(found, key=lambda f: (-f[0], -len(f[1]), f[1])):
        beginnings = [start[:size] for size in range(MIN_TERM, len(start) + 1)]
        if start not in begun and not any(b in terms for b in beginnings):
            terms[start] = None
            begun.update(beginnings)
    return list(terms)


def learn_terms(texts: list[bytes], toxic: np.ndarray) -> list[bytes]:
    """The lexicon of texts in memory."""
    words = WordCounts()
    for text, bad in zip(texts, toxic.tolist(), strict=True):
        words.add(text, bad)
    in_bad, varied, in_clean = Counter(), Counter(), Counter()
    for counts, found in ((words.holders[1], in_bad), (Counter(w for w, _ in words.contexts), varied), (words.holders[0], in_clean)):
        for start, n in _beginnings(counts):
            found[start] += n
    bad = int(toxic.sum())
    starts = ((start, n, varied[start], in_clean[start]) for start, n in in_bad.items())
    return _apart(_surprising(starts, bad, len(toxic) - bad, len(in_bad)))


@dataclass
class ToxicityModel:
    """Terms, the weight of each with its number of edits, and the scale of scores."""

    terms: list[bytes]
    weights: dict[tuple[int, int], float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = -3.0

    def __post_init__(self):
        self._automaton = TermAutomaton(self.terms)
        self._harmless: set[bytes] = set()

    def __getstate__(self):
        return self.terms, self.weights, self.slope, self.offset

    def __setstate__(self, state):
        self.terms, self.weights, self.slope, self.offset = state
        self.__post_init__()

    def hits(self, text: bytes) -> dict[bytes, tuple[int, int]]:
        """The distinct words of a text that resemble a term."""
        unknown = set(words_of(text)) - self._harmless
        found = {word: hit for word in unknown if (hit := self._automaton.find(word))}
        if len(self._harmless) > KNOWN_WORDS:
            self._harmless.clear()
        self._harmless |= unknown - found.keys()
        return found

    def evidence(self, text: bytes) -> float:
        """The weights of the terms found, less those that are only quoted."""
        total = 0.0
        weighed = {word: w for word, (edits, term) in self.hits(text).items() if (w := self.weights.get((edits, term)))}
        if weighed:
            lower = _spaced(text)
            for word, weight in weighed.items():
                total += weight * max(
                    QUOTED if _quoted(text, m.start(), m.end()) else 1.0
                    for m in re.finditer(rb"(?<![^ ])" + re.escape(word) + rb"(?![^ ])", lower)
                )
        return total

    def scores(self, texts: list[bytes]) -> np.ndarray:
        return sigmoid(self.slope * np.array([min(self.evidence(t), 50.0) for t in texts]) + self.offset)


def _quoted(text: bytes, start: int, end: int) -> bool:
    before, after = text[max(0, start - WINDOW) : start], text[end : end + WINDOW]
    return bool(_OPENING.search(before) and _CLOSING.search(after))


#: How many clean and toxic texts have each of the numbers that a function finds in a text.
CountTexts = Callable[[Callable[[bytes], Iterable[int]]], dict[int, list[int]]]


def fit_toxicity(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Learn terms, weights and scale from texts in memory.  Without examples of both kinds nothing is toxic."""

    def count(numbers: Callable[[bytes], Iterable[int]]) -> dict[int, list[int]]:
        return _count_numbers(zip(texts, toxic.tolist(), strict=True), numbers)

    bad = int(toxic.sum())
    return _fit(learn_terms(texts, toxic), bad, len(toxic) - bad, count)


def _count_numbers(
    texts: Iterable[tuple[bytes, int]], numbers: Callable[[bytes], Iterable[int]]
) -> dict[int, list[int]]:
    counts: dict[int, list[int]] = {}
    for text, bad in texts:
        for number in numbers(text):
            counts.setdefault(number, [0, 0])[bad] += 1
    return counts


def _fit(terms: list[bytes], bad: int, clean: int, count: CountTexts) -> ToxicityModel:
    model = ToxicityModel(terms)
    if not terms:
        return model
    found = count(lambda text: {term * (MAX_EDITS + 1) + edits for edits, term in model.hits(text).values()})
    counts = {divmod(number, MAX_EDITS + 1)[::-1]: n for number, n in found.items()}
    for hit, (in_clean, in_bad) in counts.items():
        weight = _weight(in_bad, in_clean, bad, clean)
        if weight > LEAST_WEIGHT:
            model.weights[hit] = weight
    # Nothing speaks against misspellings that no example holds.
    for term in range(len(terms)):
        for edits in range(1, MAX_EDITS + 1):
            if (edits, term) not in counts and (exact := model.weights.get((0, term))):
                model.weights[edits, term] = exact * MISSPELT**edits
    # Texts are counted by their evidence in ten-thousandths.
    found = count(lambda text: [round(10_000 * min(model.evidence(text), 50.0))])
    rows = [(number / 10_000, label, n) for number, both in found.items() for label, n in enumerate(both) if n]
    # One made-up clean text with little and one toxic text with much keep the fit finite.
    evidence, label, n = np.array([*rows, (1.0, 0, 1), (6.0, 1, 1)]).T
    x = np.stack([evidence, np.ones(len(n))], axis=1)
    model.slope, model.offset = fit_logistic(x, label, 1e-4, n).tolist()
    return model


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[bytes, int]]:
    return zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of a word with its clean and toxic texts, and rows of a word with one before it."""

    def rows() -> pa.RecordBatch:
        clean, bad = words.holders
        single = list(clean.keys() | bad.keys())
        after, before = zip(*words.contexts, strict=True) if words.contexts else ((), ())
        none = [0] * len(after)
        columns = [
            pa.array([*single, *after], pa.binary()), pa.array([*[None] * len(single), *before], pa.binary()),
            pa.array([*map(clean.__getitem__, single), *none], pa.int64()),
            pa.array([*map(bad.__getitem__, single), *none], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["word", "previous", "clean", "bad"])

    words = WordCounts()
    for batch in batches:
        for text, bad in _texts(batch):
            words.add(text, bad)
            if sum(map(len, (*words.holders, words.contexts))) > KNOWN_WORDS:
                yield rows()
                words = WordCounts()
    yield rows()


def _word_starts(texts: DataFrame) -> DataFrame:
    """Each beginning of a word of toxic texts: ``start``, toxic texts, different words before it, clean texts."""
    counted = texts.mapInArrow(_count_words, "word binary, previous binary, clean long, bad long")
    sums = [F.sum(name).alias(name) for name in ("bad", "clean")]
    pairs = counted.where(F.octet_length("word") >= MIN_TERM).groupBy("word", "previous").agg(*sums)
    words = pairs.groupBy("word").agg(*sums, F.count("previous").alias("varied"))
    sizes = F.sequence(F.lit(MIN_TERM), F.least(F.octet_length("word"), F.lit(MAX_TERM)))
    starts = words.withColumn("size", F.explode(sizes)).withColumn("start", F.expr("substring(word, 1, size)"))
    return starts.groupBy("start").agg(*sums, F.sum("varied").alias("varied")).where("bad > 0").select("start", "bad", "varied", "clean")


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on all documents that ``labels.toxic`` marks."""
    spark = documents.sparkSession
    path = work_dir(spark, "toxicity")
    labelled_texts(documents, labels, "toxic").select("text", F.col("label").cast("int")).write.parquet(f"{path}/texts")
    texts = spark.read.schema("text string, label int").parquet(f"{path}/texts")
    sizes = {row.label: row["count"] for row in texts.groupBy("label").count().collect()}
    bad, clean = sizes.get(1, 0), sizes.get(0, 0)
    _word_starts(texts).write.parquet(f"{path}/starts")
    starts = spark.read.schema("start binary, bad long, varied long, clean long").parquet(f"{path}/starts")
    candidates = starts.count()

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_surprising(zip(*(c.to_pylist() for c in batch.columns), strict=True), bad, clean, candidates))
            columns = [pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["surprise", "start"])

    chosen = starts.where("bad >= 3 and varied >= 3").mapInArrow(choose, "surprise double, start binary").toArrow()

    def count(numbers: Callable[[bytes], Iterable[int]]) -> dict[int, list[int]]:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            counts = _count_numbers((row for batch in batches for row in _texts(batch)), numbers)
            columns = [pa.array(list(counts), pa.int64()), *(pa.array([n[k] for n in counts.values()], pa.int64()) for k in (0, 1))]
            yield pa.RecordBatch.from_arrays(columns, names=["number", "clean", "bad"])

        sums = [F.sum(name).alias(name) for name in ("clean", "bad")]
        found = texts.mapInArrow(add, "number long, clean long, bad long").groupBy("number").agg(*sums).toArrow()
        return {number: [m, n] for number, m, n in zip(*(c.to_pylist() for c in found.columns), strict=True)}

    return _fit(_apart(zip(chosen["surprise"].to_pylist(), chosen["start"].to_pylist(), strict=True)), bad, clean, count)


def score_toxicity(documents: DataFrame, model: ToxicityModel, keep_text: bool = True) -> DataFrame:
    """Add ``score`` (0 to 1, higher is more toxic) and ``predicted`` (1 from one half) to each document.

    Null and empty texts get the score of a text without hits.  Columns of these
    two names are replaced, others pass through; ``text`` does so only with
    ``keep_text``.
    """
    rows = documents.drop("score", "predicted")
    text_at = rows.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores([t or b"" for t in batch.column(text_at).cast(pa.binary()).to_pylist()])
            rest = batch if keep_text else batch.select([n for n in range(batch.num_columns) if n != text_at])
            columns = [*rest.columns, pa.array(scores, pa.float64()), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=[*rest.schema.names, "score", "predicted"])

    kept = rows if keep_text else rows.drop("text")
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema]
    return rows.mapInArrow(score, ", ".join([*columns, "score double", "predicted int"]))


def drop_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep the documents that are not predicted to be toxic, with all their own columns."""
    own = documents.select(F.struct("*").alias("document"), "text")
    return score_toxicity(own, model, keep_text=False).where("predicted = 0").select("document.*")
