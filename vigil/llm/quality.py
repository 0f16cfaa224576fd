"""Text quality learned from preferences: each good document is preferred to each bad one.

A Bradley-Terry model gives every document a worth, linear in its features, and
fits the chance that the better of a pair wins: the logistic loss on the
difference of the two documents' features.  The threshold between good and bad
is a quantile of the worths.  Good documents are also preferred to copies of
good ones with random letters, so that a text has to read like language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.labelled import labelled_texts, sigmoid
from vigil.llm.preferences import AddUp, add_up_rows, fit_preferences, worth_at
from vigil.session import work_dir

#: Words of good documents that count as common.
COMMON_WORDS = 2_000
#: Bytes of a text whose letter triples are looked up at once.
STEP = 1_000_000
GOOD, BAD, SCRAMBLED = 1, 0, -1

#: Bytes counted together, each as a share of the text.
_GROUPS = [b"!", b"|", b"*#%&$@^~", b".,;:?", b"0123456789", b"<>{}[]()=/\\_", b"\n", bytes(range(0x41, 0x5B)), bytes(range(0x61, 0x7B)), bytes(range(0x80, 0x100))]
#: Features of a text.
WIDTH = 3 * len(_GROUPS) + 11
_GROUP = np.zeros((256, len(_GROUPS)))
for _n, _group in enumerate(_GROUPS):
    _GROUP[list(_group), _n] = 1


#: 64 symbols: letters of either case, a digit, white space, other ASCII, and 32 for the bytes of other characters.
_SYMBOL = np.full(256, 28, np.int32)
_SYMBOL[0x41:0x5B] = _SYMBOL[0x61:0x7B] = np.arange(26)
_SYMBOL[0x30:0x3A] = 26
_SYMBOL[list(b" \t\n\x0b\x0c\r")] = 27
_SYMBOL[0x80:] = 32 + np.arange(128) % 32
_UNKNOWN = float(np.log(1 / 64))


def _triples(text: bytes) -> Iterator[np.ndarray]:
    """Each three neighbouring symbols of a text as one number, in pieces."""
    data = np.frombuffer(text, np.uint8)
    for first in range(0, len(data) - 2, STEP):
        symbols = _SYMBOL[data[first : first + STEP + 2]]
        yield (symbols[:-2] << 12) | (symbols[1:-1] << 6) | symbols[2:]


@dataclass(frozen=True)
class Language:
    """How good documents are written: the log chance of a symbol after two others, and common words."""

    chances: np.ndarray = field(default_factory=lambda: np.full(64**3, _UNKNOWN, np.float32))
    common: frozenset[bytes] = frozenset()

    @classmethod
    def of_counts(cls, counts: np.ndarray, common: frozenset[bytes]) -> Language:
        """From how often each triple occurs; unseen triples share one more occurrence of their first two symbols."""
        rows = counts.reshape(-1, 64)
        return cls(np.log((rows + 1 / 64) / (rows.sum(axis=1, keepdims=True) + 1)).astype(np.float32).ravel(), common)

    def likelihood(self, text: bytes) -> float:
        """Mean log chance of the text's symbols."""
        if len(text) < 3:
            return _UNKNOWN
        return sum(float(self.chances[part].sum(dtype=np.float64)) for part in _triples(text)) / (len(text) - 2)


def features(text: bytes, language: Language) -> list[float]:
    """What a text's characters, letter sequences, words and lines say about it."""
    words = text.split()
    if not words:
        return [1.0] + [0.0] * (WIDTH - 2) + [_UNKNOWN]
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _GROUP / len(text)
    lines = text.split(b"\n")
    n = len(words)
    repeats = sum(map(eq, words, words[1:])) / n
    again = 1 - len(set(words)) / n
    upper = sum(map(bytes.isupper, words)) / n
    same_lines = 1 - len(set(lines)) / len(lines)
    common = sum(map(language.common.__contains__, text.lower().split())) / n
    rest = [repeats, float(repeats > 0.02), again, upper, np.log1p(1000 * upper), same_lines, np.log(n), len(text) / n / 10]
    return [1.0, *counts, *np.log1p(1000 * counts), *(counts > 0.01).astype(float), *rest, common, language.likelihood(text)]


def scramble(text: bytes) -> bytes:
    """The text with a random letter for each small one, the same at each call."""
    data = np.frombuffer(text, np.uint8).copy()
    small = (data >= 0x61) & (data <= 0x7A)
    data[small] = np.random.default_rng(len(text)).integers(0x61, 0x7B, int(small.sum()), dtype=np.uint8)
    return data.tobytes()


@dataclass(frozen=True)
class QualityModel:
    """Worth of a text and the worth that separates good from bad."""

    weights: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    threshold: float
    language: Language = field(default_factory=Language)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid((rows - self.centre) / self.spread @ self.weights - self.threshold)


def fit_quality(rows: np.ndarray, kinds: np.ndarray, language: Language | None = None) -> QualityModel:
    """Fit on feature rows and their kinds: ``GOOD``, ``BAD``, or ``SCRAMBLED`` for copies of good ones."""
    return fit_sums(lambda part: part(rows, kinds), rows.shape[1], language or Language())


def fit_sums(add_up: AddUp, width: int, language: Language) -> QualityModel:
    """Fit on rows of ``width`` features of which only sums are known.

    A fifth of the weight lies on pairs of a good document and a scrambled one,
    if there are any.  Without examples that are good and bad all scores are one half.
    """

    def moments(rows: np.ndarray, kinds: np.ndarray) -> np.ndarray:
        labelled = rows[kinds != SCRAMBLED]
        return np.concatenate([[(kinds == kind).sum() for kind in (GOOD, BAD, SCRAMBLED)], labelled.sum(axis=0)])

    sums = add_up(moments)
    (good, bad, scrambled), total = sums[:3], sums[3:]
    if not good or not bad:
        return QualityModel(np.zeros(width), np.zeros(width), np.ones(width), 0.0, language)
    centre = total / (good + bad)
    squares = add_up(lambda rows, kinds: ((rows[kinds != SCRAMBLED] - centre) ** 2).sum(axis=0))
    spread = np.sqrt(squares / (good + bad)) + 1e-6

    def scale(rows: np.ndarray) -> np.ndarray:
        return (rows - centre) / spread

    worse = {BAD: 0.8 / bad, SCRAMBLED: 0.2 / scrambled} if scrambled else {BAD: 1 / bad}
    weights = fit_preferences(add_up, scale, {GOOD: 1 / good}, worse, width)
    # As many labelled documents lie below the threshold as are bad.
    below, above = (worth_at(add_up, lambda rows: scale(rows) @ weights, (GOOD, BAD), int(bad) - k) for k in (1, 0))
    threshold = below + (above - below) * good / (good + bad)
    return QualityModel(weights, centre, spread, float(threshold), language)


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(64**3, np.int64)
    for batch in batches:
        for text in batch.column(0).cast(pa.binary()).to_pylist():
            for part in _triples(text):
                counts += np.bincount(part, minlength=len(counts))
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], names=["triple", "n"])


def learn_language(good: DataFrame) -> Language:
    """Count letter triples (at most 64**3 kinds) and the words that most of the texts ``text`` hold."""
    found = good.select("text").mapInArrow(_count_triples, "triple long, n long").groupBy("triple").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(64**3)
    counts[found["triple"].to_numpy()] = found["n"].to_numpy()
    small = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = good.select(F.explode(F.array_distinct(F.split(small, r"[ \t\n\x0B\f\r]+"))).alias("word")).where("word != ''")
    common = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(COMMON_WORDS)
    return Language.of_counts(counts, frozenset(row.word.encode() for row in common.collect()))


def _features(language: Language):
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, kinds = [], []
            for text, label in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows.append(features(text, language))
                kinds.append(GOOD if label == 1 else BAD)
                if label == 1:
                    rows.append(features(scramble(text), language))
                    kinds.append(SCRAMBLED)
            columns = [pa.array(rows, pa.list_(pa.float64())), pa.array(kinds, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["features", "kind"])

    return compute


def learn_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on all documents that ``labels.quality`` marks."""
    spark = documents.sparkSession
    path = work_dir(spark, "quality")
    labelled_texts(documents, labels, "quality").select("text", F.col("label").cast("int")).write.parquet(f"{path}/texts")
    texts = spark.read.schema("text string, label int").parquet(f"{path}/texts")
    language = learn_language(texts.where("label = 1"))
    schema = "features array<double>, kind int"
    texts.mapInArrow(_features(language), schema).write.parquet(f"{path}/features")
    rows = spark.read.schema(schema).parquet(f"{path}/features")
    return fit_sums(add_up_rows(rows, WIDTH), WIDTH, language)


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from one half) of every whole text.

    Null counts as empty; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            scores = model.scores(np.array([features(text or b"", model.language) for text in texts])) if texts else np.zeros(0)
            columns = [batch.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "score", "predicted"])

    return documents.select("doc_id", "text").mapInArrow(score, "doc_id bigint, score double, predicted int")
