"""Classes of near copies, from weighted minwise signatures made with darts.

Each shingle of a text is a region as high as its weight.  Hashing throws the
same darts at a shingle's region in every text; each dart has a rank and a
coordinate, and a signature keeps the earliest dart of each coordinate.  Only
darts below a rank that leaves enough of them are looked at, so the work grows
with the text plus the signature, not with their product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.functions.components import connected_components
from vigil.llm.words import hash_words, mix, shingles, slices
from vigil.session import work_dir

SHINGLE_WORDS = 5
SIMILARITY = 0.8
COORDINATES = 120
BANDS, BAND_SIZE = 12, 3  # a pair at 0.8 shares no band once in 5,000 times
PART_ROWS, PART_BYTES = 5_000, 100_000_000  # of a bucket that are compared in one task
_MARGIN = 0.12  # over three standard errors of a signature's estimate at 0.8
_FIRST_RANK = 0.25
_LOW = np.uint64((1 << 48) - 1)


def _uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)).astype(np.float64) * 2.0**-53


@lru_cache(maxsize=128)
def _poisson(mean: float) -> np.ndarray:
    """Chances of up to 0, 1, 2 ... darts in a cell that holds ``mean`` on average."""
    total, term, out = 0.0, exp(-mean), []
    while not out or (total < 1 - 1e-15 and len(out) < mean * 3 + 60):
        total += term
        out.append(total)
        term *= mean / len(out)
    return np.array(out)


def _throw(text, element, weight, limit, best: np.ndarray) -> None:
    """Enter the darts of all elements below their texts' rank limits into ``best``."""
    size = best.shape[1]
    flat = best.reshape(-1)
    bottom, top, layer = 0.0, 1.0, 0
    while (high := weight > bottom).any():
        early, late, cell = 0.0, _FIRST_RANK, 0
        while (use := high & (limit > early)).any():
            at = np.flatnonzero(use)
            seed = mix(element[at] + np.uint64(1 + layer * 4096 + cell))
            count = np.searchsorted(_poisson((top - bottom) * (late - early)), _uniform(seed), side="right")
            which = np.repeat(np.arange(len(at)), count)
            number = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
            dart = mix(seed[which] + (number.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
            rank = early + (late - early) * _uniform(dart)
            dart = mix(dart)
            at = at[which]
            hit = rank < limit[at]
            if bottom or (weight != 1).any():
                hit &= bottom + (top - bottom) * _uniform(mix(dart)) < weight[at]
            slot = text[at] * size + (dart % np.uint64(size)).astype(np.int64)
            np.minimum.at(flat, slot[hit], rank[hit])
            early, late, cell = late, 2 * late, cell + 1
        bottom, top, layer = top, 2 * top, layer + 1


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """A signature of ``size`` integers for each text.

    Two texts agree on a coordinate with the chance of their weighted Jaccard
    similarity.  A text without elements has a signature of zeros.
    """
    total = np.bincount(text, weights=weight, minlength=n_texts)
    best = np.full((n_texts, size), np.inf)
    darts = size * (log(size) + 4)
    open_ = total > 0
    while open_.any():
        use = open_[text]
        own = text[use]
        _throw(own, element[use], weight[use], darts / total[own], best)
        open_ &= np.isinf(best).any(axis=1)
        darts *= 2
    best[total == 0] = 0
    return (mix(best.view(np.uint64)) >> np.uint64(32)).astype(np.uint32)


_SKETCH = "doc_id bigint, words_key binary, bands array<bigint>, signature binary, shingles binary"


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in slices(batch.column(1), 1_000_000):
            n = last - first
            text, hashes = shingles(*hash_words(data, offsets), SHINGLE_WORDS)
            # Text and shingle in one number: sorted, the distinct shingles of each text follow each other.
            found = np.unique((text.astype(np.uint64) << np.uint64(48)) | (hashes & _LOW))
            text, element = (found >> np.uint64(48)).astype(np.int64), mix(found & _LOW)
            signature = dart_signatures(text, element, np.ones(len(text)), n, COORDINATES)
            rows = signature[:, : BANDS * BAND_SIZE].reshape(n, BANDS, BAND_SIZE).astype(np.uint64)
            bands = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (n, BANDS)).copy()
            for k in range(BAND_SIZE):
                bands = mix(bands + rows[:, :, k])
            cuts = np.searchsorted(text, np.arange(n + 1))
            sums = np.zeros((2, len(element) + 1), np.uint64)
            np.cumsum(element, out=sums[0, 1:])
            np.cumsum(mix(element), out=sums[1, 1:])
            keys = np.ascontiguousarray((sums[:, cuts[1:]] - sums[:, cuts[:-1]]).T)
            short = np.sort(
                (text.astype(np.uint64) << np.uint64(32)) | (element >> np.uint64(32))
            ).astype(np.uint32)
            some = np.diff(cuts) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, n),
                    pa.array([k.tobytes() if s else None for k, s in zip(keys, some, strict=True)], pa.binary()),
                    pa.array(list(bands.view(np.int64)), pa.list_(pa.int64())),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                    pa.array([short[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()),
                ],
                names=["doc_id", "words_key", "bands", "signature", "shingles"],
            )


def _edges(pairs: list[tuple[bytes, bytes]]) -> pa.RecordBatch:
    columns = [pa.array(values, pa.binary()) for values in (zip(*pairs) if pairs else [[]] * 2)]
    return pa.RecordBatch.from_arrays(columns, names=["a", "b"])


def _lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair the members of each part of a bucket, which follow each other, with its most similar leader.

    A member that resembles no leader enough becomes one, so a large group of
    near copies is compared with a few leaders only.  Pairs that this misses are
    found by ``_join_classes``.
    """
    current, names, leaders = None, [], np.zeros((0, COORDINATES), np.uint32)
    for batch in batches:
        out: list[tuple] = []
        for b, p, own, packed in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (b, p) != current:
                current, names, leaders = (b, p), [], np.zeros((16, COORDINATES), np.uint32)
            row = np.frombuffer(packed, np.uint32)
            alike = (leaders[: len(names)] == row).mean(axis=1) if names else np.zeros(0)
            best = alike.max(initial=0.0)
            if best >= SIMILARITY - _MARGIN:
                out.append((own, names[int(alike.argmax())]))
            if best < SIMILARITY:
                if len(names) == len(leaders):
                    leaders = np.concatenate([leaders, np.zeros_like(leaders)])
                leaders[len(names)] = row
                names.append(own)
        yield _edges(out)


def _near(a: bytes, b: bytes) -> bool:
    """Whether two sets of shingles are similar enough, counted exactly."""
    if min(len(a), len(b)) < SIMILARITY * max(len(a), len(b)) - 1e-6:
        return False
    common = len(np.intersect1d(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32)))
    return common >= SIMILARITY * ((len(a) + len(b)) // 4 - common) - 1e-9


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose shingles are similar enough."""
    for batch in batches:
        keep = [_near(a, b) for a, b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True)]
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


class _Part:
    """Texts of a part of a bucket, with the class that each belongs to by now."""

    def __init__(self):
        self.texts: list[tuple[bytes, bytes]] = []
        self.signatures = np.zeros((16, COORDINATES), np.uint32)
        self.owner = np.zeros(16, np.int64)
        self.numbers: dict[bytes, int] = {}

    def links(self, key: bytes, group: bytes, signature: np.ndarray, shingles: bytes) -> Iterator[tuple[bytes, bytes]]:
        """Links from a text to similar ones of other classes, one for each class, which they join."""
        own = self.numbers.setdefault(group, len(self.numbers))
        others = np.flatnonzero(self.owner[: len(self.texts)] != own)
        alike = (self.signatures[others] == signature).mean(axis=1)
        near = np.flatnonzero(alike >= SIMILARITY - _MARGIN)
        for k in others[near[np.argsort(-alike[near])]].tolist():
            if (old := self.owner[k]) != own and _near(self.texts[k][1], shingles):
                self.owner[self.owner == old] = own
                self.numbers = {name: own if n == old else n for name, n in self.numbers.items()}
                yield key, self.texts[k][0]

    def add(self, key: bytes, group: bytes, signature: np.ndarray, shingles: bytes) -> None:
        if (n := len(self.texts)) == len(self.owner):
            self.signatures = np.concatenate([self.signatures, np.zeros_like(self.signatures)])
            self.owner = np.concatenate([self.owner, np.zeros_like(self.owner)])
        self.signatures[n], self.owner[n] = signature, self.numbers[group]
        self.texts.append((key, shingles))


def _join_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare all texts of different classes in each part of a bucket, and link those that are similar enough.

    Visitors come last and are compared with the part's own texts only.  Classes
    are joined as links are found, so there are fewer links than classes.
    """
    current, texts = None, _Part()
    for batch in batches:
        out: list[tuple[bytes, bytes]] = []
        for bucket, part, visits, *row, packed, shingles in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if (bucket, part) != current:
                current, texts = (bucket, part), _Part()
            text = (*row, np.frombuffer(packed, np.uint32), shingles)
            out += texts.links(*text)
            if not visits:
                texts.add(*text)
        yield _edges(out)


def _part(parts: Column) -> Column:
    """Which part of its bucket a text is in; each bucket deals its texts differently."""
    return F.pmod(F.xxhash64("words_key", "bucket"), parts)


def _missing_links(members: DataFrame, classes: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between texts that share a bucket but not yet a class.

    Each text has a home in one part of its bucket.  Those outside the bucket's
    largest class also visit the other parts, so that all pairs of different
    classes meet.
    """
    placed = members.join(classes, "words_key", "left").select(
        "bucket", "words_key", F.coalesce("class_key", "words_key").alias("class_key")
    )
    placed = placed.join(texts.select("words_key", F.length("shingles").alias("size")), "words_key")
    groups = placed.groupBy("bucket", "class_key").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    parts = F.ceil(F.greatest(F.sum("n") / PART_ROWS, F.sum("size") / PART_BYTES))
    several = groups.groupBy("bucket").agg(
        F.count("*").alias("n"), F.max(F.struct("n", "class_key")).alias("largest"), parts.alias("parts")
    )
    open_ = placed.join(several.where("n > 1").drop("n"), "bucket").withColumn("home", _part(F.col("parts")))
    visits = F.when(F.col("class_key") != F.col("largest.class_key"), F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1))
    dealt = open_.select("bucket", "words_key", "class_key", "home", F.explode(F.coalesce(visits, F.array("home"))).alias("part"))
    rows = dealt.withColumn("visits", F.col("part") != F.col("home")).join(texts, "words_key")
    rows = rows.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "visits", "words_key")
    rows = rows.select("bucket", "part", "visits", "words_key", "class_key", "signature", "shingles")
    return rows.mapInArrow(_join_classes, "a binary, b binary")


def near_copy_classes(documents: DataFrame) -> DataFrame:
    """One row per document with its class of near copies.

    Documents are linked if their sets of five-word shingles have a Jaccard
    similarity of at least 0.8; a class is all that links join.  Shorter texts
    have one shingle; null texts and texts without words are alone.  Returns
    ``doc_id``, ``class_id`` (smallest ``doc_id`` of the class), ``class_size``
    (rows) and ``kept`` (the document is the class's first).  Other columns are
    ignored.

    Texts with the same shingles are compared once.  Members of a bucket are
    first linked to a few leaders; then those that are still in different
    classes are compared with each other.  A bucket with more than ``PART_ROWS``
    texts is dealt to several tasks, between which no pair is left out.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near-copies")
    documents.select("doc_id", "text").mapInArrow(_sketch, _SKETCH).write.parquet(f"{folder}/sketches")
    sketches = spark.read.schema(_SKETCH).parquet(f"{folder}/sketches")
    worded = sketches.where("words_key is not null")

    bands = worded.select("words_key", F.explode("bands").alias("bucket")).distinct()
    shared = bands.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = bands.join(shared, "bucket")
    members.write.parquet(f"{folder}/members")
    members = spark.read.schema(members.schema).parquet(f"{folder}/members")
    texts = worded.join(members.select("words_key").distinct(), "words_key", "left_semi")
    texts = texts.groupBy("words_key").agg(F.first("signature").alias("signature"), F.first("shingles").alias("shingles"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.schema(texts.schema).parquet(f"{folder}/texts")

    signed = members.join(texts.drop("shingles"), "words_key").withColumn("part", _part(F.ceil(F.col("n") / PART_ROWS)))
    signed = signed.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "words_key")
    pairs = signed.select("bucket", "part", "words_key", "signature").mapInArrow(_lead, "a binary, b binary").distinct()
    sets = texts.select("words_key", "shingles")
    both = pairs.join(sets.toDF("a", "shingles_a"), "a").join(sets.toDF("b", "shingles_b"), "b")
    links = both.select("a", "b", "shingles_a", "shingles_b").mapInArrow(_similar, "a binary, b binary")

    classes = connected_components(links).toDF("words_key", "class_key")
    missing = _missing_links(members.select("bucket", "words_key"), classes, texts)
    classes = connected_components(classes.toDF("a", "b").union(missing)).toDF("words_key", "class_key")
    alone = F.concat(F.lit("row "), F.col("doc_id").cast("string")).cast("binary")
    rows = sketches.select("doc_id", "words_key").join(classes, "words_key", "left")
    rows = rows.select("doc_id", F.coalesce("class_key", "words_key", alone, F.lit(b"")).alias("class_key"))
    rows.write.parquet(f"{folder}/rows")
    rows = spark.read.schema(rows.schema).parquet(f"{folder}/rows")
    sizes = rows.groupBy("class_key").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return rows.join(sizes, "class_key").select(
        "doc_id", "class_id", "class_size", F.expr("doc_id <=> class_id").alias("kept")
    )


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """Keep the first document of each class of near copies, with all its columns.

    Rows that repeat a kept ``doc_id`` all stay; exact copies are another
    operator's task.
    """
    kept = near_copy_classes(documents).where("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return documents.join(kept, F.expr("doc_id <=> kept_id"), "left_semi")
