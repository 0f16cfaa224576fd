"""Token ids of a corpus in files, each id in as many bits as the vocabulary needs.

The files are Parquet, so that Spark writes and reads them on any store.  A row
is a block: ``part`` and ``block`` order the blocks, ``doc_ids`` and ``ends``
tell where in the block each document ends, ``packed`` holds the ids' bits,
lowest first, and ``bits`` is the width.  ``ends`` makes any document of a
block readable without the others.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from vigil.llm.chunks import PATTERN, UNSTABLE, byte_letters

BLOCK_IDS = 500_000
_STEP = 1 << 16  # ids whose bits are spread at once; a multiple of 8, so steps end on whole bytes
BLOCKS = "part int, block int, doc_ids array<bigint>, ends array<bigint>, bits int, packed binary"


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The lowest ``bits`` bits of each id, one after the other."""
    lanes = np.arange(bits, dtype=np.uint32)
    steps = (ids[k : k + _STEP].astype(np.uint32) for k in range(0, len(ids), _STEP))
    return b"".join(
        np.packbits(((step[:, None] >> lanes) & np.uint32(1)).astype(np.uint8), bitorder="little").tobytes()
        for step in steps
    )


def unpack_ids(packed: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """The ids from ``start`` up to ``end``, read from their own bytes only."""
    out = np.zeros(max(0, end - start), dtype=np.uint32)
    buffer = np.frombuffer(packed, dtype=np.uint8)
    weights = np.left_shift(np.uint32(1), np.arange(bits, dtype=np.uint32))
    for at in range(start, end, _STEP):
        stop = min(end, at + _STEP)
        first = at * bits // 8
        lanes = np.unpackbits(buffer[first : (stop * bits + 7) // 8], bitorder="little")
        skip = at * bits - first * 8
        lanes = lanes[skip : skip + (stop - at) * bits].reshape(-1, bits)
        for lane in range(bits):
            out[at - start : stop - start] |= lanes[:, lane] * weights[lane]
    return out


class _Encoder:
    """Encodes texts with the faster of two public libraries where both give the same ids.

    That is so if the vocabulary numbers its tokens in the order of its merges,
    and for texts whose characters every Unicode version puts in the same classes.
    """

    def __init__(self, spec: str):
        self._tokenizer = Tokenizer.from_str(spec)
        letters = byte_letters()
        added = {token.content: n for n, token in self._tokenizer.get_added_tokens_decoder().items()}
        model = json.loads(spec)["model"]
        vocabulary = {token: n for token, n in model["vocab"].items() if token not in added}
        merges = (merge.replace(" ", "") if isinstance(merge, str) else "".join(merge) for merge in model["merges"])
        made = [vocabulary[token] for token in merges]
        self._ranked = None
        if made == sorted(made):
            ranks = {bytes(letters[c] for c in token): n for token, n in vocabulary.items()}
            self._ranked = Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian unsigned 32-bit integers."""
        if self._ranked is not None and (text.isascii() or UNSTABLE.search(text) is None):
            try:
                return self._ranked.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()
            except ValueError:  # its patterns give up on very long runs of white space
                pass
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def _encoder(spec: str) -> _Encoder:
    """Kept by a Python worker from task to task."""
    return _Encoder(spec)


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode the texts in ascending ``doc_id`` order and write them to ``folder``.

    Each document, null and empty ones too, ends with ``end_id``.  Null ids come
    first; rows that repeat an id are written in any order.
    """
    spec = Path(tokenizer_file).read_text(encoding="utf-8")
    bits = max(Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
    shared = documents.sparkSession.sparkContext.broadcast(spec)
    end = np.array([end_id], "<u4").tobytes()

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(shared.value)
        part, block = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        ids: list[bytes] = []
        ends: list[int] = []

        def row() -> pa.RecordBatch:
            packed = pack_ids(np.frombuffer(b"".join(ids), "<u4"), bits)
            columns = [
                pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([docs], pa.list_(pa.int64())),
                pa.array([ends], pa.list_(pa.int64())), pa.array([bits], pa.int32()), pa.array([packed], pa.binary()),
            ]
            return pa.RecordBatch.from_arrays(columns, names=["part", "block", "doc_ids", "ends", "bits", "packed"])

        for batch in batches:
            for name, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                found = encoder.encode(text or "")
                docs.append(name)
                ids.append(found + end)
                ends.append((ends[-1] if ends else 0) + len(found) // 4 + 1)
                if ends[-1] >= BLOCK_IDS:
                    yield row()
                    block += 1
                    docs, ids, ends = [], [], []
        if docs:
            yield row()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(blocks, BLOCKS).write.option("compression", "zstd").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` among all ids of the files, ``n_tokens`` and ``ids_crc32``.

    ``ids_crc32`` is the checksum of the document's ids, as little-endian
    unsigned 32-bit integers, unpacked from the files.
    """
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("n_ids"))
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))  # one row for each written partition
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("inside", F.coalesce(F.sum("n_ids").over(inside), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "block", (F.col("part_start") + F.col("inside")).alias("block_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack_ids(row["packed"], row["bits"], 0, row["ends"][-1]).astype("<u4")
                starts = [0, *row["ends"][:-1]]
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, row["ends"], strict=True)]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()), pa.array(row["ends"], pa.int64()), pa.array(sums, pa.int64())]
                base = pa.array([row["part"]] * len(sums), pa.int32()), pa.array([row["block"]] * len(sums), pa.int32())
                yield pa.RecordBatch.from_arrays([*base, *columns], names=["part", "block", "doc_id", "first", "after", "ids_crc32"])

    rows = blocks.mapInArrow(documents, "part int, block int, doc_id bigint, first bigint, after bigint, ids_crc32 bigint")
    return rows.join(starts, ["part", "block"]).select(
        "doc_id",
        (F.col("block_start") + F.col("first")).alias("start"),
        (F.col("after") - F.col("first")).alias("n_tokens"),
        "ids_crc32",
    )
