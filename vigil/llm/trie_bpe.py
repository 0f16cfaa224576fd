"""Byte-pair encoding of distinct words through a trie that shares their prefixes.

The encoding of a prefix is that of a shorter prefix and one last token.  The
last token of each trie node follows from those above it, so a depth-first walk
encodes every shared prefix once.
"""

from __future__ import annotations

import hashlib
import json
import struct
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from vigil.llm.chunks import ChunkEncoder, byte_letters, text_runs

#: Up to this depth all ids of a path are kept; deeper ones are traced back.
_LONG = 200
#: Endings of paths, and pairs of tokens, that are kept in memory from call to call, about.
_MEMORY = 200_000


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of a ``tokenizers`` JSON file."""

    def __init__(self, spec: str):
        model = json.loads(spec)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        added = {t["content"]: t["id"] for t in model["added_tokens"]}
        ids = {t: n for t, n in model["model"]["vocab"].items() if t not in added}
        self.ids = {as_bytes(token): n for token, n in ids.items()}
        self.texts = [b""] * (max([*ids.values(), *added.values()]) + 1)
        for token, n in self.ids.items():
            self.texts[n] = token
        for token, n in added.items():
            self.texts[n] = token.encode()
        self.added = added
        self._merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._made = [-1] * len(self.texts)
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            if whole in self._parts:
                raise ValueError(f"two merges make token {whole}")
            self._merges[pair] = rank
            self._parts[whole] = pair
            self._made[whole] = rank
        # Every start of a token, to find the tokens that a path ends with.
        self._starts = {token[:size] for token in self.ids for size in range(1, len(token) + 1)}
        self._ends: dict[bytes, tuple[bytes, tuple[tuple[int, int, bytes], ...]]] = {}
        self._adjoin: dict[int, bool] = {}
        self._reached: dict[int, bool] = {}

    def _stay_apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge of a rank below ``before`` joins the end of ``a`` with the start of ``b``.

        Undoes the latest merge on either side, step by step, and asks each
        time if the tokens then side by side would have merged first.
        """
        while True:
            if self._merges.get((a, b), before) < before:
                return False
            made_a, made_b = self._made[a], self._made[b]
            if made_a < 0 and made_b < 0:
                return True
            if made_a > made_b:
                a, before = self._parts[a][1], min(before, made_a)
            else:  # of equal merges the left one comes first
                b, before = self._parts[b][0], min(before, made_b + 1)

    def _reachable(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        if token not in self._reached:
            a, b = self._parts.get(token, (None, None))
            self._reached[token] = a is None or (
                self._reachable(a) and self._reachable(b) and self._stay_apart(a, b, self._made[token])
            )
        return self._reached[token]

    def _end(self, tail: bytes) -> tuple[bytes, tuple[tuple[int, int, bytes], ...]]:
        """The longest start of a token that ``tail`` ends with, and the tokens it ends with, longest first.

        Of each token its size, its id and the id's bytes.
        """
        state = tail
        while state not in self._starts:
            state = state[1:]
            if not state:
                raise ValueError("the vocabulary lacks a byte")
        found = ((len(state) - k, self.ids.get(state[k:])) for k in range(len(state)))
        tokens = tuple((size, n, struct.pack("<I", n)) for size, n in found if n is not None and self._reachable(n))
        if len(self._ends) > _MEMORY:
            self._ends.clear()
        self._ends[tail] = state, tokens
        return state, tokens

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of each of the given distinct words.

        Sorted words visit the nodes of their trie depth first, so the path of a
        word goes on where it leaves that of the word before.  The last token of a
        path is the longest one that stays apart from the last token of what is
        before it.
        """
        out = [b""] * len(words)
        texts = list(map(str.encode, words))
        deepest = max(map(len, texts), default=0) + 1
        # For each depth of the path: its last token, all its ids, and the start of a token it ends with.
        last, codes, tails = [0] * deepest, [b""] * (_LONG + 1), [b""] * deepest
        if len(self._adjoin) > _MEMORY:
            self._adjoin.clear()
        ends, adjoin, count = self._ends, self._adjoin, len(self.texts)
        path = b""
        for n in sorted(range(len(texts)), key=texts.__getitem__):
            text, depth = texts[n], 0
            for one, other in zip(path, text):
                if one != other:
                    break
                depth += 1
            path = text
            while depth < len(text):
                tail = tails[depth] + text[depth : depth + 1]
                depth += 1
                tails[depth], tokens = ends.get(tail) or self._end(tail)
                for size, token, code in tokens:
                    before = depth - size
                    if before:
                        pair = last[before] * count + token
                        fits = adjoin.get(pair)
                        if fits is None:
                            fits = adjoin[pair] = self._stay_apart(last[before], token, 1 << 60)
                        if not fits:
                            continue
                    last[depth] = token
                    if depth <= _LONG:
                        codes[depth] = codes[before] + code
                    break
                else:
                    raise ValueError("the vocabulary lacks a byte")
            beyond = []
            while depth > _LONG:
                beyond.append(last[depth])
                depth -= len(self.texts[last[depth]])
            out[n] = codes[depth] + struct.pack(f"<{len(beyond)}I", *reversed(beyond))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, special tokens included."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _encoder(spec: str) -> tuple[Vocabulary, ChunkEncoder]:
    """Kept by a Python worker from task to task."""
    vocabulary = Vocabulary(spec)
    return vocabulary, ChunkEncoder(vocabulary.encode_words, vocabulary.added)


def _map_texts(documents: DataFrame, tokenizer_file: str, row, fields: list[tuple[str, str, pa.DataType]]) -> DataFrame:
    """Replace ``text`` by what ``row(vocabulary, ids)`` gives of each text."""
    names = {name for name, _, _ in fields}
    rows = documents.drop(*names)
    text_at = rows.columns.index("text")
    spec = documents.sparkSession.sparkContext.broadcast(Path(tokenizer_file).read_text(encoding="utf-8"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, encoder = _encoder(spec.value)
        for batch in batches:
            at = 0
            for run in text_runs(batch.column(text_at).to_pylist()):
                found = [row(vocabulary, np.frombuffer(ids, "<u4")) for ids in encoder.encode(run)]
                part = batch.slice(at, len(run))
                at += len(run)
                columns = [column for n, column in enumerate(part.columns) if n != text_at]
                columns += [pa.array(values, kind) for values, (_, _, kind) in zip(zip(*found), fields, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=columns_out)

    rest = rows.drop("text")
    columns_out = [*rest.columns, *(name for name, _, _ in fields)]
    columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema]
    return rows.mapInArrow(encode, ", ".join([*columns, *(f"{name} {kind}" for name, kind, _ in fields)]))


def encode_documents(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Replace each document's ``text`` by ``token_ids`` and ``n_tokens``.

    The ids are those of the vocabulary's own tokenizer without added special
    tokens; the text of a special token is encoded as that token.  Null and
    empty texts have no ids.  Columns of these two names are replaced, others
    pass through.
    """
    fields = [("token_ids", "array<int>", pa.list_(pa.int32())), ("n_tokens", "bigint", pa.int64())]
    return _map_texts(documents, tokenizer_file, lambda _, ids: (ids.astype(np.int32), len(ids)), fields)


def digest_round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode each text and replace it by ``n_tokens`` and two digests.

    ``ids_sha256`` is that of the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` that of the decoded text in UTF-8.  Null counts as empty.
    """

    def digests(vocabulary: Vocabulary, ids: np.ndarray) -> tuple[int, str, str]:
        text = vocabulary.decode(ids).encode()
        return len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(text).hexdigest()

    fields = [("n_tokens", "bigint", pa.int64()), ("ids_sha256", "string", pa.string()), ("decoded_sha256", "string", pa.string())]
    return _map_texts(documents, tokenizer_file, digests, fields)
