"""Encodes texts from the cached encodings of their chunks and words.

A byte-level tokenizer with the usual split pattern never joins a word with the
space after it, so a text may be cut before every space that follows other
text, and each distinct chunk and word is encoded once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex
from tokenizers import pre_tokenizers

#: The split pattern of byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WORD = regex.compile(PATTERN)
#: Beyond this character the classes depend on the Unicode version.
_STABLE = "՗"
UNSTABLE = re.compile(f"[^\x00-{_STABLE}]")
#: Before these spaces a cut is right whatever follows.
_SAFE = re.compile(r"(?<=\S)(?= )")
CACHE_ENTRIES = 150_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + n): b for n, b in enumerate(others)}


@lru_cache(maxsize=1)
def _level():
    return pre_tokenizers.ByteLevel(add_prefix_space=False)


class ChunkEncoder:
    """``encode_words`` maps distinct words to their ids as little-endian unsigned 32-bit integers.

    ``special`` holds the ids of special tokens by their text.  The cache keeps
    what was used last, up to about ``limit`` entries, and changes no result.
    """

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], special: dict[str, int],
                 limit: int = CACHE_ENTRIES):
        self._encode_words = encode_words
        self._special = {text: np.array([n], "<u4").tobytes() for text, n in special.items()}
        self._cut = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self._limit = limit
        self._recent: dict[str, bytes] = dict(self._special)
        self._older: dict[str, bytes] = {}

    def _words(self, chunk: str) -> list[str]:
        parts = self._cut.split(chunk) if self._cut and "<" in chunk else [chunk]
        words: list[str] = []
        for part in parts:
            if part in self._special:
                words.append(part)
            elif part and max(part) <= _STABLE:
                words += _WORD.findall(part)
            elif part:
                words += [part[a:b] for _, (a, b) in _level().pre_tokenize_str(part)]
        return words

    def _find(self, keys: Iterable[str]) -> list[str]:
        """Bring known keys among the recent ones and return the others."""
        recent, older, missing = self._recent, self._older, []
        for key in keys:
            if key not in recent:
                ids = older.get(key)
                if ids is None:
                    missing.append(key)
                else:
                    recent[key] = ids
        return missing

    def _ids(self, chunks: list[str]) -> list[bytes]:
        """The ids of each chunk."""
        if len(self._recent) > self._limit // 2:
            self._older, self._recent = self._recent, {}
            self._recent.update(self._special)
        known = self._recent
        missing = self._find(dict.fromkeys(chunks))
        # Letters after one space are a word; other chunks may hold several.
        words = [chunk for chunk in missing if chunk[1:].isalpha() and chunk[0] == " " and max(chunk) <= _STABLE]
        known.update(zip(words, self._encode_words(words), strict=True))
        split = {chunk: self._words(chunk) for chunk in missing if chunk not in known}
        words = self._find(set().union(*split.values()))
        known.update(zip(words, self._encode_words(words), strict=True))
        for chunk, found in split.items():
            if len(found) != 1:
                known[chunk] = b"".join(map(known.__getitem__, found))
        return list(map(known.__getitem__, chunks))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        parts = [text.split(" ") for text in texts]
        firsts = self._ids([part.pop(0) for part in parts])
        distinct = list(set().union(*parts))
        # White space or nothing after a space may belong to the same token.
        plain = [chunk for chunk in distinct if chunk and not chunk[0].isspace()]
        get = dict(zip(plain, self._ids([f" {chunk}" for chunk in plain]), strict=True)).__getitem__
        out = []
        for text, first, part in zip(texts, firsts, parts, strict=True):
            try:
                out.append(first + b"".join(map(get, part)))
            except KeyError:
                out.append(b"".join(self._ids(_SAFE.split(text))))
        return out


def text_runs(texts: list[str | None], limit: int = 1_000_000) -> Iterable[list[str]]:
    """Consecutive texts of about ``limit`` characters together; null counts as empty."""
    run, size = [], 0
    for text in texts:
        run.append(text or "")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run
