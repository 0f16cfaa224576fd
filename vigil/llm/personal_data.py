"""Personal data found by expanding anchors.

One Aho-Corasick pass over a text finds the characters and cues that personal
data cannot do without: at-signs, plus signs, digits, schemes and names of
secrets.  Around each of them a local parser sets the boundaries and validates.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds in the order in which spans are listed.
KINDS = (*BASE_KINDS, "url", "secret")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = frozenset("0123456789")
_SCHEME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+.-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_URL = re.compile(r"://[^\s<>\"']+[^\s<>\"'.,;:!?)]")
_VALUE = re.compile(r"\s*[=:]\s*[\"']?([^\s\"']{8,})")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])")
_CUES = ("password", "passwd", "token", "secret", "api_key", "apikey")


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    words = {"@": "@", "+": "+", "://": "url", "AKIA": "key"} | dict.fromkeys("0123456789", "digit")
    words |= {form: "cue" for cue in _CUES for form in (cue, cue.capitalize(), cue.upper())}
    for word, kind in words.items():
        anchors.add_word(word, (kind, len(word)))
    anchors.make_automaton()
    return anchors


def _luhn(digits: str) -> bool:
    total = 0
    for n, digit in enumerate(map(int, reversed(digits))):
        total += digit if n % 2 == 0 else sum(divmod(2 * digit, 10))
    return total % 10 == 0


def _back(text: str, at: int, least: int, allowed: frozenset) -> int:
    while at > least and text[at - 1] in allowed:
        at -= 1
    return at


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in characters, by kind and then by start.

    Spans of one kind don't overlap.  What looks like a kind but fails its
    validation is passed over as a whole.
    """
    found: dict[str, list[tuple[str, int, int]]] = {kind: [] for kind in KINDS}
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        free[kind] = end
        if valid:
            found[kind].append((kind, start, end))

    for last, (anchor, size) in _anchors().iter(text):
        at = last - size + 1
        if anchor == "digit":
            # Where no address starts at the first digit of a number, none starts at a later one.
            if at >= free["ip"] and not (at and text[at - 1] in _DIGITS) and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups()))
            if at >= free["card"] and (m := _CARD.match(text, at)):
                digits = m[0].replace(" ", "").replace("-", "")
                take("card", at, m.end(), 16 <= len(digits) <= 19 and _luhn(digits))
        elif anchor == "@":
            start = _back(text, at, free["email"], _LOCAL)
            if start < at and (m := _DOMAIN.match(text, at)):
                take("email", start, m.end())
        elif anchor == "+":
            if at >= free["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 8 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "url":
            start = _back(text, at, free["url"], _SCHEME)
            if start < at and (m := _URL.match(text, at)):
                take("url", start, m.end())
        elif anchor == "key":
            if at >= free["secret"] and (m := _ACCESS_KEY.match(text, at)):
                take("secret", at, m.end())
        elif at >= free["secret"] and (m := _VALUE.match(text, last + 1)):
            take("secret", m.start(1), m.end(1))
    return [span for kind in KINDS for span in found[kind]]


SPANS = "array<struct<kind:string,start:int,end:int>>"


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    for batch in batches:
        spans = [
            [{"kind": kind, "start": start, "end": end} for kind, start, end in find_spans(text or "")]
            for text in batch.column(1).to_pylist()
        ]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, pa.list_(struct))], names=["doc_id", "spans"])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of each document.

    Null and empty texts have no spans; other columns are ignored.
    """
    return documents.select("doc_id", "text").mapInArrow(_spans, f"doc_id bigint, spans {SPANS}")


def summarise_spans(found: DataFrame) -> DataFrame:
    """Count each document's spans of the base kinds and write all spans as text.

    ``base_sha256`` is the digest of the base kinds' spans, written
    ``kind:start:end`` and joined by commas; ``spans`` lists all of them.
    """
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    base = "filter(spans, s -> s.kind in ('" + "', '".join(BASE_KINDS) + "'))"
    counts = [F.expr(f"size(filter(spans, s -> s.kind = '{kind}'))").cast("bigint").alias(f"n_{kind}") for kind in BASE_KINDS]
    digest = F.expr(f"sha2({listed.format(base)}, 256)").alias("base_sha256")
    return found.select("doc_id", *counts, digest, F.expr(listed.format("spans")).alias("spans"))
