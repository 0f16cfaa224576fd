"""Main text of web pages, from the template that the pages of a host share.

The tokens of a page are the elements that divide it, each named by its tag and
classes and by those of the elements around it; ids and numbered classes differ
from page to page and are no part of a name.  Tokens that occur equally often on
the same pages of a host form a class.  The classes that occur once on nearly
every page are the host's template.  Nested in each other, their elements leave
slots; the one that holds the article is extracted, without the elements in it
whose text is the same on most of the host's pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Collection, Iterator
from functools import lru_cache
from hashlib import blake2b
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.session import work_dir

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg)\b(?:[^>\"']|\"[^\"]*\"|'[^']*')*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>"
    r"|<[!?][^>]*>"
    r"|(?P<text>[^<]+|<)",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"(?:^|\s)(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that do not begin a new block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo br cite code del dfn em font i img ins kbd mark q s samp small span strong sub sup time tt u var wbr".split()
)
#: Elements without an end tag.
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that divide a page; the others only shape text.
_SECTIONS = frozenset("article aside body div footer form header main nav section table ul ol dialog figure".split())
#: Elements that never hold an article's text.
_APART = frozenset("nav footer aside form header head title button select dialog menu label".split())
#: Words in classes and ids that mark what surrounds an article.
_APART_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising sponsor sponsored sponsors promo promos promotion banner cookie
    cookies consent notice popup modal newsletter subscribe comment comments respond replies disqus sidebar side widget
    widgets related recommended recommendations share sharing social menu nav navbar navigation breadcrumb breadcrumbs
    header masthead footer copyright login search pagination pager""".split()
)
#: Words that may stand beside those without changing what they say.
_PLAIN_WORDS = frozenset(
    """area articles bar block box button buttons container content form group inner items left links list main message
    news outer panel posts right section site stories text top bottom wrap wrapper""".split()
)
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Elements whose names say nothing more than their tags.
_NAMED_BY_TAG = frozenset("article body main".split())
#: An element's text is part of the template if it is the same on this share of a host's pages, and this many.
_SAME_SHARE, _SAME_PAGES = 0.5, 3
_ARTICLE, _MAIN, _OTHER = 2, 1, 0


def _tokens(page: str) -> Iterator[tuple[str, str, str]]:
    """``(kind, tag, names)`` or ``("text", text, "")`` in page order; kind is open or close."""
    for m in _TOKEN.finditer(page):
        if (text := m["text"]) is not None:
            yield "text", text, ""
        elif tag := m["tag"]:
            rest = m["rest"]
            names = " ".join(n[1] or n[2] or n[3] for n in _NAMES.findall(rest)) if "=" in rest else ""
            yield "close" if m["end"] else "open", tag.lower(), names


@lru_cache(maxsize=10_000)
def _apart_name(name: str) -> bool:
    words = {word.lower() for word in _WORDS.findall(name)}
    return bool(words & _APART_WORDS) and words <= _APART_WORDS | _PLAIN_WORDS


def _apart(tag: str, names: str, inside: bool = False) -> bool:
    """Whether an element holds no article text; an article's own header, ``inside`` it, does."""
    return (tag in _APART and not (inside and tag == "header")) or any(map(_apart_name, names.split()))


@lru_cache(maxsize=100_000)
def _role(above: str, depth: int, tag: str, names: str) -> str:
    """Depth, tag and a digest of the names of an element and of all those around it."""
    kept = "" if tag in _NAMED_BY_TAG else " ".join(n for n in names.split() if not any(map(str.isdigit, n)))
    digest = blake2b(f"{above}>{tag}.{kept}".encode(errors="replace"), digest_size=12).hexdigest()
    return f"{depth}>{tag}.{digest}"


def _roles(page: str) -> dict[str, list[int]]:
    """For each dividing element: times on the page, characters of text outside what is apart, and a sum over all its text."""
    found: dict[str, list[int]] = {}
    stack: list[tuple[str, str, bool]] = []
    sizes: list[int] = []
    sums: list[int] = []

    def close() -> str:
        tag, role, _ = stack.pop()
        size, total = sizes.pop(), sums.pop()
        found[role][1] += size
        found[role][2] += total
        if sizes:
            sizes[-1] += size
            sums[-1] += total
        return tag

    for kind, value, names in _tokens(page):
        if kind == "text":
            if stack and (value := value.strip()):
                sums[-1] += crc32(value.encode(errors="replace"))
                if not stack[-1][2]:
                    sizes[-1] += len(value)
        elif value in _SECTIONS or value in _APART:
            if kind == "open":
                role = _role(stack[-1][1] if stack else "", len(stack), value, names)
                stack.append((value, role, _apart(value, names) or bool(stack and stack[-1][2])))
                sizes.append(0)
                sums.append(0)
                found.setdefault(role, [0, 0, 0])[0] += 1
            elif any(tag == value for tag, _, _ in stack):
                while close() != value:
                    pass
    while stack:
        close()
    return found


def extract_text(page: str, slot: str, same: Collection[str] = ()) -> str:
    """The text of the elements named ``slot``, or of the page's article or body if it has none.

    Leaves out what is apart inside them, and the elements named in ``same``.  Character references are decoded,
    white space in a block becomes one space, and blocks are joined by ``\\n``.
    """
    for root in (slot, "article", "main", "body", ""):
        blocks: list[str] = []
        parts: list[str] = []
        stack: list[tuple[str, str]] = []
        inside = 0 if root else 1  # depth at which the slot began, plus one
        apart = 0
        seen = not root

        def close(depth: int) -> None:
            nonlocal inside, apart
            del stack[depth:]
            if root and inside > depth:
                inside = 0
            if apart > depth:
                apart = 0

        for kind, value, names in _tokens(page):
            if kind == "text":
                if inside and not apart:
                    parts.append(value)
                continue
            if value not in _INLINE:
                blocks.append("".join(parts))
                parts = []
            elif value == "br":
                parts.append(" ")
            if value in _SECTIONS or value in _APART:
                if kind == "open":
                    role = _role(stack[-1][1] if stack else "", len(stack), value, names)
                    stack.append((value, role))
                    if not inside and (role == root or value == root) and not apart:
                        inside, seen = len(stack), True
                    elif not apart and ((inside and role in same) or _apart(value, names, inside and root not in ("body", ""))):
                        apart = len(stack)
                elif at := max((n for n, (tag, _) in enumerate(stack, 1) if tag == value), default=0):
                    close(at - 1)
        blocks.append("".join(parts))
        if seen:
            texts = (" ".join(html.unescape(block).split()) for block in blocks)
            return "\n".join(text for text in texts if text)
    return ""


def _host(url: str | None) -> str:
    return re.sub(r"^[a-z][a-z0-9+.-]*://", "", (url or "").lower()).split("/")[0].split("@")[-1]


def _rank(role: str) -> int:
    last = role.rpartition(">")[2]
    return _ARTICLE if last.startswith("article.") else _MAIN if last.startswith("main.") else _OTHER


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    for batch in batches:
        rows = [
            (_host(url), number, role, *figures, _rank(role), int(role.partition(">")[0]))
            for url, page, number in zip(*(column.to_pylist() for column in batch.columns), strict=True)
            for role, figures in _roles(page or "").items()
        ]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows) if rows else [[]] * len(kinds), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, names=["host", "page", "role", "times", "size", "content", "kind", "depth"])


def deduce_templates(pages: DataFrame) -> DataFrame:
    """``(host, slot, same)``: the slot of each host's template that holds the main text, and elements of equal text.

    ``vector`` sums up on which pages an element occurs and how often on each, so
    elements that agree in it are a class.  Of the elements of the template's
    classes the slot is an article, else a main element, else the deepest one
    that keeps most of the text; of equals, the one of the larger class.
    """
    numbered = pages.select("url", "html", F.xxhash64("page_id", "url").alias("page"))
    rows = numbered.mapInArrow(
        _occurrences,
        "host string, page bigint, role string, times bigint, size bigint, content bigint, kind int, depth int",
    )
    roles = rows.groupBy("host", "role", "kind", "depth").agg(
        F.count("*").alias("pages"), F.sum("times").alias("times"), F.sum("size").alias("size"),
        F.bit_xor(F.xxhash64("page", "times")).alias("vector"),
        (F.min("content") == F.max("content")).alias("same"),
    )
    classes = roles.groupBy("host", "vector", "pages", "times").agg(
        F.count("*").alias("members"), F.max("size").alias("most"),
        F.collect_list(F.struct("role", "kind", "depth", "size", "same")).alias("elements"),
    )
    # Every page with a body has the outermost elements, so they tell the number of pages and all text.
    whole = classes.groupBy("host").agg(F.max("pages").alias("all_pages"), F.max("most").alias("all_size"))
    elements = classes.join(whole, "host").select("*", F.inline("elements"))
    template = F.expr("times = pages and pages >= 0.9 * all_pages and size > 0")
    order = F.struct("kind", (F.col("size") >= 0.6 * F.col("all_size")).alias("most"), "depth", "size", "members", "role", "same")
    constant = F.col("same") & (F.col("pages") >= _SAME_PAGES) & (F.col("pages") >= _SAME_SHARE * F.col("all_pages"))
    hosts = elements.groupBy("host").agg(
        F.max(F.when(template, order)).alias("best"), F.collect_set(F.when(constant, F.col("role"))).alias("same")
    )
    # Where the slot itself never changes, the pages are copies of one, and equal text tells nothing.
    same = F.when(F.col("best.same"), F.array().cast("array<string>")).otherwise(F.col("same"))
    return hosts.where("best is not null").select("host", F.col("best.role").alias("slot"), same.alias("same"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each whole page.

    Pages without a url count as one host; null or empty pages have empty text.
    Other columns are ignored.

    The templates are written first.  As a table of known size they are sent to
    all tasks while small, and joined by host beyond that, where Spark can split
    a host that holds most pages.
    """
    spark = pages.sparkSession
    templates = deduce_templates(pages)
    path = f"{work_dir(spark, 'main-text')}/templates"
    templates.write.parquet(path)
    templates = spark.read.schema(templates.schema).parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_text(page or "", slot or "article", same or ())
                for page, slot, same in zip(*(column.to_pylist() for column in batch.columns[2:]), strict=True)
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    host = F.element_at(
        F.split(F.element_at(F.split(F.regexp_replace(F.lower(F.coalesce("url", F.lit(""))), r"^[a-z][a-z0-9+.-]*://", ""), "/"), 1), "@"), -1
    )
    rows = pages.select("page_id", "url", "html", host.alias("host")).join(templates, "host", "left")
    return rows.select("page_id", "url", "html", "slot", "same").mapInArrow(extract, "page_id bigint, url string, text string")
