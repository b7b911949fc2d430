"""The main text of web pages.

A page is split into blocks. Blocks that repeat across a site's pages are
furniture: the token streams of a host's pages are concatenated, a suffix array
finds the long runs of tokens in them, and blocks covered by runs that stand on
several pages go. Markup decides where it is plain: paragraphs of an article
always stay, and menus, footers, forms and the like go even if they stand on one
page only.

Each task has suffix arrays of its own pages, bounded by ``stream_tokens``. Spark
adds up on how many pages of a host a run stands, so it doesn't matter how many
pages the host has or which tasks they are in.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from html import unescape

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import read, record_batch, schema_of, staged, with_computed

TAG = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*(?:>|\Z))",
    re.DOTALL,
)
ATTRIBUTE = re.compile(r"(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.IGNORECASE)

# Elements whose content is no markup.
RAW = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements that flow within a line of text.
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i",
    "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
    "sub", "sup", "time", "tt", "u", "var", "wbr",
}
MAIN = {"article", "main"}
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "table", "dl", "figcaption"}
FURNITURE = {
    "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "head", "svg", "object", "canvas",
    "audio", "video", "fieldset",
}
# Words in the class, id or role of elements that hold furniture.
FURNITURE_NAMES = {
    "ad", "ads", "advert", "advertisement", "advertising", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "dialog", "disqus",
    "footer", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notification", "pager", "pagination", "popup", "promo", "promotion", "recommended", "related", "replies",
    "respond", "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored",
    "subscribe", "subscription", "toolbar", "widget",
}


# On how many pages of a host some task has seen a run; with ``deal``, a page that has it.
FOUND = {"host": "string", "run": "bigint", "pages": "bigint", "deal": "bigint"}


@dataclass
class Page:
    """Blocks of a page: their texts, whether they stay for sure, and whether markup calls them furniture."""

    has_main: bool = False
    texts: list[str] = field(default_factory=list)
    prose: list[bool] = field(default_factory=list)
    furniture: list[bool] = field(default_factory=list)
    main: list[bool] = field(default_factory=list)


def is_furniture(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in FURNITURE or (tag == "header" and not in_main):
        return True
    if len(attributes) < 3 or tag in ("html", "body"):
        return False
    for m in ATTRIBUTE.finditer(attributes):
        name, value = m[1].lower(), (m[2] or m[3] or m[4] or "").lower()
        if name in ("class", "id", "role"):
            words = set(re.findall("[a-z0-9]+", value))
            if words & ({"comment"} if tag in MAIN else FURNITURE_NAMES) or ("header" in words and not in_main):
                return True
        elif name == "style":
            if "display:none" in value.replace(" ", ""):
                return True
        elif name != "hidden" or value != "until-found":
            if value != "false":
                return True
    return False


def parse(html: str | None) -> Page:
    """The blocks of a page in order; open elements that nothing closes end with what holds them."""
    page = Page()
    html = html or ""
    stack: list[tuple[str, bool, bool, bool]] = []  # tag, in furniture, in main, in prose
    bad = main = prose = False
    parts: list[str] = []
    still_open: Counter = Counter()  # so that no stray end tag is searched for

    def end_block() -> None:
        text = " ".join(unescape("".join(parts)).split())
        parts.clear()
        if text:
            page.texts.append(text)
            page.furniture.append(bad)
            page.main.append(main)
            page.prose.append(prose and main and not bad)

    at = 0
    for m in iter(lambda: TAG.search(html, at), None):
        parts.append(html[at : m.start()])
        at = m.end()
        if m[2] is None:
            continue
        tag = m[2].lower()
        if tag in INLINE and not m[1] and len(m[3]) < 3:  # without attributes it can't be furniture
            if tag == "br":
                parts.append(" ")
            continue
        if tag not in INLINE:
            end_block()
        if m[1]:
            if still_open[tag]:
                depth = next(k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag)
                if any(s[1] for s in stack[depth:]):
                    end_block()
                still_open.subtract(s[0] for s in stack[depth:])
                del stack[depth:]
                _, bad, main, prose = stack[-1] if stack else ("", False, False, False)
            continue
        if tag in RAW:
            close = re.compile(f"</{tag}", re.IGNORECASE).search(html, at)
            at = close.start() if close else len(html)
            continue
        if tag in VOID:
            continue
        if tag in PROSE and stack and stack[-1][0] in PROSE and tag[0] in "ph":
            still_open[stack.pop()[0]] -= 1  # a paragraph or heading ends the one before it
            _, bad, main, prose = stack[-1] if stack else ("", False, False, False)
        worse = bad or is_furniture(tag, m[3], main)
        if worse and not bad and tag in INLINE:
            end_block()
        bad, main, prose = worse, main or tag in MAIN, prose or tag in PROSE
        page.has_main |= tag in MAIN and not bad
        stack.append((tag, bad, main, prose))
        still_open[tag] += 1
    parts.append(html[at:])
    end_block()
    return page


def runs_on_pages(streams: list[list[str]], run: int) -> tuple[list[int], np.ndarray, np.ndarray]:
    """The hash of each different run of ``run`` tokens, and every (run, page) on which one stands.

    ``streams`` has each page's tokens. The suffix array over all of them is
    built by prefix doubling and sorted to the depth of ``run`` tokens; suffixes
    that agree so far have one rank and stand together.
    """
    words = [w for stream in streams for w in stream]
    pages = np.repeat(np.arange(len(streams)), [len(stream) for stream in streams])
    n = len(words)
    if n < run:
        return [], np.empty(0, int), np.empty(0, int)
    numbers: dict[str, int] = {}
    rank, depth = np.array([numbers.setdefault(w, len(numbers)) for w in words]), 1
    while depth < run:
        reach = min(depth, run - depth)
        after = np.full(n, -1, np.int64)
        after[: n - reach] = rank[reach:]
        rank = np.unique(rank * (n + 1) + after + 1, return_inverse=True)[1]
        depth += reach
    whole = np.flatnonzero(pages[: n - run + 1] == pages[run - 1 :])  # runs that end on the page where they begin
    _, first, kind = np.unique(rank[whole], return_index=True, return_inverse=True)
    hashes = [run_hash(words[i : i + run]) for i in whole[first].tolist()]
    return hashes, *np.divmod(np.unique(kind * len(streams) + pages[whole]), len(streams))


def run_hash(words: list[str]) -> int:
    return xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63


def stream_of(page: Page) -> list[str]:
    """The tokens of all blocks that aren't an article's own paragraphs."""
    return [w for text, prose in zip(page.texts, page.prose, strict=True) if not prose for w in text.split()]


def undecided(page: Page) -> list[bool]:
    """Which blocks may be text or furniture, going by markup."""
    rows = zip(page.furniture, page.main, page.prose, strict=True)
    return [not bad and main >= page.has_main and not prose for bad, main, prose in rows]


def main_text(page: Page, repeated: Collection[int], run: int) -> str:
    """The page's main text. ``repeated`` has hashes of the runs that stand on several pages of its host."""
    inside = [not bad and main >= page.has_main for bad, main in zip(page.furniture, page.main, strict=True)]
    kept = inside
    if repeated and any(undecided(page)):
        words = stream_of(page)
        covered = np.zeros(len(words) + 1, int)
        for i in range(len(words) - run + 1):
            if run_hash(words[i : i + run]) in repeated:
                covered[i : i + run] = 1
        before = np.append(0, np.cumsum(covered)).tolist()
        kept, at = [], 0
        for text, prose, ok in zip(page.texts, page.prose, inside, strict=True):
            size = 0 if prose else len(text.split())
            kept.append(ok and before[at + size] - before[at] < 0.8 * max(size, 1))
            at += size
        left, whole = (sum(len(t) for t, k in zip(page.texts, some, strict=True) if k) for some in (kept, inside))
        if left < 0.5 * whole:
            kept = inside  # what repeats is most of the text: a copy of the page, no furniture
    return "\n".join(t for t, k in zip(page.texts, kept, strict=True) if k)


def host_runs(pages: DataFrame, run: int, stream_tokens: int) -> DataFrame:
    """FOUND rows for pages with host, deal and html: on how many pages runs stand, and which ones undecided pages have."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        hosts: dict[str, list[tuple]] = {}
        for host, deal, page, words in rows:
            hosts.setdefault(host, []).append((deal, any(undecided(page)), words))
        out: list[tuple] = []
        for host, some in hosts.items():
            hashes, kinds, places = runs_on_pages([words for _, _, words in some], run)
            out += [(host, h, n, None) for h, n in zip(hashes, np.bincount(kinds).tolist(), strict=True)]
            open_pages = np.array([is_open for _, is_open, _ in some])[places]
            pairs = zip(kinds[open_pages].tolist(), places[open_pages].tolist(), strict=True)
            out += [(host, hashes[k], 0, some[p][0]) for k, p in pairs]
        return record_batch(zip(*out, strict=True) if out else [[]] * len(FOUND), FOUND)

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for host, deal, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                page = parse(html)
                words = stream_of(page)
                rows.append((host, deal, page, words))
                size += len(words)
                if size > stream_tokens:
                    yield found(rows)
                    rows, size = [], 0
        yield found(rows)

    return pages.select("host", "deal", "html").mapInArrow(survey, schema_of(FOUND))


def extracted(pages: DataFrame, run: int = 8, min_pages: int = 3, stream_tokens: int = 1_000_000) -> DataFrame:
    """(page_id, url, text, n_chars) for every row of pages; blocks stand on lines of their own.

    Null and empty pages have an empty text. Pages without a url share a host.
    Broken markup never fails. Repeated rows are extracted alike, and each
    counts as a page. The result doesn't depend on ``stream_tokens``.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1))
    rows = pages.select("page_id", "url", "html", host.alias("host"), F.xxhash64("page_id", "url").alias("deal"))
    found = staged(host_runs(rows, run, stream_tokens), "page-runs")
    several = found.groupBy("host", "run").agg(F.sum("pages").alias("n")).where(F.col("n") >= min_pages).drop("n")
    of_page = found.where("deal IS NOT NULL").join(several, ["host", "run"]).groupBy("deal").agg(F.collect_set("run").alias("runs"))

    def extract(html: list[str | None], runs: list[list[int] | None]) -> tuple[list[str], list[int]]:
        texts = [main_text(parse(h), frozenset(r or ()), run) for h, r in zip(html, runs, strict=True)]
        return texts, [len(t) for t in texts]

    joined = rows.join(of_page, "deal", "left")
    return with_computed(joined, {"text": "string", "n_chars": "bigint"}, extract, ("html", "runs"), ["page_id", "url"])


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extracted(read(spark, root, "pages"))
