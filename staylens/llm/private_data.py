"""Finding and masking personal data.

Strict formats (email, ip, card, phone) are always found. Beyond them,
high-recall generators propose spans that may overlap: anything around an at
sign, long runs of digits, long code-like strings. Boosted trees score each
proposal from its format and its context, and a threshold for each generator,
calibrated on proposals that training left out, selects what is masked too.

There are no hand-made labels. Addresses and phone numbers in strict formats are
rewritten into looser ones, such as ``jane (at) example (dot) com`` or a number
without its country, and count as private because of where they come from.
Values that an assignment such as ``token = "..."`` names are secrets. Proposals
elsewhere count as ordinary, but those that look like any of these are left out,
as nobody knows what they are. The expressions that choose examples are no
features, so the trees have to tell private data by its form and surroundings.
"""

from __future__ import annotations

import pickle
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.boosting import BoostedTrees
from staylens.llm.common import read, with_computed, with_text

KINDS = ("email", "ip", "card", "phone", "contact", "number", "secret")
BASE = 4

DIGIT = re.compile("[0-9]")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

CONTACT = re.compile(r"[\w.+-]{1,64} ?(?:@|\(at\)|\[at\]) ?[\w-]{1,63}(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[\w-]{1,63})*")
NUMBER = re.compile(r"\(?(?<![0-9.])[0-9](?:[ ().-]{0,2}[0-9]){6,}+")
SECRET = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
NAMED_SECRET = re.compile(r"(?:token|secret|password|passwd|pwd|api.?key|access.?key)\W{1,5}$", re.IGNORECASE)
NAMED_PHONE = re.compile(r"\b(?:(?:tele)?(?:phone|fon|fax)|tel|call|mobile?|cell)\b\W{0,3}(?:(?:us|me|at|on|is|no|number|nr)\b\W{1,3}){0,2}$", re.IGNORECASE)
ADDRESS = re.compile(r"(?:@|[(\[]at[)\]]) ?[\w-]+(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]+)*(?:\.| ?[(\[]dot[)\]] ?)[A-Za-z]{2,}$")
DOT = re.compile(r"\.| ?[(\[]dot[)\]] ?")
# How strict formats are rewritten for training.
DISGUISES = ((" (at) ", " (dot) "), ("[at]", "[dot]"), (" @ ", "."), ("(at)", "."))
CALLS = ("tel. ", "", "call ", "fax: ", "", "phone ")
# Words before a span that hint at what it is.
HINTS = (
    ("phone", "tel", "call", "fax", "mobil"),
    ("mail", "contact", "write"),
    ("card", "visa", "account"),
    ("version", "isbn", "id", "no."),
)
CONTEXT = 24
# Examples that one document gives at most, so that a huge one doesn't fill the driver.
MOST = 40
AT = re.compile(r"@|\bat\b")


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else d * 2 - 9 * (d > 4)
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their at signs so that long words cost no more than short ones."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", max(at + 1, last))


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every span in a strict format, by kind and start."""
    found = [(0, *span) for span in emails(text)]
    if DIGIT.search(text):
        for m in IP.finditer(text):
            parts = [part.lstrip("0") or "0" for part in m.group().split(".")]
            if all(len(part) <= 3 and int(part) <= 255 for part in parts):
                found.append((1, *m.span()))
        for m in CARD.finditer(text):
            digits = m.group().replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append((2, *m.span()))
        for m in PHONE.finditer(text):
            if 8 <= len(DIGIT.findall(m.group())) <= 15:
                found.append((3, *m.span()))
    return found


def features(text: str, start: int, end: int) -> list[float]:
    """Format of the span and what stands around it."""
    span = text[start:end]
    digits = "".join(DIGIT.findall(span))
    letters = sum(map(str.isalpha, span))
    before = text[max(0, start - CONTEXT) : start].lower()
    groups = re.findall("[0-9]+", span)
    return [
        len(span), len(digits), letters, len(groups), max(map(len, groups), default=0), len(set(span)) / len(span),
        span.count("."), span.count("@"), span.count("-") + span.count(" "), sum(map(str.isupper, span)),
        float(luhn(digits)) if digits else 0.0, float(before.endswith("+")), float(before.endswith(("\"", "'", "=", ":"))),
        float(text[end : end + 1].isalnum()), sum(map(span.count, "()[]")), float(digits[:1] == "0"),
        len(groups[0]) if groups else 0, len(re.findall(r"\w+", AT.split(span)[-1])), float(text[max(0, start - 1) : start].isalnum()),
        *(float(any(word in before for word in words)) for words in HINTS),
    ]


def proposals(text: str) -> Iterator[tuple[int, int, int]]:
    """(kind, start, end) of everything that the generators propose; spans may overlap."""
    if "@" in text or "at)" in text or "at]" in text:
        yield from ((4, *m.span()) for m in CONTACT.finditer(text))
    if DIGIT.search(text):
        yield from ((5, *m.span()) for m in NUMBER.finditer(text))
        yield from ((6, *m.span()) for m in SECRET.finditer(text) if DIGIT.search(m.group()))


@dataclass
class Selector:
    """The trees and the least probability at which each generator's proposals are private."""

    trees: BoostedTrees
    least: dict[int, float]

    def private(self, text: str, strict: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """Selected proposals, the likeliest first, that overlap neither strict spans nor each other."""
        free = [p for p in proposals(text) if not any(s < p[2] and p[1] < e for _, s, e in strict)]
        if not free:
            return []
        scores = self.trees.probability(np.array([features(text, s, e) for _, s, e in free]))
        chosen: list[tuple[int, int, int]] = []
        for score, (kind, start, end) in sorted(zip(scores, free, strict=True), key=lambda x: (-x[0], x[1])):
            if score >= self.least[kind] and not any(s < end and start < e for _, s, e in chosen):
                chosen.append((kind, start, end))
        return sorted(chosen)


def label_of(text: str, kind: int, start: int, end: int) -> int | None:
    """1 for a named secret, 0 for an ordinary proposal, None if it could be private data that nothing vouches for."""
    before = text[max(0, start - CONTEXT) : start]
    if NAMED_SECRET.search(before):
        return 1 if KINDS[kind] == "secret" else None
    unsure = ADDRESS.search(text[start:end]) if KINDS[kind] == "contact" else NAMED_PHONE.search(before)
    return None if unsure else 0


def loosened(text: str, strict: list[tuple[int, int, int]]) -> tuple[str, list[tuple[int, int]]]:
    """The text with its addresses disguised and its phone numbers in national form, and where these are."""
    parts, places, at, size = [], [], 0, 0
    for start, end, kind in sorted((s, e, k) for k, s, e in strict if KINDS[k] in ("email", "phone")):
        if start < at:
            continue
        span = text[start:end]
        if KINDS[kind] == "email":
            local, domain = span.split("@", 1)
            sign, dot = DISGUISES[len(span) % len(DISGUISES)]
            lead, new = "", local + sign + domain.replace(".", dot)
        else:
            lead, new = CALLS[sum(map(int, DIGIT.findall(span))) % len(CALLS)], re.sub(r"^\+[0-9]{1,2}[ .-]*", "0", span)
        parts += [text[at:start], lead, new]
        size += start - at + len(lead)
        places.append((size, size + len(new)))
        size += len(new)
        at = end
    return "".join([*parts, text[at:]]), places


def examples(text: str | None) -> tuple[list[int], list[int], list[float]]:
    """Kind, label and features of every proposal outside the strict formats, and of those formats' looser forms."""
    text = text or ""
    kinds, labels, values = [], [], []

    def add(text: str, kind: int, start: int, end: int, label: int | None) -> None:
        if label is not None:  # also without its surroundings, which a corpus may have few of
            kinds.extend([kind, kind])
            labels.extend([label, label])
            values.extend(features(text, start, end) + features(text[start:end], 0, end - start))

    strict = strict_spans(text)
    for kind, start, end in proposals(text):
        if not any(s < end and start < e for _, s, e in strict):
            add(text, kind, start, end, label_of(text, kind, start, end))
    loose, places = loosened(text, strict)
    if places:
        for kind, start, end in proposals(loose):
            # What covers a rewritten span, give or take a bracket or the text's own next word, is private.
            if KINDS[kind] != "secret" and any(abs(s - start) < 3 and abs(e - end) < 3 for s, e in places):
                add(loose, kind, start, end, 1)
                if address := ADDRESS.search(loose[start:end]):  # without its domain's ending it is none
                    cut = loose[: start + address.start()] + DOT.split(address[0])[0]
                    add(cut + loose[end:], kind, start, len(cut), 0)
    return kinds[:MOST], labels[:MOST], values[: MOST * (len(values) // max(1, len(kinds)))]


def fit_selector(
    docs: DataFrame, max_examples: int = 20_000, max_documents: int = 1_000_000, precision: float = 0.95
) -> Selector:
    """Train on a bounded sample: about ``max_documents`` texts are searched for
    proposals, and at most ``max_examples`` of those that have any are used, with
    up to MOST examples each. Repeated rows count each time; null and empty texts
    have no examples, and without examples nothing is selected.

    A third of them calibrates: each generator's threshold is the lowest that
    reaches ``precision`` there, halfway to the next score below, and none of
    its proposals pass if none does.
    """
    fields = {"kinds": "array<bigint>", "labels": "array<bigint>", "features": "array<double>"}
    share = min(1.0, max_documents / max(1, docs.count()))
    searched = docs.where(F.xxhash64("text") <= F.lit(min(2**63 - 1, int(share * 2**64) - 2**63)))
    made = with_computed(searched, fields, lambda texts: zip(*map(examples, texts), strict=True), keep=[])
    sample = made.where(F.size("kinds") > 0).withColumn("h", F.xxhash64("features"))
    rows = sample.orderBy("h").limit(max_examples).collect()
    selector = Selector(BoostedTrees(), dict.fromkeys(range(BASE, len(KINDS)), np.inf))
    if not rows:
        return selector
    kind = np.concatenate([r["kinds"] for r in rows])
    label = np.concatenate([r["labels"] for r in rows])
    x = np.concatenate([r["features"] for r in rows]).reshape(len(kind), -1)
    aside = np.repeat([r["h"] % 3 == 0 for r in rows], [len(r["kinds"]) for r in rows])
    if aside.all() or not aside.any():
        return selector
    selector.trees.fit(x[~aside], label[~aside])
    score = selector.trees.probability(x)
    for k in selector.least:
        chosen = np.flatnonzero(aside & (kind == k))
        order = chosen[np.argsort(-score[chosen], kind="stable")]
        share = np.cumsum(label[order]) / np.arange(1, len(order) + 1)
        whole = np.append(score[order][1:] != score[order][:-1], True)  # equal scores pass together
        good = np.flatnonzero((share >= precision) & whole) if len(order) else []
        if len(good):
            last, below = np.append(score[order], 0.0)[good[-1] : good[-1] + 2]
            selector.least[k] = float(last + below) / 2
    return selector


def written(spans: Iterable[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def spans_of(docs: DataFrame, selector: Selector, keep: list[str] | None = None) -> DataFrame:
    """docs (its ``keep`` columns) with ``strict`` and ``spans``: kind:start:end of what is private, comma-joined.

    Spans count code points and are ordered by kind, then start. A null or
    empty text has none.
    """
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(selector))

    def compute(texts: list) -> Iterable:
        chosen = pickle.loads(model.value)
        strict = [strict_spans(t or "") for t in texts]
        more = [chosen.private(t or "", s) for t, s in zip(texts, strict, strict=True)]
        return [written(s) for s in strict], [written(s + m) for s, m in zip(strict, more, strict=True)]

    return with_computed(docs, {"strict": "string", "spans": "string"}, compute, keep=keep)


def masked(docs: DataFrame, selector: Selector) -> DataFrame:
    """docs with every private span replaced by its kind, such as [EMAIL]; overlapping spans become one.

    Null and empty texts stay as they are; repeated rows are masked alike.
    """
    model = docs.sparkSession.sparkContext.broadcast(pickle.dumps(selector))

    def mask(text: str | None, chosen: Selector) -> str | None:
        strict = strict_spans(text or "")
        out, at = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e in strict + chosen.private(text or "", strict)):
            if start >= at:
                out += [text[at:start], f"[{KINDS[kind].upper()}]"]
            at = max(at, end)
        return "".join([*out, text[at:]]) if out else text

    def compute(texts: list) -> Iterable:
        chosen = pickle.loads(model.value)
        return [[mask(t, chosen) for t in texts]]

    made = with_computed(docs, {"__text": "string"}, compute)
    return with_text(made, F.col("__text"), docs.columns)


def document_private_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    docs = read(spark, root, "documents")
    found = spans_of(docs, fit_selector(docs), keep=["doc_id"])
    counts = [
        F.regexp_count("strict", F.lit(f"{kind}:")).cast("bigint").alias(f"n_{kind}") for kind in KINDS[:BASE]
    ]
    return found.select("doc_id", *counts, F.sha2("strict", 256).alias("base_sha256"), "spans")
