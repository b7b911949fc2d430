"""Quality rules that judge lines first and documents by what is left.

Each line is checked for markup symbols, navigation menus, shouting and
boilerplate phrases. Short lines without punctuation at their end fail where
several follow each other, as menus and lists of links do; a single one may be a
heading, and lines of more words may be verse. Source code is left alone. Lines
that fail are removed; a document that loses too much of its text that way is
rejected. Short and self-repeating documents are rejected before that.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.common import LOWER, read, with_computed, with_text

WHITE = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
SMALL = bytes(range(97, 123))
WINDOW = 8

# Separators between the items of a menu or a breadcrumb line.
MENU = re.compile(r"\s(?:\||»|›|•|·|>|/)\s".encode())
# What ends a sentence or a part of one: at a line's end, or within it before white space.
PUNCTUATED = re.compile("(?:[.!?…][\"')\\]”’»]*(?:\\s|$)|[,;:،؛]\\s*$|[。！？।؟、，；：])")
# What a list's items start with.
MARK = re.compile(r"^\s*(?:[-*+]|•|–|\d{1,3}[.)])\s+".encode())
# What lines of source code end with, start with or hold.
CODE = re.compile(
    rb"[;{}]\s*$|\w\(.*\)[:,]?\s*$|^\s*[)\]}]+[;,]*\s*$"
    rb"|^\s*(?:if|elif|else|for|while|with|try|except|switch|def|class)\b.*[:{]\s*$"
    rb"|^\s*(?://|/\*|#include\b|import\s|from\s\S+\simport\b|return\b)"
    rb"|\s(?:[-+*/|&%<>=!:]?=|->|=>)\s"
)
INDENTED = (b"  ", b"\t")
# Phrases that page furniture consists of, in small letters.
FURNITURE = tuple(
    phrase.encode()
    for phrase in (
        "accept cookies", "accept all cookies", "uses cookies", "use of cookies", "enable javascript",
        "all rights reserved", "terms of use", "terms of service", "privacy policy", "skip to content",
        "skip to main content", "lorem ipsum", "click here", "read more", "alle rechte vorbehalten",
        "datenschutzerklärung", "tous droits réservés", "politique de confidentialité",
        "todos los derechos reservados", "política de privacidad",
    )
)


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules. Shares are of a line's or a document's characters outside white space."""

    max_symbol_share: float = 0.08
    min_menu_items: int = 4
    max_words_per_item: float = 4.0
    max_capital_share: float = 0.7
    min_shouted_letters: int = 12
    max_stutter_share: float = 0.3
    min_stutter_words: int = 6
    max_furniture_words: int = 25
    max_fragment_words: int = 8
    max_fragment_bytes: int = 80
    min_fragment_lines: int = 3
    min_verse_words: float = 4.0
    min_item_words: float = 2.0
    min_code_lines: int = 3
    min_code_share: float = 0.5
    max_lost_share: float = 0.4
    min_words: int = 20
    max_repeated_percent: int = 30


def count(text: bytes, letters: bytes) -> int:
    return len(text) - len(text.translate(None, letters))


def repeated_words(codes: np.ndarray) -> int:
    """Words inside windows of eight consecutive words that occur twice or more; equal words have equal codes."""
    n = len(codes)
    if n <= WINDOW:
        return 0
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    hashes = np.zeros(n - WINDOW + 1, np.uint64)
    for k in range(WINDOW):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[k : n - WINDOW + 1 + k]
    hashes.sort()
    if not (hashes[1:] == hashes[:-1]).any():
        return 0
    level = codes
    for reach in (1, 2, 4):  # numbers for windows of 2, 4 and 8 words, equal for equal windows only
        level = np.unique(level[:-reach] * (n + 1) + level[reach:], return_inverse=True)[1]
    again = np.bincount(level)[level] > 1
    starts = np.flatnonzero(again)
    edges = np.bincount(starts, minlength=n + 1) - np.bincount(starts + WINDOW, minlength=n + 1)
    return int((np.cumsum(edges) > 0).sum())


def line_fault(line: bytes, rules: LineRules = LineRules()) -> str | None:
    """The first rule that the line breaks, or None."""
    if mark := MARK.match(line):
        line = line[mark.end() :]
    size = len(line.translate(None, WHITE))
    if count(line, SYMBOLS) > rules.max_symbol_share * size:
        return "symbols"
    capitals = count(line, CAPITALS)
    if capitals > rules.max_capital_share * max(rules.min_shouted_letters, capitals + count(line, SMALL)):
        return "capitals"
    words = line.split()
    items = len(MENU.findall(line)) + 1
    if items >= rules.min_menu_items and len(words) <= rules.max_words_per_item * items:
        return "navigation"
    if len(words) >= rules.min_stutter_words:
        if sum(map(eq, words, words[1:])) > rules.max_stutter_share * len(words):
            return "stutter"
    if len(words) <= rules.max_furniture_words:
        small = line.translate(LOWER)
        if any(phrase in small for phrase in FURNITURE):
            return "boilerplate"
    return None


def fragments(lines: list[bytes], rules: LineRules = LineRules()) -> set[int]:
    """The places of short unpunctuated lines that stand in runs; blank lines don't end a run.

    Runs whose lines have as many words as those of verse stay, and so do marked
    lists whose items are longer than a menu's.
    """
    found: set[int] = set()
    run: list[int] = []
    for k, line in enumerate([*lines, b"."]):
        if not line or line.isspace():
            continue
        if (
            len(line) <= rules.max_fragment_bytes
            and len(line.split()) <= rules.max_fragment_words
            and not PUNCTUATED.search(MARK.sub(b"", line, count=1).decode())
        ):
            run.append(k)
            continue
        if len(run) >= rules.min_fragment_lines:
            items = [MARK.sub(b"", lines[i], count=1) for i in run]
            marked = all(len(item) < len(lines[i]) for i, item in zip(run, items, strict=True))
            least = rules.min_item_words if marked else rules.min_verse_words
            if sum(len(item.split()) for item in items) < least * len(run):
                found.update(run)
        run = []
    return found


def source_code(lines: list[bytes], rules: LineRules = LineRules()) -> set[int]:
    """The places of lines in runs of source code: lines that look like it or are indented; blank lines don't end a run."""
    found: set[int] = set()
    run: list[int] = []
    sure = 0
    for k, line in enumerate([*lines, b"."]):
        if not line or line.isspace():
            continue
        like = CODE.search(line) is not None
        if like or line.startswith(INDENTED):
            run.append(k)
            sure += like
            continue
        if sure >= max(rules.min_code_lines, rules.min_code_share * len(run)):
            found.update(run)
        run, sure = [], 0
    return found


def clean(text: str | None, rules: LineRules = LineRules()) -> tuple:
    """The counts of a text, its verdict and what is left of it."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    numbers: dict = {}
    codes = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    repeats = repeated_words(codes)
    failed = len(words) < rules.min_words or 100 * repeats > rules.max_repeated_percent * len(words)

    lines = raw.split(b"\n")
    worded = [line for line in lines if line and not line.isspace()]
    faulty = fragments(lines, rules) | {k for k, line in enumerate(lines) if line and line_fault(line, rules)}
    if faulty:
        faulty -= source_code(lines, rules)
    left, lost = [], 0
    for k, line in enumerate(lines):
        if k in faulty:
            lost += len(line.translate(None, WHITE))
        else:
            left.append(line)
    white = count(raw, WHITE)
    kept = not failed and lost <= rules.max_lost_share * (len(raw) - white)
    rest = b"\n".join(left).decode() if lost else text
    return (
        len(words), len(text) - white, count(raw, SYMBOLS), len(worded) - len(set(worded)), repeats, failed, kept, rest,
    )


COUNTS = {
    "n_words": "bigint",
    "word_chars": "bigint",
    "n_symbols": "bigint",
    "n_dup_lines": "bigint",
    "n_repeat_words": "bigint",
    "base_failed": "boolean",
    "kept": "boolean",
}


def judged(docs: DataFrame, rules: LineRules = LineRules(), keep: list[str] | None = None) -> DataFrame:
    """docs (its ``keep`` columns) with the counts and the verdict on every text.

    Null and empty texts have no words and are not kept. Lines end at \\n
    alone. Repeated rows are judged alike.
    """

    def compute(texts: list) -> Iterable:
        return zip(*(clean(t, rules)[:-1] for t in texts), strict=True)

    return with_computed(docs, COUNTS, compute, keep=keep)


def cleaned(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines, in the columns of docs."""

    def compute(texts: list) -> Iterable:
        return zip(*(clean(t, rules)[-2:] for t in texts), strict=True)

    passed = with_computed(docs, {"__kept": "boolean", "__text": "string"}, compute).where("__kept")
    return with_text(passed, F.col("__text"), docs.columns)


def document_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Every document's word, symbol and repetition counts and whether the rules keep it."""
    return judged(read(spark, root, "documents"), keep=["doc_id"])
