"""Line rules: counts against plain counting, verdicts on labelled documents and odd rows."""

import re

import pytest
from pyspark.sql import functions as F

from staylens.llm.line_quality import clean, cleaned, document_verdicts, judged, line_fault

PROSE = "The harbour was quiet in the early morning light. Two boats had left before dawn, as they always did in spring."


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    copies = sum(line in lines[:i] for i, line in enumerate(lines))
    failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated), failed


@pytest.mark.parametrize(
    "text",
    [
        None, "", " \n\x0b", "é" * 9, PROSE, f"{PROSE}\n{PROSE}\n \n ", "a b c d e f g h a b c d e f g h", "x " * 300,
        f"{PROSE} #tag & <b>\n\nEnd\n\nEnd", "one two three " * 5 + PROSE * 2,
    ],
)
def test_counts(text):
    assert clean(text)[:6] == plain_counts(text)


def test_counts_and_verdicts_of_the_corpus(spark, sf):
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    got = {r["doc_id"]: tuple(r)[1:] for r in document_verdicts(spark, sf).collect()}
    assert {i: g[:6] for i, g in got.items()} == {i: plain_counts(t) for i, t in docs.items()}
    assert all(not g[6] for g in got.values() if g[5])


def test_good_documents_stay_and_bad_ones_go(spark, sf):
    labels = spark.read.parquet(f"{sf}/labels.parquet".replace("sf0.001", "sf0.01"))
    found = document_verdicts(spark, sf.replace("sf0.001", "sf0.01")).where("NOT base_failed").join(labels, "doc_id")
    wrong = found.where((F.col("quality") == 1) != F.col("kept")).count()
    assert wrong <= 0.02 * found.count()


# The lines are made up for the test.
@pytest.mark.parametrize(
    ("line", "fault"),
    [
        (PROSE, None),
        ("NATO and the EU met on Monday.", None),
        ("Home | News | Sport | Weather | Contact", "symbols"),
        ("Home › News › Sport › Weather", "navigation"),
        ("BUY THIS NOW!! BEST PRICES EVER!!", "capitals"),
        ("We use cookies. Accept all cookies to go on.", "boilerplate"),
        ("very very very very good good good", "stutter"),
        ("###", "symbols"),
    ],
)
def test_line_rules(line, fault):
    assert line_fault(line.encode()) == fault


# The lines are made up for the test.
@pytest.mark.parametrize(
    ("lines", "left"),
    [
        (["Home", "News", "Contact", PROSE, PROSE[:30] + "."], [PROSE, PROSE[:30] + "."]),
        ([PROSE, "Home", "", "Our team", "", "Jobs at the harbour"], [PROSE, "", ""]),
        (["The harbour", "", PROSE, "", "In spring", PROSE[:30] + "."], None),
        (["The sea is wide,", "the boat is small;", "who rows tonight?", "“Not I.”", PROSE], None),
        (["港は静かだった。", "船が二隻出た。", "春はいつもそうだ。", PROSE], None),
    ],
)
def test_runs_of_short_unpunctuated_lines_go(lines, left):
    kept, rest = clean("\n".join(lines))[-2:]
    assert kept and rest.split("\n") == (lines if left is None else left)


CODE = """import math

def areas(sides, scale):
    total = 0
    for side in sides:
        if side > 0 and scale != 0:
            total += side ** 2 * scale
    return total

while (a < b && c[a] & 1) {
    a = a << 1 | 1; *p = &q;
}
print(areas([1, 2, 3], 5 % 3))"""
VERSE = """The tide went out before the bells
and left the boats upon the sand
a gull went over calling twice
to no one waiting on the land

We mended nets until the light
had gone behind the harbour wall
then someone lit a single lamp
and nobody spoke at all"""
LIST = """* two large eggs
* 200 g of flour
* a pinch of salt
* some warm milk
* butter for the pan
* sugar and lemon juice
1. whisk the eggs
2. add flour and milk"""


@pytest.mark.parametrize("text", [CODE, VERSE, LIST, f"{PROSE}\n\n{CODE}\n\nIt was late when they came home.", CODE.replace("\n", "\n\n")])
def test_code_verse_and_lists_stay(text):
    assert clean(text)[-3:] == (False, True, text)


# The lines are made up for the test.
@pytest.mark.parametrize(
    "menu", ["* Home\n* News\n* Contact", "  Home\n  News\n  Contact\n  Jobs", "Buy &&& now ###\nget %%% it $$$\nbest *** price |||"]
)
def test_marks_indents_and_symbols_alone_save_no_line(menu):
    text = f"{PROSE}\nThe gulls had gone out with them, and the nets hung drying on the wall."
    assert clean(f"{menu}\n{text}")[-2:] == (True, text)


def test_marks_are_whole_characters_at_the_start():
    lines = [f"{PROSE} {PROSE.lower()}", "CAFÓ â Ó", "• CAFÓ – Ó", "boat - Ó sea", "â € “ ¢"]
    assert clean("\n".join(lines))[-1] == lines[0]
    assert clean("\n".join([PROSE, "• zwei Eier", "– etwas Öl", "• eine Prise Salz"]))[-1].count("\n") == 3


def test_failing_lines_go_and_the_rest_stays(spark, documents):
    menu = "Home | News | Sport | Weather | Contact"
    docs = documents([f"{menu}\n{PROSE} {PROSE[:30]}\n\nIt ended well.", f"{menu}\n" * 9 + PROSE, None, "", PROSE, PROSE])
    out = cleaned(docs.withColumn("kept", F.lit("x")).withColumn("clean text", F.lit(1)))
    rows = sorted(out.collect(), key=lambda r: r["doc_id"])
    assert [r["doc_id"] for r in rows] == [0, 4, 5]
    assert rows[0]["text"] == f"{PROSE} {PROSE[:30]}\n\nIt ended well." and rows[0]["n_chars"] == len(rows[0]["text"])
    assert out.columns == [*docs.columns, "kept", "clean text"] and rows[0]["kept"] == "x"
    assert judged(docs.limit(0)).count() == 0 and judged(docs).count() == 6
