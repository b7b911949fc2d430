"""Page text: the article's own text, repeats against plain search, broken and odd pages.

All pages are made up for the test.
"""

import random
import re
import time
from html import unescape

import pytest
from pyspark.sql import functions as F

from staylens.llm.page_text import extracted, main_text, page_texts, parse, run_hash, runs_on_pages

PAGES = "page_id BIGINT, url STRING, html STRING"


def text_of(html):
    return main_text(parse(html), (), 8)


def test_corpus_gives_the_articles(spark, sf):
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{sf}/pages.parquet").collect()}
    rows = page_texts(spark, sf).collect()
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search("<article>(.*)</article>", pages[row["page_id"]], re.DOTALL)[1]
        blocks = (" ".join(unescape(re.sub("<[^>]*>", " ", b)).split()) for b in re.split("</?(?:p|h1)>", article))
        assert row["text"] == "\n".join(b for b in blocks if b) and row["n_chars"] == len(row["text"])


def test_furniture_goes_by_markup():
    html = """<html><head><title>T</title></head><body><header><h1>Site</h1></header><nav>Home</nav>
    <div class="cookie-notice">We use cookies</div><div id="sidebar"><p>Popular</p></div>
    <main><article><header><h1>The title</h1></header><p>One <b>bold</b>&nbsp;word &lt;b&gt; &amp; more.<p>Two<br>lines
    <div class='ad'><p>Buy</p></div><form><label>Mail</label><input></form><aside>See also</aside>
    <script>if (a < b) document.write("<p>no</p>")</script><!-- <p>no</p> --><ul><li>First</li><li>Second</li></ul>
    <span class="share">Share</span> the end.</article>
    <section id="comments"><article class="comment"><p>Nice!</p></article></section></main><footer>Imprint</footer></body>"""
    assert text_of(html) == "The title\nOne bold word <b> & more.\nTwo lines\nFirst\nSecond\nthe end."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""), ("", ""), ("plain < text", "plain < text"), ("<p>cut off <b", "cut off"), ("<p>a</b></i></p></div>b", "a\nb"),
        ("<article><p>x<script>never closed <p>y", "x"), ("<p title='a>b' class=\"x>ad\">q</p>", ""), ("<p title='open>t</p>", "t"),
        ("<div " + "a" * 50_000 + "'", ""), ("<" * 20_000, "<" * 20_000), ("<div>" * 3_000 + "deep", "deep"), ("&#0;&bogus;&am", "�&bogus;&am"),
    ],
)
def test_broken_markup(html, text):
    assert text_of(html) == text


@pytest.mark.parametrize("seed", range(10))
def test_repeated_runs(seed):
    rng = random.Random(seed)
    streams = [[str(rng.randint(0, 2)) for _ in range(rng.randint(0, 30))] for _ in range(8)]
    run = rng.choice([3, 5, 4])
    want = {(tuple(s[i : i + run]), k) for k, s in enumerate(streams) for i in range(len(s) - run + 1)}
    hashes, kinds, pages = runs_on_pages(streams, run)
    assert len(set(hashes)) == len(hashes)
    named = {run_hash(list(words)): words for words, _ in want}
    assert sorted((named[hashes[k]], p) for k, p in zip(kinds, pages, strict=True)) == sorted(want)


@pytest.mark.parametrize("tasks", [1, 8])
def test_large_and_small_hosts_lose_the_same_notice(spark, tasks):
    notice = "Your visit helps us to keep this little site alive and well"

    def page(host, i, every):
        own = f"Story {i} tells of day {i} and of night {i} at the coast where it rained on {i}"
        return i, f"http://{host}.example/{i}", f"<div>{own}</div>" + f"<div>{notice}</div>" * (i % every == 0)

    rows = [page("small", i, 10) for i in range(30)] + [page("large", i, 1500) for i in range(4500)]
    pages = spark.createDataFrame(rows, PAGES).repartition(tasks)
    for tokens in (3_000, 10**9):
        assert extracted(pages, stream_tokens=tokens).where(F.col("text").contains("visit")).count() == 0
    assert extracted(pages.where("url LIKE '%large%' AND page_id < 3000")).where(F.col("text").contains("visit")).count() == 2


def test_stray_end_tags_take_linear_time():
    def seconds(n):
        start = time.perf_counter()
        parse("<div>" * n + "</p>" * n)
        return time.perf_counter() - start

    assert min(seconds(40_000) for _ in range(3)) < 16 * min(seconds(5_000) for _ in range(3))


def test_unmarked_furniture_goes_by_repetition(spark):
    notice = "Your visit helps us to keep this little site alive and well"
    rows = [(i, f"http://a.example/{i}", f"<div>{notice}</div><div>Story {i} tells of day {i} and of night {i} at the coast where it rained</div>") for i in range(5)]
    rows += [(9, "http://b.example/", f"<div>{notice}</div>"), (9, "http://b.example/", f"<div>{notice}</div>"), (None, None, None)]
    pages = spark.createDataFrame(rows, PAGES).withColumn("host", F.lit("extra")).withColumn("text", F.lit(1))
    got = {(r["page_id"], r["text"]) for r in extracted(pages).collect()}
    assert got == {(i, f"Story {i} tells of day {i} and of night {i} at the coast where it rained") for i in range(5)} | {(9, notice), (None, "")}
    assert extracted(pages).count() == 8 and extracted(pages.limit(0)).count() == 0
