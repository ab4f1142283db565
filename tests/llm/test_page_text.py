"""Main text of pages: markup, surroundings, and lines that neighbours share."""

import random
from functools import cache

from faultline.llm.page_lines import page_lines
from faultline.llm.page_text import extract_text, shared_places

PAGES = "page_id long, url string, html string, lines string"


def texts(spark, rows):
    table = spark.createDataFrame([(*r, "own") for r in rows], PAGES)
    return {r["page_id"]: r["text"] for r in extract_text(table).collect()}


def read(html):
    return [line.text for line in page_lines(html)]


def test_a_marked_article_is_read_without_its_surroundings():
    html = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p><article>";</script></head><body class="page with-sidebar">
    <nav><ul><li><a href="/a">Menu</a></li></ul></nav><!-- <p>gone</p> --><div class="ad">Buy<div>now</div></div>
    <article><header><h1>A &amp; B</h1></header><p>First\n <b>bold<br>line &lt;x&gt;&nbsp;end<p>Second<form><input>mail</form><ul><li>one<li>two</ul>
    <div id='comments'><article>me too</article></div></article><aside>more</aside><footer>&copy; site</footer>"""
    assert read(html) == ["A & B", "First bold line <x> end", "Second", "one", "two"]


def test_broken_markup_is_read_to_its_end():
    assert read("a < b <p>c<q d='>'>e<!-- never closed <p>f") == ["a < b", "ce"]
    assert read("<p title='it>x</p>y<script>z") == ["x", "y"]
    assert read("") == read("<p> \n</p>") == []
    assert read("<a" * 50_000 + "<b '" * 20_000 + "<div>" * 20_000)[0].startswith("<a<a")


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(4)
    for _ in range(200):
        own, other = (rng.sample(range(14), rng.randrange(12)) for _ in range(2))

        @cache
        def longest(i, j):
            if i == len(own) or j == len(other):
                return 0
            return 1 + longest(i + 1, j + 1) if own[i] == other[j] else max(longest(i + 1, j), longest(i, j + 1))

        found = shared_places(own, other)
        order = [other.index(own[k]) for k in found]
        assert len(found) == longest(0, 0) and found == sorted(found) and order == sorted(order)
    assert shared_places([1, 1, 1, 2], [1, 1, 3]) == [0, 1]


def test_lines_shared_with_the_nearest_page_go(spark):
    page = "<body><div>Site name</div><div>Home</div><div>{}</div><div>All rights reserved</div>"
    rows = [(k, f"https://one.example/{'news' if k < 5 else 'shop'}/{k}", page.format(f"story {k}")) for k in range(9)]
    rows += [(20, "https://one.example/news/1?again=1", page.format("story 1"))]  # a copy deletes nothing
    rows += [(30, "https://two.example/", page.format("alone")), (31, None, "<p>no address</p>"), (32, "https://one.example/x", None)]
    rows += [(40 + k, f"https://three.example/{k}", "<div>Top</div><article><p>same words</p></article>") for k in range(2)]
    rows += [(42, "https://three.example/3", "<div>Top</div><div>else</div>")]
    found = texts(spark, rows)
    assert {k: found[k] for k in range(9)} == {k: f"story {k}" for k in range(9)} and found[20] == "story 1"
    assert found[30].split("\n\n") == ["Site name", "Home", "alone", "All rights reserved"]
    assert (found[31], found[32], found[40], found[42]) == ("no address", "", "same words", "else")


def test_repeated_rows_stay_and_an_empty_table_is_empty(spark):
    row = (1, "https://one.example/a", "<p>text</p>", "own")
    assert [r["text"] for r in extract_text(spark.createDataFrame([row, row], PAGES)).collect()] == ["text", "text"]
    assert extract_text(spark.createDataFrame([], PAGES)).isEmpty()
