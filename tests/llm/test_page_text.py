"""Main text of web pages.  All pages are made up for the tests, some of them
broken on purpose."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillwise.llm import page_text

SCHEMA = "page_id bigint, url string, html string"


def page(i: int, body: str) -> tuple[int, str, str]:
    return i, f"https://news.example.org/{i}", f"<html><head><title>T {i}</title></head><body>{body}</body></html>"


def texts(spark, rows) -> dict[int, str]:
    return {row.page_id: row.text for row in page_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_only_the_article_is_left(spark):
    body = """<header><h2>The Paper</h2></header><nav><ul><li><a href="/">Home</a><li><a href='/b'>B</a></ul></nav>
      <div class="cookie-notice"><p>We use cookies.</p></div><aside><p>Weather</p></aside><!-- <p>old</p> -->
      <article id="post-1"><header><h1>News &amp; more</h1></header><p>First&nbsp;line<br>goes   on, 1 &lt; 2 &#8212; <a title="a > b" href=x>linked</a>.
      <p>Second <b>bold<p>Third</b></p><script>var a = "<p>no</p>";</script><ul><li>one<li>two</ul>
      <form><label>Mail</label><input></form><table><tr><td>left<td>right</table>
      <section class="comments"><article class="comment"><p>I disagree!</p></article></section></article>
      <div class="sidebar">More</div><footer>&copy; 2020</footer>"""
    want = ["News & more", "First line goes on, 1 < 2 — linked.", "Second bold", "Third", "one", "two", "left", "right"]
    assert texts(spark, [page(1, body)]) == {1: "\n".join(want)}


def test_what_all_pages_of_a_site_share_is_no_text(spark):
    """Nothing but its repetition tells the notice from the text here."""
    def body(i: int, more: str = "") -> str:
        return f"<div><p>Buy our book today</p></div><div><h1>Title {i}</h1>{more}<p>Text {i} a.</p><p>Text {i} b.</p></div><div><a href=/>Top</a></div>"

    rows = [page(i, body(i, "<blockquote>Quote</blockquote>" if i == 2 else "")) for i in range(5)]
    found = texts(spark, rows)
    assert found[1] == "Title 1\nText 1 a.\nText 1 b." and found[2] == "Title 2\nQuote\nText 2 a.\nText 2 b."
    # Copies of one page tell nothing about the form, nor does a page alone.
    assert texts(spark, [page(7, body(1))] * 4) == texts(spark, [page(7, body(1))]) == {7: "Buy our book today\n" + found[1]}


def test_shapes_become_one_wrapper(spark):
    shapes = [("s", "a\tb+\td"), ("s", "a\td\te"), ("s", "a\tb\td"), ("t", "x\t(h p)+"), ("t", "x\th\tp+\tz")]
    found = page_text.site_wrappers(spark.createDataFrame(shapes, "site string, shape string"))
    assert {row.site: row.wrapper for row in found.collect()} == {"s": "a\tb*\td\te?", "t": "x\t(h p)+\tz?"}


def test_folding_keeps_every_symbol():
    symbols = list("abcbcbcddaxyzxyzq")
    parts, places = page_text.fold(symbols)
    assert parts == ["a", "(b c)+", "d+", "a", "(x y z)+", "q"]
    assert places == [0, 1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 4, 4, 4, 4, 4, 5]


@pytest.mark.parametrize("html, want", [
    (None, ""), ("", ""), ("no tags  at all", "no tags at all"), ("<p>cut off &am", "cut off &am"), ("<article><p>a<", "a<"),
    ("<article><p>a</p><div class='x", "a"), ("<article>a</article><script>no end <p>b", "a"), ("</p></div><p>a</ul>b", "ab"),
    ("<article><p>a <!-- never ends <p>b", "a"), ("<div>" * 3000 + "deep", "deep"), ("<a " * 50_000, ""), ("<button>" * 20_000 + "<p>a", "a"),
    ("<article>" + "<h2>t</h2><p>x</p>" * 20_000 + "</article>", "\n".join(["t", "x"] * 20_000)),
])
def test_odd_pages(spark, html, want):
    rows = [(1, None, html), (1, None, html)]
    found = page_text.main_text(spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit(9) for c in ("text", "site", "shape", "kept")}))
    assert found.columns == ["page_id", "url", "html", "site", "shape", "kept", "text"]
    assert [row.text for row in found.collect()] == [want] * 2


def test_no_pages(spark):
    assert page_text.main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_all_articles_of_a_table_are_found(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "pages.parquet"))
    inside = F.regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    for mark, text in (("<br>", " "), ("</?b>", ""), ("</?(p|h1)>", "\n"), ("&quot;", '"'), ("&amp;", "&")):
        inside = F.regexp_replace(inside, mark, text)
    lines = F.filter(F.split(F.regexp_replace(inside, "[ \t]+", " "), r"\s*\n\s*"), lambda line: F.trim(line) != "")
    found = page_text.main_text(pages).withColumn("want", F.array_join(F.transform(lines, lambda line: F.trim(line)), "\n"))
    assert found.where("text <> want").count() == 0 < found.where("text = want").count()
