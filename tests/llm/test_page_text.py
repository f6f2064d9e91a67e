"""Main text of pages: blocks, alignment, neighbours. All pages here are made up for the tests."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tidemark.llm.page_text import common_lines, extract, page_blocks, page_texts


@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_common_lines_are_a_longest_common_subsequence(ours, theirs):
    best = [[0] * (len(theirs) + 1) for _ in range(len(ours) + 1)]
    for i, a in enumerate(ours):
        for j, b in enumerate(theirs):
            best[i + 1][j + 1] = best[i][j] + 1 if a == b else max(best[i][j + 1], best[i + 1][j])
    found = sorted(common_lines(ours, theirs))
    rest = iter(theirs)
    assert len(found) == best[-1][-1] and all(ours[i] in rest for i in found)


def test_blocks():
    page = """<title>T</title><header>Site</header><NAV><div>Menu</div></NAV><article class="comment"><header><h1>A &amp;
    B</h1></header><p>One <b>two</b>three<br>four<p>five &lt;&eacute;&#233;<div class="x ad-box">Buy<div>now</div></div>six
    <script>"</p>"</script></article><div>Open</div><footer>F"""
    lines, places = page_blocks(page)
    assert list(zip(lines, places)) == [
        ("Site", "f"), ("Menu", "f"), ("A & B", "a"), ("One twothree", "a"), ("four", "a"), ("five <éé", "a"),
        ("Buy", "f"), ("now", "f"), ("six", "a"), ("Open", "o"), ("F", "f"),
    ]


@pytest.mark.parametrize(
    "page, text",
    [
        ('<article><p class="ad">Buy<p>One</p><p>Two</p></article>', ["One", "Two"]),
        ('<article><p class="ad">Buy <b>now<div>One</div>Two</article>', ["One", "Two"]),
        ('<article><ul><li class="ad">Buy<ul><li>now</ul><li>One</li><li>Two</ul><p>Three</article>', ["One", "Two", "Three"]),
        ('<article><table><tr><td class="ad">Buy<td>One<tr class="ad"><td>Buy<tr><td>Two</table>Three</article>', ["One", "Two", "Three"]),
        ('<article><dl><dt class="ad">Buy<dd>One</dl>Two</article>', ["One", "Two"]),
        ('<article><section><p class="ad">Buy</section>One</article>', ["One"]),
        ('<article>One<div class="ad">Buy</article><article>Two</article>', ["One", "Two"]),
        ('<div><article>One<p class="ad">Buy</p></div>Two <b>and<p>three</b></p></article></div>', ["One", "Two and", "three"]),
    ],
)
def test_adverts_without_an_end_tag_end_where_html_ends_them(page, text):
    lines, places = page_blocks(page)
    assert [line for line, place in zip(lines, places) if place == "a"] == text and "f" in places


@pytest.mark.parametrize(
    "page, text",
    [
        ("<p>One<script>var a = '<p>';</script> and <label>two</label> <picture><img></picture>three</p>", ["One and two three"]),
        ("<p>One<noscript><div>no</div></noscript> line</p><p>Two</p>", ["One line", "Two"]),
        ("<p>One</p><![foo[ x ]]><p>Two</p>", ["One", "Two"]),
        ("<p>One</p><![if IE]>Two<![endif]>", ["One", "Two"]),
        ("<p>One</p><![ x", ["One"]),
        ("<p>One</p><!x <p>Two", ["One", "Two"]),
    ],
)
def test_hidden_elements_and_odd_declarations_leave_lines_alone(page, text):
    assert page_blocks(page)[0] == text


def test_pages_without_articles_lose_what_neighbours_share(spark):
    frame = "<div>Welcome</div><p>{}</p><p>{}</p><div>All rights reserved</div>"
    rows = [(i, f"https://a.example/x/{i}?q", frame.format(f"Text {i}", "Same twice"), "", 1) for i in range(30)]
    rows += [(90, "http://b.example/x", frame.format("alone", "b"), "", 1), (91, None, "<p>no url</p>", "", 1), (92, "http://b.example", None, "", 1)]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string, text string, row int"))
    got = {r.page_id: r.text for r in found.collect()}
    assert all(got[i] == f"Text {i}" for i in range(30))
    assert got[90] == "Welcome\nalone\nb\nAll rights reserved" and got[91] == "no url" and got[92] == ""
    assert extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_pages_with_articles_lose_what_neighbours_share_around_them(spark):
    page = "<div>Our site</div><h1>Headline {0}</h1><nav>Menu {0}</nav><article><p>Text {0}</p><p>Same quote</p></article><div>Our address</div>"
    rows = [(i, f"https://a.example/x/{i}", page.format(i)) for i in range(20)] + [(90, "http://b.example/x", page.format(90))]
    found = extract(spark.createDataFrame(rows, "page_id long, url string, html string"))
    got = {r.page_id: r.text for r in found.collect()}
    assert got.pop(90) == "Text 90\nSame quote"
    assert got == {i: f"Headline {i}\nText {i}\nSame quote" for i in range(20)}


def article_by_hand(page: str) -> str:
    inside = re.search(r"<article>(.*?)(</article>|$)", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1|br)>", inside)
    plain = (" ".join(html.unescape(re.sub(r"<[^>]*>", "", b)).split()) for b in blocks)
    return "\n".join(b for b in plain if b)


def test_whole_table(spark, sf_small):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf_small}/pages.parquet").collect()}
    got = {r.page_id: (r.text, r.n_chars) for r in page_texts(spark, sf_small).collect()}
    assert got == {i: (t := article_by_hand(p), len(t)) for i, p in pages.items()}
