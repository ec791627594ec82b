"""Main text of pages that are easily cut too much or too little; all pages are made up for the test."""

from __future__ import annotations

import time

import pytest

from gridcast.llm import page_text


@pytest.mark.parametrize("html, text", [
    ("<article><h2 id='how-to-search'>How to search</h2><p>a</p></article>", "How to search\n\na"),
    ("<article><h2 id='menu'>Menu</h2><p class='notice'>b</p><ul><li class='share'>c</li></ul></article>", "Menu\n\nb\n\nc"),
    ("<article><section id='how-to-share'><p>a</p></section><div id='comments'><p>c</p></div></article>", "a"),
    ("<title-bar>t</title-bar><article>a</article>", "a"),
    ("<main><svg-icon></svg-icon><p>a</p></main>", "a"),
    ("<p>a</p><svg><path d='M0'/><text>x</text></svg><p>b</p>", "a\n\nb"),
    ("<p>a<svg><p>b", "a\n\nb"),
    ("<p>1 < 2 and 3 > 2 &amp;lt;</p>", "1 < 2 and 3 > 2 &lt;"),
    ("<p title='x > y' data-a=\"</p>\">a</p><p>b <!-- c --> d</p><!-- e", "a\n\nb d"),
    ("<p class=\"a>b</p>", "b"),
    ("<p>a</p><script>if (a</b) '</p>'</SCRIPT ><p>b</p><script>c", "a\n\nb"),
])
def test_one_page(html, text):
    assert page_text.main_text(f"<html><body>{html}") == text


@pytest.mark.parametrize("piece", ["<a ", "<a b='", "<a b=\"<a b='", "<script ", "<svg>", "<!--", "</", "<div>", "= '", "<title-bar>", "<div class=ad>"])
def test_time_grows_with_the_length(piece):
    start = time.perf_counter()
    page_text.main_text(piece * 8000)
    assert time.perf_counter() - start < 1.0


def _texts(spark, bodies: list[str]) -> list[str]:
    rows = [(i, f"https://site.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string")
    return [r.text for r in page_text.extract_main_text(pages).orderBy("page_id").collect()]


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "{}"])
def test_headings_that_all_recipes_share_stay(spark, wrap):
    recipe = "<h1>Cake {0}</h1><div class=title><h2>Ingredients</h2></div><ul><li>{0} eggs</ul><h2>Method</h2><p>Bake {0} minutes."
    got = _texts(spark, [wrap.format(recipe.format(i)) for i in range(8)])
    assert got == [f"Cake {i}\n\nIngredients\n\n{i} eggs\n\nMethod\n\nBake {i} minutes." for i in range(8)]


def test_the_tree_cuts_what_has_no_telling_name(spark):
    # The list marks the current page, so its markup differs but not its text.
    links = lambda i: "".join(f"<li{' class=on' * (i == j)}>Part {j}" for j in range(8))
    body = "<article><div class=xa><ul>{1}</ul></div><div class=xb><p>Story {0}</div><div class=xc><p>Sign up {2}</div></article>"
    assert _texts(spark, [body.format(i, links(i), i // 6) for i in range(8)]) == [f"Story {i}" for i in range(8)]
