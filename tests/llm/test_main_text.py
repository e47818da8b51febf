"""Main text of small pages, all of them made up for these tests."""

from __future__ import annotations

import pytest

from quarry.llm.main_text import extract_main_text, main_text

LONG = "A long paragraph of real prose, with commas, that goes on for a while so that it gets points, as it should."

PAGES = {
    "article with parts that don't belong": (
        f'<head><title>T</title><script>var t="</p><p>no";</script></head><nav><a href="/">Home</a></nav><div class="ad">{LONG}</div>'
        f"<article><header><h1>Title</h1></header><p><b>One &lt; two&nbsp;&amp;amp;\n three.<br><p>{LONG}</p><form><p>Your mail</form>"
        f'<p>Short<span class="ad-box">buy <span>it</span> now</span>.</p></article><article class="comment"><p>{LONG} {LONG}</article><footer>&copy; me</footer>',
        f"Title\nOne < two &amp; three.\n{LONG}\nShort.",
    ),
    "no article element": (
        f'<body><header>Site</header><div id="wrap"><ul class="menu"><li><a href="#">x</a></ul><div class="content has-sidebar"><h1>T</h1><p>{LONG}<p>Short.'
        f'<ul><li>one<li>two</ul></div><div class="sidebar"><p>{LONG}</div><section id="comments"><p>{LONG} {LONG} {LONG}</section></div>',
        f"T\n{LONG}\nShort.\none\ntwo",
    ),
    "neighbours alike": (f'<div><div class="a"><p>{LONG}</div><div class="a"><p>tiny</div><div>Imprint</div></div>', f"{LONG}\ntiny"),
    "list of links in the text": (
        f'<main><p>{LONG} <a href="/x">more</a></p><ul><li><a href="/1">first link</a><li><a href="/2">second link</a><li><a href="/3">third link</a></ul><p>End.</main>',
        f"{LONG} more\nEnd.",
    ),
    "cookie notice larger than the text": (f'<div class="cookie-notice" role="dialog"><p>{LONG}<p>{LONG}</div><article><p>Few words.</article>', "Few words."),
    "hidden": (f'<article><p>{LONG}<p hidden>no<p style="display: none">no<div aria-hidden="true">no</div></article>', LONG),
    "cut off inside a tag": (f"<article><p>{LONG}<p cla", LONG),
    "not closed at all": (f"<!-- a --><article><h2>A<p>{LONG}<!-- <p>no", f"A\n{LONG}"),
    "stray quote": (f"<article><p don't>{LONG}</p></article>", LONG),
    "only text": ("a < b and 3<4", "a < b and 3<4"),
    "no text": ("<p><p></p></article>", ""),
    "nothing": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_pages(name):
    source, want = PAGES[name]
    assert main_text(source) == want


@pytest.mark.parametrize("source", ["<div>" * 50_000, "<a " * 200_000, '<a b="' * 100_000, "<b>" * 100_000 + "<p>x" * 50_000, "<!--" * 200_000, "</i>" * 100_000, "<script>" * 100_000])
def test_broken_pages_take_little_time(source):
    assert len(main_text(source + LONG)) < len(source)


def test_table(spark):
    rows = [(1, "u", f"<article><p>é {LONG}</article>", "mine"), (1, "u", f"<article><p>é {LONG}</article>", "mine"), (2, None, None, None), (None, "v", "", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    want = (1, "u", f"é {LONG}", len(LONG) + 2)
    assert sorted(map(tuple, found.collect()), key=str) == sorted([want, want, (2, None, "", 0), (None, "v", "", 0)], key=str)
    assert extract_main_text(pages.limit(0)).count() == 0
