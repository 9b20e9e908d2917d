"""Main text of made-up pages whose layout names could be taken for menus and the like."""

from __future__ import annotations

import json
import time

import pytest

from statcanon.llm.page_text import extract_text, main_text, page_tree

MENU = "<nav><a href='/'>Home</a></nav>"
FOOT = "<div class='site-footer'>Imprint</div>"


@pytest.mark.parametrize(("body", "text"), [
    (f"{MENU}<div class='content has-sidebar'><p>One.</p><p>Two.</p></div>{FOOT}", "One.\nTwo."),
    (f"{MENU}<article class='post tag-sharing'><p>One.</p></article>{FOOT}", "One."),
    (f"<div class='sidebar'>{MENU}<article><p>One.</p></article></div>{FOOT}", "One."),
    (f"<form id='page'>{MENU}<div><p>One.</p></div>{FOOT}</form>", "One."),
    ("<form><div><p>One.</p><p>Two.</p></div></form>", "One.\nTwo."),
    ("<article><p>One.</p><figure><img src='x'><figcaption>Caption.</figcaption></figure></article>", "One.\nCaption."),
    ("<article><p>One.</p></article><div class='comments'><article>Reply.</article></div>", "One."),
    ("<h1 class='post-title'>Title</h1><div class='content'><p>One.</p></div>", "Title\nOne."),
    ("<h1 class='post-title'>Title</h1><div class='post-meta'>By me</div><div class='post-content'><p>One.</p></div>", "Title\nOne."),
    ("<div class='content'><p>One.</p><figcaption class='main-image'>Caption.</figcaption></div>", "One.\nCaption."),
    ("<div><p>One.</p></div><form class='search'><p>Find</p></form><form><p>Your name</p></form>", "One."),
])
def test_article_is_kept(body, text):
    page = f"<html><head><title>Title</title></head><body>{body}</body></html>"
    assert main_text(page, json.dumps(page_tree(page).packed())) == text


def alone(page):
    return main_text(page, json.dumps(page_tree(page).packed()))


def test_deep_nesting_keeps_every_block():
    assert alone("<div>x" * 3000 + "</div>" * 3000 + "<p>end") == "\n".join(["x"] * 3000 + ["end"])


@pytest.mark.parametrize("part", ["<a href=\"x>t ", "<a '", "<script ", "<!x ", "</p ", "<div>", "</i>", "<p>x"])
def test_broken_markup_takes_linear_time(part):
    start = time.process_time()
    alone("<p>One.</p>" + part * 20_001)
    assert time.process_time() - start < 5


def test_text_after_an_unclosed_quote_is_kept():
    assert alone("<p>One.</p><p class=\"x>Two.</p><p>Three.</p>") == "One.\nTwo.\nThree."


def test_pages_of_a_host_show_what_is_template(spark):
    """The names don't tell the notice from the article here: alone, a page keeps both."""
    def page(i):
        return f"<body><div class='xa'><p>Made with care.</p></div><div class='xb'><h2>Summary</h2><p>Story {i}.</p></div><div class='xc'>All rights kept.</div></body>"

    pages = [("https://a.example/1", page(1)), ("https://a.example/2", page(2)), ("https://a.example/2b", page(2)),
             ("https://b.example/", page(3)), ("https://b.example/copy", page(3)), ("https://c.example", None)]
    found = {r.url: r.text for r in extract_text(spark.createDataFrame(pages, "url string, html string").repartition(3)).collect()}
    whole = "Made with care.\nSummary\nStory 3.\nAll rights kept."
    assert found == {"https://a.example/1": "Summary\nStory 1.", "https://a.example/2": "Summary\nStory 2.", "https://a.example/2b": "Summary\nStory 2.",
                     "https://b.example/": whole, "https://b.example/copy": whole, "https://c.example": ""}
