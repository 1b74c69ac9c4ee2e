"""Main text of odd, broken and very large pages."""

from __future__ import annotations

import time

import pytest

from pennant.llm.main_text import main_text

LONG = "This part of the article says something that a reader came for, in a sentence of usual length."


@pytest.mark.parametrize("name", ["side-effects", "share-price", "related-work", "search-results", "notice-period",
                                  "social-history", "banner-year"])
@pytest.mark.parametrize("mark", ["id", "class"])
def test_sections_named_like_surroundings_stay(name, mark):
    page = f'<article><h1>Head</h1><p>{LONG}</p><section {mark}="{name}"><p>{LONG}</p></section></article>'
    assert main_text(page) == f"Head {LONG} {LONG}"


def test_headings_named_like_surroundings_stay():
    page = f'<article><h2 id="related-work">Related work</h2><p>{LONG}</p><h2 id="cookies">Cookies</h2><p>{LONG}</p></article>'
    assert main_text(page) == f"Related work {LONG} Cookies {LONG}"


def test_surroundings_inside_an_article_go():
    links = "".join(f"<a href={i}>Another story to read, number {i}</a> " for i in range(6))
    page = f'''<article><p>{LONG}</p><div class="share-buttons">Tell a friend</div><div class="related-posts">{links}</div>
      <div class="comments"><p>{LONG}</p></div><p>{LONG}</p></article>'''
    assert main_text(page) == f"{LONG} {LONG}"


@pytest.mark.parametrize("around", [
    "<div>" * 50_000 + "<a href=a>one</a> <a href=b>two</a>",
    "<div>" * 50_000 + "</section>" * 50_000 + "</div>" * 50_000,
    "<nav>" + "<div>" * 50_000 + "</section>" * 50_000 + "</nav>",
])
def test_deeply_nested_parts(around):
    begun = time.monotonic()
    assert main_text(f"<article><p>{LONG}</p></article>{around}") == LONG
    assert main_text(f"<p>{LONG}</p>{around}").startswith(LONG)
    assert time.monotonic() - begun < 20


@pytest.mark.parametrize("broken", ["<a ", "<script ", "<!-", "<a x='", '<a x="', "<p", "</", "<!--", "<title>", "<"])
def test_tags_that_never_close(broken):
    begun = time.monotonic()
    assert main_text(f"<article><p>{LONG}</p></article>" + broken * 100_000) == LONG
    assert time.monotonic() - begun < 20


def test_stray_quotes_and_equal_signs_in_tags():
    assert main_text(f"<p title=it's>{LONG}</p><p title=\"a > b\" lang = 'en'>It's done</p>") == f"{LONG} It's done"
