"""Main text of malformed, deeply nested and commented pages, all made up for the tests."""

import time

import pytest

from turnstile.llm import page_text

ARTICLE = "".join(f"<p>Paragraph {k} of the article is long enough to be counted as text.</p>" for k in range(4))


@pytest.mark.parametrize(("page", "text"), [
    ("<p>a long enough paragraph<![foo[ bar]]> and more</p>", "a long enough paragraph and more"),
    ("<p>text of the page<![ 1", "text of the page"), ("<!DOCTYPE html><p>x", "x"), ("<!ELEMENT x [<p>y", "y"),
    ("<p>x<!-- never ends <p>y", "x"), ("<p>x<a href='y", "x"), ("<p>3 < 5 &amp; 7</p>", "3 < 5 & 7"), ("</div></p>x</i>", "x"),
])
def test_malformed_markup_ends_no_page(page, text):
    assert page_text.main_text(page) == text


@pytest.mark.parametrize("tag", ["p", "article", "div"])
@pytest.mark.parametrize("page", [
    '<body>{a}<div id="comments">{c}</div>', '<main>{a}<div id="comments">{c}</div></main>',
    '<article>{a}<div class="x comment-list">{c}</div></article>', '<div class="post comments-open">{a}<section class="comments-area">{c}</section></div>',
])
def test_long_comments_of_readers_never_return(tag, page):
    comments = "".join(f"<{tag}>Reader {k} finds this interesting, and says much more about it than the article.</{tag}>" for k in range(12))
    text = page_text.main_text(page.format(a=ARTICLE, c=comments))
    assert "Reader" not in text and text.count("Paragraph") == 4


def test_headings_and_phrases_of_the_article_stay():
    page = (
        f'<article><h1 class="page-header">Title</h1><p class="lead notice">The lead.</p>{ARTICLE}'
        '<section id="related-work"><h2>Others</h2><p>They did this <a class="share" href=x>before</a> us.</p></section></article>'
    )
    text = page_text.main_text(page)
    assert text.startswith("Title The lead. Paragraph 0") and text.endswith("Others They did this before us.")


@pytest.mark.parametrize("markup", ["<div>x ", "<b>x", "<div><b>x</i>", "<!--", "<a ", '<div x="', "</", '<div class="comments">', "<p>x</section>"])
def test_time_grows_with_the_page_alone(markup):
    began = time.process_time()
    page_text.main_text(markup * 8000)
    assert time.process_time() - began < 1
