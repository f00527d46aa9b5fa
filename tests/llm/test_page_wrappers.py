"""Articles inside elements whose names look like a frame, and broken pages. All pages are made up."""

from __future__ import annotations

import time

import pytest

from cohortwright.llm.html_text import main_text

PARAGRAPHS = [f"Paragraph {i} of the article has quite a few words in it, so that nobody takes it for a menu." for i in range(4)]
ARTICLE = "<h1>A title</h1>" + "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
WHOLE = "\n\n".join(["A title", *PARAGRAPHS])


@pytest.mark.parametrize(
    "wrapper",
    [
        "div class='no-sidebar'",
        "div class='content-sidebar-wrap'",
        "div class='page header-fixed'",
        "article class='post comments-open'",
        "div id='search-results'",
        "form id='aspnetForm'",
        "div class='header'",
    ],
)
def test_a_wrapper_does_not_hide_the_article(wrapper):
    menu = "<nav><a href=/>Home</a></nav><div class='sidebar-left'><p>Read our other pages, too, for they are long and good.</p></div>"
    assert main_text(f"<body>{menu}<{wrapper}>{ARTICLE}</{wrapper.split()[0]}></body>") == WHOLE


def test_comments_longer_than_the_article_are_left_out():
    comments = "".join(f"<p>{p} I liked that very much, and so did all of my friends.</p>" for p in PARAGRAPHS * 3)
    assert main_text(f"<body><div>{ARTICLE}</div><div id='comments'>{comments}</div></body>") == WHOLE


@pytest.mark.parametrize("unit", ["<a ", "<a \"", "<button>", "<div>x", "</p>", "<!-", "<b>"])
def test_a_broken_page_of_a_megabyte_takes_seconds(unit):
    start = time.monotonic()
    main_text(unit * (1_000_000 // len(unit)))
    assert time.monotonic() - start < 20


def test_a_comment_that_never_ends_hides_the_rest():
    assert main_text(f"<body>{ARTICLE}<!-- note <p>{PARAGRAPHS[0]}</p> more") == WHOLE
    assert main_text(f"<body>{ARTICLE}<!-- note") == WHOLE
