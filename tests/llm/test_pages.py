"""Main text of made-up pages with markup that misleads."""

from __future__ import annotations

import time

import pytest

from stopwise.llm.pages import extract_text, main_text, train_tree

LONG = "The river rose in the night and the people of the lower town carried their things up the hill before it was light."
MORE = "By noon the water stood at the doors of the old market, and boats went from house to house to bring bread."


@pytest.fixture(scope="module")
def tree():
    return train_tree()


def splits(node):
    return {node[0]} | splits(node[2]) | splits(node[3]) if len(node) > 1 else set()


def test_tree_uses_words_and_links_of_the_neighbours(tree):
    assert splits(tree) & {2, 4} and splits(tree) & {3, 5}


@pytest.mark.parametrize(
    "page",
    [
        "<article><svg class='icon'/><p>{0}</p><p>{1}</p></article>",
        "<article><p>{0}</p><svg><text>drawn</text></svg><p>{1}</p></article>",
        "<div class='has-sidebar'><p>{0}</p><p>{1}</p></div>",
        "<div class='layout no-comments'><p>{0}</p><p>{1}</p></div>",
        "<div class='sidebar-layout'><article><p>{0}</p><p>{1}</p></article></div>",
        "<form action=/><nav><a href=/>Home</a></nav><p>{0}</p><p>{1}</p></form>",
        "<form action=/><main><p>{0}</p><p>{1}</p></main></form>",
        "<article><p>{0}</p><p><a href=/buy>Buy new boots today</a></p><p>{1}</p></article>",
        "<article><p>{0}</p><p>{1}</p></article><div><p>I liked this, and so did my neighbour.</p></div>",
        "<article><p>{0}</p><p>{1}</p><div><a href=/u>Anna</a><p>I liked this, and so did my neighbour.</p><p><a href=/r>Reply</a></p></div></article>",
        "<article><p>{0}</p><p>{1}</p><div class=comments><article><p>I liked this.</p></article></div></article>",
        "<article><p>{0}</p></section></b></div><p>{1}",
    ],
)
def test_article_text_alone_is_kept(tree, page):
    assert main_text(page.format(LONG, MORE), tree) == f"{LONG}\n{MORE}"


def test_same_words_among_links_and_among_paragraphs(tree):
    assert main_text(f"<p>{LONG}</p><p>More soon</p><p>{MORE}</p>", tree) == f"{LONG}\nMore soon\n{MORE}"
    links = "<p><a href=/>All of our stories</a></p>"
    assert main_text(f"{links}<p>More soon</p>{links}", tree) == ""


def test_linked_title_is_kept(tree):
    assert main_text(f"<article><h1><a href=/>High water</a></h1><p>{LONG}</p></article>", tree) == f"High water\n{LONG}"


def test_long_and_deep_pages_take_little_time(tree):
    began = time.monotonic()
    assert main_text("<div>" * 20_000 + "</section>" * 20_000 + f"<p>{LONG}", tree) == LONG
    text = " ".join([LONG] * 20_000)
    assert main_text(f"<article><p>{text}</p></article>", tree) == text
    assert time.monotonic() - began < 5


def test_odd_rows(spark):
    page = f"<article><p>{LONG}</p></article>"
    rows = spark.createDataFrame([(1, "u", page, "x"), (1, "u", page, "x"), (None, None, None, None)], "page_id long, url string, html string, text string")
    got = extract_text(rows).collect()
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in got) == [(0, "", 0), (1, LONG, len(LONG)), (1, LONG, len(LONG))]
    assert extract_text(rows.limit(0)).collect() == []


def test_short_last_paragraph_before_a_link(tree):
    page = f"<article><p>{LONG}</p><p>To be continued.</p></article><nav><a href=/next>Next</a></nav>"
    assert main_text(page, tree) == f"{LONG}\nTo be continued."
    assert main_text("<article><h1>Flood</h1><p>Later.</p></article><nav><a href=/next>Next</a></nav>", tree) == "Flood\nLater."
