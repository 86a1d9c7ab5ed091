"""Main text of page shapes that once came back empty, and the cut against all labellings; pages are made up for the test."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from alignsort.llm import html_extraction as pages

STORY = "<p>A long and ordinary paragraph that tells readers what happened in the town last week, in detail.</p>" * 4
TEXT = " ".join(["A long and ordinary paragraph that tells readers what happened in the town last week, in detail."] * 4)


@pytest.mark.parametrize(
    "page",
    [
        f'<body class="home has-sidebar"><article>{STORY}</article></body>',
        f'<div class="content with sidebar">{STORY}</div>',
        f'<article class="post comments-open">{STORY}</article>',
        f'<html class="js cookies"><body>{STORY}</body></html>',
        f'<html><body class="sidebar-left modal"><div id="main">{STORY}</div></body></html>',
    ],
)
def test_state_and_layout_names_leave_the_article(page):
    assert pages.main_text(page) == TEXT
    extra = '<div class="sidebar"><p>Popular posts of this week that you may like to read</p></div><div class="comments"><p>First!</p></div>'
    assert pages.main_text(page.replace(STORY, STORY + extra)) == TEXT


def test_a_paragraph_ends_where_the_next_begins():
    page = "<article><p class=share>Share this" + STORY.replace("</p>", "") + "<ul><li class=ad>Buy now<li>One more thing that happened there</ul></article>"
    assert pages.main_text(page) == f"{TEXT} One more thing that happened there"


def test_the_cut_costs_no_more_than_any_labelling():
    rng = random.Random(5)
    for _ in range(60):
        page = pages.Page(parents=[-1, 0, 0, 1][: rng.randrange(1, 5)])
        for _ in range(rng.randrange(1, 6)):
            text = "word " * rng.randrange(1, 40)
            page.blocks.append(pages.Block(text.strip(), rng.randrange(len(page.parents)), rng.randrange(9), rng.uniform(-3, 3)))

        def cost(content: tuple[bool, ...], inside: tuple[bool, ...]) -> float:
            own = sum(pages.block_costs(b)[0 if c else 1] for b, c in zip(page.blocks, content, strict=True))
            beside = sum(a != b for a, b in zip(content, content[1:], strict=False)) * pages._NEIGHBOUR
            within = sum(inside[b.parent] != c for b, c in zip(page.blocks, content, strict=True)) * pages._SAME_PARENT
            nested = sum(p >= 0 and inside[k] != inside[p] for k, p in enumerate(page.parents)) * pages._CONTAINMENT
            return own + beside + within + nested

        labels = [False, True]
        insides = list(product(labels, repeat=len(page.parents)))
        least = min(cost(c, i) for c in product(labels, repeat=len(page.blocks)) for i in insides)
        assert min(cost(tuple(pages.content_blocks(page)), i) for i in insides) == pytest.approx(least)


def test_unclosed_tags_take_no_long_search():
    page = "<div>" + "<p>some words here</b></section>" * 8000 + "</div>"
    began = time.process_time()
    pages.parse(page)
    assert time.process_time() - began < 2
