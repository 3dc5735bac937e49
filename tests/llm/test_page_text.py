"""Main text of web pages: kinds of page that sites use, all made up here, and a plain count of templates."""

from __future__ import annotations

import random
from collections import defaultdict

from corpuslens.llm.page_text import PageParser, main_text

SCHEMA = "page_id long, url string, html string"


def text(html):
    return PageParser().finish(html).text()


def texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    return [r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_reader_comments_go_however_long_they_are():
    comments = "".join(f"<article><p>Reader {i} has a lot to say about this</p></article>" for i in range(9))
    for name in ("comments", "comment-list", "comments_area"):
        assert text(f'<article><p>Short story</p></article><div class="{name}">{comments}</div>') == "Short story"


def test_names_that_start_with_a_noise_word_are_known():
    assert text('<main><p>Story</p></main><div class="cookie-banner">We use cookies</div><div id="sidebar_left">Links</div>') == "Story"
    assert text('<div class="sidebar-layout"><main><p>Story</p></main></div>') == "Story"
    assert text('<article class="post comments-open"><p>Story</p></article><p class="comments-open">and more</p>') == "Story\nand more"


def test_copies_of_a_page_are_no_template(spark):
    assert texts(spark, ["<body><div><p>Only story</p></div></body>"] * 15) == ["Only story"] * 15


def test_a_form_around_the_page_is_a_plain_container():
    assert text('<body><form action="/"><div><p>The whole story</p></div><select><option>1</option></select></form></body>') == "The whole story"
    assert text("<body><div><p>The whole story</p></div><form><p>Your name</p></form></body>") == "The whole story"


def test_a_head_ends_where_content_begins():
    assert text("<html><head><title>T</title><meta charset=x><body><p>Story</p></body></html>") == "Story"
    assert text("<html><head><title>T</title><p>Story</p>") == "Story"
    assert text("<html><head>\n<title>T</title>\nStory") == "Story"


def test_a_recurring_heading_stays_with_its_block(spark):
    pages = [f"<body><h2>Introduction</h2><p>Story {i}</p><h2>See also</h2><p>Our shop</p></body>" for i in range(12)]
    assert texts(spark, pages) == [f"Introduction\nStory {i}" for i in range(12)]


def test_templates_are_the_blocks_that_a_plain_count_finds(spark):
    make = random.Random(2)
    blocks = [f"block {i}" for i in range(40)]
    pages = [(i, f"http://{make.choice('ab')}.example/{i}", make.choices(blocks, k=make.randint(1, 12))) for i in range(120)]
    pages += pages[:5] * 3  # stored several times
    seen = defaultdict(set)
    for _, url, found in pages:
        for block in found:
            seen[url[7], block].add(tuple(found))
    rows = [(i, url, "<body>" + "".join(f"<div><p>{block}</p></div>" for block in found) + "</body>") for i, url, found in pages]
    found = sorted((r["page_id"], r["text"]) for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect())
    assert found == sorted((i, "\n".join(b for b in found if len(seen[url[7], b]) < 10)) for i, url, found in pages)
    assert 0 < sum(len(pages) >= 10 for pages in seen.values()) < len(seen)
