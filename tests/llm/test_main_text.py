"""Main text of web pages, with scores learned from marked pages and with none learned; all pages are made up."""

import random

import pytest

from tests.llm.corpus import sentence
from ticklens.llm import main_text as M

BODY = "<h1>The &amp;title</h1><p>First   <b>bold</b>\nwords of it<br>and more, see <a href='/x'>this report</a>.<p>Is.</p>"
TEXT = "The &title\n\nFirst bold words of it and more, see this report.\n\nIs."

LAYOUTS = {
    "marked": "<nav><ul><li><a href=/a>Home page</a></ul></nav><article>{}</article><footer>&copy; site <p>All rights reserved</p></footer>",
    "main": "<header><a href=/>Site</a><p>Our motto of the day</p></header><main>{}</main><aside><p>Read this other story too</p></aside>",
    "classes": '<div id="top-menu"><a href=/>Home</a> <a href=/b>News</a></div><div class="post">{}</div>'
               '<div class="post comments"><p>I liked it very much</p><p>Me too, thanks a lot</p></div>',
    "notice": '<div class=cookie-notice><p>We use cookies on this site, as all do.</p></div><div>{}</div>'
              '<form><p>Sign up for our letters</p><input name=q></form><div>Copyright 2020</div>',
    "sidebar around all": '<div class="has-sidebar"><article>{}</article><div class="sidebar"><p>Popular stories of the week</p></div></div>',
    "nested articles": '<article>{}<section id=comments><article><p>First comment here</p></article></section></article>',
    "raw": '<script>if (a < b) {{ x("<p>no text</p>") }}</script><style>p>b {{}}</style><!-- <p>gone</p> --><div>{}</div><template><p>no</p></template>',
    "plain menu": "<table><tr><td><a href=/>Home</a><td><a href=/c>Contact us</a></table>{}<ul><li><a href=/d>Next</a><li><a href=/e>Last</a></ul>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(layout):
    page = f"<!DOCTYPE html><html><head><title>no text</title></head><body>{LAYOUTS[layout].format(BODY)}</body></html>"
    assert M.main_text(page, {}) == TEXT


def test_adverts_inside_an_article_are_left_out():
    ad = '<div class="ad"><p>Buy one now, or buy two</p></div>'
    assert M.main_text(f"<article><p>One two three four five</p>{ad}<p>six seven eight nine ten</p></article>", {}) == (
        "One two three four five\n\nsix seven eight nine ten")


@pytest.mark.parametrize("page", ["", "<", "<p", "<!--", "<script>x", "</p></p></div>", "<p title='>", "<nav><a>Home</a></nav>", "&nbsp; \n"])
def test_pages_without_text(page):
    assert M.main_text(page, {}) in ("", "<")


def test_deep_and_broken_pages_take_linear_time():
    for page in ("<b>" * 60_000, "<div>" * 60_000 + "</x>" * 60_000, '<a "' * 60_000, "<!-" * 60_000, "<a href='" * 60_000, "</p><p>x" * 60_000):
        M.main_text(page, {})


def test_marked_pages_teach_where_text_is(spark):
    rng = random.Random(8)
    # captions stand outside every marked article here, so they are no text of unmarked pages either
    page = "<html><table><caption>{}</caption></table><{}>{}</{}><div>{}</div></html>"
    made = [(sentence(rng, 9), [sentence(rng, rng.randrange(1, 40)) for _ in range(4)], sentence(rng, 12)) for _ in range(200)]
    rows = [(i, None, page.format(top, tag, "".join(f"<p>{p}</p>" for p in text), tag, end), "x")
            for i, (top, text, end) in enumerate(made) for tag in ["article" if i < 150 else "section"]]
    odd = [(900, "u", None, None), (901, "u", "", "y"), (901, "u", "", "y")]
    table = spark.createDataFrame(rows + odd, "page_id long, url string, html string, text string")
    found = M.extract_text(table).collect()
    assert len(found) == 203 and {r.text for r in found if r.page_id > 900} == {""}
    assert all(r.text == "\n\n".join(made[r.page_id][1]) for r in found if r.page_id < 200)
    assert M.extract_text(table.limit(0)).count() == 0
