"""Main text of pages whose layout and names the training pages lack (all made up for the test)."""

import random

import pytest

from noisegrid.llm.page_text import LABELLED_PAGES, PageModel, main_text

STORY = "<p>The river rose by the hour.</p><p>By <em>noon</em> it had reached the old mill.</p>"
TEXT = "The river rose by the hour. By noon it had reached the old mill."


@pytest.fixture(scope="module")
def model():
    return PageModel()


@pytest.mark.parametrize("html, text", [
    (f"<p>a</p><![foo[ b ]]><article>{STORY}</article>", f"a {TEXT}"),
    ("<article><p>A<button>Share</button></p><style>.x{}</style><p>B</p></article>", "A B"),
    (f"<div class=kopfzeile><a href=a>Start</a> <a href=b>Neues</a></div><div class=artikel><h1>Flut</h1>{STORY}</div>"
     "<div class=fusszeile><a href=c>Impressum</a></div>", f"Flut {TEXT}"),
    (f"<article>{STORY}</article><section class='reactions'><h2>Reactions</h2><article><p>I saw it too</p></article></section>", TEXT),
    (f"<main><section class=zeitung>{STORY}</section></main><ul class=pie><li><a href=x>Aviso</a></li></ul>", TEXT),
    (None, ""), ("", ""), ("plain &amp; simple", "plain & simple")])
def test_unfamiliar_pages(model, html, text):
    assert model.main_text(html) == text


def test_broken_markup_never_stops_a_job(model):
    r, pieces = random.Random(8), ["<![", "<!", "<!--", "-->", "<?", "</", "<", ">", "]]>", "&#", "&#x110000;", "&#0;", "\0", "<a href='", '"', "<script>", "</p>", "<![CDATA["]
    for _ in range(300):
        page = list(r.choice(LABELLED_PAGES)[:2000])
        for _ in range(12):
            page.insert(r.randrange(len(page)), r.choice(pieces))
        model.main_text("".join(page))


def test_one_row_per_page(spark):
    rows = [(1, "u", f"<article>{STORY}</article>", "x"), (1, "u", f"<article>{STORY}</article>", "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted((r.page_id or 0, r.text, r.n_chars) for r in main_text(pages).collect()) == [(0, "", 0)] + 2 * [(1, TEXT, len(TEXT))]
    assert main_text(pages.limit(0)).count() == 0
