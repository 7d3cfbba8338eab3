"""Main text and language of web pages. All pages are made up for the test."""

import random

from starsight.llm.html_blocks import blocks
from starsight.llm.language_id import identify_languages
from starsight.llm.main_text import extract_main_text, train_tagger
from starsight.llm.page_examples import starter_pages
from tests.conftest import data_dir

PAGE = "page_id long, url string, html string, text string, lang string"


def test_blocks():
    found = blocks("<title>t</title><p>a &amp; <b>b</b>\n c<p>d<br>e<!-- x --><script>if (a < b) {}</script><ul class='Menu top'><li><a href='#'>f</a></ul>g < h")
    assert [b.text for b in found] == ["a & b c", "d e", "f", "g < h"]
    assert found[2].names == ("menu", "top") and found[2].linked == 1
    assert blocks(None) == blocks("") == blocks("<div>  </div>") == []
    assert len(blocks("<div>" * 20_000 + "x")) == 1 and blocks("<" * 50_000)


def test_all_names_of_an_element_count(spark):
    """What a block is can be told by the last of many names. The page is made up for the test."""
    plain = "hidden md:block lg:flex xl:grid w-full px-four py-two mt-six rounded shadow"
    (block,) = blocks(f'<div class="{plain} sidebar">Words of a sidebar.</div>')
    assert block.names[-1] == "sidebar" and len(block.names) > 9
    page = f'<article><p>The first words of the text.</p></article><div class="{plain} sidebar"><p>Words beside it, in a sentence.</p></div>'
    rows = spark.createDataFrame([(1, "u", page, "", "")], PAGE)
    assert [r.text for r in extract_main_text(rows, train_tagger(starter_pages(spark))).collect()] == ["The first words of the text."]


def test_held_out_pages(spark):
    """Trained on one set of pages, nearly all pages of another come out exactly."""
    tagger = train_tagger(starter_pages(spark))
    rows = [(n, f"u{n}", r.html, r.main, "") for n, r in enumerate(starter_pages(spark, 300, seed=99).collect())]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, PAGE), tagger).collect()}
    assert sum(found[n] == main for n, _, _, main, _ in rows) >= 0.9 * len(rows)
    odd = spark.createDataFrame([(1, None, None, "", ""), (None, "u", "", "", ""), (2, "u", "<<<>>><p", "", "")], PAGE)
    assert {r.text for r in extract_main_text(odd, tagger).collect() if r.page_id != 2} == {""}


def test_languages_of_held_out_texts(spark):
    """Wrong declarations and short texts are outvoted by the other evidence."""
    texts = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet").where("lang is not null and text is not null")
    rows = sorted((r.doc_id, r.text, r.lang) for r in texts.collect())
    rng = random.Random(4)
    shown, held = rows[::2], [r for r in rows[1::2] if len(r[1].split()) >= 5]
    pages = []
    for n, text, lang in held:
        declared = lang if rng.random() < 0.7 else rng.choice(["en", "xx"])
        words = " ".join(text.split()[: rng.choice([5, 50])])
        pages.append((n, f"https://www.site-{lang}.{lang}/{n}", f'<html lang="{declared}"><body><p>{words}</p></body></html>', "", lang))
    frame = spark.createDataFrame(pages, PAGE)
    found = {r.page_id: (r.lang, r.text_lang) for r in identify_languages(frame, spark.createDataFrame(shown, "doc_id long, text string, lang string")).collect()}
    assert len(found) == len(pages)
    right, by_text = (sum(found[p[0]][n] == p[4] for p in pages) for n in (0, 1))
    assert right >= 0.97 * len(pages) and right >= by_text


def test_odd_pages_have_a_language(spark):
    shown = spark.createDataFrame([("a b", "en"), ("c d", "de"), (None, "fr"), ("x", None)], "text string, lang string")
    rows = [(1, None, None, "", ""), (1, None, None, "", ""), (None, "no address", "", None, None), (2, "http://x.de/", "<html lang=de><p>c d c d", "", "")]
    found = identify_languages(spark.createDataFrame(rows, PAGE), shown).collect()
    assert len(found) == 4 and all(r.lang in ("en", "de") and 0 < r.probability <= 1 for r in found)
    assert identify_languages(spark.createDataFrame([], PAGE), shown).collect() == []
    assert {r.lang for r in identify_languages(spark.createDataFrame(rows, PAGE), shown.limit(0)).collect()} == {None}
