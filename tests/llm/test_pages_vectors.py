"""Page text and vector search on small made-up rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from usagelens.llm import page_text, vector_search


def test_article_without_its_surroundings(spark):
    # an invented page
    page = (
        '<html><head><title>T</title><script>var x="</p>";</script></head><body><nav><a href=a>Home</a></nav>'
        '<div class="cookie notice">We use cookies.</div><article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>\n text.'
        '<p>Second.<div class="ad">Buy this</div><p>Third<br>line</p><section id=comments><p>Great article, thank you all!</p></section></article>'
        '<aside>More</aside><form><p>Your name</p></form><footer>&copy; us</footer>'
    )
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, None, None, "x"), (3, "u", "", "x")], "page_id long, url string, html string, text string")
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.extract_pages(pages).collect()}
    text = "A & B\n\nFirst bold text.\n\nSecond.\n\nThird line"
    assert found == {1: (text, len(text)), 2: ("", 0), 3: ("", 0)}
    assert page_text.extract_pages(pages.limit(0)).count() == 0


def test_article_of_plain_div_elements():
    long, short = " ".join(["word"] * 500), "This paragraph has only a few words, ten in all."
    blocks = ["A heading", long, "Subheading", long, short, long, short, "Next part", long]
    menu = "<div><a href=a>Home</a></div><div><a href=b>News</a></div>"
    page = f"<html><body>{menu}{''.join(f'<div>{b}</div>' for b in blocks)}</body></html>"
    assert page_text.main_text(page).split("\n\n") == blocks


def test_names_of_articles_and_headings_hide_nothing():
    page = (
        '<main class="has-sidebar widget">Direct text.<article class="post social-share share">Post text.<h2 id="share-prices">Share prices</h2>'
        '<h2 id="related">Related</h2><section id="related-work"><h3 id="ad-hoc-networks">Networks</h3>Earlier work.</section></article>'
        '<div class="site-footer wide">Imprint</div><div id="comments"><article class="comment">Nice!</article></div></main>'
    )
    text = ["Direct text.", "Post text.", "Share prices", "Related", "Networks", "Earlier work."]
    assert page_text.main_text(page).split("\n\n") == text


def test_compound_names_of_surroundings():
    around = ["user-comments", "comments-wrapper", "cookie-notice-container", "related-stories", "ad-block", "ad_slot top"]
    kept = ["related-work", "has-sidebar", "post-content", "main-content", "no-comment-needed", "page", "--"]
    line = "This sentence stands in a block that is called"
    page = "".join(f'<div class="{name}"><p>{line} {name}.</p></div>' for pair in zip(kept, [*around, "ads"]) for name in pair)
    assert page_text.main_text(page).split("\n\n") == [f"{line} {name}." for name in kept]
    assert page_text.main_text(f"<article>{page}</article>").split("\n\n") == [f"{line} {name}." for name in kept]


def test_hidden_elements_end_where_they_should():
    page = (
        '<article><p>One <svg class="icon"/> two.<p><button-group>Three.</button-group><p><svg><text>no</text></svg>Four.'
        '<button>no</button><p>Five.<iframe src="x"><p>Six.<button>Seven.<p>Eight.</article><script>no <p>no'
    )
    assert page_text.main_text(page).split("\n\n") == ["One two.", "Three.", "Four.", "Five.", "Six.Seven.", "Eight."]


def test_top_k_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 7)
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK", 90)
    rng = np.random.default_rng(2)
    values = rng.normal(size=(400, 24)).round(1)
    values[50:120] = values[50]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(1000, None), (1001, [float("nan")] * 24), (1002, [None] * 24), (1003, [float("inf")] * 24), (0, rows[0][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    whole = np.floor(64 * values).astype(int)
    expected = []
    for q in range(0, 400, 20):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:5]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(best)]
    found = vector_search.top_k(vectors, F.col("vec_id") % 20 == 0, k=5)
    assert sorted(map(tuple, found.collect())) == expected
    assert vector_search.top_k(vectors.limit(0), F.col("vec_id") % 20 == 0).count() == 0
