"""Language, quality, licenses, page text and vector search."""

from __future__ import annotations

import html
import itertools
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from legstats.llm import html_text, language, licenses, quality, queries, topk


@pytest.fixture(scope="module")
def corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_languages_of_documents_held_out(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "lang")
    found = queries.identified_languages(spark, corpus).join(docs, "doc_id").where("held_out").toPandas()
    assert (found["lang"] == found["lang_pred"]).mean() > 0.97
    assert found["score"].between(0, 1).all()


def test_language_of_odd_texts(spark):
    texts = [None, "", "123 !?", "the cat and the dog", "el perro y el gato", "the " * 3]
    rows = [(i, t, lang) for i, (t, lang) in enumerate(zip(texts * 4, ["en", "en", "en", "en", "es", None] * 4, strict=True))]
    found = language.identified_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert len(found) == len(rows)
    for row in found:
        expected = ["und", "und", "und", "en", "es", "en"][row["doc_id"] % 6]
        assert row["lang_pred"] == expected


def test_a_long_text_is_counted_in_parts(monkeypatch):
    monkeypatch.setattr(language, "AT_ONCE", 9)
    values, counts = language.ngrams("ab cd ab " * 3)
    assert dict(zip(values.tolist(), counts.tolist(), strict=True))[ord("a") | ord("b") << 21] == 6


def test_quality_against_hand_labels(spark, corpus):
    labels = spark.read.parquet(f"{corpus}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    found = queries.document_quality(spark, corpus).join(labels, "doc_id").toPandas()
    assert found[found["label"] == 1]["kept"].mean() > 0.98
    assert found[found["label"] == 0]["kept"].mean() < 0.1


def test_weak_labels_find_the_reliable_heuristics():
    """Two heuristics that agree outweigh one that contradicts them at random."""
    votes = np.array([[1, 1, 1], [1, 1, -1], [-1, -1, 1], [-1, -1, -1]])
    good = quality.posteriors(votes, np.array([500.0, 500.0, 100.0, 100.0]))
    assert (good[:2] > 0.9).all() and (good[2:] < 0.1).all()


CLEAN = {
    "Chinese": "春天来了，山上的雪慢慢融化。|村里的人们开始在田里播种，孩子们在河边玩耍。|老人坐在门前，看着远处的云，讲起从前的故事。",
    "Japanese": "春になると、山の雪がゆっくりと溶けていきます。|村の人々は畑に種をまき、子どもたちは川で遊びます。|「今年も良い年だ」と老人は言いました。",
    "Hindi": "वसंत आते ही पहाड़ों की बर्फ़ पिघलने लगती है। |गाँव के लोग खेतों में बीज बोते हैं। |बच्चे नदी के किनारे खेलते हैं, और बूढ़े कहानियाँ सुनाते हैं। ",
    "Thai": "เมื่อฤดูใบไม้ผลิมาถึง หิมะบนภูเขาก็ค่อยๆ ละลาย |ชาวบ้านเริ่มหว่านเมล็ดในทุ่งนา |เด็กๆ เล่นกันอยู่ริมแม่น้ำ และคนแก่เล่าเรื่องเก่า ",
}


def test_clean_texts_in_other_scripts_are_good(spark, corpus):
    """Sentences made up for the test, in every order, among the stored documents."""
    rows = []
    for language_name, sentences in CLEAN.items():
        for order in itertools.permutations(sentences.split("|")):
            text = "".join(order).strip()
            votes = quality.voted(text, quality.measured(text)[0])
            assert min(votes) == 0 and max(votes) == 1, language_name
            rows.append((-1 - len(rows), text))
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("doc_id", "text")
    found = quality.document_quality(docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string")))
    assert found.where("doc_id < 0 AND NOT kept").collect() == []


def test_training_rows_are_bounded_without_ids(spark, monkeypatch):
    sizes = []
    monkeypatch.setattr(quality, "fitted", lambda features, labels: sizes.append(len(labels)))
    texts = [(None, f"Text {i} is short.") for i in range(500)] + [(None, "")] * 500
    quality.trained(spark.createDataFrame(texts, "doc_id long, text string"), training_docs=50)
    assert 0 < sizes[0] <= 100


def test_quality_of_odd_tables(spark):
    schema = "doc_id long, text string, quality string"
    assert quality.document_quality(spark.createDataFrame([], schema)).collect() == []
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", "b")], schema)
    assert {tuple(r) for r in quality.document_quality(blank).collect()} == {(1, 0.0, False), (2, 0.0, False)}
    assert quality.drop_poor(blank).collect() == []


FILES = {
    "LICENSE": "All rights reserved.",
    "a/LICENSE.txt": "Some words\n\nReleased under the MIT License.",
    "a/b/c/code.py": "# Licensed under the Apache License, Version 2.0.\nimport this",
    "a/b/c/other.py": "import that",
    "a/b/d.py": None,
    "top.py": "permission to land was denied",
    "b/COPYING": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General"
    " Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\nany later version.",
    "b/x": "",
}


def test_file_licenses(spark):
    schema = "path string, text string, license int, score int"
    files = spark.createDataFrame([(p, t, 0, 0) for p, t in FILES.items()] + [("b/x", "", 0, 0), (None, "MIT License", 0, 0)], schema)
    found = {r["path"]: (r["license"], r["stated_in"]) for r in licenses.file_licenses(files).collect()}
    assert found == {
        "LICENSE": ("LicenseRef-Proprietary", "LICENSE"),
        "a/LICENSE.txt": ("MIT", "a/LICENSE.txt"),
        "a/b/c/code.py": ("Apache-2.0", "a/b/c/code.py"),
        "a/b/c/other.py": ("MIT", "a/LICENSE.txt"),
        "a/b/d.py": ("MIT", "a/LICENSE.txt"),
        "top.py": ("LicenseRef-Proprietary", "LICENSE"),
        "b/COPYING": ("GPL-3.0", "b/COPYING"),
        "b/x": ("GPL-3.0", "b/COPYING"),
    }
    assert licenses.file_licenses(files.where("false")).collect() == []


GNU_HEADER = """{sign} This program is free software; you can redistribute it and/or modify
{sign} it under the terms of the GNU {kind}General Public License as published by
{sign} the Free Software Foundation; either version {version} of the License, or
{sign} (at your option) any later version.
"""
BSD = """Copyright (c) 2001, Somebody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
"""
NAMES = """
* Neither the name of Somebody nor the names of its contributors may be used to endorse or
  promote products derived from this software without specific prior written permission.
"""


def test_versions_and_kinds_of_licenses(spark):
    """Standard headers and license texts that differ in few words."""
    files = {
        "GPL-2.0": GNU_HEADER.format(sign="#", kind="", version="2"),
        "GPL-3.0": GNU_HEADER.format(sign=" *", kind="", version="3"),
        "LGPL-2.1": GNU_HEADER.format(sign="//", kind="Lesser ", version="2.1"),
        "AGPL-3.0": GNU_HEADER.format(sign="", kind="Affero ", version="3"),
        "BSD-2-Clause": BSD,
        "BSD-3-Clause": BSD + NAMES,
        "ISC": "Permission to use, copy, modify, and distribute this software for any\npurpose with or without fee is hereby granted,"
        " provided that the above\ncopyright notice and this permission notice appear in all copies.",
        "MPL-2.0": "// SPDX-License-Identifier: MPL-2.0\n\nint main() {}",
        "CC0-1.0": "CC0 1.0 Universal",
        "GPL-1.0-or-later": "Licensed under the GNU General Public License.",
        "LicenseRef-Proprietary": "Copyright 2001 Somebody\nAll rights reserved.",
    }
    found = licenses.notices(spark.createDataFrame(list(files.items()), "path string, text string")).collect()
    assert {r["path"]: r["license"] for r in found} == {name: name for name in files}


def page(body: str) -> str:
    return f"<html><head><title>T</title><script>var a='</p>';</script></head><body>{body}</body></html>"


def test_page_texts(spark):
    """Invented pages of one site, with and without an article element."""
    menu = "<div>Home | News</div><div>Contact us</div>"
    pages = {
        1: ("http://a.org/x/1", page(f"{menu}<p>First &amp; <b>only</b>\n text</p>")),
        2: ("http://a.org/x/2", page(f"{menu}<p>Second<br>text</p><form>Name</form>")),
        3: ("http://b.org/", page("<nav>Menu</nav><article><h1>Title</h1><p>One<p>Two&nbsp;2</article><footer>(c)</footer>")),
        4: ("http://c.org/y", page('<p>Alone</p><div class="user comments"><p>Nice!</p></div><div id="cookie-notice">ok</div>')),
        5: ("http://d.org/1", page("<p>Copy</p>")),
        6: ("http://d.org/2", page("<p>Copy</p>")),
        7: (None, None),
        8: ("not a url", "just text < 5 & more"),
    }
    schema = "page_id long, url string, html string, template int, text int"
    found = html_text.page_texts(spark.createDataFrame([(i, u, h, 0, 0) for i, (u, h) in pages.items()], schema)).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        1: "First & only text",
        2: "Second text",
        3: "Title\nOne\nTwo 2",
        4: "Alone",
        5: "Copy",
        6: "Copy",
        7: "",
        8: "just text < 5 & more",
    }
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert html_text.page_texts(spark.createDataFrame([], schema)).collect() == []


@pytest.mark.parametrize("names", ["layout has-sidebar", "content no-sidebar", "page-wrapper header-fixed"])
def test_a_frame_named_like_furniture_keeps_its_article(names):
    comments = '<div class="comments"><article class="comment-body">Nice, I have read it all twice!</article></div>'
    framed = page(f'<div class="{names}"><nav>Menu</nav><article><h1>Title</h1><p>The text of it</p></article>{comments}</div>')
    assert html_text.blocks(framed) == [("Title", True), ("The text of it", True)]


def test_articles_are_one_sign_of_the_main_text(spark):
    """Invented pages: text beside a teaser card, and a site's lines inside main."""
    card = "<article><h2>More</h2></article>"
    pages = [(0, "http://a.org/1", page(f'<div id="content"><h1>News</h1><p>A long text about it</p></div>{card}'))]
    for i in range(1, 4):
        pages.append((i, f"http://b.org/{i}", page(f"<main><p>Follow us</p><p>Text {i}</p><p>More of {i}</p></main>")))
    found = html_text.page_texts(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[0] == "News\nA long text about it\nMore"
    assert texts[2] == "Text 2\nMore of 2"


@pytest.mark.parametrize(
    ("article", "text"),
    [
        ('<section id="related-work"><p>Earlier work</p></section>', "Earlier work"),
        ('<p class="market-share">A third</p>', "A third"),
        ('<div class="notice-board">On a board</div>', "On a board"),
        ('<p id="comment">A remark</p>', "A remark"),
        ("<header><h1>Title</h1></header>", "Title"),
        ("<p>So <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p>", "So x=1 holds"),
        ('<div class="comment-list"><p>Nice!</p></div>', None),
        ('<div class="share-buttons">Tell others</div>', None),
    ],
)
def test_what_belongs_to_an_article(article, text):
    found = html_text.blocks(page(f"<h1>News</h1><article>{article}<p>The end</p></article>"))
    assert found == [("News", False), *[(text, True)] * bool(text), ("The end", True)]


def test_articles_keep_lines_that_their_neighbours_have(spark):
    """Invented pages that share a headline, and a line of the site inside articles."""
    rows = []
    for i in range(1, 5):
        article = f"<h1>Weather</h1><p>Report {i}</p><p>More {i}</p><p>And {i}</p><p>Read on</p>"
        rows.append((i, f"http://a.org/{i}", page(f"<article>{article}</article><p>All rights reserved</p>")))
    found = html_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r["page_id"]: r["text"] for r in found}
    assert texts[2] == "Weather\nReport 2\nMore 2\nAnd 2"


def test_stored_pages_keep_their_articles(spark, corpus):
    """Every line that a plain reading of the article element gives, in its order."""
    pages = {r["page_id"]: r["html"] for r in spark.read.parquet(f"{corpus}/pages.parquet").collect()}
    for row in queries.page_texts(spark, corpus).collect():
        article = re.search("<article>(.*)</article>", pages[row["page_id"]] or "", re.DOTALL)
        lines = re.split("</?(?:p|h1|li|ul|div)>", re.sub("</?b>", "", article[1]).replace("<br>", " ")) if article else []
        plain = [" ".join(html.unescape(line).split()) for line in lines]
        assert row["text"] == "\n".join(filter(None, plain))


def test_broken_markup_takes_linear_time():
    for broken in ('<a href="x>y ', "<a href='x ", "<a ", '<p class="a"b">', "< a", "<!-- "):
        html_text.blocks(f"<p>Text</p>{broken * (1_000_000 // len(broken))}")


def test_top_inner_products(spark, monkeypatch):
    """All vectors against a matrix product, in many blocks, with ties and odd rows."""
    monkeypatch.setattr(topk, "INDEX_ROWS", 70)
    monkeypatch.setattr(topk, "QUERY_ROWS", 20)
    random = np.random.default_rng(5)
    vectors = random.normal(0, 0.2, (300, 9)).round(1)
    vectors[200:220] = vectors[7]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 9), (1002, [None] * 9), (1003, [float("inf")] * 9), (1004, [1.0, 2.0])]
    made = spark.createDataFrame(rows + odd, "id long, raw array<double>").select("id", topk.quantised(F.col("raw")).alias("vector"))
    found = topk.top_inner_products(made, made.where("id % 7 = 0")).collect()
    whole = np.floor(vectors * 256).astype(int)
    expected = []
    for query in range(0, 300, 7):
        scores = whole @ whole[query]
        order = [i for i in np.lexsort((np.arange(300), -scores)).tolist() if i != query][:5]
        expected += [(query, rank, i, int(scores[i])) for rank, i in enumerate(order, 1)]
    assert sorted(map(tuple, found)) == expected
