"""Vectors, segmentations, pages and labels, on small made-up rows."""

import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import nearest_neighbours, piece_sampling
from tessera.llm.html_text import extract_text, visible_text
from tessera.llm.nearest_neighbours import nearest
from tessera.llm.piece_sampling import decode, default_model, load_vocabulary, sample_pieces
from tessera.llm.quality import score, train


def test_nearest_equals_brute_force(spark):
    draw = random.Random(3)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(300)]
    rows += [(i, rows[5][1]) for i in range(300, 340)]
    odd = [(900, None), (901, []), (902, [0.0] * 6), (903, [1.0, None] * 3), (904, [math.inf] * 6), (905, [math.nan] * 6), (906, [1.0, 2.0]), (None, [1.0] * 6)]
    vectors = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest(vectors, "vec_id", "embedding", F.col("id") % 20 == 0, k=7).orderBy("query_id", "rank").collect()
    expected = []
    for q, a in rows:
        if q % 20 == 0:
            near = sorted((-float((np.array(b) * a).sum()), i) for i, b in rows if i != q)[:7]
            expected += [(q, n + 1, i) for n, (_, i) in enumerate(near)]
    assert [(r.query_id, r["rank"], r.id) for r in found if r.query_id < 900] == expected
    assert nearest(vectors.limit(0), "vec_id", "embedding", F.lit(True)).count() == 0


def test_queries_meet_all_candidates_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(nearest_neighbours, "QUERY_BLOCK", 20)
    monkeypatch.setattr(nearest_neighbours, "CANDIDATE_BLOCK", 100)
    draw = random.Random(4)
    rows = [(i, [draw.gauss(0, 1) for _ in range(6)]) for i in range(500)]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), "vec_id", "embedding", F.col("id") % 5 == 0, k=7)
    expected = {(q, n + 1, i) for q, a in rows if q % 5 == 0
                for n, (_, i) in enumerate(sorted((-float((np.array(b) * a).sum()), i) for i, b in rows if i != q)[:7])}
    got = [(r.query_id, r["rank"], r.id) for r in found.collect()]
    assert len(got) == len(expected) and set(got) == expected


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizers")
def test_segmentations_decode_and_follow_their_probabilities(spark):
    vocabulary = load_vocabulary(default_model())
    texts = ["the  house\nécole ▁ 梦𝄞 x\t", "", None, " ", "a" * 2000, *["the ab"] * 4000]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.id: r.samples for r in sample_pieces(docs, "doc_id", "text", default_model(), k=3).collect()}
    assert found[2] is None
    for i, samples in found.items():
        if samples is not None:
            assert all(decode(s.ids, vocabulary) == texts[i] for s in samples if texts[i])
            assert len({tuple(s.ids) for s in samples}) == len(samples) >= 1
            assert all(0 <= s.inclusion <= 1 for s in samples)
    first = Counter(tuple(found[i][0].ids) for i in range(5, len(texts)))
    chances = {tuple(s.ids): math.exp(s.log_probability) for i in range(5, len(texts)) for s in found[i]}
    assert sum(chances.values()) == pytest.approx(1, abs=1e-3)
    for ids, count in first.items():
        assert count / 4000 == pytest.approx(chances[ids], abs=0.03)
    again = {r.id: r.samples for r in sample_pieces(docs.repartition(7), "doc_id", "text", default_model(), k=3).collect()}
    assert again == found


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the public tokenizers")
def test_lattice_holds_few_bytes_an_edge():
    data = np.frombuffer(b" the houses are standing there" * 50, np.uint8)
    lattice = piece_sampling._Index(load_vocabulary(default_model())).lattice(data, np.flatnonzero(data == 32), np.append(np.flatnonzero(data == 32)[1:], len(data)))
    assert sum(column.nbytes for column in lattice) < 40 * len(lattice.piece)


def test_visible_text_is_laid_out():
    page = ("<head><title>no</title></head><p>a<p>b <b>c</b><ul><li>x<li>y<ol><li>1<li>2</ol></ul>"
            "<table><tr><td>ab<td>c<tr><td>d<td>efg</table>t &amp; u<div hidden>no<div>n</div></div>yes"
            "<pre>a\n  b</pre> 1 < 2 <script>x</p>")
    assert visible_text(page) == "a\n\nb c\n\n- x\n- y\n  1. 1\n  2. 2\n\nab  c\nd   efg\n\nt & u\nyes\n\na\n  b\n\n1 < 2"
    assert visible_text('<span style="display: none">a</span>b<p class="hidden">c') == "b\n\nc"
    assert visible_text("") == "" and visible_text("<div>" * 5000 + "x") == "x" and visible_text('<a b="') == ""


def test_hidden_elements_end_like_others():
    assert visible_text("<div><p hidden>x<h1>Title</h1><p>text</div>") == "Title\n\ntext"
    assert visible_text("<table><tr hidden><td>a<td>b<tr><td>c</table>") == "c"
    assert visible_text("<table><tbody hidden><tr><td>a<tbody><tr><td>b</table>") == "b"


def test_text_beside_cells_and_in_drawings_is_visible():
    assert visible_text("a<table><tr>loose <b>text</b><td>c<td>d<tr><div>e</div><td>f</table>g") == "a\nloose text\ne\n\nc  d\nf\n\ng"
    assert visible_text("<table><tr><td>a<tr><table><tr><td>b</table>c") == "a\n\nb\n\nc"
    assert visible_text("<svg><title/><desc>no</desc><text>up</text><path/><text>down</text></svg>") == "up down"
    assert visible_text("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>no</annotation></math>.") == "so x=1."


def test_pages_with_nulls(spark):
    pages = spark.createDataFrame([(1, None, "u"), (2, "<p>x", "u"), (2, "<p>x", "u"), (None, "", "u")], "page_id long, html string, text string")
    assert sorted(map(str, extract_text(pages, "page_id", "html").toPandas()["text"])) == ["", "None", "x", "x"]


def test_quality_of_held_out_rows(spark, words):
    rows = [(i, " ".join(words(12) + (["zap!!", "BUY!!"] if i % 4 == 0 else [])), f"s{i % 3}", i) for i in range(1200)]
    docs = spark.createDataFrame([*rows, (5000, None, None, None), (5001, "", "s1", 0)], "doc_id long, text string, source string, n_chars long")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), None) for i in range(800)] + [(801, None, None), (0, 0, None)], "doc_id long, quality int, toxic int")
    models = train(docs, "doc_id", "text", ["source", "n_chars"], labels, ["quality", "toxic"])
    assert set(models) == {"quality"}
    found = score(docs, "doc_id", "text", ["source", "n_chars"], models, ["quality", "toxic"]).collect()
    tests = [(r.quality >= 0.5) == (r.id % 4 != 0) for r in found if 800 <= r.id < 5000]
    assert len(found) == 1202 and sum(tests) > 0.95 * len(tests)
    assert all(r.toxic is None for r in found)
    assert train(docs.limit(0), "doc_id", "text", ["source"], labels, ["quality"]) == {}
