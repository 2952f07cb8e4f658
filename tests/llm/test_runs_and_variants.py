"""Periodic runs, spelling variants and near-duplicate vectors, against brute-force versions on small made-up rows."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from tessera.llm import spelling_variants as variants
from tessera.llm import vector_dedup
from tessera.llm.components import components
from tessera.llm.periodic_runs import periodic_runs
from tessera.llm.scratch import Scratch
from tessera.llm.small_world import SmallWorld


def _runs(words, least):
    """Every range that repeats with a period, once, with the least such period."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = max(end, start + 1)
    return sorted((start, size, period) for (start, size), period in found.items())


@pytest.mark.parametrize("least", [2, 12])
def test_periodic_runs_equal_brute_force(spark, least):
    draw = random.Random(5)
    texts = [None, "", " \n", "a", "spam " * 3000, " ".join("ab"[i.bit_count() % 2] for i in range(600))]
    for _ in range(150):
        words = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.randrange(120))]
        if len(words) > 20:
            first, period = draw.randrange(10), draw.randrange(1, 50)
            words = [w if i < first else words[first + (i - first) % period] for i, w in enumerate(words) if first + (i - first) % period < len(words)]
        texts.append("\t".join(words))
    rows = [(i, text, 1) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[-1], (None, "x " * 12, 1)], "doc_id long, text string, runs int")
    found = periodic_runs(docs, "doc_id", "text", least).collect()
    assert len(found) == docs.count()
    for row in found:
        words = (texts[row.id] if row.id is not None else "x " * 12) or ""
        words = words.split()
        expected = _runs(words, least) if len(words) < 3000 else [(0, 3000, 1)]
        gone = {i for start, size, period in expected for i in range(start + period, start + size)}
        assert [tuple(r) for r in row.runs] == expected and row.n_words == len(words)
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def _edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + c + word[i:] for c in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + c + word[i + 1:] for c in letters)


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK", 50)  # several blocks for each length
    draw = random.Random(6)
    words = ["".join(draw.choices("abcé", k=draw.choice([3, 4, 5, 6]))) for _ in range(400)]
    texts = [" ".join(draw.choices(words, k=60)) for _ in range(60)] + [None, "", "12 345", "Abc-ABC,abc", "x" * 5000]
    docs = spark.createDataFrame([(t, "w", 1) for t in texts], "text string, word string, n int")
    counts = Counter(w for t in texts for w in "".join(c if c.isalpha() else " " for c in (t or "").lower()).split())
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 3}
    near = {w: {x for x in _edits(w, "abcé") if x in counts} - {w} for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: x if x and counts[x] >= 2 * counts[w] else None for w, x in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    found = variants.spelling_variants(docs, "text", length=3, count=2).collect()
    assert {tuple(r) for r in found} == {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}
    assert len(found) == len(counts) > 200 and any(root(w) != form[w] for w in counts if form[w])
    assert variants.spelling_variants(docs.limit(0), "text").count() == 0


def test_near_duplicate_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SHARD", 150)  # several shards for each label
    draw = np.random.default_rng(7)
    plain = draw.normal(size=(300, 16))
    group = draw.normal(size=16) + draw.normal(size=(300, 16)) * 0.2
    rows = [(i, v.tolist(), "ab"[i % 2], None) for i, v in enumerate(np.concatenate([plain, group, group[:40]]))]
    odd = [None, [], [0.0] * 16, [1.0, None] * 8, [math.inf] * 16, [math.nan] * 16, [1.0, 2.0]]
    rows += [(1000 + i, v, "a", None) for i, v in enumerate(odd)] + [(1100, rows[400][1], None, None), (1101, [-0.0, 1.0], "a", None), (1102, [0.0, 1.0], "a", None)]
    docs = spark.createDataFrame([*rows, (None, rows[400][1], "a", None)], "vec_id long, embedding array<double>, label string, node int")
    links = {row[0]: set() for row in rows}
    for label in "ab":
        own = [(i, np.array(v)) for i, v, name, _ in rows if name == label and i < 1000]
        unit = np.stack([v / np.linalg.norm(v) for _, v in own])
        for row, (i, _) in zip(unit @ unit.T >= 0.93, own, strict=True):
            links[i] = {own[j][0] for j in np.flatnonzero(row)} - {i}
    links[1101], links[1102] = {1102}, {1101}
    least = {i: i for i in links}
    for _ in range(20):
        least = {i: min([least[i], *(least[j] for j in links[i])]) for i in links}
    found = vector_dedup.similar_vectors(docs, "vec_id", "embedding", "label").collect()
    assert len(found) == len(rows) + 1
    # [1, 2] and [0, 1] are too far apart to link.
    assert {tuple(r) for r in found if r.id is not None} == {(i, len(links[i]), least[i]) for i in links}
    assert vector_dedup.similar_vectors(docs.limit(0), "vec_id", "embedding", "label").count() == 0


def test_small_world_search_finds_neighbours():
    unit = np.random.default_rng(8).normal(size=(3000, 24)).astype(np.float32)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    graph = SmallWorld.build(unit)
    exact = unit[:500] @ unit.T >= 0.6
    found = graph.within(unit[:500], 0.6, beam=64)
    assert not (found & ~exact).any() and (found & exact).sum() >= 0.95 * exact.sum()


def test_components_of_random_graphs(spark):
    draw = random.Random(9)
    chain = [(i, i + 1) for i in range(40)]
    star = [(100, i) for i in range(101, 130)] + [(99, 100)]
    loose = [(draw.randrange(200, 320), draw.randrange(200, 320)) for _ in range(70)]
    for edges in ([], star[:-1], [*chain, *star, *loose, (5, 5), (1, 0)]):
        least = {i: i for edge in edges for i in edge}
        for _ in least:
            for a, b in edges:
                least[a] = least[b] = min(least[a], least[b])
        found = components(spark.createDataFrame(edges, "a long, b long"), Scratch(spark, "test"), "parts").collect()
        assert sorted(map(tuple, found)) == sorted((i, j) for i, j in least.items() if i != j)
