"""Operators on document texts, against brute-force versions on small made-up rows."""

import hashlib
import pickle
import re
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import jaccard_join, language_id
from tessera.llm.decontamination import contamination
from tessera.llm.hidden_markov import Model, expected, language_scores, likelihoods, normalised
from tessera.llm.jaccard_join import near_copies
from tessera.llm.language_id import identify, train
from tessera.llm.personal_data import personal_spans, sanitised
from tessera.llm.substring_dedup import drop_repeats

SCHEMA = "doc_id long, text string, id string, size long"


@pytest.fixture()
def corpus(spark, words):
    """Copies, near copies, shared passages and odd rows, with columns whose names clash with the operators'."""
    base, passage = words(120), words(70)
    texts = {i: " ".join(words(60 + i)) for i in range(2, 12)}
    texts[20] = texts[21] = " ".join(base)
    for i in range(22, 34):
        changed = list(base)
        changed[i * 3] = "edit" + str(i)
        texts[i] = " ".join(changed)
    for i in range(40, 46):
        texts[i] = " ".join([*words(i), *passage, *words(20)])
    texts |= {50: None, 51: "", 52: " \n\t", 53: "one", 54: "One", 55: "two words", 56: "spam " * 300, 57: "x" * 60000}
    rows = [(i, t, "x", 1) for i, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, texts[20], "x", 1), (None, None, None, None)], SCHEMA)


def _rows(corpus):
    return [(r.doc_id, r.text) for r in corpus.collect()]


@pytest.mark.parametrize(("percent", "size"), [(80, 5), (90, 3)])
def test_near_copies_finds_every_link(corpus, percent, size):
    sets = {}
    for i, text in _rows(corpus):
        if i is not None:
            w = (text or "").lower().split()
            sets[i] = {tuple(w[j:j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    found = near_copies(corpus, "doc_id", "text", percent, size).collect()
    assert len(found) == corpus.count()
    assert {(r.id, r.size, r.component) for r in found if r.id is not None} == {(i, len(s), least[i]) for i, s in sets.items()}


def test_near_copies_are_handed_on_once_however_many_blocks_meet(spark, words, monkeypatch):
    base, handed_on, across = words(120), spark.sparkContext.accumulator(0), jaccard_join._across
    texts = {i: list(base) for i in range(90)}
    for i, text in texts.items():
        text[7 * i % 120], text[(11 * i + 40) % 120] = f"edit{i}", f"change{i}"
    sets = {i: {tuple(w[j:j + 5]) for j in range(116)} for i, w in texts.items()}
    least = {i: i for i in sets}
    for _ in range(9):
        for a, b in product(sets, sets):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])

    def counted(percent):
        run = across(percent)

        def count(batches):
            for batch in run(batches):
                handed_on.add(batch.num_rows)
                yield batch
        return count

    monkeypatch.setattr(jaccard_join, "BLOCK", 8)
    monkeypatch.setattr(jaccard_join, "_across", counted)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts.items()], "doc_id long, text string")
    assert {r.id: r.component for r in near_copies(docs, "doc_id", "text").collect()} == least
    assert 0 < handed_on.value <= 5 * len(texts)


@pytest.mark.parametrize("length", [10, 50, 110])
def test_repeated_passages_go(corpus, length):
    rows, first = _rows(corpus), {}
    windows = {i: [tuple(w[j:j + length]) for j in range(len(w) - length + 1)] for i, t in rows if i is not None for w in [(t or "").split()]}
    for i, found in windows.items():
        for w in found:
            first[w] = min(first.get(w, i), i)
    expected = set()
    for i, text in rows:
        w = (text or "").split()
        gone = {k for j, x in enumerate(windows.get(i, [])) if i is not None and first[x] < i for k in range(j, j + length)}
        kept = " ".join(x for k, x in enumerate(w) if k not in gone)
        expected.add((i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest(), kept))
    found = drop_repeats(corpus, "doc_id", "text", length).collect()
    assert len(found) == len(rows)
    assert {tuple(r) for r in found} == expected


def test_benchmark_windows_are_found(spark, corpus, words):
    rows = _rows(corpus)
    source = dict(rows)[7].split()
    items = [(1, " ".join(source[5:25]).upper()), (2, " ".join(source[10:23])), (3, "ONE"), (4, "absent"), (5, None), (6, "--"), (None, "two words"), (2, "spam, spam")]
    found = contamination(corpus, "doc_id", "text", spark.createDataFrame(items, "item_id long, text string"), "item_id", "text")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    wanted = [(i, tuple(w[j:j + 13])) for i, t in items for w in [split(t)] if w for j in range(max(1, len(w) - 12))]
    for r in found.collect():
        if r.id is None:
            assert r.n_hit == 0
            continue
        w = split(dict(rows)[r.id])
        at = [(i, range(j, j + len(x))) for i, x in wanted for j in range(len(w) - len(x) + 1) if tuple(w[j:j + len(x)]) == x]
        assert (r.n_words, r.n_hit, r["items"]) == (
            len(w), len({k for _, span in at for k in span}), sorted({str(i) for i, _ in at if i is not None}))


def test_likelihood_and_expected_counts_equal_sums_over_all_paths():
    draw = np.random.default_rng(1)
    model = normalised(Model(draw.random(3), draw.random((3, 3)), draw.random((4, 3))))
    seen, offsets = np.array([0, 3, 1, 1, 2, 0, 2]), np.array([0, 5, 5, 7])
    totals, moves, starts = [], np.zeros((3, 3)), np.zeros(3)
    for a, b in ((0, 5), (5, 7)):
        chances = {}
        for path in product(range(3), repeat=b - a):
            p = model.start[path[0]] * np.prod([model.emits[o, s] for o, s in zip(seen[a:b], path, strict=True)])
            chances[path] = p * np.prod([model.moves[x, y] for x, y in pairwise(path)])
        totals.append(sum(chances.values()))
        for path, p in chances.items():
            starts[path[0]] += p / totals[-1]
            for x, y in pairwise(path):
                moves[x, y] += p / totals[-1]
    assert np.allclose(likelihoods(model, seen, offsets), [np.log(totals[0]), 0, np.log(totals[1])])
    found = expected(model, seen, np.array([0, 5, 7]), np.array([True, True]))
    assert np.allclose(found.moves, moves) and np.allclose(found.start, starts) and np.isclose(found.emits.sum(), 7)


def test_language_scores_beat_single_words_on_held_out_rows(spark):
    rows = [(i, ("la casa es grande . " if i % 2 else "das haus ist sehr . ") * (5 + i % 7)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1000, None), (1000, None), (None, "la")], "doc_id long, text string")
    found = language_scores(docs, "doc_id", "text", F.col("id") % 5 != 0).collect()
    assert len(found) == 303
    held = [r for r in found if r.id is not None and r.id % 5 == 0 and r.id < 1000]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert {r.n_tokens for r in found if r.id == 1000} == {1}
    assert all(r.score <= 0 for r in found)
    empty = language_scores(docs.limit(0), "doc_id", "text", F.lit(True))
    assert empty.count() == 0


def test_languages_of_held_out_rows(spark, words):
    kinds = {"a": "the of and is with", "b": "der und ist mit von"}
    rows = [(i, " ".join(words(3) + kinds[k].split()[i % 4:] + words(2)), k) for i in range(400) for k in kinds]
    docs = spark.createDataFrame([*rows, (900, None, "a"), (901, "123 !", "a"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r.id: r for r in identify(docs, "doc_id", "text", train(docs.where("doc_id % 4 != 2"), "doc_id", "text", "lang")).collect() if r.id >= 900}
    assert [(found[i].language, found[i].accepted) for i in (900, 901, 902)] == [("und", False)] * 3
    model = train(docs.where("doc_id % 4 != 2"), "doc_id", "text", "lang")
    tests = [(k, r.language) for k in kinds for r in identify(docs.where(f"doc_id % 4 = 2 and lang = '{k}'"), "doc_id", "text", model).collect()]
    assert sum(a == b for a, b in tests) > 0.95 * len(tests)
    assert identify(docs, "doc_id", "text", train(docs.limit(0), "doc_id", "text", "lang")).where("accepted").count() == 0


def test_language_training_gathers_only_subwords_that_texts_have(spark, words, monkeypatch):
    gathered = []
    monkeypatch.setattr(language_id, "fit", lambda shares, targets, labels: gathered.append(shares))
    docs = spark.createDataFrame([(i, " ".join(words(9)), "ab"[i % 2]) for i in range(200)], "doc_id long, text string, lang string")
    train(docs, "doc_id", "text", "lang")
    assert len(gathered[0]) == 200 and len(pickle.dumps(gathered[0])) < 200 * 1000
    assert np.allclose(gathered[0][np.arange(200)].sum(axis=1), 1)


def test_personal_data_and_the_words_that_disclose_it(spark, words):
    # Names, addresses and numbers are made up for the test.
    rows = [(i, f"{' '.join(words(9))} mr zorbax {' '.join(words(1))} writes to z@mail.example.com {' '.join(words(9))} the end") for i in range(6)]
    rows += [(i, f"the {' '.join(words(20))} writes often to the end") for i in range(10, 60)]
    odd = [(100, None), (101, ""), (102, "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1 é +1 (555) 000-1111"), (102, "again"), (103, "1 " * 9000), (None, "q@r.st")]
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string")
    found = personal_spans(docs, "doc_id", "text")
    spans = {r.id: [(s.kind, s.value) for s in r.spans] for r in found.collect() if r.id != 102 or r.spans}
    assert all(spans[i] == [(4, "zorbax"), (0, "z@mail.example.com")] or (4, "zorbax") in spans[i] for i in range(6))
    assert not any(spans[i] for i in range(10, 60))
    assert spans[102] == [(0, "a@b.c"), (0, "_d@e.f"), (1, "1.2.3.4"), (1, "5.6.7.8"), (3, "+1 (555) 000-1111")]
    assert spans[100] == spans[101] == spans[103] == []
    clean = docs.where("doc_id = 3").join(found.withColumnRenamed("id", "doc_id"), "doc_id").select(sanitised(F.col("text"), F.col("spans"))).first()[0]
    assert "zorbax" not in clean and "[email]" in clean and clean.endswith("the end")


def test_words_disclose_an_address_seen_once(spark):
    # The name and the address are made up for the test.
    docs = spark.createDataFrame([(0, "we met zorbax at z@mail.example.com and left"), *((i, f"we met at noon and left {i}") for i in range(1, 2000))], "doc_id long, text string")
    found = {r.id: [s.value for s in r.spans] for r in personal_spans(docs, "doc_id", "text").where("size(spans) > 0").collect()}
    assert found == {0: ["zorbax", "z@mail.example.com"]}


def test_disclosing_words_go_wherever_they_stand(spark):
    # The name and the address are made up for the test.
    plain = "we met at noon and left " * 20
    rows = [*((i, f"zorbax {i} {plain} z@mail.example.com") for i in range(6)), (6, f"{plain} Zorbax"), (None, f"zorbax {plain}"), *((i, f"{plain}{i}") for i in range(10, 3000))]
    found = personal_spans(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text").where("size(spans) > 0").collect()
    assert {r.id: [s.value for s in r.spans] for r in found} == {
        **{i: ["zorbax", "z@mail.example.com"] for i in range(6)}, 6: ["Zorbax"], None: ["zorbax"]}
