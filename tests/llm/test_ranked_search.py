"""Ranked search against plain Python. All texts are invented for these tests."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from kpiforge.llm import ranked_search, words

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def brute_force(docs, queries, best):
    docs = [(i, Counter(terms(t))) for i, t in docs if i is not None and terms(t)]
    n, total = len(docs), sum(sum(c.values()) for _, c in docs)
    asked, found = {}, []
    for item, text in queries:
        if item is not None and text is not None:
            asked.setdefault(item, set()).update(terms(text))
    for item, wanted in asked.items():
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in c for _, c in docs) + 1))) for t in wanted}
        scored = []
        for i, own in docs:
            length = 50 + 50 * sum(own.values()) * n // total
            scored.append((-sum(weight[t] * (10**9 * own[t] // (1000 * own[t] + 20 * length)) for t in wanted if own[t]), i))
        found += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(x for x in scored if x[0] < 0)[:best])]
    return sorted(found)


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(3)
    word = lambda: draw.choice(["the", "The", "of"]) if draw.random() < 0.5 else f"w{int(draw.paretovariate(0.6)) % 500}é"
    docs = [(k, " ".join(word() for _ in range(draw.randint(1, 80)))) for k in range(300)]
    docs += [(300, None), (301, ""), (302, " .,; "), (303, docs[0][1]), (304, docs[0][1]), (304, docs[0][1]),
             (None, "the w1é"), (305, "w7é " * 3000), (306, "x" * 5000)]
    queries = [(k, " ".join(word() for _ in range(draw.randint(1, 30)))) for k in range(20)]
    queries += [(20, docs[0][1]), (21, "unheardof"), (22, None), (23, ""), (5, "w7é"), (None, "the")]
    return docs, queries


def test_finds_the_best_documents(spark, corpus, monkeypatch):
    docs, queries = corpus
    monkeypatch.setattr(ranked_search, "BLOCK_BYTES", 3000)
    rows = spark.createDataFrame([(i, t, "kept out", 1) for i, t in docs], "doc_id long, text string, terms string, rank int")
    index, documents = ranked_search.index_documents(rows.repartition(3))
    asked = spark.createDataFrame([(i, t, 0) for i, t in queries], "item_id long, text string, score int")
    for best in (1, 7, 50, 1000):
        found = ranked_search.search(index, documents, asked, best)
        assert sorted(map(tuple, found.collect())) == brute_force(docs, queries, best)
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", 500)
    assert sorted(map(tuple, ranked_search.search(index, documents, asked, 7).collect())) == brute_force(docs, queries, 7)


def test_search_keeps_few_ranges_waiting(corpus, monkeypatch):
    docs = [(i, t) for i, t in corpus[0] if terms(t) and i is not None]
    found = words.find_words(pa.array([t for _, t in docs]), words.NOT_ALNUM, lower=True)
    block = ranked_search.build_block(np.array([i for i, _ in docs]), found.owners(), found.hashes, len(docs), len(found.hashes))
    treap, results = ranked_search.Treap(block.to_pylist()[0]), []
    for waiting in (10_000_000, 1):
        monkeypatch.setattr(ranked_search, "WAITING_CELLS", waiting)
        monkeypatch.setattr(ranked_search, "WAVE_CELLS", 100)
        best = ranked_search.Best(9)
        treap.search(np.unique(found.hashes), np.full(len(np.unique(found.hashes)), 5), best)
        results.append((best.scores.tolist(), best.ids.tolist()))
    assert results[0] == results[1] and len(results[0][0]) == 9


def test_empty_tables(spark):
    none, one = (spark.createDataFrame(rows, "doc_id long, text string") for rows in ([], [(1, "a b")]))
    asked = one.withColumnRenamed("doc_id", "item_id")
    for docs, queries in ((none, asked), (one, asked.limit(0)), (one, asked)):
        index, documents = ranked_search.index_documents(docs)
        found = ranked_search.search(index, documents, queries).collect()
        assert [tuple(r) for r in found] == ([(1, 1, 1, found[0].score)] if found else [])
    assert found


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(words, "SLICE_BYTES", 20)
    texts = ["short", None, "some words that go on for a while é", "", "unbroken" * 9 + " end", "x"]
    places, pieces = [], []
    for at, part in words.short_slices(pa.array(texts, pa.string())):
        assert len(part) == 1 or part.nbytes < 20 * 9 + 60
        places += at.tolist()
        pieces += part.to_pylist()
    whole = [""] * len(texts)
    for place, piece in zip(places, pieces):
        whole[place] += piece
    assert whole == [t or "" for t in texts] and places == sorted(places)
    assert sum((p.split() for p in pieces), []) == sum(((t or "").split() for t in texts), [])
