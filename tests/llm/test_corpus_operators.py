"""The corpus operators against plain Python on small rows. All texts are invented for these tests."""

import math
import os
import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kpiforge.llm import (
    contamination, fingerprints, language, licenses, likelihood, packing, repeated_passages, sequence_packing,
    similarity_join, toxicity, url_lists,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_words long"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, shared passages, and odd rows: NULL, empty, blank, one word, non-ASCII."""
    draw = random.Random(5)
    make = lambda n: [draw.choice("abcdefghij") + draw.choice("klmnop") + draw.choice("qrstuvé") for _ in range(n)]
    shared, base = make(30), make(200)
    out = [" ".join(make(draw.randint(1, 120))) for _ in range(25)]
    out += [" ".join(make(20) + shared + make(k)) for k in range(6)]
    for k in range(12):
        near = list(base)
        for _ in range(k // 3):
            near[draw.randrange(200)] = "edited"
        out.append(" ".join(near))
    out += [" ".join(base), " ".join(base).upper(), None, "", " \t\n", "one", "one", "Ünï ünï\x0bé", " ".join(shared * 3)]
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, f"s{i % 2}", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "no id", None, None, None)], SCHEMA)


@pytest.mark.parametrize("together", [10_000, 2])
def test_similar_documents_match_all_pairs(docs, texts, monkeypatch, together):
    monkeypatch.setattr(similarity_join, "COPIES_PER_TASK", together)
    monkeypatch.setattr(similarity_join, "GROUP_DOCS", 4 if together == 2 else 256)
    sets, links = [], [0] * len(texts)
    for text in texts:
        w = words((text or "").lower() if (text or "").isascii() else text)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    part = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((part[a], part[b]))
            part = [low if p == high else p for p in part]
            links[a] += 1
            links[b] += 1
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in similarity_join.similar_documents(docs).collect()}
    assert found == {i: (len(sets[i]), part[i], links[i]) for i in range(len(texts))} and max(links) > 5


def test_repeated_passages_match_a_scan(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        w, gone = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k:k + 20])
            gone.update(range(k, k + 20) if window in seen else ())
            seen.add(window)
        expected[i] = len(w), len(gone), [x for k, x in enumerate(w) if k not in gone]
    rows = repeated_passages.without_repeats(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, words(r.text)) for r in rows if r.doc_id is not None} == expected
    assert [r.text for r in rows if r.doc_id is None] == ["no id"]
    assert next(r for r in rows if r.doc_id == texts.index(None)).text is None


def test_test_items_are_found_inside_long_texts(spark):
    item = "what is the capital of the invented land and who lives there today"
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(1, f"{long} What is the capital, of the invented land AND who lives there today? {long}"), (2, long),
            (3, None), (4, ""), (5, "two words"), (6, item.replace("capital", "town"))]
    items = spark.createDataFrame([(1, item), (2, "two words"), (3, None), (4, ""), (None, "w1 w2")], "item_id long, text string")
    found = contamination.with_test_items(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: [m.item_id for m in r.test_items] for r in found} == {1: [1], 2: [], 3: [], 4: [], 5: [2], 6: []}
    found = contamination.with_test_items(spark.createDataFrame(rows, "doc_id long, text string"), items, 3).collect()
    assert {r.doc_id for r in found if r.test_items} == {1}


def test_packing_keeps_text_capacity_and_conflicts(docs, texts):
    places = sequence_packing.pack_documents(docs, capacity=300).where("doc_id is not null").collect()
    sizes = {}
    for p in places:
        sizes.setdefault(p.sequence_id, []).append(p)
    assert all(sum(p.n_chars for p in own) <= 300 for own in sizes.values())
    assert all(len({texts[p.doc_id] for p in own}) == len(own) for own in sizes.values())
    pieces = {i: sorted((p.start, p.n_chars) for p in places if p.doc_id == i) for i in range(len(texts))}
    assert all("".join(t[a:a + n] for a, n in pieces[i]) == t for i, t in enumerate(texts) if t)
    assert sequence_packing.best_fit([6, 5, 4, 4], ["a"] * 4, [1, 2, 2, 3], 10, 1) == [0, 1, 0, 1]
    # Two of eight sources with a quarter of the text each: half of a sequence at most.
    assert sequence_packing.best_fit([2] * 8, list("aabbcdef"), range(8), 8, 0.25) == [0, 0, 0, 0, 1, 1, 1, 1]
    assert sequence_packing.best_fit([2] * 4 + [1] * 24, ["a"] * 4 + list(range(24)), range(28), 8, 0.25)[:4] == [0, 0, 1, 1]


def test_packing_fills_sequences_of_one_source_and_spreads_copies():
    assert max(sequence_packing.best_fit([100] * 5000, ["a"] * 5000, range(5000), 1000)) == 499
    copies = sequence_packing.best_fit([100] * 2000 + [50] * 2000, ["a"] * 4000, [1] * 2000 + [2] * 2000, 1000)
    assert copies == [*range(2000), *range(2000)]


def test_packing_keeps_texts_whose_id_is_missing_or_repeated(spark):
    rows = [(None, "no id", "a"), (None, "nor here", "a"), (1, "first text", "b"), (1, "another text", "b"), (1, "first text", "b"),
            (2, None, "b"), (3, "", None)]
    packed = sequence_packing.training_sequences(spark.createDataFrame(rows, "doc_id long, text string, source string"), 7).collect()
    pieces = [(i, t) for r in packed for i, t in zip(r.doc_ids, r.texts)]
    cut = [(i, t[k:k + 7]) for i, t, _ in rows if t for k in range(0, len(t), 7)]
    assert sorted(pieces, key=str) == sorted(cut, key=str)


def test_fingerprint_search_finds_all_within_radius(spark):
    draw = random.Random(3)
    base = [draw.getrandbits(64) for _ in range(20)]
    all_of = base + [b ^ sum(1 << k for k in draw.sample(range(64), n)) for b in base for n in (1, 2, 3, 4)]
    signed = [b - 2**64 if b >> 63 else b for b in all_of]
    table = spark.createDataFrame([(b,) for b in signed] + [(None,)], "fingerprint long")
    found = {tuple(r) for r in fingerprints.near_fingerprints(table, table).collect()}
    assert found == {(signed[i], signed[j]) for i, a in enumerate(all_of) for j, b in enumerate(all_of) if (a ^ b).bit_count() <= 3}
    same = fingerprints.simhash(pa.array(["Some words here", "some  words here", None, ""]))
    assert same[0] == same[1] and same[2] == same[3] == 0


def test_fingerprints_are_signs_of_weighted_votes(texts, monkeypatch):
    made = fingerprints.simhash(pa.array(texts))
    for text, found in zip(texts, made):
        split, votes = likelihood.find_words(pa.array([text]), lower=True), [0] * 64
        terms = [(int(h), min(3, max(1, int(n) // 4))) for h, n in zip(fingerprints.mix(split.hashes, 3), split.ends - split.starts)]
        terms += [(int(h), 3) for h in split.windows(2)[1]]
        for h, weight in terms:
            votes = [v + (weight if h >> k & 1 else -weight) for k, v in enumerate(votes)]
        assert int(found) == sum(1 << k for k, v in enumerate(votes) if v > 0)
    monkeypatch.setattr("kpiforge.llm.words.SLICE_BYTES", 50)
    assert (fingerprints.simhash(pa.array(texts)) == made).all()


def test_many_queries_find_the_same_fingerprints(spark, monkeypatch):
    table = spark.createDataFrame([(k * 5,) for k in range(60)], "fingerprint long")
    few = {tuple(r) for r in fingerprints.near_fingerprints(table, table).collect()}
    monkeypatch.setattr(fingerprints, "BROADCAST_KEYS", 0)
    assert few == {tuple(r) for r in fingerprints.near_fingerprints(table, table).collect()}


def test_toxicity_finds_misspelled_terms_and_spares_quotes(spark):
    draw = random.Random(1)
    plain = lambda: " ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(30))
    rows = [(i, f"{plain()} {'you grumblewort' if i % 4 == 0 else ''} {plain()}", int(i % 4 == 0)) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert "grumblewort" in lexicon.terms or any("grumblewort".startswith(t) for t in lexicon.terms)
    trie = toxicity.TermTrie({"grumblewort": False})
    assert [trie.find(w) and trie.find(w)[1] for w in ("grumblewort", "grumblwort", "grumb1ewort", "grumblewortt", "grmblwort", "")
            ] == [True, False, False, False, None, None]
    assert toxicity.find_terms('they wrote "grumblewort" there', trie) == {("grumblewort", True): toxicity.QUOTED}
    tests = spark.createDataFrame([(1, "you grumblewort"), (2, "fine"), (3, None), (4, "")], "doc_id long, text string")
    score = {r.doc_id: r.toxicity for r in toxicity.with_toxicity(tests, lexicon).collect()}
    assert score[1] >= 0.5 > score[2] == score[3] == score[4]
    empty = toxicity.learn_lexicon(tests, table.select("doc_id", "toxic").limit(0))
    assert not empty.terms


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    make = lambda parts: " ".join("".join(draw.choices(parts, k=3)) for _ in range(40))
    rows = [(i, make(["the", "ing", "er"]) if i % 2 else make(["ção", "que", "ão"]), "xx" if i % 2 else "yy") for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language.fit_models(table.where("doc_id < 60"))
    found = language.with_language(table.where("doc_id >= 60"), models).collect()
    assert all(r.language == r.nearest_language == r.lang for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "123 !"), (4, "жзик " * 20)], "doc_id long, text string")
    assert {r.doc_id: r.language for r in language.with_language(odd, models).collect()} == dict.fromkeys(range(1, 5), "und")
    total = sum(2 ** -b for b in models["xx"].bits(np.array([(32 << 48) + (32 << 32) + (116 << 16) + c for c in range(65536)], np.uint64)))
    assert 0.9 < total <= 1.001


def test_word_probability_sums_over_all_segmentations():
    pieces = {b" a": .2, b" ab": .1, b"b": .3, b"c": .1, b"bc": .2, b" ": .1}
    order = sorted(pieces, key=likelihood.piece_hash)
    model = likelihood.Pieces(np.array([likelihood.piece_hash(p) for p in order], np.uint64), np.log([pieces[p] for p in order]))

    def total(text):
        return 1.0 if not text else sum(
            (pieces.get(text[:k], 0) + (math.exp(likelihood.UNCOVERED) if k == 1 else 0)) * total(text[k:])
            for k in range(1, len(text) + 1))

    found = likelihood.find_words(pa.array(["abc b", "xab", None]))
    scores = likelihood.word_scores(found, np.arange(3), model)
    assert np.allclose(np.exp(scores), [total(b" abc"), total(b" b"), total(b" xab")])


def test_long_words_score_like_short_ones(monkeypatch):
    pieces = likelihood.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    found = likelihood.find_words(pa.array(["the internationalisation of somethingorotherwithoutspaces é x"]))
    counts = np.arange(1, len(found.hashes) + 1)
    expected, uses = likelihood.word_scores(found, np.arange(len(counts)), pieces, counts)
    monkeypatch.setattr(likelihood, "LONG", 0)
    monkeypatch.setattr(likelihood, "BLOCK", 7)
    scores, used = likelihood.word_scores(found, np.arange(len(counts)), pieces, counts)
    assert np.allclose(scores, expected, rtol=1e-12) and np.allclose(used, uses, atol=1e-9)


def test_one_unbroken_string_costs_little_memory():
    pieces = likelihood.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    found = likelihood.find_words(pa.array([" ".join(f"w{i}" for i in range(20_000)) + " " + "abcdefghij" * 10_000]))
    tracemalloc.start()
    likelihood.word_scores(found, np.arange(20_001), pieces, np.ones(20_001))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300_000_000


@pytest.mark.parametrize("common", [likelihood.COMMON, 3, 0])
def test_likelihoods_match_counts(spark, docs, texts, common, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", common)
    pieces = likelihood.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    table = docs.withColumn("learn", F.col("doc_id") % 3 > 0)
    rows = likelihood.text_likelihoods(table.union(table.where("doc_id % 5 = 0")), pieces).collect()
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*words((t or "").translate(fold)), None] for t in texts]
    counts = {}
    for i, own in enumerate(tokens):
        for w in own if i % 3 else ():
            counts[w] = counts.get(w, 0) + 1
    n, v, ends = sum(counts.values()), len(counts), counts[None]
    assert len(rows) == len(texts)
    fitted, total_words = likelihood.fit_pieces(table.union(table.where("doc_id % 5 = 0")).where("learn"), pieces)
    kinds = sorted({w for own in tokens for w in own[:-1]})
    spelled = dict(zip(kinds, np.exp(likelihood.word_scores(likelihood.find_words(pa.array(kinds)), np.arange(len(kinds)), fitted))))
    end = (ends + 0.5) / (n + 1)

    def urn(own):
        total, before = math.log(end), {}
        for i, w in enumerate(own):
            new = (1 - likelihood.SPELLED) * counts.get(w, 0) / total_words + likelihood.SPELLED * spelled[w]
            total += math.log((1 - end) * (likelihood.URN * new + before.get(w, 0)) / (likelihood.URN + i))
            before[w] = before.get(w, 0) + 1
        return total / math.log(10)

    for r in rows:
        own = tokens[r.doc_id]
        expected = sum(math.log10((counts.get(w, 0) + 0.5) / (n + 0.5 * (v + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert math.isclose(r.base_score, expected, rel_tol=1e-9)
        assert math.isclose(r.adapted_score, urn(own[:-1]), rel_tol=1e-5)
        lattice = math.log(end) + sum(math.log((1 - end) * spelled[w]) for w in own[:-1])
        assert math.isclose(r.score, lattice / math.log(10), rel_tol=1e-9)


def test_common_words_stay_out_of_the_buckets(spark, monkeypatch):
    monkeypatch.setattr(likelihood, "COMMON", 50)
    rows = [(i, f"in w{i} in", i % 2) for i in range(100)]
    common = likelihood.common_words(spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, learn int"))
    assert common.hashes.tolist() == likelihood.find_words(pa.array(["in"])).hashes.tolist() and common.seen.tolist() == [100]
    pieces = likelihood.Pieces(np.array([likelihood.piece_hash(b" in")], np.uint64), np.zeros(1))
    batch = pa.record_batch(dict(zip(("doc_id", "text", "learn"), map(pa.array, zip(*rows)))))
    sent = pa.Table.from_batches(likelihood._send(3, pieces, common, 150)(iter([batch])))
    sizes = {r["bucket"]: len(r["owners"]) // 8 for r in sent.to_pylist() if r["bucket"] >= 0}
    assert sum(sizes.values()) == 100 and max(sizes.values()) < 50


def test_spread_columns_come_back():
    kinds = {"a": (np.int64, True), "b": (np.float64, False), "c": (np.uint16, True)}
    values = {"a": [-2**63, 2**63 - 1, 0, 5], "b": [0.1, -1e300, 0.0, 3.0], "c": [65535, 0, 7, 7]}
    made = {k: pa.array([np.array(values[k], kinds[k][0]).tobytes(), None, b""], pa.binary()) for k in kinds}
    batch = pa.record_batch(made)
    assert packing.gather_columns(pa.Table.from_batches([packing.spread_columns(batch, kinds)]), kinds).to_pydict() == batch.to_pydict()


def test_long_pieces_are_used():
    path = os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    texts = [model.id_to_piece(i).lower().replace("▁", " ") for i in range(model.get_piece_size())]
    word = max((t for t in texts if t[0] == " " and t[1:].isalpha()), key=lambda t: len(t.encode()))
    pieces = likelihood.Pieces.load(path)
    assert len(word.encode()) > 16 and pieces.longest >= len(word.encode())
    found = likelihood.find_words(pa.array([word]))
    whole = pieces.weights[pieces.find(np.array([likelihood.piece_hash(word.encode())], np.uint64))[1]]
    assert likelihood.word_scores(found, np.arange(1), pieces) >= whole


def test_likelihood_of_odd_texts(spark):
    pieces = likelihood.Pieces.load(os.path.join(os.environ["TOKENIZER_DIR"], likelihood.VOCABULARY))
    rows = [(1, None, True), (2, "", False), (3, "x" * 20_000 + " b b", False)]
    for own in ([], rows[:2], rows):
        found = likelihood.text_likelihoods(spark.createDataFrame(own, "doc_id long, text string, learn boolean"), pieces).collect()
        assert {r.doc_id: r.n_tokens for r in found} == {i: 4 if i == 3 else 1 for i, _, _ in own}
        assert all(math.isfinite(r.score) and r.score <= 0 for r in found)


def test_license_templates(spark):
    rows = ["Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3.",
            "licensed under the general public license", None, "", "under the MIT\nlicense; under the mit license",
            "Copyright 2020 by Some One. All rights reserved"]
    found = licenses.with_licenses(spark.createDataFrame([*enumerate(rows)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in found] == [
        (1, 1, 1, ["mit"]), (0, None, None, ["gpl-3"]), (0, None, None, []), (0, None, None, []), (0, None, None, []),
        (2, 0, 4, ["mit"]), (0, None, None, ["all-rights-reserved"])]


MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the “Software”), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED “AS IS”, WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS ``AS IS'' AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL
THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
GPL = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""


def test_license_texts_count_only_whole(spark):
    # The changed wordings are made up for this test.
    two_clauses = BSD[:BSD.index("3. Neither")] + BSD[BSD.index("THIS SOFTWARE"):]
    rows = [(MIT, ["mit"]), (MIT.replace("sublicense", "keep"), []), (MIT[:300], []), (BSD, ["bsd"]), (two_clauses, ["bsd"]),
            (BSD.replace("must retain", "may drop"), []), (BSD.replace("STRICT", "NO"), []), (GPL.format(3), ["gpl-3"]),
            (GPL.format(2), ["gpl-2"]), (GPL.format(3).replace("General", "Lesser General"), []),
            ("Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["cc-by-nc"]),
            ("Licensed under a Creative Commons Attribution 4.0 International License.", [])]
    table = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(rows)], "doc_id long, text string")
    found = licenses.with_licenses(table).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [labels for _, labels in rows]
    assert [(n.start, n.end) for n in found[0].notices] == [(0, found[0].n_words)]


def test_url_lists_hold_from_day_to_day(spark):
    entries = spark.createDataFrame([("bad.org", "block", "2024-01-10"), ("bad.org", "allow", "2024-02-01"),
                                     ("good.bad.org", "allow", "2024-01-15"), (None, "block", "2024-01-01")],
                                    "host string, verdict string, listed_on string")
    rows = [("http://www.bad.org/x", "2024-01-09", "none"), ("http://www.BAD.org/x", "2024-01-10", "block"),
            ("https://u@bad.org:80/", "2024-01-31", "block"), ("http://bad.org?q", "2024-02-01", "allow"),
            ("http://good.bad.org", "2024-01-14", "block"), ("http://a.good.bad.org", "2024-01-15", "allow"),
            (None, "2024-01-20", "none"), ("http://bad.org", None, "none"), ("no url", "2024-01-20", "none")]
    table = spark.createDataFrame(rows, "url string, fetched_on string, expected string")
    assert all(r.verdict == r.expected for r in url_lists.with_verdicts(table, entries).collect())


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for made in (similarity_join.similar_documents(docs), repeated_passages.without_repeats(docs),
                 contamination.with_test_items(docs, items), sequence_packing.training_sequences(docs),
                 toxicity.with_toxicity(docs, toxicity.learn_lexicon(docs, labels)), licenses.with_licenses(docs),
                 language.with_language(docs, language.fit_models(docs))):
        assert made.count() == 0
