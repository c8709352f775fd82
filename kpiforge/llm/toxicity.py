"""Score texts for abuse with a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that mark toxic documents. A word of a text is looked up by running its
Levenshtein automaton through the lexicon's trie, so ``idi0t`` or ``moronn`` still reach their terms. Each hit is
weighed by what such hits meant in labelled documents, and counts for less where its surroundings quote it. The sum
goes through a fitted logistic curve.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.llm.similarity_join import shingle_sets
from kpiforge.llm.words import mix, slices

#: Labelled documents of each class that the lexicon is learned from, chosen by a hash of their ids.
LABELLED_ROWS = 10_000
#: Near copies count once in the learning; each further signature finds most of those that are left.
SIGNATURES = 3
#: Shortest stem, and shortest term that may be one edit away.
STEM, FUZZY = 4, 5
#: A term must be this many times as common in toxic documents, and be in this many and this share of them. With less
#: support, some of the many rare words would stand in toxic documents by chance alone.
ODDS, SUPPORT, SHARE = 20, 7, 0.004
#: A likelihood ratio that chance reaches about once in 10,000 terms.
CERTAINTY = 15
#: A quoted hit counts for this part of its weight; quotation is looked for this many characters around it.
QUOTED, CONTEXT = 0.2, 60

_WORD = re.compile(r"[^\W_]+")
_QUOTES = "\"“”„«»"
_REPORT = re.compile(r"\b(?:said|says|called|quote[ds]?|word|term|meaning|insult)\b|\b(?:dit|dijo|sagte|mot|palabra|wort)\b")


@dataclass
class Lexicon:
    """Terms (True: a stem that any ending may follow), hit weights by (term, exact), and the logistic curve."""

    terms: dict[str, bool]
    weights: dict[tuple[str, bool], float] = field(default_factory=dict)
    bias: float = -4.0
    slope: float = 1.0


class TermTrie:
    """Finds the lexicon term nearest to a word, at most one edit away."""

    def __init__(self, terms: dict[str, bool]):
        self.root: dict = {}
        self.known: dict[str, tuple[str, bool] | None] = {}
        for term, stem in terms.items():
            node = self.root
            for letter in term:
                node = node.setdefault(letter, {})
            node[""] = (term, stem)

    def find(self, word: str) -> tuple[str, bool] | None:
        """(term, whether it matched exactly), or None."""
        if word not in self.known:
            if len(self.known) > 500_000:
                self.known.clear()
            self.known[word] = self._search(word)
        return self.known[word]

    def _search(self, word: str) -> tuple[str, bool] | None:
        # The automaton's active states, each beside the trie node it has reached: (node, letters read, edits).
        active, seen, best = [(self.root, 0, 0)], set(), None
        while active:
            node, at, edits = active.pop()
            if (id(node), at, edits) in seen:
                continue
            seen.add((id(node), at, edits))
            if "" in node:
                term, stem = node[""]
                left = len(word) - at
                if (stem or left == 0) and edits == 0:
                    return term, True
                if edits + (0 if stem else left) <= 1 and len(term) >= FUZZY:
                    best = best or (term, False)
            if at < len(word) and word[at] in node:
                active.append((node[word[at]], at + 1, edits))
            if edits == 0:
                if at < len(word):
                    active.append((node, at + 1, 1))
                for letter, below in node.items():
                    if letter:
                        active.append((below, at, 1))
                        if at < len(word):
                            active.append((below, at + 1, 1))
        return best


def find_terms(text: str, trie: TermTrie) -> dict[tuple[str, bool], float]:
    """The distinct hits of a text with the largest context weight of each: 1, or QUOTED where it is only quoted."""
    hits: dict[tuple[str, bool], float] = {}
    text = text.lower()
    for word in set(_WORD.findall(text)):
        if hit := trie.find(word):
            weight = QUOTED
            for place in re.finditer(rf"(?<![^\W_]){word}(?![^\W_])", text):
                before, after = text[max(0, place.start() - CONTEXT):place.start()], text[place.end():place.end() + CONTEXT]
                opened = sum(before.count(q) for q in _QUOTES) % 2 == 1 and any(q in after for q in _QUOTES)
                if not (opened or _REPORT.search(before[-25:])):
                    weight = 1.0
                    break
            hits[hit] = max(weight, hits.get(hit, 0.0))
    return hits


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per class with each word and each word beginning."""
    counts: Counter = Counter()
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            terms: set[str] = set()
            for word in set(_WORD.findall(text.lower())):
                terms.add(word + " ")
                terms.update(word[:k] for k in range(STEM, min(len(word), 10) + 1))
            counts.update((t, toxic) for t in terms)
    terms, toxic = zip(*counts) if counts else ((), ())
    yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(toxic, pa.int32()),
                                      pa.array(counts.values(), pa.int64())], ["term", "toxic", "n"])


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name each text by its smallest shingle in SIGNATURES orders; near copies share most of these names."""
    for batch in batches:
        for part in slices(batch):
            owner, value = shingle_sets(part.column("text"))
            heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))[:len(owner)]
            for k in range(SIGNATURES):
                least = np.zeros(part.num_rows, np.uint64)
                if len(owner):
                    least[owner[heads]] = np.minimum.reduceat(mix(value, k), heads)
                part = part.append_column(f"signature_{k}", pa.array(least.view(np.int64)))
            yield part


def choose_terms(rows: list[tuple[str, int, int]], toxic: int, clean: int) -> dict[str, bool]:
    """Terms from (term, toxic documents, clean documents): the shortest telling beginnings, each as long as all its
    documents agree; a word that is complete there is a whole word."""
    def certainty(a: int, b: int) -> float:  # log-likelihood ratio against a term that is as common in both classes
        parts = ((a, toxic), (b, clean))
        return 2 * sum(n * math.log(n * (toxic + clean) / ((a + b) * size)) for n, size in parts if n)

    telling = {t: a for t, a, b in rows if a >= max(SUPPORT, SHARE * toxic) and a * clean >= ODDS * b * toxic
               and certainty(a, b) >= CERTAINTY}
    chosen: dict[str, bool] = {}
    for term in sorted(telling, key=lambda t: (len(t), t)):
        if any(term[:k] in chosen for k in range(STEM, len(term) + 1)):
            continue
        longer = term
        while nexts := [t for t in telling if t[:-1] == longer and telling[t] >= 0.95 * telling[term]]:
            longer = nexts[0]
        chosen[longer.strip()] = not longer.endswith(" ")
    return chosen


def learn_lexicon(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn from ``labels`` (doc_id, toxic) of ``docs``: at most LABELLED_ROWS documents of each class, near copies
    counted once. Without toxic examples the lexicon is empty and every text scores low."""
    spark = docs.sparkSession
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropna().dropDuplicates(["doc_id"])
    chosen = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(LABELLED_ROWS) for k in (0, 1)]
    picked = F.broadcast(chosen[0].union(chosen[1]))
    sample = docs.select("doc_id", "text").where("text is not null").join(picked, "doc_id")
    names = [f"signature_{k}" for k in range(SIGNATURES)]
    sample = sample.mapInArrow(_signatures, "doc_id long, text string, toxic int, " + ", ".join(f"{n} long" for n in names))
    for name in names:
        sample = sample.dropDuplicates([name, "toxic"])
    sample = sample.persist()
    sizes = dict(sample.groupBy("toxic").count().collect())
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    counts = sample.mapInArrow(_count_terms, "term string, toxic int, n long").groupBy("term").agg(
        F.sum(F.when(F.col("toxic") == 1, F.col("n")).otherwise(0)).alias("a"),
        F.sum(F.when(F.col("toxic") == 0, F.col("n")).otherwise(0)).alias("b"))
    rows = counts.where((F.col("a") >= max(SUPPORT, SHARE * toxic)) & (F.col("b") * 5 * toxic <= F.col("a") * clean + toxic))
    lexicon = Lexicon(choose_terms([tuple(r) for r in rows.collect()], toxic, clean))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TermTrie(lexicon.terms)
        for batch in batches:
            found = [[(t, e, w) for (t, e), w in find_terms(x, trie).items()] for x in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(
                [[{"term": t, "exact": e, "weight": w} for t, e, w in row] for row in found],
                pa.list_(pa.struct([("term", pa.string()), ("exact", pa.bool_()), ("weight", pa.float64())])))],
                ["toxic", "hits"])

    seen = sample.mapInArrow(hits, "toxic int, hits array<struct<term:string,exact:boolean,weight:double>>").collect()
    sample.unpersist()
    by_class = {k: Counter((h.term, h.exact) for r in seen if r.toxic == k for h in r.hits) for k in (0, 1)}
    for hit in by_class[1] | by_class[0]:
        odds = (by_class[1][hit] + 0.5) / (toxic + 1) / ((by_class[0][hit] + 0.5) / (clean + 1))
        lexicon.weights[hit] = max(0.0, math.log(odds))
    sums = np.array([sum(lexicon.weights[h.term, h.exact] * h.weight for h in r.hits) for r in seen])
    truth = np.array([r.toxic for r in seen])
    if toxic and clean:
        lexicon.bias, lexicon.slope = _logistic(sums, truth)
    return lexicon


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a lightly ridged logistic curve, by Newton steps."""
    design, beta = np.stack([np.ones(len(x)), np.minimum(x, 10)], 1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-design @ beta))
        step = np.linalg.solve(design.T * (p * (1 - p)) @ design + 0.1 * np.eye(2), design.T @ (y - p) - 0.1 * beta)
        beta = beta + np.clip(step, -2, 2)
    return float(beta[0]), float(max(0.0, beta[1]))


def with_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Every row of ``docs`` (text and others) with its ``toxicity`` from 0 to 1; an earlier such column is replaced.

    NULL and empty texts have no hits and score as any text without hits. Rows are scored one by one and whole.
    """
    docs = docs.drop("toxicity")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = TermTrie(lexicon.terms)
        for batch in batches:
            sums = np.array([sum(lexicon.weights.get(h, 0.0) * w for h, w in find_terms(t, trie).items()) if t else 0.0
                             for t in batch.column("text").to_pylist()])
            score = 1 / (1 + np.exp(-(lexicon.bias + lexicon.slope * np.minimum(sums, 10))))
            yield batch.append_column("toxicity", pa.array(score, pa.float64()))

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("toxicity", T.DoubleType())]))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every row of the ``documents`` table; one in five documents is held out of the learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = with_toxicity(docs, learn_lexicon(docs, labels.where(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
