"""Score texts with a subword lattice: the probability of a text summed over all its segmentations.

The pieces come from an existing tokenizer vocabulary. Its scores rank the pieces; a piece of rank r starts with a
weight in proportion to 1 / (r + 1), and the weights are then fitted to the words of the learning documents. A word's
probability is the sum over all ways to cut it into pieces, found by a forward recursion in log space. Any byte may also
be spelled out at a small fixed probability, so every text has one.

Two more scores stand beside it. The adapted score also takes whole words of the learning documents, as likely as they are
common, and lets a word repeat an earlier one of its text (a Polya urn), so it knows the corpus, and a text's language and
topic count without being named. The base score rests on smoothed word counts of the learning documents alone.
"""

from __future__ import annotations

import math
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.packing import (PACKED, bucket_bits, gather_columns, homes, joined, pack, spread, spread_columns, stage,
                                  unpack)
from kpiforge.llm.words import Words, find_words, slices

VOCABULARY = "piece_bpe_32k.model"
#: Log probability of a byte that is spelled out.
UNCOVERED = float(np.log(1e-6))
#: Share of words that are spelled in pieces instead of taken whole, and the number of words after which a text's own
#: words weigh as much as the corpus.
SPELLED, URN = 0.05, 2000.0
#: A word used more often than this is common: it is counted ahead, as its uses would outgrow the task of its bucket.
COMMON = 1_000_000
#: Words of more bytes are walked one at a time; others together, in tables of at most this many cells.
LONG, CELLS = 256, 4_000_000
#: A long word is searched for pieces in blocks of this many bytes.
BLOCK = 1_000_000
_SPACE = "▁"


@dataclass
class Pieces:
    """Sorted hashes of the pieces (a word's first piece carries its leading space), the logarithms of their weights, and
    the bytes of the longest piece, which spare the search for longer ones."""

    hashes: np.ndarray
    weights: np.ndarray
    longest: int = 2**31

    @classmethod
    def load(cls, path: str) -> Pieces:
        """Read the pieces and scores of a SentencePiece model."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ranked = sorted((i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))),
                        key=lambda i: -model.get_score(i))
        texts = [model.id_to_piece(i).lower().replace(_SPACE, " ").encode() for i in ranked]
        first = {t: r for r, t in reversed([*enumerate(texts)]) if t.strip()}
        hashes = np.array([piece_hash(t) for t in first], np.uint64)
        weights = 1 / (np.array([*first.values()]) + 1.0)
        order = np.argsort(hashes)
        return cls(hashes[order], np.log(weights / weights.sum())[order], max(map(len, first)))

    def __post_init__(self):
        # Most runs of letters are no piece; a table of hash bits tells so without a search.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.hashes * _SPREAD >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of the hashes are pieces, and the pieces' numbers."""
        own = np.flatnonzero(self.maybe[hashes * _SPREAD >> np.uint64(44)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[own]), len(self.hashes) - 1)
        known = self.hashes[at] == hashes[own]
        return own[known], at[known]


_BASE = 0x100000001B3
_SPREAD = np.uint64(0x9E3779B97F4A7C15)


def piece_hash(piece: bytes) -> int:
    value = 0
    for byte in piece:
        value = (value * _BASE + byte + 1) % 2**64
    return value


def _layers(words: Words, chosen: np.ndarray, pieces: Pieces) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(start, end, word numbers, piece numbers) of every place where a piece fits, by end; place 0 is the space."""
    lengths = (words.ends - words.starts)[chosen] + 1
    width = int(lengths.max())
    order = np.argsort(-lengths, kind="stable")
    table = np.full((len(chosen), width), 32, np.uint8)
    for k in range(1, width):
        own = order[:np.searchsorted(-lengths[order], -k, side="left")]
        table[own, k] = words.data[words.starts[chosen[own]] + k - 1]
    hashes: dict[int, np.ndarray] = {}
    for end in range(1, width + 1):
        own = order[:np.searchsorted(-lengths[order], -end, side="right")]
        hashes[end - 1] = np.zeros(len(chosen), np.uint64)
        hashes.pop(end - 1 - pieces.longest, None)
        for start, value in hashes.items():
            value[own] = value[own] * np.uint64(_BASE) + table[own, end - 1] + np.uint64(1)
            known, at = pieces.find(value[own])
            yield start, end, own[known], at
        yield -1, end, own, own


def word_scores(words: Words, chosen: np.ndarray, pieces: Pieces, counts: np.ndarray | None = None):
    """Log marginal probability of each chosen word; with ``counts`` also the expected uses of each piece.

    Words of like length share a table, so memory keeps to the bytes of the words, however long the longest is.
    """
    lengths = (words.ends - words.starts)[chosen] + 1
    total, uses = np.empty(len(chosen)), np.zeros(len(pieces.hashes))
    doublings = np.ceil(np.log2(lengths)).astype(int)
    for k in np.unique(doublings):
        alike = np.flatnonzero(doublings == k)
        for own in np.array_split(alike, len(alike) if 2**k > LONG else -(-len(alike) * 2**k // CELLS)):
            count = None if counts is None else counts[own]
            if 2**k > LONG:
                word = chosen[own[0]]
                text = np.append(np.uint8(32), words.data[words.starts[word]:words.ends[word]])
                total[own], used = _long_score(text, pieces, count)
            else:
                total[own], used = _short_scores(words, chosen[own], pieces, count)
            uses += used
    return total if counts is None else (total, uses)


def _steps(text: np.ndarray, first: int, pieces: Pieces) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, piece, log weight) of all steps from the BLOCK places after ``first``, by start; piece -1 spells a byte."""
    value = np.zeros(min(BLOCK, len(text) - first), np.uint64)
    places = np.arange(first, first + len(value))
    found = [(places, places + 1, np.full(len(places), -1))]
    for size in range(1, min(pieces.longest, len(text) - first) + 1):
        value = value[:len(text) - first - size + 1]
        value = value * np.uint64(_BASE) + text[first + size - 1:first + size - 1 + len(value)] + np.uint64(1)
        own, at = pieces.find(value)
        found.append((first + own, first + own + size, at))
    starts, ends, at = map(np.concatenate, zip(*found))
    order = np.argsort(starts, kind="stable")
    return starts[order], ends[order], at[order], np.where(at < 0, UNCOVERED, pieces.weights[at])[order]


def _long_score(text: np.ndarray, pieces: Pieces, count: np.ndarray | None) -> tuple[float, np.ndarray | int]:
    """The score of one word, given as bytes with its leading space, and the expected uses of the pieces."""
    def walk(sums: array, origins: np.ndarray, targets: np.ndarray, gains: np.ndarray) -> None:
        for origin, target, gain in zip(origins.tolist(), targets.tolist(), gains.tolist()):
            new, old = sums[origin] + gain, sums[target]
            sums[target] = max(new, old) + math.log1p(math.exp(-abs(new - old)))

    blocks = range(0, len(text), BLOCK)
    forward = array("d", [0.0]) + array("d", [-math.inf]) * len(text)
    for first in blocks:
        starts, ends, _, gains = _steps(text, first, pieces)
        walk(forward, starts, ends, gains)
    if count is None:
        return forward[-1], 0
    backward = array("d", [-math.inf]) * len(text) + array("d", [0.0])
    uses, reached, left = np.zeros(len(pieces.hashes)), np.frombuffer(forward), np.frombuffer(backward)
    for first in reversed(blocks):
        starts, ends, at, gains = _steps(text, first, pieces)
        walk(backward, ends[::-1], starts[::-1], gains[::-1])
        share = np.exp(reached[starts] + gains + left[ends] - forward[-1]) * count
        uses += np.bincount(at[at >= 0], share[at >= 0], len(uses))
    return forward[-1], uses


def _short_scores(words: Words, chosen: np.ndarray, pieces: Pieces, counts: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | int]:
    """The scores of some words together, and the expected uses of the pieces."""
    lengths = (words.ends - words.starts)[chosen] + 1
    width = int(lengths.max())
    forward = np.full((width + 1, len(chosen)), -np.inf)
    forward[0] = 0
    layers = []
    for start, end, own, at in _layers(words, chosen, pieces):
        if start < 0:
            start, gain = end - 1, UNCOVERED
        else:
            gain = pieces.weights[at]
            if counts is not None:
                layers.append((start, end, own, at))
        forward[end, own] = np.logaddexp(forward[end, own], forward[start, own] + gain)
    total = forward[lengths, np.arange(len(chosen))]
    if counts is None:
        return total, 0
    backward = np.full((width + 1, len(chosen)), -np.inf)
    backward[lengths, np.arange(len(chosen))] = 0
    uses = np.zeros(len(pieces.hashes))
    by_end: dict[int, list] = {}
    for layer in layers:
        by_end.setdefault(layer[1], []).append(layer)
    for end in range(width, 0, -1):
        own = np.flatnonzero(lengths >= end)
        for start, _, inside, at in by_end.get(end, []):
            step = pieces.weights[at] + backward[end, inside]
            share = np.exp(forward[start, inside] + step - total[inside])
            uses += np.bincount(at, share * counts[inside], len(uses))
            backward[start, inside] = np.logaddexp(backward[start, inside], step)
        backward[end - 1, own] = np.logaddexp(backward[end - 1, own], UNCOVERED + backward[end, own])
    return total, uses


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One place of each different word, the number of each word's kind, and how often each kind comes."""
    _, chosen, kind, counts = np.unique(words.hashes, return_index=True, return_inverse=True, return_counts=True)
    return chosen, kind, counts


def log_rising(start: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """The logarithm of start * (start + 1) * ... with ``steps`` factors, for starts of 1 or more."""
    def log_gamma(x: np.ndarray) -> np.ndarray:
        y = x + 8  # Stirling's series is exact enough from here; the product leads back
        series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y ** 3)
        return series - sum(np.log((x + k) * (x + 7 - k)) for k in range(4))
    return log_gamma(start + steps) - log_gamma(start)


def fit_pieces(texts: DataFrame, pieces: Pieces) -> tuple[Pieces, int]:
    """Fit the weights to all of ``texts`` (text): one expectation step on every word, summed over the corpus. Also
    returns the number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uses, total = np.zeros(len(pieces.hashes)), 0
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True)
                if len(words.hashes):
                    chosen, _, counts = _distinct(words)
                    uses += word_scores(words, chosen, pieces, counts)[1]
                    total += len(words.hashes)
        # The number of words travels as the uses of piece -1.
        own = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *own], pa.int64()), pa.array([total, *uses[own]], pa.float64())],
                                         ["piece", "uses"])

    rows = texts.select("text").mapInArrow(run, "piece long, uses double").groupBy("piece").agg(F.sum("uses")).collect()
    found = dict(map(tuple, rows))
    total = int(found.pop(-1, 0))
    uses = np.full(len(pieces.hashes), 0.1)
    for piece, n in found.items():
        uses[piece] += n
    return Pieces(pieces.hashes, np.log(uses / uses.sum()), pieces.longest), total


@dataclass
class CommonWords:
    """Sorted hashes of the common words, and how often each comes in the learning documents."""

    hashes: np.ndarray
    seen: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is a common word, and its number."""
        if not len(self.hashes):
            return np.zeros(len(hashes), bool), np.zeros(len(hashes), int)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, at


def common_words(docs: DataFrame) -> CommonWords:
    """The words that come more than COMMON times in ``docs`` (doc_id, text, learn), so at most one for as many words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True)
                chosen, kind, counts = _distinct(words)
                learn = part.column("learn").to_numpy(zero_copy_only=False)
                seen = np.bincount(kind, learn.repeat(words.counts), len(chosen)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(words.hashes[chosen].view(np.int64)), pa.array(counts, pa.int64()),
                                                  pa.array(seen)], ["word", "uses", "seen"])

    repeated = docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").unionByName(
            docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]))
    rows = docs.select("text", "learn").mapInArrow(run, "word long, uses long, seen long").groupBy("word").agg(
        F.sum("uses").alias("uses"), F.sum("seen").alias("seen")).where(F.col("uses") > COMMON).collect()
    hashes = np.array([r.word for r in rows], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], np.array([r.seen for r in rows], np.int64)[order])


def _shares(doc: np.ndarray, word: np.ndarray, counts: np.ndarray, seen: np.ndarray, spelled: np.ndarray, total: int,
            n_docs: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What some words add to their documents: known words, and the logarithms for both scores. Documents use ``word``
    ``counts`` times; ``seen`` and ``spelled`` tell of each word its uses in the learning documents and its lattice score."""
    known = np.bincount(doc, counts * (seen[word] > 0), n_docs).astype(np.uint32)
    logs = np.bincount(doc, counts * np.log10(seen[word] + 0.5), n_docs)
    whole = np.log((1 - SPELLED) * seen / max(1, total), out=np.full(len(seen), -np.inf), where=seen > 0)
    first = (np.logaddexp(whole, np.log(SPELLED) + spelled) + np.log(URN))[word]
    again = np.flatnonzero(counts > 1)
    gain = first.copy()
    gain[again] += log_rising(1 + np.exp(first[again]), counts[again] - 1)
    return known, logs, np.bincount(doc, gain / np.log(10), n_docs).astype(np.float32)


#: Beside the packed columns, the different words of a slice: their hashes and the bits of their lattice scores.
_KINDS = {"kind_high": "high", "kind_low": "low", "score_low": "place", "score_high": "place_high"}
#: What the common words add to a document, as it travels to the document's home.
_ADDED = {"known": np.uint32, "logs": np.float64, "scores": np.float32}
#: Each document's score under the lattice of pieces travels the same way.
SENT = PACKED + "".join(f", {name} binary" for name in (*_KINDS, *_ADDED, "lattice"))
#: Columns that travel spread, and whether as steps: ids, numbers and hashes mostly ascend.
_SENT_BYTES = {"owners": (np.int64, True), "runs": (np.uint32, False), "high": (np.uint32, False),
                "place": (np.uint16, True), "kind_high": (np.uint32, True)}


def _send(bits: int, pieces: Pieces, common: CommonWords, total: int):
    """Each document's words to their buckets, as numbers into the different words of its slice; a document's totals and
    what its common words add to its home, under negative bucket numbers."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"), lower=True)
                ids, learn = part.column("doc_id").to_numpy(), part.column("learn").to_numpy(zero_copy_only=False)
                added, lattice = [np.zeros(len(ids), kind) for kind in _ADDED.values()], np.zeros(len(ids))
                if len(words.hashes):
                    chosen, kind, _ = _distinct(words)
                    hashes, scores = words.hashes[chosen], word_scores(words, chosen, pieces)
                    lattice = np.bincount(words.owners(), scores[kind], len(ids)) / np.log(10)
                    scores = scores.astype(np.float32)
                    key, counts = np.unique(words.owners() * len(chosen) + kind, return_counts=True)
                    owner, kind = key // len(chosen), key % len(chosen)
                    often, at = common.find(hashes)
                    if often.any():
                        own = often[kind]
                        added = _shares(owner[own], kind[own], counts[own], np.where(often, common.seen[at], 0),
                                        scores.astype(float), total, len(ids))
                        owner, counts, kind = owner[~own], counts[~own], (np.cumsum(~often) - 1)[kind[~own]]
                        hashes, scores = hashes[~often], scores[~often]
                    if len(hashes):
                        bucket = (hashes >> np.uint64(64 - bits)).astype(np.int64)  # ascending, as the hashes are
                        kinds = pack(bucket, np.zeros(len(hashes), int), np.zeros(1), np.zeros(1), hashes,
                                     scores.view(np.uint32).astype(np.int64), bits)
                        number = np.arange(len(hashes)) - np.searchsorted(bucket, bucket)
                        # Both have one row for each bucket, in order. Counts travel as the upper half of a hash.
                        sent = pack(bucket[kind], owner, ids, learn, counts.astype(np.uint64) << np.uint64(32), number[kind], width=32)
                        for name, column in _KINDS.items():
                            sent = sent.append_column(name, kinds.column(column))
                        for name in (*_ADDED, "lattice"):
                            sent = sent.append_column(name, pa.nulls(sent.num_rows, pa.binary()))
                        yield spread_columns(sent, _SENT_BYTES)
                bucket = -1 - homes(ids, bits)
                home = pack(bucket, np.arange(len(ids)), ids, words.counts)
                for name in _KINDS:
                    home = home.append_column(name, pa.nulls(home.num_rows, pa.binary()))
                order = np.argsort(bucket, kind="stable")  # as packed
                rows = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
                for name, values in zip(_ADDED, added):
                    home = home.append_column(name, pa.array([values[r].tobytes() for r in rows] if len(common.hashes) else
                                                             [None] * len(rows), pa.binary()))
                home = home.append_column("lattice", pa.array([lattice[r].tobytes() for r in rows], pa.binary()))
                yield spread_columns(home, _SENT_BYTES)
    return run


PARTS = "home long, owners binary, known binary, logs binary, scores binary, totals binary, lattice binary, kinds long"
_PART_BYTES = {"owners": (np.int64, True), "known": (np.uint32, False), "logs": (np.float64, False),
                 "scores": (np.float32, False), "totals": (np.uint32, False), "lattice": (np.float64, False)}


def _count(bits: int, total: int):
    """Count the words of one bucket in the learning documents, and send each document its share of both scores."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = gather_columns(table, _SENT_BYTES)
        bucket, made = key[0].as_py(), {k: [] for k in ("home", "owners", "known", "logs", "scores", "totals", "lattice", "kinds")}
        if bucket < 0:
            owners = joined(table, "owners", np.int64)
            rows = [(-1 - bucket, owners, None, None, None, joined(table, "sizes", np.uint32),
                     joined(table, "lattice", np.float64), 0)]
            added = [joined(table, name, kind) for name, kind in _ADDED.items()]
            if len(added[0]):
                ids, once = np.unique(owners, return_index=True)
                rows.append((-1 - bucket, ids, *(x[once] for x in added), None, None, 0))
        else:
            owners, extra, _, number = unpack(table)
            counts = joined(table, "high", np.uint32).astype(np.int64)
            high, low, right, left = (joined(table, c, t) for c, t in zip(_KINDS, (np.uint32, np.uint16, np.uint16, np.uint16)))
            scores = (right | left.astype(np.uint32) << np.uint32(16)).view(np.float32)
            _, at, kind = np.unique(high.astype(np.uint64) << np.uint64(16) | low, return_index=True, return_inverse=True)
            spelled = scores[at].astype(float)
            # Numbers count from the first word of their own slice.
            size = lambda column, width: pc.binary_length(table.column(column)).to_numpy() // width
            word = kind[number + (np.cumsum(size("kind_low", 2)) - size("kind_low", 2)).repeat(size("place", 2))]
            ids, doc = np.unique(owners, return_inverse=True)
            if len(joined(table, "owners", np.int64)) > len(ids):  # a document came more than once
                _, once = np.unique(doc * len(spelled) + word, return_index=True)
                extra, word, counts, doc = (x[once] for x in (extra, word, counts, doc))
            seen = np.bincount(word, counts * extra, len(spelled))
            known, logs, scores = _shares(doc, word, counts, seen, spelled, total, len(ids))
            home = homes(ids, bits)
            order = np.argsort(home, kind="stable")
            cuts = np.flatnonzero(np.append(True, np.diff(home[order]) > 0))
            rows = [(int(home[o[0]]), ids[o], known[o], logs[o], scores[o], None, None, 0) for o in np.split(order, cuts[1:])]
            rows[0] = (*rows[0][:-1], int((seen > 0).sum()))
        for row in rows:
            for name, value in zip(made, row):
                made[name].append(spread(value, name == "owners") if isinstance(value, np.ndarray) else value)
        return pa.table({k: pa.array(v, pa.int64() if k in ("home", "kinds") else pa.binary()) for k, v in made.items()})
    return run


def _collect(table: pa.Table) -> pa.Table:
    """One row per document of a home, and one without an id for the number of different words."""
    table = gather_columns(table, _PART_BYTES)
    whole = table.filter(pc.is_valid(table.column("totals")))
    ids, at = np.unique(joined(whole, "owners", np.int64), return_index=True)
    totals, lattice = joined(whole, "totals", np.uint32)[at], joined(whole, "lattice", np.float64)[at]
    part = table.filter(pc.is_valid(table.column("known")))
    place = np.searchsorted(ids, joined(part, "owners", np.int64))
    known = np.bincount(place, joined(part, "known", np.uint32), len(ids))
    logs, scores = (np.bincount(place, joined(part, *c), len(ids)) for c in (("logs", np.float64), ("scores", np.float32)))
    scores = scores - log_rising(np.full(len(ids), URN), totals) / np.log(10)
    kinds = pc.sum(table.column("kinds")).as_py() or 0
    add = lambda values, last, kind: pa.array([*values.tolist(), last], kind)
    return pa.table({"doc_id": add(ids, None, pa.int64()), "n_words": add(totals, 0, pa.int64()),
                     "n_known": add(known.astype(np.int64), 0, pa.int64()), "logs": add(logs, 0.0, pa.float64()),
                     "lattice": add(lattice, 0.0, pa.float64()), "adapted": add(scores, 0.0, pa.float64()), "kinds": add(np.zeros(len(ids), int), kinds, pa.int64())})


def text_likelihoods(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score, adapted_score) of every document of ``docs`` (doc_id, text, learn).

    Tokens are words (A-Z in lower case) and one end for each text. Counts come from the rows where ``learn`` is true.
    ``base_score``, ``score`` and ``adapted_score`` are log10 probabilities: under smoothed word counts, under the lattice
    of pieces, and under the lattice with known words and repeats. An end costs its share of the learning tokens in both. NULL and empty texts have only their end. Rows without a doc_id
    are left out, and rows that repeat one count once; only the fit of the pieces takes rows as they come.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce("learn", F.lit(False)).cast("int").alias("learn"))
    docs = docs.where("doc_id is not null")
    pieces, words = fit_pieces(docs.where("learn = 1"), pieces)
    bits, common = bucket_bits(docs), common_words(docs)
    parts = docs.mapInArrow(_send(bits, pieces, common, words), SENT).groupBy("bucket").applyInArrow(_count(bits, words), PARTS)
    rows = stage(parts.groupBy("home").applyInArrow(
        _collect, "doc_id long, n_words long, n_known long, logs double, lattice double, adapted double, kinds long"), "word_counts")
    rows = rows.join(docs.select("doc_id", "learn").distinct(), "doc_id", "left")
    ends = F.sum(F.coalesce("learn", F.lit(0)))
    totals = rows.agg(ends.alias("ends"), (F.sum(F.when(F.col("learn") == 1, F.col("n_words")).otherwise(0)) + ends).alias("tokens"),
                      F.sum("kinds").alias("kinds")).first()
    ends, tokens = totals.ends or 0, totals.tokens or 0
    kinds = (totals.kinds or 0) + int((common.seen > 0).sum()) + (1 if ends else 0)
    scale = float(np.log10(tokens + 0.5 * (kinds + 1)))
    n = F.col("n_words") + 1
    end = float(np.log10((ends + 0.5) / (tokens + 1)))
    return rows.where("doc_id is not null").select(
        "doc_id", n.alias("n_tokens"), (F.col("n_known") + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + float(np.log10(ends + 0.5)) - n * scale).alias("base_score"),
        *((F.col(own) + F.col("n_words") * float(np.log10(1 - 10 ** end)) + end).alias(name)
          for own, name in (("lattice", "score"), ("adapted", "adapted_score"))))


def document_likelihoods(spark: SparkSession, tables_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Score every row of the ``documents`` table; one in five documents is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", (~held_out).alias("learn"))
    pieces = Pieces.load(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return text_likelihoods(docs, pieces).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                                 "train_tokens", "base_score", "score", "adapted_score")
