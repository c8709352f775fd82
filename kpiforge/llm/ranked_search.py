"""Rank documents for lexical queries with a K2-treap over the grid of terms and documents.

Documents are indexed in blocks. In a block's grid a point is a term in a document, and its value is the term's impact
there. The grid is stored as a quadtree without its empty cells: each cell has a mask of its non-empty quarters and the
greatest impact inside, as a step down from the cell around it. A query follows the paths of its terms' rows at once:
a range of documents can score at most the weighted sum of the greatest impacts in the cells that its terms cross, and
the ranges that can score most are halved first. A range of one document has its exact score; the search ends when no
range left can reach the best scores found, which later blocks of the same task start from.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.packing import stage
from kpiforge.llm.words import NOT_ALNUM, find_words, short_slices

#: Text of an index block; a longer document has a block to itself.
BLOCK_BYTES = 16_000_000
#: Text of queries that are searched at once; more are searched in further passes over the index.
QUERY_CHARS = 20_000_000
#: Cells of all ranges that are halved together, and of those that wait before ranges near their end go first.
WAVE_CELLS, WAITING_CELLS = 20_000, 10_000_000
BEST = 50

INDEX = "doc_ids binary, terms binary, found binary, height int, masks binary, steps binary"
_ARROW = pa.schema([(c, pa.int32() if c == "height" else pa.binary())
                    for c in ("doc_ids", "terms", "found", "height", "masks", "steps")])
_ONES = np.array([bin(m).count("1") for m in range(16)], np.uint8)


def _interleave(rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """The bits of row and column in turn, so that the leading pairs of bits name the cells around a point."""
    def part(x: np.ndarray) -> np.ndarray:
        x = x.astype(np.uint64)
        for shift, kept in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                            (2, 0x3333333333333333), (1, 0x5555555555555555)):
            x = (x | (x << np.uint64(shift))) & np.uint64(kept)
        return x
    return (part(rows) << np.uint64(1)) | part(columns)


def build_block(doc_ids: np.ndarray, owners: np.ndarray, hashes: np.ndarray, documents: int, total: int) -> pa.RecordBatch:
    """Index the terms ``hashes`` of the documents ``owners`` (places in ``doc_ids``); the corpus has ``documents`` with
    terms and ``total`` terms."""
    lengths = np.bincount(owners, minlength=len(doc_ids))
    by_length = np.argsort(lengths, kind="stable")  # documents of similar length have similar impacts
    column = np.empty(len(doc_ids), np.int64)
    column[by_length] = np.arange(len(doc_ids))
    terms, term = np.unique(hashes, return_inverse=True)
    points, times = np.unique(term * len(doc_ids) + column[owners], return_counts=True)
    term, place = np.divmod(points, len(doc_ids))
    found = np.bincount(term, minlength=len(terms))
    by_use = np.argsort(-found, kind="stable")  # common terms share cells
    row = np.empty(len(terms), np.int64)
    row[by_use] = np.arange(len(terms))
    length = 50 + (50 * lengths[by_length][place] * documents) // total
    impact = (1_000_000_000 * times) // (1000 * times + 20 * length)

    height = max(1, int(max(len(terms), len(doc_ids)) - 1).bit_length())
    cells = _interleave(row[term], place)
    order = np.argsort(cells)
    cells, greatest = cells[order], impact[order]
    masks, steps = [], []
    for _ in range(height):
        outer = cells >> np.uint64(2)
        heads = np.flatnonzero(np.append(True, outer[1:] != outer[:-1]))
        around = np.maximum.reduceat(greatest, heads)
        steps.append(around.repeat(np.diff(np.append(heads, len(cells)))) - greatest)
        masks.append(np.bitwise_or.reduceat(np.uint8(1) << (cells & np.uint64(3)).astype(np.uint8), heads))
        cells, greatest = outer[heads], around
    steps.append(-greatest)
    # Most steps are 0 and most masks have one quarter, so they pack well.
    packed = [zlib.compress(np.concatenate(x[::-1]).astype(kind), 1) for x, kind in ((masks, np.uint8), (steps, np.int32))]
    row = [doc_ids[by_length].astype(np.int64).tobytes(), terms[by_use].tobytes(),
           found[by_use].astype(np.uint32).tobytes(), height, *packed]
    return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip(row, _ARROW)], schema=_ARROW)


class Treap:
    """An index block in memory."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.terms = np.frombuffer(row["terms"], np.uint64)
        self.by_hash = np.argsort(self.terms)
        self.height = row["height"]
        masks = np.frombuffer(zlib.decompress(row["masks"]), np.uint8)
        greatest = -np.frombuffer(zlib.decompress(row["steps"]), np.int32)
        quarters = _ONES[masks]
        low, high = 0, 1
        for _ in range(self.height):  # steps become values, level by level
            inner = high + int(quarters[low:high].sum())
            greatest[high:inner] += greatest[low:high].repeat(quarters[low:high])
            low, high = high, inner
        # Cells are numbered level by level, so a cell's quarters follow those of the cells before it. One more cell
        # stands for every empty one.
        unparted = len(greatest) + 1 - len(masks)
        self.masks = np.append(masks, np.zeros(unparted, np.uint8))
        self.first = np.append(1 + np.cumsum(quarters, dtype=np.int32) - quarters, np.zeros(unparted, np.int32))
        self.greatest = np.append(greatest, 0).astype(np.int64)

    def search(self, hashes: np.ndarray, weights: np.ndarray, best: "Best") -> None:
        """Offer to ``best`` every document that can still enter it."""
        at = np.searchsorted(self.terms, hashes, sorter=self.by_hash)
        row = self.by_hash[np.minimum(at, len(self.terms) - 1)]
        here = self.terms[row] == hashes
        rows, weights, empty = row[here], weights[here], len(self.greatest) - 1
        if not len(rows):
            return
        depth, place = np.zeros(1, np.int64), np.zeros(1, np.int64)
        cells = np.zeros((1, len(rows)), np.int32)
        limit = self.greatest[cells] @ weights
        wave, most = 1 + WAVE_CELLS // len(rows), WAITING_CELLS // len(rows)
        while len(depth):
            open_ = np.arange(len(depth))
            if len(depth) > wave:
                open_ = np.argpartition(-(depth if len(depth) > most else limit), wave)[:wave]
            rest = np.ones(len(depth), bool)
            rest[open_] = False
            own, level = cells[open_], depth[open_]
            mask, first = self.masks[own], self.first[own]
            upper = ((rows >> (self.height - 1 - level)[:, None]) & 1) * 2
            halves = []
            for side in (0, 1):
                quarter = (upper + side).astype(np.uint8)
                inner = first + _ONES[mask & ((np.uint8(1) << quarter) - np.uint8(1))]
                halves.append(np.where((mask >> quarter) & 1, inner, empty))
            inner = np.concatenate(halves)
            bound = self.greatest[inner] @ weights
            level = np.tile(level + 1, 2)
            spot = np.concatenate([place[open_] * 2, place[open_] * 2 + 1])
            done = (level == self.height) & (bound >= best.floor)
            best.offer(bound[done], self.doc_ids[spot[done]])
            fresh = (level < self.height) & (bound >= best.floor)
            rest &= limit >= best.floor
            depth, place = np.append(depth[rest], level[fresh]), np.append(place[rest], spot[fresh])
            limit, cells = np.append(limit[rest], bound[fresh]), np.concatenate([cells[rest], inner[fresh]])


class Best:
    """The highest scores above 0 so far; of equal ones the smaller ids."""

    def __init__(self, size: int):
        self.size, self.floor = size, 1
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if not len(scores):
            return
        scores, ids = np.append(self.scores, scores), np.append(self.ids, ids)
        order = np.lexsort((ids, -scores))[:self.size]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == self.size:
            self.floor = int(self.scores[-1])


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """Documents with at least one term, and all their terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = np.zeros(len(batch), np.int64)
            for owners, texts in short_slices(batch.column("text"), NOT_ALNUM):
                np.add.at(terms, owners, find_words(texts, NOT_ALNUM).counts)
            yield pa.RecordBatch.from_pydict({"documents": [int((terms > 0).sum())], "terms": [int(terms.sum())]})

    counted = docs.select("text").mapInArrow(run, "documents long, terms long")
    return tuple(x or 0 for x in counted.agg(F.sum("documents"), F.sum("terms")).first())


def index_documents(docs: DataFrame) -> tuple[DataFrame, int]:
    """The index of ``docs`` (doc_id, text), written to the shared folder, and how many documents have a term.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII, A-Z in lower case, in whole texts.
    NULL texts have none; rows without doc_id are left out; rows that share one are documents of their own.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null and text is not null")
    documents, total = corpus_size(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, owners, hashes, size = [], [], [], 0

        def block() -> Iterator[pa.RecordBatch]:
            if any(map(len, hashes)):
                yield build_block(np.array(ids), np.concatenate(owners), np.concatenate(hashes), documents, total)

        for batch in batches:
            own, last = batch.column("doc_id").to_numpy(), -1
            for owner, texts in short_slices(batch.column("text"), NOT_ALNUM):
                goes_on = int(owner[0] == last)  # with the document that the slice before ended in
                if size > BLOCK_BYTES and not goes_on:
                    yield from block()
                    ids, owners, hashes, size = [], [], [], 0
                words = find_words(texts, NOT_ALNUM, lower=True)
                owners.append(len(ids) - goes_on + (owner - owner[0])[words.owners()])
                hashes.append(words.hashes)
                ids += own[owner[0] + goes_on:owner[-1] + 1].tolist()
                size, last = size + texts.nbytes, owner[-1]
        yield from block()

    return stage(docs.mapInArrow(run, INDEX), "term_index"), documents


def _document_counts(index: DataFrame, wanted: np.ndarray) -> dict[int, int]:
    """How many documents have each of the ``wanted`` (sorted) term hashes, where any has."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for terms, found in zip(*(batch.column(c).to_pylist() for c in ("terms", "found"))):
                terms, found = np.frombuffer(terms, np.uint64), np.frombuffer(found, np.uint32)
                asked = np.isin(terms, wanted)
                yield pa.RecordBatch.from_arrays([pa.array(terms[asked].view(np.int64)),
                                                  pa.array(found[asked].astype(np.int64))], ["term", "found"])

    counts = index.select("terms", "found").mapInArrow(run, "term long, found long")
    return {r[0] % 2 ** 64: r[1] for r in counts.groupBy("term").agg(F.sum("found")).collect()}


def search(index: DataFrame, documents: int, queries: DataFrame, best: int = BEST) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``best`` documents with a score above 0 for each of ``queries`` (item_id, text).

    Rare terms weigh more, and a term counts for more in a short document than in a long one. Of equal scores the smaller
    doc_id comes first. Rows of queries that share an id are one query with all their terms; those without one are left out.
    """
    queries = queries.select(F.col("item_id").cast("long"), "text").dropna()
    passes = 1 + (queries.select(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS
    found = None
    for k in range(passes):
        own = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k)
        ranked = _search_block(index, documents, own, best)
        ranked = stage(ranked, "ranked_documents") if passes > 1 else ranked
        found = ranked if found is None else found.unionByName(ranked)
    return found


def _search_block(index: DataFrame, documents: int, queries: DataFrame, best: int) -> DataFrame:
    ids, texts = queries.toArrow().columns
    words = find_words(texts.combine_chunks(), NOT_ALNUM, lower=True)
    names, number = np.unique(ids.to_numpy(), return_inverse=True)
    number = number[words.owners()]
    counts = _document_counts(index, np.unique(words.hashes))
    asked = []
    for k in range(len(names)):
        terms = np.unique(words.hashes[number == k])
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts.get(int(t), 0) + 1))) for t in terms]
        asked.append((terms, np.array(weights, np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [Best(best) for _ in names]
        for batch in batches:
            for k in range(len(batch)):
                treap = Treap(batch.slice(k, 1).to_pylist()[0])
                for own, (terms, weights) in zip(found, asked):
                    treap.search(terms, weights, own)
        for name, own in zip(names, found):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own.ids), name)), pa.array(own.ids), pa.array(own.scores)],
                                             ["item_id", "doc_id", "score"])

    ranked = index.mapInArrow(run, "item_id long, doc_id long, score long")
    # Every task sends its best; a first round over parts of them keeps the second small.
    for part in ([F.pmod(F.xxhash64("doc_id"), F.lit(64))], []):
        order = Window.partitionBy("item_id", *part).orderBy(F.desc("score"), "doc_id")
        ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best rows of the ``documents`` table for each item of ``benchmark``."""
    index, documents = index_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return search(index, documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
