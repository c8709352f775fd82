"""Find test items inside training documents by size-partitioned MinHash containment search.

A short item inside a long document has a tiny Jaccard similarity, so what is searched is containment: the share of
the item's word shingles that the document has. Items are partitioned by size. Within a partition each item is
represented by its smallest hashes, just as many as its size bound needs so that a document with the required share
of shingles must have one of them. Documents are read once and probed with every shingle of their whole text; each
candidate is then verified by exact containment.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.words import NOT_ALNUM, find_words, mix, slices

SHINGLE = 5
PERCENT = 80
#: Characters of test items that are searched for at once; more items are searched in further passes.
BLOCK_CHARS = 20_000_000

MATCHES = "array<struct<item_id:long,containment:double>>"


class ItemIndex:
    """Smallest hashes of test items, by shingle length and item size."""

    def __init__(self, items: list[tuple[int, str]], min_words: int = 1):
        words = find_words(pa.array([t for _, t in items], pa.string()), NOT_ALNUM, lower=True)
        owners = words.owners()
        self.ids = [i for i, _ in items]
        self.sets: dict[int, np.ndarray] = {}
        self.lengths: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        for length in range(1, SHINGLE + 1):
            at, hashes = words.windows(length)
            owner, made = owners[at], []
            # An item shorter than a shingle is one shingle of all its words.
            whole = (words.counts == length) if length < SHINGLE else (words.counts >= length)
            cuts = np.searchsorted(owner, np.arange(len(items) + 1))
            for k in np.flatnonzero(whole & (words.counts >= min_words)):
                self.sets[k] = own = np.unique(hashes[cuts[k]:cuts[k + 1]])
                largest = 2 ** int(np.ceil(np.log2(len(own))))
                reach = largest - -(-largest * PERCENT // 100) + 1
                made.append((own[np.argsort(mix(own))[:reach]], k))
            if made:
                values = np.concatenate([v for v, _ in made])
                owner = np.repeat([k for _, k in made], [len(v) for v, _ in made])
                order = np.argsort(values, kind="stable")
                maybe = np.zeros(1 << 20, bool)
                maybe[values >> np.uint64(44)] = True
                self.lengths[length] = values[order], owner[order], maybe

    def search(self, texts: pa.Array) -> list[list[dict]]:
        """For each text the items it contains, by item."""
        words = find_words(texts, NOT_ALNUM, lower=True)
        owners, found = words.owners(), [[] for _ in range(len(texts))]
        for length, (values, items, maybe) in self.lengths.items():
            at, hashes = words.windows(length)
            hit = np.flatnonzero(maybe[hashes >> np.uint64(44)])
            low, high = (np.searchsorted(values, hashes[hit], side=s) for s in ("left", "right"))
            hit, low, n = hit[high > low], low[high > low], (high - low)[high > low]
            item = items[np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())]
            doc = owners[at[hit]].repeat(n)
            cuts, known = np.searchsorted(owners[at], np.arange(len(texts) + 1)), (-1, None)
            for d, k in np.unique(np.stack([doc, item], 1), axis=0).tolist():
                if known[0] != d:
                    known = d, np.unique(hashes[cuts[d]:cuts[d + 1]])
                own = self.sets[k]
                both = len(np.intersect1d(own, known[1], assume_unique=True))
                if 100 * both >= PERCENT * len(own):
                    found[d].append({"item_id": self.ids[k], "containment": both / len(own)})
        return [sorted(f, key=lambda m: m["item_id"]) for f in found]


def with_test_items(docs: DataFrame, items: DataFrame, min_words: int = 1) -> DataFrame:
    """Every row of ``docs`` (text and others) with ``test_items``: the ``items`` (item_id, text) that it contains.

    Letters, digits and their order count; case and punctuation do not. A NULL or empty text contains nothing, and an
    item without words or without an id is in no document. Of items that share an id each is searched for. With no
    match the array is empty. An earlier test_items column is replaced. Items of fewer than ``min_words`` words are not
    searched for: most documents have such an answer as "yes" without knowing the test.
    """
    items = items.select(F.col("item_id").cast("long"), "text").dropna()
    chars = items.select(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + chars // BLOCK_CHARS
    docs = docs.drop("test_items").withColumn("test_items", F.array().cast(MATCHES))
    for k in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        index = ItemIndex([tuple(r) for r in own.collect()], min_words)

        def run(batches: Iterator[pa.RecordBatch], index: ItemIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch):
                    place = part.schema.get_field_index("test_items")
                    earlier = part.column(place)
                    both = [a + b for a, b in zip(earlier.to_pylist(), index.search(part.column("text")))]
                    yield part.set_column(place, "test_items", pa.array(both, earlier.type))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, item_id, containment) of every ``benchmark`` item inside a row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_test_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.inline("test_items"))
