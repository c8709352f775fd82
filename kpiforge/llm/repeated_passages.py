"""Remove passages that an earlier document, or an earlier place of the same one, already has.

A passage is a run of at least ``WINDOW`` words. Each of them covers a whole block of the fixed grid of ``BLOCK``
words wherever it stands, so blocks are anchors:

1. Each document's grid blocks are the index, and every rolling run of ``BLOCK`` words probes it. Both are the same
   stream of hashes; a place is in the index when it lies on the grid.
2. A hit is extended within its own document: the windows around it are compared over the whole corpus, and a run of
   windows that all occurred before is a maximal exact repeat.
3. The words of these runs are removed from the text. What stands between the other words stays as it was.

Windows are judged on the texts as they came, not on what is left of them. They are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.packing import PACKED, bucket_bits, gather_places, pack, pack_places, stage, unpack
from kpiforge.llm.words import find_words, slices

WINDOW = 20
#: A window of 2 * BLOCK - 1 words or more covers a whole block of the grid.
BLOCK = 10


def _probes(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                at, hashes = words.windows(BLOCK)
                if len(at):
                    owner, ids = words.owners()[at], part.column("doc_id").to_numpy()
                    yield pack((hashes >> np.uint64(64 - bits)).astype(np.int64), owner, ids, np.zeros(len(ids)), hashes,
                               at - words.first[owner], bits, width=32)
    return run


def _hits(bits: int):
    """Places of one bucket whose words also stand elsewhere, on the grid of one of the documents."""
    def run(table: pa.Table) -> pa.Table:
        owners, _, hashes, places = unpack(table)
        order = np.argsort(hashes, kind="stable")
        owners, hashes, places = owners[order], hashes[order], places[order]
        heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        count = np.diff(np.append(heads, len(hashes)))
        anchored = np.maximum.reduceat(places % BLOCK == 0, heads)
        keep = ((count > 1) & anchored).repeat(count)
        return pack_places(owners[keep], places[keep], bits)
    return run


def _near(words, ids: list, before: int) -> np.ndarray:
    """Marks the words from ``before`` words ahead of each of a document's places up to the place."""
    delta = np.zeros(len(words.hashes) + 1, np.int32)
    for i, places in enumerate(ids):
        if places is not None:
            at = np.frombuffer(places, np.uint32).astype(np.int64) + words.first[i]
            at = at[at < words.first[i + 1]]
            np.add.at(delta, np.maximum(at - before, words.first[i]), 1)
            np.add.at(delta, at + 1, -1)
    return np.cumsum(delta[:-1]) > 0


def _extended(bits: int):
    """The windows that hold a hit."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = find_words(part.column("text"))
                at, hashes = words.windows(WINDOW)
                held = _near(words, part.column("places").to_pylist(), WINDOW - BLOCK)[at]
                at, hashes = at[held], hashes[held]
                if len(at):
                    owner, ids = words.owners()[at], part.column("doc_id").to_numpy()
                    yield pack((hashes >> np.uint64(64 - bits)).astype(np.int64), owner, ids, np.zeros(len(ids)), hashes,
                               at - words.first[owner], bits, width=64)
    return run


def _repeats(bits: int):
    """Windows of one bucket whose words start at an earlier place too."""
    def run(table: pa.Table) -> pa.Table:
        owners, _, hashes, places = unpack(table)
        order = np.lexsort((places, owners, hashes))
        owners, hashes, places = owners[order], hashes[order], places[order]
        heads = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        count = np.diff(np.append(heads, len(hashes)))
        later = (owners != owners[heads].repeat(count)) | (places != places[heads].repeat(count))
        return pack_places(owners[later], places[later], bits)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words that the repeated windows cover."""
    for batch in batches:
        for part in slices(batch):
            words = find_words(part.column("text"))
            ends = [None if p is None else (np.frombuffer(p, np.uint32) + np.uint32(WINDOW - 1)).tobytes()
                    for p in part.column("places").to_pylist()]
            gone = _near(words, ends, WINDOW - 1)
            removed = np.bincount(words.owners()[gone], minlength=part.num_rows)
            texts = part.column("text").to_pylist()
            for i in np.flatnonzero(removed):
                a, b = words.first[i], words.first[i + 1]
                raw = texts[i].encode()
                starts = words.starts[a:b] - words.starts[a]
                lead = len(raw) - len(raw.lstrip(b" \t\n\v\f\r"))
                cuts = np.append(starts + lead, len(raw))
                kept = np.flatnonzero(~gone[a:b])
                heads = kept[np.append(True, np.diff(kept) > 1)[:len(kept)]]
                tails = kept[np.append(np.diff(kept) > 1, True)[-len(kept):] if len(kept) else []]
                texts[i] = b"".join(raw[cuts[h]:cuts[t + 1]] for h, t in zip(heads, tails)).decode()
            others = [c for c in part.schema.names if c not in ("text", "places")]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in others), pa.array(texts, pa.string()), pa.array(words.counts, pa.int64()),
                 pa.array(removed, pa.int64())], [*others, "text", "n_words", "n_removed"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text and others), its text without repeated passages, with n_words and n_removed.

    NULL texts stay NULL and have no words. Rows without a doc_id keep their text and are compared with nothing. Rows
    that repeat both doc_id and text count as one document. Where a doc_id names several texts, the places found in one
    are cut from all of them, so give such rows ids of their own first. Shorter texts than a window stay whole. The smaller doc_id
    keeps a passage that several have. Other columns stay; n_words, n_removed and places are replaced or dropped.
    """
    docs = docs.drop("places", "n_words", "n_removed").withColumn("doc_id", F.col("doc_id").cast("long"))
    named = docs.select("doc_id", "text").where("doc_id is not null and text is not null")
    bits = bucket_bits(named)
    hits = named.mapInArrow(_probes(bits), PACKED).groupBy("bucket").applyInArrow(_hits(bits), PACKED)
    hits = stage(gather_places(hits), "anchor_hits")
    windows = named.join(hits, "doc_id").mapInArrow(_extended(bits), PACKED)
    repeats = stage(gather_places(windows.groupBy("bucket").applyInArrow(_repeats(bits), PACKED)), "repeats")
    marked = docs.join(repeats, "doc_id", "left")
    schema = marked.drop("text", "places").schema.add("text", "string").add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(_cut, schema)


def repeat_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every row of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    kept = without_repeats(docs.select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
