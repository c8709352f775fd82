"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius.

Every term of a text (words and word pairs, longer words weighing more) votes on each of 64 bits with its hash; the
signs of the sums are the fingerprint, so texts that share most terms differ in few bits.

The search cuts fingerprints into blocks. Two fingerprints at most ``radius`` bits apart agree on all but ``radius``
of the blocks, so with one table for each choice of agreeing blocks they meet in at least one table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.packing import stage
from kpiforge.llm.words import find_words, mix, pair_hash, short_slices, slices

RADIUS = 3
#: More blocks make longer keys (64 * (BLOCKS - RADIUS) / BLOCKS bits) and more tables.
BLOCKS = 6
#: Up to this many keys of queries (some 30 MB) are sent to every task; more are shuffled.
BROADCAST_KEYS = 1_000_000


def simhash(texts: pa.Array) -> np.ndarray:
    """The 64-bit fingerprint of each text; a text without words has 0. Votes are summed a few megabytes of text at a time."""
    sums = np.zeros((len(texts), 64), np.int64)
    before, last = -1, np.uint64(0)  # the text and hash of the last word so far: a text may go on in the next slice
    for places, part in short_slices(texts):
        words = find_words(part, lower=True)
        if not len(words.hashes):
            continue
        text = places[words.owners()]
        at, pairs = words.windows(2)
        owner, hashes = np.concatenate([text, text[at]]), np.concatenate([mix(words.hashes, 3), pairs])
        weight = np.concatenate([np.clip((words.ends - words.starts) // 4, 1, 3), np.full(len(pairs), 3)]).astype(np.int8)
        if text[0] == before:
            joint = pair_hash(last, words.hashes[0])
            owner, hashes, weight = np.append(owner, before), np.append(hashes, joint), np.append(weight, np.int8(3))
        before, last = text[-1], words.hashes[-1]
        order = np.argsort(owner, kind="stable")
        owner, hashes, weight = owner[order], hashes[order], weight[order]
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").view(np.int8)
        heads = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sums[owner[heads]] += np.add.reduceat((2 * bits - 1) * weight[:, None], heads, axis=0, dtype=np.int32)
    return np.packbits(sums > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def with_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with each text column of ``columns`` replaced by its fingerprint (long) under the given name.

    NULL and empty texts have fingerprint 0. Equal texts have equal fingerprints.
    """
    kept = [c for c in docs.columns if c not in columns and c not in columns.values()]
    texts = docs.select(*kept, *columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(columns))):
                made = [pa.array(simhash(part.column(c)).view(np.int64)) for c in columns]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *made], [*kept, *columns.values()])

    schema = docs.select(*kept).schema
    for name in columns.values():
        schema = schema.add(name, "long")
    return texts.mapInArrow(run, schema)


def likeness(a: str, b: str) -> Column:
    """The share of equal bits of two fingerprints."""
    return 1 - F.bit_count(F.col(a).bitwiseXOR(F.col(b))) / F.lit(64.0)


def _tables(fingerprint: str, radius: int, blocks: int) -> Column:
    """The keys of a fingerprint: one for each choice of ``blocks - radius`` blocks."""
    edges = [64 * k // blocks for k in range(blocks + 1)]
    keys = []
    for number, chosen in enumerate(combinations(range(blocks), blocks - radius)):
        mask = sum((1 << edges[k + 1]) - (1 << edges[k]) for k in chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(number).alias("number"), F.col(fingerprint).bitwiseAND(F.lit(signed)).alias("key")))
    return F.explode(F.array(*keys)).alias("table")


def near_fingerprints(index: DataFrame, queries: DataFrame, radius: int = RADIUS, blocks: int = BLOCKS) -> DataFrame:
    """(query, fingerprint) for each distinct fingerprint of ``index`` within ``radius`` bits of one of ``queries``.

    Both tables have a column ``fingerprint``; NULL ones match nothing. A fingerprint finds itself where it is in the
    index. All matches are found, whatever their number.
    """
    side = lambda df: df.select("fingerprint").dropna().distinct().select("fingerprint", _tables("fingerprint", radius, blocks))
    probes = side(queries).withColumnRenamed("fingerprint", "query")
    # Spark judges the queries before they are repeated for every table, so their size is checked here.
    few = queries.select("fingerprint").distinct().count() * math.comb(blocks, radius) <= BROADCAST_KEYS
    found = side(index).join(F.broadcast(probes) if few else probes.hint("merge"), "table")
    apart = F.bit_count(F.col("query").bitwiseXOR(F.col("fingerprint")))
    return found.where(apart <= radius).select("query", "fingerprint").distinct()


def _with_next(docs: DataFrame, column: str, name: str, edges: list[int], first: int) -> DataFrame:
    """Add ``column`` of the document with the next larger doc_id (after the last: of the first).

    Documents lie in blocks of neighbouring ids. The first of each block is also a guest at the end of the one before.
    """
    steps = [2 ** k for k in reversed(range(len(edges).bit_length()))]
    table = F.array(*(F.lit(e) for e in edges))
    block = F.aggregate(F.array(*(F.lit(s) for s in steps)), F.lit(0), lambda at, step: F.when(
        (at + step <= len(edges)) & (F.get(table, at + step - 1) <= F.col("doc_id")), at + step).otherwise(at))
    docs = docs.withColumn("block", block)
    place = lambda b, guest: F.struct(b.alias("block"), F.lit(guest).alias("guest"))
    places = F.array(place(F.col("block"), 0), F.when(F.get(table, F.col("block") - 1) == F.col("doc_id"),
                                                     place(F.col("block") - 1, 1)),
                     F.when(F.col("doc_id") == first, place(F.lit(len(edges)), 2)))
    spread = docs.withColumn("place", F.explode(F.array_compact(places)))
    order = Window.partitionBy("place.block").orderBy("place.guest", "doc_id")
    return spread.withColumn(name, F.lead(column).over(order)).where("place.guest = 0").drop("place", "block")


def edit_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every row of the ``documents`` table beside those of an edited text and of the next document.

    The edited text has its second half replaced by the beginning of the next document. ``n_near`` counts the distinct
    fingerprints within RADIUS bits, for documents whose id is divisible by 50.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    blocks = 16 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", [k / blocks for k in range(1, blocks)], 10 * blocks)).first()
    if ids[0] is None:
        edges, first = [], 0
    else:
        edges, first = sorted({i for i in ids[1] if i > ids[0]}), ids[0]
    half = F.floor(F.col("n_chars") / 2).cast("int")
    texts = _with_next(docs, "text", "next_text", edges, first).withColumn("n_chars", F.length("text").cast("long"))
    texts = texts.withColumn("edited", F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")),
                                                F.substring("next_text", F.lit(1), half))).drop("next_text")
    texts = texts.withColumn("edited_sha256", F.sha2("edited", 256))
    made = stage(with_fingerprints(texts, {"text": "fingerprint", "edited": "edited_fingerprint"}), "fingerprints")
    queries = made.where("doc_id % 50 = 0")
    near = near_fingerprints(made, queries).groupBy("query").agg(F.count("*").alias("n_near"))
    near = queries.join(near, F.col("fingerprint") == F.col("query")).select("doc_id", "n_near")
    made = _with_next(made, "fingerprint", "next_fingerprint", edges, first).join(near, "doc_id", "left")
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0").alias(c)
    return made.select("doc_id", "n_chars", "edited_sha256", text("fingerprint"), text("edited_fingerprint"),
                       likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                       likeness("fingerprint", "next_fingerprint").alias("near_next"), "n_near")
