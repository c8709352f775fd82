"""Pack documents into training sequences of fixed size: best fit under source and duplicate conflicts.

Long texts are cut into pieces. Pieces are dealt to shards of bounded size; within a shard, longest first, each goes
to the fullest sequence that still has room and no conflict. Sequences are kept in the order of their free room, and
the search goes on from the tightest to the next until one is compatible. Each carries bitmaps of the duplicate clusters
that it has a piece of, never two of one, and of the sources that have had their share of it. A source's share is
SOURCE_SHARE of the sequence, or twice its share of all text where that is more, so that a corpus of few sources fills its
sequences all the same.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of a sequence (about 4,096 tokens of English).
CAPACITY = 16_384
SOURCE_SHARE = 0.25
#: Characters packed together; more documents make more shards, not larger ones.
SHARD_CHARS = 50_000_000

PLACES = "doc_id long, text_hash long, start long, n_chars long, sequence_id long, slot int"


def best_fit(sizes: list[int], sources: list, clusters: list, capacity: int = CAPACITY,
             source_share: float = SOURCE_SHARE) -> list[int]:
    """The sequence number of each piece; pieces are placed in the given order. A NULL source never conflicts.

    A source that has reached its share of a sequence gets no further piece there; a single piece may exceed it.
    """
    text, copies, total = Counter(), Counter(clusters), max(1, sum(sizes))
    for size, source in zip(sizes, sources):
        text[source] += size
    limits = {s: capacity * max(source_share, 2 * n / total) for s, n in text.items() if s is not None}
    source_bits = {s: 1 << k for k, s in enumerate(limits)}
    # Only clusters with several pieces can conflict.
    cluster_bits = {c: 1 << k for k, c in enumerate(c for c, n in copies.items() if n > 1 and c is not None)}
    room: list[tuple[int, int]] = []
    full: list[int] = []
    held: list[int] = []
    given: Counter = Counter()
    placed, last, resume = [], None, (0, -1)
    for size, source, cluster in zip(sizes, sources, clusters):
        s, c = source_bits.get(source, 0), cluster_bits.get(cluster, 0)
        # What was incompatible with the piece before is so with a copy of it.
        begin = resume if c and last == (size, source, cluster) else (size, -1)
        at = bisect_left(room, begin)
        while at < len(room) and (full[room[at][1]] & s or held[room[at][1]] & c):
            at += 1
        if at < len(room):
            resume = room[at]
            free, number = room.pop(at)
        else:
            resume = (capacity + 1, -1)
            free, number = capacity, len(held)
            held.append(0)
            full.append(0)
        last = size, source, cluster
        held[number] |= c
        if s:
            given[number, source] += size
            if given[number, source] >= limits[source]:
                full[number] |= s
        if free > size:
            insort(room, (free - size, number))
        placed.append(number)
    return placed


def _pack(capacity: int, source_share: float):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("n_chars", "descending"), ("cluster", "ascending"), ("source", "ascending"),
                               ("doc_id", "ascending"), ("start", "ascending"), ("text_hash", "ascending")])
        numbers = best_fit(*(table.column(c).to_pylist() for c in ("n_chars", "source", "cluster")), capacity, source_share)
        slots: dict[int, int] = {}
        order = []
        for n in numbers:
            order.append(slots.get(n, 0))
            slots[n] = order[-1] + 1
        first = key[0].as_py() << 32
        return table.select(["doc_id", "text_hash", "start", "n_chars"]).append_column(
            "sequence_id", pa.array([first + n for n in numbers], pa.int64())).append_column("slot", pa.array(order, pa.int32()))
    return run


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, source_share: float = SOURCE_SHARE) -> DataFrame:
    """(doc_id, text_hash, start, n_chars, sequence_id, slot): where each piece of each row of ``docs`` goes.

    ``docs`` has doc_id, text, source and, where known, ``cluster`` (else texts are duplicates when equal). ``start``
    counts characters from 0. NULL and empty texts need no room and have no piece. Repeated rows are packed as often
    as they come, in different sequences. A doc_id may be missing or name several texts; ``text_hash`` (xxhash64) tells
    these apart. Other columns are ignored.
    """
    cluster = F.col("cluster").cast("string") if "cluster" in docs.columns else F.xxhash64("text").cast("string")
    meta = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.length("text").cast("long").alias("size"),
                       F.col("source").cast("string"), cluster.alias("cluster")).where("size > 0")
    shards = 1 + (meta.select(F.sum("size")).first()[0] or 0) // SHARD_CHARS
    pieces = meta.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(capacity).cast("long")))
                         .alias("start"))
    # Pieces of one text differ, so only its last piece can be a duplicate of another text's last piece.
    pieces = pieces.select("doc_id", "text_hash", "start", F.least(F.lit(capacity), F.col("size") - F.col("start")).alias("n_chars"),
                           "source", F.concat_ws(":", "cluster", "start").alias("cluster"),
                           F.pmod(F.xxhash64("doc_id", "text_hash", "start"), F.lit(shards)).alias("shard"))
    return pieces.groupBy("shard").applyInArrow(_pack(capacity, source_share), PLACES)


def training_sequences(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """(sequence_id, n_chars, doc_ids, texts): the packed sequences with their pieces of text in order.

    Every text is kept, also where doc_id is missing or repeated.
    """
    places = pack_documents(docs, capacity)
    # Rows that are equal in both columns have the same text, so that one copy serves them all.
    whole = docs.select(F.col("doc_id").cast("long").alias("id"), F.xxhash64("text").alias("hash"), "text").where(
        "text is not null").dropDuplicates(["id", "hash"])
    pieces = places.join(whole, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash"))).select(
        "sequence_id", F.struct("slot", "doc_id", F.substring("text", F.col("start").cast("int") + 1,
                                                              F.col("n_chars").cast("int")).alias("text")).alias("piece"))
    rows = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list("piece")).alias("pieces"))
    texts = F.col("pieces.text")
    return rows.select("sequence_id", F.aggregate(texts, F.lit(0), lambda n, t: n + F.length(t)).alias("n_chars"),
                       F.col("pieces.doc_id").alias("doc_ids"), texts.alias("texts"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every row of the ``documents`` table."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
