"""Similarity self-join of documents on word shingles, by a token-group matrix.

Two documents link when their shingle sets have a Jaccard similarity of at least ``PERCENT``/100. The join is exact:

1. Every shingle is counted over the whole corpus. A shingle of one document cannot take part in an overlap, so a
   document needs enough shared shingles to have any link at all; most documents leave here.
2. Documents with equal sets are one entry. Entries with the same smallest shingle form groups of bounded size.
3. The matrix holds, for each shingle, the groups whose members have it among their rarest ones. Linked documents
   share such a shingle, so only pairs of groups that meet in the matrix can hold a link.
4. For such a pair, each member's overlap with the other group's token union bounds its similarity to all members
   at once. Only members that pass are compared, and the pair yields the number of each member's links and a spanning
   forest of them, never all pairs.
5. Links are contracted to components, and their numbers added up. An entry counts for all documents with its set.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.components import components
from kpiforge.llm.packing import PACKED, bucket_bits, homes, joined, pack, stage, unpack
from kpiforge.llm.words import find_words, mix, slices

SHINGLE = 5
PERCENT = 80
#: Bounds of a group: members, and members times tokens (the size of its comparison table).
GROUP_DOCS = 256
GROUP_CELLS = 4_000_000
#: Copies of one set that meet its number of links in one task.
COPIES_PER_TASK = 10_000


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Text index (ascending) and hash of every text's distinct shingles; shorter texts have one, of all their words."""
    words = find_words(texts, lower=True)
    owners, counts = words.owners(), words.counts
    places, hashes = words.windows(size)
    parts = [(owners[places], hashes)]
    for k in range(1, size):
        if (counts == k).any():
            places, hashes = words.windows(k, seed=k)
            short = counts[owners[places]] == k
            parts.append((owners[places][short], hashes[short]))
    owner, value = (np.concatenate(x) for x in zip(*parts))
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    keep = np.ones(len(owner), bool)
    keep[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[keep], value[keep]


def needed(size: np.ndarray) -> np.ndarray:
    """The least overlap with any set that a link needs."""
    return -(-size.astype(np.int64) * PERCENT // 100)


def _by_token(bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = part.column("doc_id").to_numpy(zero_copy_only=False)
                owner, value = shingle_sets(part.column("text"))
                sizes = np.bincount(owner, minlength=len(ids))
                everyone = np.arange(len(ids))
                # Sizes travel beside the tokens, under negative bucket numbers.
                home = -1 - homes(ids, bits)
                yield pack(home, everyone, ids, sizes)
                if len(value):
                    yield pack((value >> np.uint64(64 - bits)).astype(np.int64), owner, ids, sizes, value, bits=bits)
    return run


SHARED = "home long, owners binary, sizes binary, runs binary, tokens binary, spread binary"


def _shared_tokens(bits: int):
    """Of one bucket, keep what occurs in several documents and send it to its documents' homes."""
    def run(key: tuple, table: pa.Table) -> pa.Table:
        owners, sizes, rest, _ = unpack(table)
        bucket = key[0].as_py()
        if bucket < 0:
            made = {"home": [-1 - bucket], "owners": [owners.tobytes()], "sizes": [sizes.tobytes()], "runs": [None],
                    "tokens": [None], "spread": [None]}
        else:
            order = np.argsort(rest, kind="stable")
            rest, owners, sizes = rest[order], owners[order], sizes[order]
            heads = np.flatnonzero(np.append(True, rest[1:] != rest[:-1]))
            df = np.diff(np.append(heads, len(rest))).repeat(np.diff(np.append(heads, len(rest))))
            keep = df > 1
            owners, rest, df = owners[keep], rest[keep], df[keep]
            home = homes(owners, bits)
            order = np.lexsort((owners, home))
            home, owners, rest, df = home[order], owners[order], rest[order], df[order]
            tokens = (np.uint64(bucket) << np.uint64(48)) + rest if bits <= 16 else mix(rest, bucket)
            spread = np.minimum(255, 8 * np.log2(df)).astype(np.uint8)
            cuts = np.append(np.flatnonzero(np.append(True, home[1:] != home[:-1])[:len(home)]), len(home))
            made = {k: [] for k in ("home", "owners", "sizes", "runs", "tokens", "spread")}
            for a, b in zip(cuts[:-1], cuts[1:]):
                heads = np.flatnonzero(np.append(True, owners[a + 1:b] != owners[a:b - 1]))
                for k, v in (("home", int(home[a])), ("owners", owners[a:b][heads].tobytes()), ("sizes", None),
                             ("runs", np.diff(np.append(heads, b - a)).astype(np.uint32).tobytes()),
                             ("tokens", tokens[a:b].tobytes()), ("spread", spread[a:b].tobytes())):
                    made[k].append(v)
        return pa.table({"home": pa.array(made["home"], pa.int64())}
                        | {k: pa.array(made[k], pa.binary()) for k in ("owners", "sizes", "runs", "tokens", "spread")})
    return run


SETS = "doc_id long, n_shingles long, tokens binary, key_low long, key_high long, least long"


def _gather(key: tuple, table: pa.Table) -> pa.Table:
    """One row per document of a home; tokens (rarest first) only where the document can have a link."""
    whole = table.filter(pc.is_valid(table.column("sizes")))
    ids, sizes = joined(whole, "owners", np.int64), joined(whole, "sizes", np.uint32)
    order = np.argsort(ids, kind="stable")
    ids, sizes = ids[order], sizes[order]
    part = table.filter(pc.is_valid(table.column("tokens")))
    owners = joined(part, "owners", np.int64).repeat(joined(part, "runs", np.uint32))
    tokens, spread = joined(part, "tokens", np.uint64), joined(part, "spread", np.uint8)
    order = np.lexsort((tokens, spread, owners))
    owners, tokens = owners[order], tokens[order]
    begin, end = np.searchsorted(owners, ids), np.searchsorted(owners, ids, side="right")
    able = (end - begin >= needed(sizes)) & (sizes > 0)
    out = [[None] * len(ids) for _ in range(4)]
    for i in np.flatnonzero(able):
        own = tokens[begin[i]:end[i]]
        out[0][i] = own.tobytes()
        if len(own) == sizes[i]:
            out[1][i], out[2][i] = (int(mix(own, seed).sum(dtype=np.uint64).astype(np.int64)) for seed in (7, 8))
        out[3][i] = int(mix(own, 9).min().astype(np.int64))
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_shingles": pa.array(sizes.astype(np.int64)),
                     "tokens": pa.array(out[0], pa.binary()), "key_low": pa.array(out[1], pa.int64()),
                     "key_high": pa.array(out[2], pa.int64()), "least": pa.array(out[3], pa.int64())})


GROUPS = "group_id long, least long, members binary, copies binary, sizes binary, runs binary, tokens binary"


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut sorted entries into groups that share their smallest token and respect the bounds."""
    def made(rows: list) -> pa.RecordBatch:
        ids, least, sizes, tokens, copies = zip(*rows)
        runs = [len(t) // 8 for t in tokens]
        values = [ids[0], least[0], np.array(ids, np.int64).tobytes(), np.array(copies, np.int64).tobytes(),
                  np.array(sizes, np.uint32).tobytes(), np.array(runs, np.uint32).tobytes(), b"".join(tokens)]
        return pa.RecordBatch.from_arrays([pa.array([v], pa.int64() if i < 2 else pa.binary())
                                           for i, v in enumerate(values)],
                                          ["group_id", "least", "members", "copies", "sizes", "runs", "tokens"])

    rows, total = [], 0
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "least", "n_shingles", "tokens", "copies"))):
            if rows and (row[1] != rows[-1][1] or len(rows) == GROUP_DOCS
                         or (len(rows) + 1) * (total + len(row[3]) // 8) > GROUP_CELLS):
                yield made(rows)
                rows, total = [], 0
            rows.append(row)
            total += len(row[3]) // 8
    if rows:
        yield made(rows)


def _matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(token, group) for the tokens among which any linked document must share one."""
    for batch in batches:
        for i in range(batch.num_rows):
            sizes, runs, tokens = (np.frombuffer(batch.column(c)[i].as_py(), kind) for c, kind in
                                   (("sizes", np.uint32), ("runs", np.uint32), ("tokens", np.uint64)))
            # A link needs `needed` shared tokens, so at most runs - needed of the rarest can all be missed.
            reach = runs - needed(sizes) + 1
            rank = np.arange(len(tokens)) - (np.cumsum(runs, dtype=np.int64) - runs).repeat(runs)
            own = np.unique(tokens[rank < reach.repeat(runs)])
            group = np.full(len(own), batch.column("group_id")[i].as_py(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(group)], ["token", "group_id"])


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[list[int], list[int]]:
    """Those links, in order, that join what earlier ones left apart."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = x = root[root[x]]
        return x

    kept = [], []
    for x, y in zip(a.tolist(), b.tolist()):
        if (p := find(x)) != (q := find(y)):
            root[p] = q
            kept[0].append(x)
            kept[1].append(y)
    return kept


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) between the members of two groups, and (a, n) for a member with n links there."""
    for batch in batches:
        for i in range(batch.num_rows):
            get = lambda c, kind: np.frombuffer(batch.column(c)[i].as_py(), kind)
            sides = []
            for s in "ab":
                ids, sizes, runs = get(f"{s}_members", np.int64), get(f"{s}_sizes", np.uint32), get(f"{s}_runs", np.uint32)
                sides.append((ids, sizes.astype(np.int64), np.arange(len(ids)).repeat(runs), get(f"{s}_tokens", np.uint64)))
            common = np.intersect1d(np.unique(sides[0][3]), np.unique(sides[1][3]), assume_unique=True)
            tables = []
            for (ids, sizes, owner, tokens), other in zip(sides, sides[::-1]):
                at = np.minimum(np.searchsorted(common, tokens), max(0, len(common) - 1))
                hit = common[at] == tokens if len(common) else np.zeros(len(tokens), bool)
                bound = np.bincount(owner[hit], minlength=len(ids))
                passed = bound >= np.maximum(needed(sizes), needed(other[1].min(keepdims=True)))
                place = np.cumsum(passed) - 1
                hit &= passed[owner]
                table = np.zeros((int(passed.sum()), len(common)), np.float32)
                table[place[owner[hit]], at[hit]] = 1
                tables.append((ids[passed], sizes[passed], table))
            (a, m, x), (b, n, y) = tables
            both = np.rint(x @ y.T).astype(np.int64)
            p, q = np.nonzero(100 * both >= PERCENT * (m[:, None] + n[None, :] - both))
            apart = a[p] != b[q]  # a group also meets itself
            p, q = p[apart], q[apart]
            left, right = _forest(a[p], b[q])
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64()),
                                              pa.nulls(len(left), pa.int64())], ["a", "b", "n"])
            own = batch.column("a_members")[i] == batch.column("b_members")[i]
            for ids, at, other, members, copies in ((a, p, b[q], "b_members", "b_copies"), (b, q, a[p], "a_members", "a_copies")):
                members, copies = get(members, np.int64), get(copies, np.int64)
                order = np.argsort(members)
                n = np.bincount(at, copies[order[np.searchsorted(members, other, sorter=order)]], len(ids)).astype(np.int64)
                some = n > 0
                yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.nulls(int(some.sum()), pa.int64()), pa.array(n[some])],
                                                 ["a", "b", "n"])
                if own:
                    break


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every doc_id of ``docs`` (doc_id, text; other columns are ignored).

    Words are runs of non-space characters, A-Z in lower case. ``n_links`` is the number of other documents that are
    similar to this one, copies included; ``component_id`` is the smallest doc_id reachable over links. NULL or blank
    texts have no shingles and no links. Rows without a doc_id are left out; rows that repeat a doc_id are compared as
    documents of their own and have a row each. An empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text")).where("doc_id is not null")
    bits = bucket_bits(docs)
    packed = docs.mapInArrow(_by_token(bits), PACKED)
    shared = packed.groupBy("bucket").applyInArrow(_shared_tokens(bits), SHARED)
    sets = stage(shared.groupBy("home").applyInArrow(_gather, SETS), "shingle_sets")

    same = sets.where("key_low is not null").groupBy("n_shingles", "key_low", "key_high")
    copies = same.agg(F.min("doc_id").alias("a"), F.count("*").alias("copies")).where("copies > 1")
    copied = sets.join(copies, ["n_shingles", "key_low", "key_high"])
    copied = stage(copied.select("a", F.col("doc_id").alias("b"), "copies"), "copies")
    later, first = copied.where("a != b"), copied.where("a = b").select(F.col("a").alias("first"), "copies")
    entries = sets.where("tokens is not null").join(later, F.col("doc_id") == F.col("b"), "left_anti")
    entries = entries.join(first, F.col("doc_id") == F.col("first"), "left").fillna(1, ["copies"])

    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = entries.select("doc_id", "least", "n_shingles", "tokens", "copies").repartitionByRange(partitions, "least", "doc_id")
    groups = stage(entries.sortWithinPartitions("least", "doc_id").mapInArrow(_groups, GROUPS), "groups")
    matrix = groups.mapInArrow(_matrix, "token long, group_id long")
    a, b = matrix.select("token", F.col("group_id").alias("a")), matrix.select("token", F.col("group_id").alias("b"))
    pairs = a.join(b, "token").where("a < b").select("a", "b").distinct()
    pairs = pairs.union(groups.where(F.octet_length("members") > 8).select("group_id", "group_id"))
    for side in "ab":
        own = groups.select(*(F.col(c).alias(f"{side}_{c}") for c in ("group_id", "members", "copies", "sizes", "runs", "tokens")))
        pairs = pairs.join(own, F.col(side) == F.col(f"{side}_group_id")).drop(f"{side}_group_id")
    links = stage(pairs.mapInArrow(_open, "a long, b long, n long"), "links")
    found = components(links.where("b is not null").select("a", "b").union(later.select("a", "b")))
    facts = found.select("node", "component", F.lit(None).cast("long").alias("n_links")).union(
        _link_counts(links.where("n is not null"), copied))
    facts = facts.groupBy("node").agg(F.min("component").alias("component"), F.max("n_links").alias("n_links"))
    return sets.join(facts, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def _link_counts(counts: DataFrame, copied: DataFrame) -> DataFrame:
    """(node, component, n_links): the links of each entry, and for each copy those of its entry and to other copies."""
    per = counts.groupBy("a").agg(F.sum("n").alias("n"))
    # A set with very many copies meets them in several tasks.
    parts = F.ceil(F.col("copies") / COPIES_PER_TASK).cast("int")
    first = copied.where("a = b").select("a", parts.alias("parts"))
    spread = per.join(first, "a", "left").select("a", "n", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("part"))
    placed = copied.withColumn("part", F.pmod(F.xxhash64("b"), parts).cast("int"))
    both = placed.join(spread, ["a", "part"], "left").select(
        F.col("b").alias("node"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    single = per.join(first, "a", "left_anti").select("a", "n")
    return both.union(single).select("node", F.lit(None).cast("long"), "n_links")


def similarity_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document of the ``documents`` table with its set size and class of similar documents."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
