"""Mixing sources: targets, repeats and order of the schedule. All rows are invented for these tests."""

import random
from collections import defaultdict

import pytest

from kpiforge.llm import source_mixing as mixing

SCHEMA = "doc_id long, source string, text string, size int, turn int"


def shared(sizes, weights, epochs=3):
    """Targets by resharing the excess until no source is above its limit."""
    total, targets, full = sum(sizes), [0.0] * len(sizes), set()
    while True:
        left = total - sum(epochs * sizes[k] for k in full)
        rest = sum(w for k, w in enumerate(weights) if k not in full)
        for k, w in enumerate(weights):
            targets[k] = epochs * sizes[k] if k in full else left * w / rest
        over = {k for k in range(len(sizes)) if k not in full and targets[k] > epochs * sizes[k]}
        if not over:
            return targets
        full |= over


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(8)
    rows = [(k, draw.choice(["a", "b", "b", "b", "é", "Z", None]), "w " * draw.choice([0, 1, 30, 200]), 7, 7)
            for k in range(300)]
    return rows + [(300, "a", None, 7, 7), (301, "a", " \t\n", 7, 7), (302, "b", "long " * 9000, 7, 7),
                   (1, "b", "same id", 7, 7), (303, "tiny", "three small words", 7, 7), (304, "none", "", 7, 7)]


def test_targets_are_reshared(spark):
    for sizes, weights in (([10, 20, 30], [1, 2, 3]), ([1, 1000, 50], [3, 1, 2]), ([0, 5], [1, 1]), ([7], [2]),
                           ([1, 2, 3, 1000, 4], [5, 5, 5, 0.1, 5])):
        table = spark.createDataFrame(list(zip(range(9), sizes, map(float, weights))),
                                      "source_no int, source_size long, weight double")
        found = [r.target for r in mixing.share_words(table).orderBy("source_no").collect()]
        assert found == pytest.approx(shared(sizes, weights))
    unused = mixing.share_words(table.selectExpr("source_no", "source_size", "if(source_no < 4, null, 1D) weight"))
    assert sorted(r.target for r in unused.collect()) == [0, 0, 0, 0, 12]


def test_mix_plays_all_blocks_in_their_shares(spark, rows, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_RUN", 100)
    sizes = mixing.source_sizes(spark.createDataFrame(rows, SCHEMA))
    shares = mixing.share_words(sizes.withColumn("weight", sizes.source_no)).cache()
    placed = mixing.lay_out(spark.createDataFrame(rows, SCHEMA).repartition(5), shares).cache()
    turns = mixing.schedule(shares, 50)
    mix = [r.asDict() for r in mixing.mix_documents(placed, turns, 50).collect()]
    again = mixing.mix_documents(mixing.lay_out(spark.createDataFrame(rows, SCHEMA), shares), turns, 50).collect()
    assert sorted(map(tuple, again)) == sorted(tuple(r.values()) for r in mix)

    target = {r.source_no: r.target for r in shares.collect()}
    taken, by_turn, used = defaultdict(int), defaultdict(list), defaultdict(int)
    for r in mix:
        taken[r["source_no"]] += r["n_words"]
        by_turn[r["turn"]].append(r)
        used[r["source_no"], r["position"]] += r["n_words"]
    size = {(r.source_no, r.position): r.size for r in placed.collect() if r["size"]}
    assert all(taken[s] == round(t) for s, t in target.items())
    assert all(words <= 3 * size[place] for place, words in used.items())
    total, so_far, blocks = sum(target.values()), defaultdict(int), defaultdict(list)
    for n, turn in enumerate(sorted(by_turn), 1):
        sources = {r["source_no"] for r in by_turn[turn]}
        assert len(sources) == 1 and sum(r["n_words"] for r in by_turn[turn]) <= 50
        so_far[min(sources)] += 1
        blocks[min(sources)].append(by_turn[turn][0]["block"])
        # At every point of the schedule each source has had its share, give or take a few blocks.
        assert all(abs(so_far[s] - n * t / total) < 6 for s, t in target.items())
    assert all(b == list(range(len(b))) for b in blocks.values())


def test_query_lists_every_row(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    found = mixing.taken_words(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r["size"]) for r in found) == sorted((r[0], len((r[2] or "").split())) for r in rows)
    sources = sorted({r[1] for r in rows if r[1]}) + [None]
    sizes = [sum(len((r[2] or "").split()) for r in rows if r[1] == s) for s in sources]
    targets = shared(sizes, [k % 3 + 1 for k in range(len(sources))])
    assert {(r.source_size, round(r.target, 6)) for r in found} == {(z, round(t, 6)) for z, t in zip(sizes, targets)}
    assert all(r.taken <= 3 * r["size"] for r in found)


def test_empty_table(spark, tmp_path):
    for name, text in (("none", None), ("silent", "")):
        rows = [] if text is None else [(1, "a", text, 0, 0)]
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        found = mixing.taken_words(spark, f"{tmp_path}/{name}").collect()
        assert [r.taken for r in found] == [0] * len(rows)
