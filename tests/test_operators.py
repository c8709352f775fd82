"""Edge cases of the general operators on small hand-made tables."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from kpiforge.functions.expressions import month_diff, round_half_even, seeded_hash
from kpiforge.operators.quality import dedupe_exact, dedupe_ignoring, fill_group_median, fill_median, missing_profile
from kpiforge.operators.quantiles import approx_quantiles, exact_quantiles
from kpiforge.operators.ranking import global_rank, quantile_bin


def values_df(spark, values, name="x", group=None):
    rows = [(group, float(v)) for v in values]
    return spark.createDataFrame(rows, f"g string, {name} double")


@pytest.mark.parametrize("path", ["in_memory", "distributed", "bucketed"])
def test_quartiles_interpolate_linearly(spark, path):
    df = values_df(spark, [1, 2, 2, 2, 3, 4, 5, 6])
    kwargs = {"in_memory": {}, "distributed": {"in_memory_limit": 0},
              "bucketed": {"in_memory_limit": 0, "rows_per_bucket": 2}}[path]
    row = exact_quantiles(df, "x", [0.25, 0.5, 0.75], names=["q1", "q2", "q3"], **kwargs).first()
    assert (row.q1, row.q2, row.q3) == (2.0, 2.5, 4.25)


def test_quantiles_per_group_match_between_paths(spark):
    rows = [(g, float((i * 7919) % 101) + (0.5 if g == "b" else 0.0)) for g in ("a", "b", None) for i in range(157)]
    df = spark.createDataFrame(rows, "g string, x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    fast = {r.g: tuple(r[1:]) for r in exact_quantiles(df, "x", probs, ["g"]).collect()}
    slow = {r.g: tuple(r[1:]) for r in exact_quantiles(df, "x", probs, ["g"], in_memory_limit=0,
                                                       rows_per_bucket=40).collect()}
    assert fast.keys() == slow.keys() == {"a", "b", None}
    for k in fast:
        assert all(math.isclose(a, b, rel_tol=1e-12) for a, b in zip(fast[k], slow[k]))


def test_quantiles_ignore_nulls_and_skip_all_null_groups(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", None), ("a", 3.0), ("b", None)], "g string, x double")
    got = {r.g: r.m for r in exact_quantiles(df, "x", [0.5], ["g"], names=["m"]).collect()}
    assert got == {"a": 2.0}


def test_approx_quantiles_within_rank_error(spark):
    df = spark.range(10000).select(F.col("id").cast("double").alias("x"))
    row = approx_quantiles(df, "x", [0.25, 0.75], names=["q1", "q3"], relative_rank_error=0.01).first()
    assert abs(row.q1 - 2499.75) <= 100 and abs(row.q3 - 7499.25) <= 100


def test_median_fill_uses_mean_of_middle_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,)], "x double")
    assert sorted(r.x for r in fill_median(df, ["x"]).collect()) == [1.0, 1.5, 2.0]


def test_group_median_fill_leaves_all_null_group_missing(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", None)], "g string, x double")
    got = sorted((r.g, r.x) for r in fill_group_median(df, "x", ["g"]).collect())
    assert got == [("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", None)]


def test_quantile_bins_are_right_closed(spark):
    df = values_df(spark, [1, 2, 2, 2, 3, 4, 5, 6])
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75], names=["e1", "e2", "e3"])
    bins = [r.b for r in df.crossJoin(q).select(quantile_bin("x", "e1", "e2", "e3").alias("b")).collect()]
    assert sorted(bins) == [1, 1, 1, 1, 3, 3, 4, 4]


@pytest.mark.parametrize("rows_per_bucket", [None, 3, 1])
def test_global_rank_is_unique_and_ordered(spark, rows_per_bucket):
    rows = [(f"k{i:03d}", i % 4) for i in range(50)]
    df = spark.createDataFrame(rows, "key string, f int")
    ranked = global_rank(df, ["f", "key"], "r", rows_per_bucket=rows_per_bucket).collect()
    by_rank = [(r.f, r.key) for r in sorted(ranked, key=lambda r: r.r)]
    assert [r.r for r in sorted(ranked, key=lambda r: r.r)] == list(range(1, 51))
    assert by_rank == sorted(by_rank)


def test_rank_bins_differ_from_ntile(spark):
    # Ranks 1..6 with edges at 1 + 5k/4: 1, 1, 2, 3, 4, 4 (ntile(4) would give 1, 1, 2, 2, 3, 4).
    df = spark.createDataFrame([(float(i),) for i in range(1, 7)], "r double")
    e = [1 + 5 * k / 4 for k in (1, 2, 3)]
    got = [r.b for r in df.orderBy("r").select(quantile_bin("r", *[F.lit(x) for x in e]).alias("b")).collect()]
    assert got == [1, 1, 2, 3, 4, 4]


def test_dedupe_exact_treats_nulls_as_equal_and_is_idempotent(spark):
    df = spark.createDataFrame([("a", None), ("a", None), ("a", 1), ("b", 1)], "k string, v int")
    once = dedupe_exact(df)
    assert once.count() == 3
    assert dedupe_exact(once).count() == 3


def test_dedupe_ignoring_keeps_smallest_id(spark):
    df = spark.createDataFrame([("E2", "x", None), ("E1", "x", None), ("E3", "y", 1)], "id string, a string, b int")
    got = sorted(tuple(r) for r in dedupe_ignoring(df, "id").collect())
    assert got == [("E1", "x", None), ("E3", "y", 1)]


def test_missing_profile_counts_and_shares(spark):
    df = spark.createDataFrame([(None, 1), ("a", None), (None, 2), ("b", 3)], "s string, n int")
    got = {r.column_name: (r.missing, r.share) for r in missing_profile(df).collect()}
    assert got == {"s": (2, 0.5), "n": (1, 0.25)}


def test_month_diff_ignores_days(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1)), (dt.date(2024, 1, 1), dt.date(2024, 1, 31))],
                               "s date, e date")
    assert [r.m for r in df.select(month_diff("s", "e").alias("m")).collect()] == [1, 0]


def test_rounding_follows_the_binary_value(spark):
    df = spark.createDataFrame([(1.015,), (0.125,), (-0.001,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 2).alias("r")).collect()]
    assert got == [1.01, 0.12, 0.0]
    assert math.copysign(1.0, got[2]) == 1.0


def test_seeded_hash_is_md5_prefix(spark):
    import hashlib

    df = spark.createDataFrame([("ORD000000001",), ("ORD999",)], "k string")
    got = [r.h for r in df.select(seeded_hash("k", "sample", 42).alias("h")).collect()]
    want = [int(hashlib.md5(f"42|sample|{k}".encode()).hexdigest()[:8], 16) for k in ("ORD000000001", "ORD999")]
    assert got == want


def test_relational_helpers(spark):
    from kpiforge.operators.relational import (arg_max, calendar_spine, matrix_head, normalize_to_base,
                                               pivot_matrix, previous_period, top_k, value_shares)

    df = spark.createDataFrame([("a", 0, 2.0), ("a", 1, 4.0), ("b", 1, 3.0), ("b", 2, 1.0)], "g string, p int, v double")
    assert {r.g: r.share for r in value_shares(df, "g").collect()} == {"a": 0.5, "b": 0.5}
    wide = {r.g: (r.c0, r.c1, r.c2) for r in pivot_matrix(df, "g", "p", "v", [0, 1, 2], prefix="c").collect()}
    assert wide == {"a": (2.0, 4.0, None), "b": (None, 3.0, 1.0)}
    norm = {(r.g, r.p): r.n for r in normalize_to_base(df, ["g"], "p", "v", 0, "n").collect()}
    assert norm == {("a", 0): 1.0, ("a", 1): 2.0, ("b", 1): None, ("b", 2): None}
    prev = {(r.g, r.p): r.prev for r in previous_period(df, "p", "v", "prev", by=["g"]).collect()}
    assert prev == {("a", 0): None, ("a", 1): 2.0, ("b", 1): None, ("b", 2): 3.0}
    assert [r.v for r in top_k(df, [F.col("v").desc(), F.col("g")], 2).collect()] == [4.0, 3.0]
    assert arg_max(df, "g", "v").first()[0] == "a"
    assert matrix_head(df, "g", "p", rows=1, columns=2).count() == 2
    assert calendar_spine(spark, "2024-01-30", "2024-02-02").count() == 4


@pytest.mark.parametrize("chunk", [None, 2])
def test_shuffle_expands_repeated_rows(spark, chunk, monkeypatch):
    from kpiforge.operators import ranking, sampling

    if chunk:
        monkeypatch.setattr(ranking, "EXPAND_CHUNK", chunk)
    rows = [("k1", 1.0)] * 7 + [("k2", 2.0), ("k3", None), ("k3", None)]
    df = spark.createDataFrame(rows, "key string, v double")
    out = sampling.shuffle_rows(df, "key").collect()
    assert sorted(r.position for r in out) == list(range(1, 11))
    assert sorted((r.key, r.v) for r in out) == sorted(rows, key=lambda t: (t[0], t[1] is None, t[1] or 0))
    by_key = {}
    for r in out:
        by_key.setdefault(r.key, []).append(r.position)
    for positions in by_key.values():
        assert max(positions) - min(positions) == len(positions) - 1
    monkeypatch.setattr(sampling, "TOP_K_LIMIT", 0)
    assert sampling.sample_rows(df, "key", n=5).count() == 5


def test_quantile_bins_and_repeated_edges(spark):
    from kpiforge.operators.ranking import quantile_bins

    df = spark.createDataFrame([(float(v),) for v in (1, 2, 2, 2, 3, 4, 5, 6)], "x double")
    assert sorted(r.bin for r in quantile_bins(df, "x").collect()) == [1, 1, 1, 1, 3, 3, 4, 4]
    assert sorted(r.bin for r in quantile_bins(df, "x", reverse=True).collect()) == [1, 1, 2, 2, 4, 4, 4, 4]
    dup = spark.createDataFrame([(float(v),) for v in (1, 1, 1, 1, 2)], "x double")
    with pytest.raises(Exception, match="not distinct"):
        quantile_bins(dup, "x").collect()
    assert quantile_bins(dup, "x", allow_equal_edges=True).count() == 5


def test_zero_to_null(spark):
    from kpiforge.functions.expressions import zero_to_null

    df = spark.createDataFrame([(0,), (3,)], "n int")
    assert [r.z for r in df.select(zero_to_null("n").alias("z")).collect()] == [None, 3]


def test_many_quantile_buckets(spark):
    df = spark.range(3000).selectExpr("id % 2 as g", "cast(id * 7 % 3000 as double) as x")
    few, many = (sorted(map(tuple, exact_quantiles(df, "x", [0.1, 0.5, 1.0], ["g"], in_memory_limit=0,
                                                   rows_per_bucket=n).collect())) for n in (3000, 2))
    assert few == many and [r[-1] for r in many] == [2998.0, 2999.0]
