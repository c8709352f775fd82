"""Exact and approximate quantiles per group.

Exact quantiles interpolate linearly between the two neighbouring order
statistics (the definition used by NumPy's default method and Spark's
``percentile``). Spark's ``percentile`` keeps every distinct value of a
group in one aggregation buffer, which cannot hold at very large scale, so
it is only used when the input is known to be small. Above that size the
order statistics are found by a distributed weighted rank:

1. collapse the values to (group, value, count) with a partial aggregate,
   so heavy repeats and hot groups shrink before any shuffle;
2. range-partition these by value, so one hot group spreads over many tasks,
   and store them with the number of their partition, the bucket;
3. a running count per (bucket, group), plus per-bucket offsets from a
   small table, gives each distinct value its position range;
4. a conditional aggregate picks the values at the needed positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.operators.joins import join_on
from kpiforge.session import materialize

# Inputs up to this many non-NULL values use Spark's exact in-memory ``percentile``.
IN_MEMORY_LIMIT = 2_000_000
# Target distinct values per bucket on the distributed path.
ROWS_PER_BUCKET = 2_000_000
# Stats tables with at most this many groups are broadcast to the join that uses them.
BROADCAST_GROUPS = 100_000


def _prob_names(probs: Sequence[float], names: Sequence[str] | None) -> list[str]:
    if names is not None:
        if len(names) != len(probs):
            raise ValueError("names and probs differ in length")
        return list(names)
    return [f"p{int(round(p * 100))}" for p in probs]


def input_sizes(df: DataFrame, value: str, by: Sequence[str] = ()) -> tuple[int, int]:
    """(non-NULL values, approximate number of groups) of ``df``: the sizes that choose a quantile plan."""
    group_key = F.struct(*[F.col(b) for b in by]) if by else F.lit(0)
    row = df.agg(F.count(F.col(value)).alias("n"), F.approx_count_distinct(group_key).alias("g")).first()
    return int(row["n"]), int(row["g"])


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None, in_memory_limit: int | None = None,
                    rows_per_bucket: int | None = None, sizes: tuple[int, int] | None = None,
                    weight: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``by`` group; NULLs are ignored.

    Returns one row per group present with a non-NULL value, columns ``by`` and
    one double per probability. Groups with only NULLs are absent; with no
    ``by`` the result is one row, NULL when there are no values. ``sizes``
    may give upper bounds (values, groups) already known to the caller, which
    saves the sizing job. With ``weight``, each row stands for that many rows.
    """
    by = list(by)
    names = _prob_names(probs, names)
    in_memory_limit = IN_MEMORY_LIMIT if in_memory_limit is None else in_memory_limit
    rows_per_bucket = ROWS_PER_BUCKET if rows_per_bucket is None else rows_per_bucket
    times = F.lit(1) if weight is None else F.col(weight)
    data = df.select(*by, F.col(value).cast("double").alias("__v"), times.cast("long").alias("__w"))
    data = data.where(F.col("__v").isNotNull())

    n_rows, n_groups = sizes if sizes is not None else input_sizes(data, "__v", by)

    if n_rows <= in_memory_limit:
        q = F.percentile(F.col("__v"), F.array(*[F.lit(float(p)) for p in probs]), F.col("__w"))
        stats = data.groupBy(*by).agg(q.alias("__q"))
        stats = stats.select(*by, *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
    else:
        stats = _distributed_quantiles(data, by, probs, names, n_rows, rows_per_bucket)
    if n_groups <= BROADCAST_GROUPS:
        stats = F.broadcast(stats)
    return stats


def _distributed_quantiles(data: DataFrame, by: list[str], probs: Sequence[float], names: list[str],
                           n_rows: int, rows_per_bucket: int) -> DataFrame:
    n_buckets = max(1, math.ceil(n_rows / max(1, rows_per_bucket)))
    counts = data.groupBy(*by, "__v").agg(F.sum("__w").alias("__w"))
    ranged = counts.repartitionByRange(n_buckets, "__v").withColumn("__b", F.spark_partition_id())
    counts = materialize(ranged, "value_ranges")

    running = Window.partitionBy("__b", *by).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    local = counts.withColumn("__cum", F.sum("__w").over(running))

    totals = counts.groupBy("__b", *by).agg(F.sum("__w").alias("__bt"))
    per_group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    before = per_group.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    totals = (totals
              .withColumn("__off", F.coalesce(F.sum("__bt").over(before), F.lit(0)))
              .withColumn("__n", F.sum("__bt").over(per_group))
              .drop("__bt"))

    pos = join_on(local, totals, ["__b", *by])
    end = F.col("__off") + F.col("__cum")
    start = end - F.col("__w")
    aggs = []
    for i, p in enumerate(probs):
        h = (F.col("__n") - 1).cast("double") * F.lit(float(p))
        lo = F.floor(h)
        hi = F.ceil(h)
        aggs += [
            F.max(F.when((start <= lo) & (lo < end), F.col("__v"))).alias(f"__lo{i}"),
            F.max(F.when((start <= hi) & (hi < end), F.col("__v"))).alias(f"__hi{i}"),
            F.max(h).alias(f"__h{i}"),
        ]
    picked = pos.groupBy(*by).agg(*aggs)
    outs = []
    for i, nm in enumerate(names):
        h, lo_v, hi_v = F.col(f"__h{i}"), F.col(f"__lo{i}"), F.col(f"__hi{i}")
        interp = (F.ceil(h) - h) * lo_v + (h - F.floor(h)) * hi_v
        outs.append(F.when(F.floor(h) == F.ceil(h), lo_v).otherwise(interp).alias(nm))
    return picked.select(*by, *outs)


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     names: Sequence[str] | None = None, relative_rank_error: float = 0.001) -> DataFrame:
    """Quantiles from Spark's mergeable sketch; each is a value whose rank is within
    ``relative_rank_error`` of the group's row count of the exact rank.
    """
    by = list(by)
    names = _prob_names(probs, names)
    accuracy = max(100, int(math.ceil(1.0 / relative_rank_error)))
    q = F.percentile_approx(F.col(value).cast("double"), [float(p) for p in probs], accuracy)
    stats = df.where(F.col(value).isNotNull()).groupBy(*by).agg(q.alias("__q"))
    return stats.select(*by, *[F.col("__q")[i].alias(nm) for i, nm in enumerate(names)])
