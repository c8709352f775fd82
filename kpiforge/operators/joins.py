"""Join helpers used by the operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL, keeping one copy of each key column.

    With no keys the right side must be a one-row table; it is broadcast and crossed.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(F.broadcast(right))
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"__r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = c if cond is None else cond & c
    out = left.join(renamed, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])


def keep_members(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``keys`` (a semi join; ``keys`` is a small computed list)."""
    on = [on] if isinstance(on, str) else list(on)
    return df.join(F.broadcast(keys.select(*on).distinct()), on, "left_semi")


# A key with at least this many fact rows is hot; at most HOT_KEYS_MAX of the hottest are split off.
HOT_ROWS = 1_000_000
HOT_KEYS_MAX = 10_000


def hot_keys(fact: DataFrame, key: str, hot_rows: int | None = None, max_keys: int | None = None) -> list:
    """The keys holding at least ``hot_rows`` fact rows, hottest first, at most ``max_keys`` of them."""
    hot_rows = HOT_ROWS if hot_rows is None else hot_rows
    max_keys = HOT_KEYS_MAX if max_keys is None else max_keys
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    hot = counts.where(F.col("__rows") >= hot_rows).orderBy(F.col("__rows").desc()).limit(max_keys)
    return [r[0] for r in hot.select(key).collect()]


def skew_safe_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "inner", hot_rows: int | None = None,
                   max_keys: int | None = None, hot: list | None = None) -> DataFrame:
    """Equi-join ``fact`` to ``dim`` on ``key`` when a few keys may hold a large share of the fact rows.

    Rows of hot keys join a broadcast of just those keys' dimension rows, so
    they stay spread over the tasks that read them; all other rows take the
    ordinary shuffled join. ``dim`` must hold one row per key. ``how`` is
    'inner' or 'left'. ``hot`` may give the hot keys already measured, e.g.
    on the raw table the fact rows come from; which keys are treated as hot
    never changes the result, only how the work is spread.
    """
    if hot is None:
        hot = hot_keys(fact, key, hot_rows, max_keys)
    if not hot:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(hot)
    cold_rows = fact.where(~is_hot | F.col(key).isNull())
    hot_rows_df = fact.where(is_hot)
    hot_dim = dim.where(is_hot)
    return cold_rows.join(dim, key, how).unionByName(hot_rows_df.join(F.broadcast(hot_dim), key, how))
