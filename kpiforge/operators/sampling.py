"""Seeded sampling, permutation and fault injection chosen by a hash of a key.

Rows are picked by ``seeded_hash(key, salt, seed)``, so the same key is
always in or out together and the choice never depends on partitioning,
file order or the number of tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.expressions import hash_below, seeded_hash
from kpiforge.operators.ranking import expand_counted, global_rank

# Up to this many rows an exact-count sample is a top-k (each task keeps its k
# smallest, one task merges); above it a distributed rank selects the rows.
TOP_K_LIMIT = 100_000


def _ranked_copies(df: DataFrame, key: str, salt: str, seed: int, tie_break: Sequence[str]) -> DataFrame:
    """Identical rows collapsed to one with a count, ranked by (hash, key, *tie_break, other columns).

    ``__last`` is the position of the group's last copy and ``__first`` of its first; also
    returns the largest number of copies of one row.
    """
    others = [c for c in df.columns if c != key and c not in tie_break]
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    sizes = counted.agg(F.count(F.lit(1)).alias("n"), F.max("__copies").alias("most")).first()
    hashed = counted.withColumn("__h", seeded_hash(key, salt, seed))
    ranked = global_rank(hashed, ["__h", key, *tie_break, *others], "__last", weight="__copies",
                         n_rows=int(sizes["n"]))
    return ranked.withColumn("__first", F.col("__last") - F.col("__copies") + 1), int(sizes["most"] or 0)


def sample_rows(df: DataFrame, key: str, seed: int = 42, fraction: float | None = None, n: int | None = None,
                tie_break: Sequence[str] = (), salt: str = "sample") -> DataFrame:
    """Seeded sample without replacement.

    With ``fraction``: every row whose key hashes below ``fraction * 2^32``.
    With ``n``: the ``n`` rows first by (hash, key, *tie_break, every other column).
    """
    if (fraction is None) == (n is None):
        raise ValueError("give exactly one of fraction and n")
    if fraction is not None:
        return df.where(hash_below(key, salt, fraction, seed))
    if n <= TOP_K_LIMIT:
        order = ["__h", key, *tie_break, *(c for c in df.columns if c != key and c not in tie_break)]
        hashed = df.withColumn("__h", seeded_hash(key, salt, seed))
        return hashed.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n).drop("__h")
    ranked, most = _ranked_copies(df, key, salt, seed, tie_break)
    ranked = ranked.where(F.col("__first") <= n).withColumn("__n_limit", F.lit(n))
    expanded = expand_counted(ranked, "__copies", "__first", "__pos", "__n_limit", max_count=most)
    return expanded.select(*df.columns)


def shuffle_rows(df: DataFrame, key: str, seed: int = 42, tie_break: Sequence[str] = (),
                 position_col: str = "position", salt: str = "shuffle") -> DataFrame:
    """Seeded permutation: ``position`` 1..n ordered by (hash, key, *tie_break, every other column).

    Identical rows are ranked once with their count and then expanded, so a
    row repeated a great many times does not load one task.
    """
    ranked, most = _ranked_copies(df, key, salt, seed, tie_break)
    return expand_counted(ranked, "__copies", "__first", position_col, max_count=most).select(*df.columns,
                                                                                              position_col)


def inject_faults(df: DataFrame, key: str, seed: int = 42, scale: dict | None = None,
                  negate: dict | None = None, blank: dict | None = None,
                  duplicate: tuple[str, float] | None = None) -> DataFrame:
    """Corrupt a copy of ``df`` to exercise a cleaning job.

    ``scale`` maps column -> (salt, fraction, factor); ``negate`` and ``blank``
    map column -> (salt, fraction). Each rule picks keys by its own salt. Then
    ``duplicate`` = (salt, fraction) appends exact copies of the picked rows
    in their changed form.
    """
    out = df
    for c, (salt, fraction, factor) in (scale or {}).items():
        out = out.withColumn(c, F.when(hash_below(key, salt, fraction, seed), F.col(c) * F.lit(factor))
                             .otherwise(F.col(c)))
    for c, (salt, fraction) in (negate or {}).items():
        out = out.withColumn(c, F.when(hash_below(key, salt, fraction, seed), -F.col(c)).otherwise(F.col(c)))
    for c, (salt, fraction) in (blank or {}).items():
        out = out.withColumn(c, F.when(hash_below(key, salt, fraction, seed),
                                       F.lit(None).cast(df.schema[c].dataType)).otherwise(F.col(c)))
    if duplicate:
        salt, fraction = duplicate
        out = out.unionByName(out.where(hash_below(key, salt, fraction, seed)))
    return out
