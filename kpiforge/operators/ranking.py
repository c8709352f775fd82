"""Global unique ranks and quantile bins.

``Window.orderBy`` without a partition puts every row in one task. The
global rank here range-partitions the rows once and writes them with the
number of their partition; rows are then numbered within each partition in
parallel, and the row counts of the partitions before it (a table with one row
per partition) are added.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import materialize

# Rows per bucket on the distributed path; below this the whole input is one window.
ROWS_PER_BUCKET = 2_000_000


def global_rank(df: DataFrame, order_by: Sequence[str], rank_col: str = "rank",
                rows_per_bucket: int | None = None, weight: str | None = None,
                n_rows: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1..n in ascending ``order_by`` order (NULL first).

    Rows equal on every ``order_by`` column get distinct ranks in an arbitrary
    order, so pass a unique tie-breaker as the last key for a reproducible rank.
    With ``weight``, each row stands for that many rows and ``rank_col`` is the
    position of its last one (the running sum of weights). ``n_rows`` may give
    the row count of ``df`` when the caller already knows it.
    """
    order_by = list(order_by)
    rows_per_bucket = ROWS_PER_BUCKET if rows_per_bucket is None else rows_per_bucket
    n_rows = df.count() if n_rows is None else n_rows
    n_buckets = max(1, math.ceil(n_rows / max(1, rows_per_bucket)))
    order = [F.col(c).asc_nulls_first() for c in order_by]

    def running(w):
        if weight is None:
            return F.row_number().over(w)
        return F.sum(F.col(weight)).over(w.rowsBetween(Window.unboundedPreceding, 0))

    if n_buckets == 1:
        return df.withColumn(rank_col, running(Window.partitionBy(F.lit(0)).orderBy(*order)).cast("long"))

    ranged = df.repartitionByRange(n_buckets, *order).withColumn("__b", F.spark_partition_id())
    bucketed = materialize(ranged, "rank_buckets")

    local = bucketed.withColumn("__lr", running(Window.partitionBy("__b").orderBy(*order)))
    size = F.count(F.lit(1)) if weight is None else F.sum(F.col(weight))
    sizes = bucketed.groupBy("__b").agg(size.alias("__bn"))
    before = Window.partitionBy(F.lit(0)).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__b", F.coalesce(F.sum("__bn").over(before), F.lit(0)).alias("__off"))
    ranked = local.join(F.broadcast(offsets), "__b")
    return ranked.withColumn(rank_col, (F.col("__off") + F.col("__lr")).cast("long")).drop("__b", "__lr", "__off")


# Copies of one row beyond this many are expanded in chunks spread over tasks.
EXPAND_CHUNK = 1_000_000


def expand_counted(df: DataFrame, count_col: str, first_col: str, position_col: str,
                   limit_col: str | None = None, chunk: int | None = None, max_count: int | None = None) -> DataFrame:
    """Expand each row standing for ``count_col`` copies into one row per copy.

    Copy i (0-based) gets ``position_col`` = ``first_col`` + i; with
    ``limit_col`` only copies whose position is at most that value are made.
    Rows with more than ``chunk`` copies are first cut into chunks that are
    redistributed across tasks, so one heavily repeated row never expands
    inside a single task. With ``max_count`` known to be within one chunk,
    only the direct expansion is planned.
    """
    chunk = EXPAND_CHUNK if chunk is None else chunk
    n = F.col(count_col)
    if limit_col is not None:
        n = F.least(n, F.col(limit_col) - F.col(first_col) + 1)
    sized = df.withColumn("__n", n).where(F.col("__n") > 0)
    sized = sized.withColumn("__n", F.col("__n").cast("long"))
    zero = F.lit(0).cast("long")
    small = sized.where(F.col("__n") <= chunk).withColumn("__i", F.explode(F.sequence(zero, F.col("__n") - 1)))
    last_chunk = F.floor((F.col("__n") - 1) / F.lit(chunk)).cast("long")
    start = F.col("__c") * F.lit(chunk).cast("long")
    big = (sized.where(F.col("__n") > chunk)
           .withColumn("__c", F.explode(F.sequence(zero, last_chunk)))
           .repartition("__c", first_col)
           .withColumn("__i", F.explode(F.sequence(start, F.least(start + chunk, F.col("__n")) - 1)))
           .drop("__c"))
    out = small if max_count is not None and max_count <= chunk else small.unionByName(big)
    return out.withColumn(position_col, (F.col(first_col) + F.col("__i")).cast("long")).drop("__n", "__i")


def quantile_bin(value: str | Column, e1: str | Column, e2: str | Column, e3: str | Column) -> Column:
    """Right-closed quartile bin 1-4: ``1 + (x > e1) + (x > e2) + (x > e3)``."""
    x = F.col(value) if isinstance(value, str) else value
    edges = [F.col(e) if isinstance(e, str) else e for e in (e1, e2, e3)]
    return (F.lit(1) + sum((F.when(x > e, F.lit(1)).otherwise(F.lit(0)) for e in edges), F.lit(0))).cast("int")


def quantile_bins(df: DataFrame, column: str, q: int = 4, reverse: bool = False, out: str = "bin",
                  allow_equal_edges: bool = False) -> DataFrame:
    """Right-closed quantile bins 1..q of ``column`` from its exact 0..100% quantile edges.

    A value's bin is 1 plus the number of inner edges it exceeds; ``reverse``
    labels them q..1. Repeated edges fail the job unless ``allow_equal_edges``.
    """
    from kpiforge.operators.quantiles import exact_quantiles

    names = [f"__e{i}" for i in range(q + 1)]
    edges = exact_quantiles(df, column, [i / q for i in range(q + 1)], names=names)
    if not allow_equal_edges:
        repeated = None
        for a, b in zip(names, names[1:]):
            same = F.coalesce(F.col(a) >= F.col(b), F.lit(True))
            repeated = same if repeated is None else repeated | same
        edges = edges.where(F.when(repeated, F.raise_error(F.lit(f"quantile edges of {column} are not distinct")))
                            .otherwise(F.lit(True)))
    joined = df.crossJoin(F.broadcast(edges))
    x = F.col(column)
    label = F.lit(1) + sum((F.when(x > F.col(e), F.lit(1)).otherwise(F.lit(0)) for e in names[1:-1]), F.lit(0))
    if reverse:
        label = F.lit(q + 1) - label
    return joined.withColumn(out, F.when(x.isNotNull(), label.cast("int"))).drop(*names)
