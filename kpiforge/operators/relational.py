"""Relational building blocks: shares, pivots, base-period normalisation, previous period,
top-k, arg-max, matrix crops, calendar spines and date parts.

Windows here are partitioned by a group key or run over small aggregated
tables (months, categories, cohorts); none orders a data-sized input in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import col, month_start


def value_shares(df: DataFrame, column: str, count_col: str = "rows", share_col: str = "share") -> DataFrame:
    """Each value's row count and share of all rows (NULL is a value of its own)."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(count_col))
    total = df.agg(F.count(F.lit(1)).alias("__total"))
    return (counts.crossJoin(F.broadcast(total))
            .withColumn(share_col, F.col(count_col) / F.col("__total")).drop("__total"))


def pivot_matrix(df: DataFrame, row: str, column: str, value: str, columns: Sequence, prefix: str = "") -> DataFrame:
    """Long (row, column, value) to wide, one output column per listed column value; absent cells are NULL."""
    wide = df.groupBy(row).pivot(column, list(columns)).agg(F.max(value))
    return wide.select(row, *[F.col(str(c)).alias(f"{prefix}{c}") for c in columns])


def normalize_to_base(df: DataFrame, by: Sequence[str], period: str, value: str, base, out: str) -> DataFrame:
    """Divide each cell by its group's value in the base period; NULL when the group has no base cell."""
    base_value = F.max(F.when(F.col(period) == base, F.col(value))).over(Window.partitionBy(*by))
    return df.withColumn(out, F.try_divide(F.col(value).cast("double"), base_value.cast("double")))


def previous_period(df: DataFrame, period: str, value: str, out: str, by: Sequence[str] = (),
                    default=None) -> DataFrame:
    """The value of the previous period (per group); ``default`` for the first one.

    Meant for period aggregates (one row per group and period).
    """
    w = (Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))).orderBy(period)
    prev = F.lag(value).over(w)
    return df.withColumn(out, prev if default is None else F.coalesce(prev, F.lit(default)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, by: Sequence[str] = ()) -> DataFrame:
    """The first ``k`` rows in ``order`` (include a tie-breaker), overall or per group of ``by``."""
    if not by:
        return df.orderBy(*order).limit(k)
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn("__k", F.row_number().over(w)).where(F.col("__k") <= k).drop("__k")


def arg_max(df: DataFrame, label: str, value: str, by: Sequence[str] = (), out: str = "arg_max") -> DataFrame:
    """The label with the largest value (per group); ties go to the smallest label."""
    pick = F.min_by(F.col(label), F.struct(-F.col(value), F.col(label))).alias(out)
    return df.groupBy(*by).agg(pick) if by else df.agg(pick)


def matrix_head(df: DataFrame, row: str, column: str, rows: int = 12, columns: int = 7) -> DataFrame:
    """Cells of the first ``rows`` row keys and the first ``columns`` column keys present, by sort order."""
    first_rows = df.select(row).distinct().orderBy(row).limit(rows)
    first_cols = df.select(column).distinct().orderBy(column).limit(columns)
    return (df.join(F.broadcast(first_rows), row, "left_semi")
            .join(F.broadcast(first_cols), column, "left_semi"))


def calendar_spine(spark: SparkSession, start, end, unit: str = "day", name: str = "date",
                   dims: DataFrame | None = None) -> DataFrame:
    """Every day or month start from ``start`` to ``end`` inclusive, optionally crossed with ``dims``."""
    step = F.expr("INTERVAL 1 DAY") if unit == "day" else F.expr("INTERVAL 1 MONTH")
    lo = F.lit(start).cast("date") if not isinstance(start, Column) else start
    hi = F.lit(end).cast("date") if not isinstance(end, Column) else end
    if unit == "month":
        lo, hi = F.trunc(lo, "month"), F.trunc(hi, "month")
    spine = spark.range(1).select(F.explode(F.sequence(lo, hi, step)).alias(name))
    return spine if dims is None else spine.crossJoin(dims)


def date_parts(df: DataFrame, date: str, prefix: str = "") -> DataFrame:
    """Month start and end, year, month and weekday (Monday is 0) of ``date``."""
    d = F.col(date)
    return df.withColumns({f"{prefix}month_start": month_start(d), f"{prefix}month_end": F.last_day(d),
                           f"{prefix}year": F.year(d), f"{prefix}month": F.month(d),
                           f"{prefix}weekday": F.weekday(d)})


def date_offsets(df: DataFrame, date: str, days: int = 0, months: int = 0, as_of=None, prefix: str = "") -> DataFrame:
    """Shifted dates (months clamp to the month end) and, with ``as_of``, elapsed days and whole 30-day blocks."""
    d = col(date)
    out = df.withColumns({f"{prefix}plus_days": F.date_add(d, days), f"{prefix}plus_months": F.add_months(d, months)})
    if as_of is not None:
        t = F.lit(as_of).cast("date")
        out = out.withColumns({f"{prefix}days_elapsed": F.datediff(t, d),
                               f"{prefix}blocks_30d": F.floor(F.datediff(t, d) / F.lit(30)).cast("int")})
    return out
