"""Cleaning operators and the audit table that records what each step changed."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, IntegerType

from kpiforge.functions.expressions import replace_values
from kpiforge.operators.joins import join_on
from kpiforge.operators.quantiles import exact_quantiles


def standardize_values(df: DataFrame, column: str, mapping: Mapping[str, str]) -> DataFrame:
    """Case-sensitive whole-value replacement in ``column``; unmapped values pass through."""
    return df.withColumn(column, replace_values(column, mapping))


def dedupe_exact(df: DataFrame) -> DataFrame:
    """Drop rows equal to another row in every column (NULL equals NULL), keeping one."""
    return df.dropDuplicates()


def dedupe_ignoring(df: DataFrame, ignore: str, keep: str = "min") -> DataFrame:
    """Rows equal in every column except ``ignore`` are one record; keep the smallest (or largest) ``ignore``.

    A grouped aggregate on all other columns, so copies meet in one task
    whatever their ids, and partial aggregation shrinks them before the shuffle.
    """
    rest = [c for c in df.columns if c != ignore]
    pick = F.min(ignore) if keep == "min" else F.max(ignore)
    return df.groupBy(*rest).agg(pick.alias(ignore)).select(*df.columns)


def null_outliers(df: DataFrame, column: str, by: Sequence[str] = (), k: float = 3.0,
                  flag_col: str | None = None, sizes: tuple[int, int] | None = None) -> DataFrame:
    """Blank values above the group's ``Q3 + k * (Q3 - Q1)``; the fence is upper-only and strict.

    With ``flag_col`` the row also records whether its value was blanked.
    """
    q = exact_quantiles(df, column, [0.25, 0.75], by, names=["__q1", "__q3"], sizes=sizes)
    fenced = join_on(df, q, list(by), "left")
    fence = F.col("__q3") + F.lit(k) * (F.col("__q3") - F.col("__q1"))
    fenced = fenced.withColumn("__out", F.coalesce(F.col(column) > fence, F.lit(False)))
    out = fenced.withColumn(column, F.when(F.col("__out"), F.lit(None).cast(df.schema[column].dataType))
                            .otherwise(F.col(column)))
    if flag_col:
        out = out.withColumnRenamed("__out", flag_col)
    return out.drop("__q1", "__q3", "__out")


def fill_group_median(df: DataFrame, column: str, by: Sequence[str],
                      sizes: tuple[int, int] | None = None) -> DataFrame:
    """Fill NULLs with the exact median of the group's non-NULL values; an all-NULL group stays NULL."""
    med = exact_quantiles(df, column, [0.5], by, names=["__med"], sizes=sizes)
    joined = join_on(df, med, list(by), "left")
    dtype = df.schema[column].dataType
    return joined.withColumn(column, F.coalesce(F.col(column), F.col("__med").cast(dtype))).drop("__med")


def fill_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill NULLs in each column with that column's exact median over the whole table.

    All columns are measured in one pass by stacking them into (name, value) pairs.
    """
    columns = list(columns)
    stacked = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("__name"), F.col(c).cast("double").alias("__value")) for c in columns
    ])).alias("__s")).select("__s.__name", "__s.__value")
    med = exact_quantiles(stacked, "__value", [0.5], ["__name"], names=["__med"])
    one_row = med.agg(*[F.max(F.when(F.col("__name") == c, F.col("__med"))).alias(f"__m_{c}") for c in columns])
    joined = df.crossJoin(F.broadcast(one_row))
    for c in columns:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.col(f"__m_{c}").cast(df.schema[c].dataType)))
    return joined.drop(*[f"__m_{c}" for c in columns])


def missing_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``missing`` NULL count and its ``share`` of all rows, in one pass."""
    columns = list(columns or df.columns)
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(F.col(c).isNull()).alias(f"__m{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__m{i}").alias("missing"))
                      for i, c in enumerate(columns)])
    out = counts.select(F.col("__rows"), F.inline(pairs))
    return out.select("column_name", F.col("missing").cast("long").alias("missing"),
                      F.try_divide(F.col("missing").cast("double"), F.col("__rows").cast("double")).alias("share"))


AUDIT_SCHEMA = StructType([
    StructField("step_no", IntegerType(), False),
    StructField("step", StringType(), False),
    StructField("rows_before", LongType(), True),
    StructField("rows_affected", LongType(), True),
    StructField("rows_after", LongType(), True),
])


def audit_table(spark: SparkSession, counts: DataFrame, steps: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """Build the audit from a one-row table of counts.

    ``steps`` lists (step, before, affected, after), each a column name of
    ``counts`` or a column expression over it; the result has one row per step, numbered from 1.
    """
    def c(x):
        return F.col(x) if isinstance(x, str) else x

    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("step_no"), F.lit(name).alias("step"),
                 c(b).cast("long").alias("rows_before"), c(a).cast("long").alias("rows_affected"),
                 c(o).cast("long").alias("rows_after"))
        for i, (name, b, a, o) in enumerate(steps)])
    return counts.select(F.inline(rows))
