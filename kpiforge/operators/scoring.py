"""Rule-based scores: weighted sums of conditions, rescaled or clipped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.functions.expressions import flag


def rule_score(terms: Sequence[tuple[float, Column]], base: float = 0.0) -> Column:
    """``base`` plus the weight of every condition that holds; a NULL condition adds nothing."""
    total = F.lit(float(base))
    for weight, condition in terms:
        total = total + F.lit(float(weight)) * flag(condition).cast("double")
    return total


def rescale_min_max(df: DataFrame, column: str, low: float = 0.0, high: float = 1.0,
                    scaled_col: str | None = None) -> DataFrame:
    """Map ``column`` linearly from its table-wide [min, max] onto [low, high]; NULL when max equals min."""
    bounds = df.agg(F.min(column).alias("__lo"), F.max(column).alias("__hi"))
    joined = df.crossJoin(F.broadcast(bounds))
    unit = F.try_divide(F.col(column) - F.col("__lo"), F.col("__hi") - F.col("__lo"))
    unit = F.when(F.col("__hi") == F.col("__lo"), F.lit(None).cast("double")).otherwise(unit)
    return joined.withColumn(scaled_col or column, F.lit(low) + F.lit(high - low) * unit).drop("__lo", "__hi")
