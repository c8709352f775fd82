"""Readers and writers for the tables the jobs consume and produce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

from kpiforge.sources.schemas import SCHEMAS


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn floating NaN into SQL NULL, so it counts as missing rather than as the largest number."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (DoubleType, FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType | None = None,
               fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` stored as ``{tables_dir}/{name}.{fmt}`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "csv":
        reader = reader.option("header", True)
    return nan_to_null(reader.load(f"{tables_dir.rstrip('/')}/{name}.{fmt}"))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet",
                partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` to ``path`` (overwrite by default) and return the path."""
    writer = df.write.mode(mode).format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path
