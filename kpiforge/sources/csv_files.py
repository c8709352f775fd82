"""CSV files that give back what was put in, and a reader that keeps what it cannot read.

The dialect is the common one (RFC 4180): a header, commas, every text in double quotes, quotes inside doubled. Spark's
defaults trim outer spaces, cut records at line breaks inside quotes and round timestamps to milliseconds; these
settings do not. Only the difference between an empty text and NULL is lost: an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from kpiforge.sources.tables import nan_to_null

DIALECT = {"header": True, "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
#: A file whose texts may hold line breaks is read by one task, so large tables are written as several files.
RECORDS_PER_FILE = 1_000_000

TOO_FEW, TOO_MANY, UNREADABLE = "too few fields", "too many fields", "unreadable value"


def write_csv(df: DataFrame, path: str, order_by: tuple[str, ...] = (), records_per_file: int = RECORDS_PER_FILE) -> str:
    """Write ``df`` as CSV with a header in place of what the folder ``path`` held, sorted by ``order_by`` when given."""
    if order_by:
        df = df.orderBy(*order_by)
    df.write.mode("overwrite").options(quoteAll=True, maxRecordsPerFile=records_per_file, **DIALECT).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None,
             date_columns: tuple[str, ...] = ()) -> DataFrame:
    """A CSV table; empty fields and NaN are NULL.

    With a ``schema`` the header must have its names in its order, and a record that does not fit fails the job (see
    ``read_records`` for files that may hold such). Without one, types are inferred and ``date_columns`` become dates.
    """
    reader = spark.read.options(multiLine=True, mode="FAILFAST", **DIALECT)
    if schema is None:
        df = reader.options(inferSchema=True).csv(path)
        return nan_to_null(_empty_to_null(df).withColumns({name: F.to_date(name) for name in date_columns}))
    return nan_to_null(_empty_to_null(reader.options(enforceSchema=False).schema(schema).csv(path)))


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every record of a CSV table that may hold bad ones: the columns of ``schema``, ``reject_reason`` and ``record_text``.

    A record with too few or too many fields, or with a field that is no value of its column's type, has a reason; its
    readable fields are filled in all the same, and its neighbours are read as ever (only a quote that is never closed
    takes in what follows). ``record_text`` is the text of such a record, as it came where its number of fields is wrong
    and with the same fields where a value is. Both are NULL for good records. The header must have the schema's names
    in its order.
    """
    names = schema.fieldNames()
    texts = StructType([StructField(n, StringType()) for n in [*names, "record_text"]])
    raw = spark.read.options(multiLine=True, mode="PERMISSIVE", enforceSchema=False,
                             columnNameOfCorruptRecord="record_text", **DIALECT).schema(texts).csv(path)
    raw = _empty_to_null(raw, names)
    values = [F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name) for f in schema]
    unread = F.lit(False)
    for field, value in zip(schema, values):
        unread = unread | (F.col(f"`{field.name}`").isNotNull() & value.isNull())
    fields = 1 + F.regexp_count(F.regexp_replace("record_text", '"[^"]*+"', ""), F.lit(","))
    reason = (F.when(F.col("record_text").isNotNull(), F.when(fields > len(names), TOO_MANY).otherwise(TOO_FEW))
              .when(unread, UNREADABLE))
    return raw.select(*values, reason.alias("reject_reason"),
                      F.when(reason.isNotNull(), F.coalesce("record_text", record_text(names))).alias("record_text"))


def record_text(columns: list[str]) -> Column:
    """The columns as one CSV record; NULL is an empty field."""
    options = {k: str(v) for k, v in DIALECT.items() if k not in ("header", "encoding")}
    return F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), {**options, "emptyValue": ""})


def _empty_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    return df.select(*[F.nullif(F.col(f"`{f.name}`"), F.lit("")).alias(f.name)
                       if isinstance(f.dataType, StringType) and (columns is None or f.name in columns)
                       else F.col(f"`{f.name}`") for f in df.schema])
