"""CSV tables come back as they were written; broken records are set aside. All texts are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql.types import (BooleanType, DateType, DoubleType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from kpiforge.sources.csv_files import read_csv, read_records, write_csv

SCHEMA = StructType([StructField("id", LongType()), StructField("text", StringType()), StructField("price", DoubleType()),
                     StructField("day", DateType()), StructField("at", TimestampNTZType()), StructField("ok", BooleanType())])
AWKWARD = [" outer ", "a,b", 'q"uote', '""', '"', "line\nbreak", "cr\r\nlf", "lone\rcr", "back\\slash", '\\"', "end\\", "é ü 漢字 😀",
           "#hash", "NULL", "null", "\t tab\t", "long" * 5000, "'", 'a""b,\n"c"', " ", "\n", "-1", "n/a", "﻿mark"]


@pytest.fixture(scope="module")
def rows():
    made = [(i, text, 0.1 + i / 3, dt.date(2024, 1, 31), dt.datetime(2024, 1, 1, 0, 0, 0, 123456 + i), i % 2 == 0)
            for i, text in enumerate(AWKWARD)]
    return made + [(None,) * 6, (99, "z", 5e-324, dt.date(1, 1, 1), dt.datetime(1900, 1, 1), None), (100, "", 1e300, None, None, None)]


def by_id(table):
    return sorted((tuple(r) for r in table), key=lambda r: (r[0] is None, r[0] or 0))


def test_values_come_back_as_they_were(spark, rows, tmp_path):
    expected = by_id(tuple(None if v == "" else v for v in r) for r in rows)
    for path, options in ((f"{tmp_path}/one", {}), (f"{tmp_path}/many", {"records_per_file": 3})):
        write_csv(spark.createDataFrame(rows, SCHEMA), path, **options)
        write_csv(spark.createDataFrame(rows, SCHEMA), path, **options)  # in place of the first
        assert by_id(read_csv(spark, path, SCHEMA).collect()) == expected
        records = read_records(spark, path, SCHEMA)
        assert records.where("reject_reason is not null or record_text is not null").count() == 0
        assert by_id(records.drop("reject_reason", "record_text").collect()) == expected


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, 0.5, "2024-02-29", "")], "n int, x double, day string, t string"), f"{tmp_path}/t")
    found = read_csv(spark, f"{tmp_path}/t", date_columns=("day",))
    assert [tuple(r) for r in found.collect()] == [(1, 0.5, dt.date(2024, 2, 29), None)]


def test_broken_records_are_set_aside(spark, tmp_path):
    records = ['1,fine,1.5,2024-01-01,2024-01-01T00:00:00,true', '2,"short, one",3', '3,"a ""b"" c\nd",n/a,2024-01-01,,true',
               "4,x,1,2024-01-01,,true,", "5,x,1,2024-13-01,,true", "6,last,1,,,"]
    (tmp_path / "t.csv").write_text("id,text,price,day,at,ok\n" + "\n".join(records) + "\n")
    found = {r.id: r for r in read_records(spark, f"{tmp_path}/t.csv", SCHEMA).collect()}
    assert {k: r.reject_reason for k, r in found.items()} == {
        1: None, 2: "too few fields", 3: "unreadable value", 4: "too many fields", 5: "unreadable value", 6: None}
    assert {k: r.record_text for k, r in found.items()} == {
        1: None, 2: records[1], 3: records[2], 4: records[3], 5: records[4], 6: None}
    assert found[2].text == "short, one" and found[2].price == 3 and found[2].day is None
    assert found[3].text == 'a "b" c\nd' and found[3].price is None and found[3].ok


def test_other_columns_or_records_fail_a_strict_read(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,text,price,day,ok,at\n1,a,1,,,\n")
    (tmp_path / "u.csv").write_text("id,text,price,day,at,ok\n1,a\n")
    for name in "tu":
        with pytest.raises(Exception):
            read_csv(spark, f"{tmp_path}/{name}.csv", SCHEMA).collect()
