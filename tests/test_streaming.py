"""Streaming jobs over small arrival folders built by the test."""

import datetime as dt
import os
from kpiforge.sources.schemas import PURCHASES
from kpiforge.streaming import jobs


def write_arrivals(spark, folder, batches):
    # Made-up purchase rows for the test, one file per arriving batch.
    for rows in batches:
        spark.createDataFrame(rows, PURCHASES).coalesce(1).write.mode("append").parquet(folder)


def row(order, customer, day, price, qty=1, hour=0):
    return (order, customer, dt.date(2024, 1, day), "Books", price, qty, 0.1, dt.datetime(2024, 1, day, hour))


def test_latest_orders_in_any_arrival_order(spark, tmp_path):
    folder = str(tmp_path)
    old, new, cheaper = row("O1", "C1", 1, 9.0), row("O1", "C1", 3, 8.0), row("O1", "C1", 3, 7.0)
    other = row("O2", "C2", 2, None)
    for batch in ([new, other], [old, other], [cheaper]):
        write_arrivals(spark, f"{folder}/arrivals", [batch])
        jobs.upsert_latest(spark, f"{folder}/arrivals", f"{folder}/orders", f"{folder}/ckpt")
    assert sorted(map(tuple, jobs.read_latest(spark, f"{folder}/orders").collect())) == [cheaper, other]


def test_order_table_itself_has_one_row_per_order(spark, tmp_path):
    folder = str(tmp_path)
    for day in (1, 2, 3):
        write_arrivals(spark, f"{folder}/arrivals", [[row(f"O{i}", "C1", day, 10.0 + i) for i in range(day, 30, day)]])
        jobs.upsert_latest(spark, f"{folder}/arrivals", f"{folder}/orders", f"{folder}/ckpt", buckets=5)
    table = jobs.read_latest(spark, f"{folder}/orders").collect()
    newest = {f"O{i}": max(d for d in (1, 2, 3) if i % d == 0 and i >= d) for i in range(1, 30)}
    assert {r.order_id: r.order_date.day for r in table} == newest and len(table) == 29
