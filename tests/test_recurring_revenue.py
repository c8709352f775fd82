"""Renewals, revenue movements, cohorts and billing gaps on small ledgers with stated answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.plans.recurring_revenue import (billing_gaps, history_log, revenue_cohorts, revenue_movements,
                                              settled_history)
from kpiforge.plans.subscriptions import renewal_billing, renewals

D = dt.date


def test_renewals_keep_to_the_signup_day(spark):
    rows = [("a", D(2023, 1, 29), None), ("b", D(2023, 1, 30), None), ("c", D(2023, 1, 31), None), ("d", D(2024, 2, 29), None),
            ("e", D(2024, 12, 31), None), ("churns", D(2024, 1, 31), D(2025, 2, 28)), ("gone", D(2024, 1, 31), D(2024, 12, 31)),
            ("later", D(2025, 1, 1), None)]
    subs = spark.createDataFrame([(*r, 10.1) for r in rows], "customer_id string, signup_date date, churn_date date, mrr double")
    found = {}
    for r in renewals(subs).orderBy("renewal_date").collect():
        found.setdefault(r.customer_id, []).append((r.renewal_date.month, r.renewal_date.day))
    assert found == {"a": [(1, 29), (2, 28), (3, 29)], "b": [(1, 30), (2, 28), (3, 30)], "c": [(1, 31), (2, 28), (3, 31)],
                     "d": [(1, 29), (2, 28), (3, 29)], "e": [(1, 31), (2, 28), (3, 31)], "churns": [(1, 31)]}
    due = {r.renewal_date: (r.renewals, r.mrr_due) for r in renewal_billing(subs, D(2025, 1, 30), D(2025, 2, 28)).collect()}
    assert due == {D(2025, 1, 31): (3, 30.3), D(2025, 2, 1): (1, 10.1), D(2025, 2, 28): (5, 50.5)}
    leap = renewals(subs.where("customer_id = 'c'"), D(2024, 1, 31), D(2024, 2, 29)).collect()
    assert [r.renewal_date for r in leap] == [D(2024, 2, 29)]


@pytest.fixture(scope="module")
def history(spark):
    end = lambda month: D(2024, month, {1: 31, 2: 29, 3: 31, 4: 30, 5: 31}[month])
    rows = [("a", 1, 10.0, 1), ("a", 2, 15.0, 1), ("a", 3, 5.0, 1), ("a", 5, 7.0, 1),  # grows, shrinks, pauses, returns
            ("b", 1, 20.0, 1), ("b", 1, 20.0, 1), ("b", 1, 8.0, 2), ("b", 1, 9.0, 2),  # repeated and corrected twice
            ("c", 5, 3.0, 1)]
    return spark.createDataFrame([(c, end(m), x, r) for c, m, x, r in rows], "customer_id string, month date, mrr double, revision int")


def test_revenue_movements(history):
    settled = settled_history(history)
    assert {(r.step, r.rows_before, r.rows_affected, r.rows_after) for r in history_log(settled).collect()} == {
        ("drop_repeated_rows", 9, 1, 8), ("drop_superseded_amounts", 8, 2, 6)}
    months = [tuple(r) for r in revenue_movements(settled).orderBy("month").collect()]
    # opening, new, reactivated, expansion, contraction, churned, closing, revenue churn, net retention, customer churn
    assert months == [
        (D(2024, 1, 31), 0, 18, 0, 0, 0, 0, 18, None, None, None),
        (D(2024, 2, 29), 18, 0, 0, 5, 0, 8, 15, 8 / 18, 15 / 18, 0.5),
        (D(2024, 3, 31), 15, 0, 0, 0, 10, 0, 5, 10 / 15, 5 / 15, 0),
        (D(2024, 4, 30), 5, 0, 0, 0, 0, 5, 0, 1, 0, 1),
        (D(2024, 5, 31), 0, 3, 7, 0, 0, 0, 10, None, None, None)]


def test_cohorts_may_pause_and_return(history):
    cells = {(r.cohort_month.month, r.month_offset): (r.customers, r.mrr, r.customer_retention, r.revenue_retention)
             for r in revenue_cohorts(settled_history(history)).collect()}
    assert cells == {(1, 0): (2, 18, 1, 1), (1, 1): (1, 15, 0.5, 15 / 18), (1, 2): (1, 5, 0.5, 5 / 18), (1, 3): (0, 0, 0, 0),
                     (1, 4): (1, 7, 0.5, 7 / 18), (5, 0): (1, 3, 1, 1)}


def test_billing_gaps(spark, history):
    subs = spark.createDataFrame(
        [("a", D(2024, 1, 5), None), ("b", D(2024, 3, 31), D(2024, 5, 1)), ("new", D(2024, 5, 2), None), ("c", D(2024, 5, 31), None)],
        "customer_id string, signup_date date, churn_date date")
    found = billing_gaps(subs, settled_history(history), D(2024, 5, 31))
    assert {tuple(r) for r in found.collect()} == {
        ("a", D(2024, 4, 30), D(2024, 4, 30), "not billed", 1, 5.0), ("b", D(2024, 1, 31), D(2024, 1, 31), "not subscribed", 1, 8.0),
        ("b", D(2024, 3, 31), D(2024, 4, 30), "not billed", 2, 16.0), ("new", D(2024, 5, 31), D(2024, 5, 31), "not billed", 1, None)}


def test_empty_history(history):
    settled = settled_history(history.where(F.lit(False)))
    assert revenue_movements(settled).count() == revenue_cohorts(settled).count() == 0
