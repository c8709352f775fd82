"""Acquisition payback, subscription value curves and the stopping report on small tables with stated answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kpiforge.plans.acquisition import payback
from kpiforge.plans.experiments import planned_users, stopping_report
from kpiforge.plans.subscriptions import value_curve

D = dt.date


def test_payback_counts_all_months_of_cohorts_with_spend(spark):
    shoppers = spark.createDataFrame(
        [("a", "Ads", D(2024, 1, 9)), ("b", "Ads", D(2024, 1, 31)), ("c", "Organic", D(2024, 1, 1)), ("d", "Ads", D(2024, 3, 1))],
        "customer_id string, acquisition_channel string, signup_date date")
    revenue = spark.createDataFrame(
        [("a", D(2023, 12, 1), 2), ("a", D(2024, 3, 1), 5), ("c", D(2024, 1, 1), 50), ("unknown", D(2024, 3, 1), 9)],
        "customer_id string, month date, revenue int").withColumn("revenue", F.col("revenue").cast("decimal(38,12)"))
    spend = spark.createDataFrame(
        [(D(2024, 1, 3), "Ads", 4.0), (D(2024, 1, 4), "Ads", None), (D(2024, 2, 1), "Ads", 3.0), (D(2024, 3, 1), "Ads", None)],
        "date date, channel string, spend double")
    found = payback(shoppers, revenue, spend)
    assert sorted(tuple(r) for r in found.months.collect()) == [
        ("Ads", D(2024, 1, 1), 0, 2, 4.0, 2.0, 0.5, False), ("Ads", D(2024, 1, 1), 1, 2, 4.0, 2.0, 0.5, False),
        ("Ads", D(2024, 1, 1), 2, 2, 4.0, 7.0, 1.75, True), ("Ads", D(2024, 3, 1), 0, 1, 0.0, 0.0, None, True)]
    assert [tuple(r) for r in found.unmatched.collect()] == [("Ads", D(2024, 2, 1), 3.0)]
    assert payback(shoppers, revenue.limit(0), spend).months.count() == 0


def test_value_curve_of_early_and_late_leavers(spark):
    rows = [("Pro", D(2024, 9, 1), D(2024, 10, 5), 10.0), ("Pro", D(2024, 9, 1), D(2024, 12, 1), 20.0),
            ("Pro", D(2024, 10, 1), None, 30.0), ("Pro", D(2024, 8, 1), D(2025, 2, 1), 40.0)]
    subs = spark.createDataFrame(rows, "plan string, signup_date date, churn_date date, mrr double").withColumn("is_churned", F.lit(True))
    found = [tuple(r) for r in value_curve(subs).orderBy("month").collect()]
    assert [r[:4] for r in found] == [("Pro", 1, 4, 1), ("Pro", 2, 3, 0), ("Pro", 3, 2, 1), ("Pro", 4, 1, 0)]
    assert [r[4] for r in found] == pytest.approx([0.75, 0.75, 0.375, 0.375])
    assert [r[5] for r in found] == pytest.approx([25, 25 * 1.75, 25 * 2.5, 25 * 2.875])
    assert value_curve(subs.limit(0)).count() == 0


def test_only_the_first_day_with_enough_users_is_final(spark):
    enough = planned_users(0.1, 0.9)
    assert (enough, planned_users()) == (3, 5910)
    day = lambda k: dt.datetime(2024, 5, k, 12)
    rows = [("control", day(1), 0)] * enough + [("treatment", day(2), 1)] + [("treatment", day(4), 1)] * enough + [
        ("control", day(5), 1), ("other", day(3), 1)]
    trial = spark.createDataFrame(rows, "arm string, assigned_at timestamp_ntz, converted int")
    found = stopping_report(trial, 0.1, 0.9).orderBy("day").collect()
    assert [(r.day.day, r.n_control, r.n_treatment, r.readout) for r in found] == [
        (1, enough, 0, "early"), (2, enough, 1, "early"), (4, enough, enough + 1, "final"), (5, enough + 1, enough + 1, "late")]
    assert (found[0].z, found[0].p_value, found[0].significant) == (None, None, None) and found[2].significant
