"""Job semantics on small hand-made tables, laws on the stored tables, and plan shape."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from kpiforge.plans import marketing, storefront, subscriptions
from kpiforge.sources.schemas import PLAN_SUBSCRIPTIONS, PURCHASES, SHOPPERS

D = dt.date


def tables(sf="sf0.001"):
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def test_segment_rules_first_match_wins(spark):
    df = spark.createDataFrame([("a", 1, 4, 4), ("b", 2, 3, 2), ("c", 3, 1, 1), ("d", 4, 4, 2)],
                               "customer_id string, r_score int, f_score int, m_score int")
    df = df.withColumn("rfm_score", F.col("r_score") + F.col("f_score") + F.col("m_score"))
    got = {r.customer_id: r.segment for r in storefront.rfm_segments(df).collect()}
    assert got == {"a": "Loyal Customers", "b": "At Risk", "c": "Potential Loyalist", "d": "Champions"}


def test_repeated_quartile_edges_fail_the_job(spark):
    rfm = spark.createDataFrame([(f"C{i}", r, i + 1, float(i + 1)) for i, r in enumerate([1, 1, 1, 1, 2])],
                                "customer_id string, recency int, frequency long, monetary double")
    with pytest.raises(Exception, match="quartile edges"):
        storefront.rfm_scores(rfm).collect()
    assert storefront.rfm_scores(rfm, allow_equal_edges=True).count() == 5


def purchases_rows(spark, rows):
    # Made-up purchase rows for the test.
    return spark.createDataFrame(rows, PURCHASES)


def test_activity_retention_divides_by_base_offset_buyers(spark):
    ts = dt.datetime(2024, 3, 1)
    buys = purchases_rows(spark, [
        ("O1", "C1", D(2024, 1, 5), "Books", 10.0, 1, 0.0, ts),
        ("O2", "C2", D(2024, 2, 5), "Books", 10.0, 1, 0.0, ts),
        ("O3", "C3", D(2024, 2, 9), "Books", 10.0, 1, 0.0, ts)])
    # Made-up shoppers for the test.
    people = spark.createDataFrame([("C1", D(2024, 1, 1), "UK", 30.0, "Email"), ("C2", D(2024, 1, 2), "UK", 30.0, "Email"),
                                    ("C3", D(2024, 1, 3), "UK", None, "Email"), ("C4", D(2024, 1, 4), None, 20.0, "Email")],
                                   SHOPPERS)
    got = {(r.month_offset): (r.buyers, r.retention) for r in
           storefront.activity_retention(buys.withColumn("revenue", F.lit(10.0)), people).collect()}
    assert got == {0: (1, 1.0), 1: (2, 2.0)}
    sized = {r.month_offset: r.retention for r in
             storefront.activity_retention_by_cohort_size(buys.withColumn("revenue", F.lit(1.0)), people).collect()}
    assert sized == {0: 0.25, 1: 0.5}


@pytest.mark.parametrize("job", [storefront.activity_retention, storefront.activity_retention_by_cohort_size])
def test_shoppers_are_not_sent_whole_to_every_task(spark, job):
    plan = plan_text(job(storefront.read_purchases(spark, tables()), storefront.read_shoppers(spark, tables())))
    joins = [line for line in plan.splitlines() if "Join [customer_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def subs_rows(spark, rows):
    # Made-up subscription rows for the test.
    full = [(f"S{i}", s, "Basic", "Organic", m, 5.0, 1, None, c, c is not None) for i, (s, c, m) in enumerate(rows)]
    return spark.createDataFrame(full, PLAN_SUBSCRIPTIONS)


def test_churn_on_month_end_counts_in_that_month(spark):
    subs = subs_rows(spark, [(D(2024, 1, 10), D(2024, 2, 29), 10.0), (D(2024, 1, 31), None, 5.0),
                             (D(2024, 2, 15), D(2024, 2, 1), 7.0)])
    got = {r.month: r for r in subscriptions.monthly_ledger(subs, D(2024, 3, 31)).collect()}
    assert got[D(2024, 1, 31)].active_customers == 2 and got[D(2024, 1, 31)].mrr == 15.0
    feb = got[D(2024, 2, 29)]
    assert (feb.active_customers, feb.mrr, feb.churned, feb.opening) == (1, 5.0, 2, 2)
    assert feb.logo_churn_rate == 1.0
    assert got[D(2024, 1, 31)].logo_churn_rate is None


def test_logo_churn_known_rate(spark):
    rows = [(D(2022, 1, 5), None, 29.0)] * 95 + [(D(2022, 1, 5), D(2022, 2, 10), 29.0)] * 3
    got = {r.month: r for r in subscriptions.logo_churn(subs_rows(spark, rows), D(2022, 2, 28)).collect()}
    feb = got[D(2022, 2, 28)]
    assert (feb.opening, feb.churned) == (98, 3) and feb.logo_churn_rate == 0.030612244897959183


def test_exposure_and_ltv(spark):
    subs = subs_rows(spark, [(D(2024, 1, 31), D(2024, 2, 1), 100.0), (D(2024, 1, 1), D(2024, 1, 31), 50.0),
                             (D(2024, 6, 1), None, 60.0)])
    e = subscriptions.exposure_churn_rate(subs, D(2024, 12, 31)).first()
    assert (e.churned, e.exposure_months) == (2, 1 + 1 + 6)
    ltv = subscriptions.ltv_by_plan(subs, D(2024, 12, 31)).first()
    assert ltv.avg_mrr == 70.0 and ltv.monthly_churn_rate == 0.25 and ltv.estimated_ltv == 280.0


def test_channel_known_ratios(spark):
    # Published aggregates of one channel.
    df = spark.createDataFrame([(D(2024, 1, 1), "Email", 1, 9428.02, 100000, 20000, 9336, 629279.84)],
                               "date date, channel string, campaign_id long, spend double, impressions long, "
                               "clicks long, conversions long, revenue double")
    r = marketing.channel_summary(df).first()
    assert r.cac == pytest.approx(1.00985646958012, rel=1e-14)
    assert r.roas == pytest.approx(66.74570482455488, rel=1e-14)
    assert r.break_even and r.roas_rank == 1


def test_audit_balances_on_stored_purchases(spark):
    purchases = storefront.read_purchases(spark, tables())
    audit = sorted(storefront.clean_purchases(purchases).audit.collect(), key=lambda r: r.step_no)
    assert audit[0].rows_before == purchases.count()
    for a, b in zip(audit, audit[1:]):
        assert a.rows_after == b.rows_before
    for r in audit[:4]:
        assert r.rows_before - r.rows_affected == r.rows_after


def test_mrr_equals_snapshot_sum_and_survival_never_rises(spark):
    subs = subscriptions.clean_subscriptions(subscriptions.read_subscriptions(spark, tables())).subscriptions
    trend = subscriptions.mrr_trend(subs).collect()
    for r in trend[-3:]:
        snap = subscriptions.active_at(subs, r.month).agg(F.count(F.lit(1)).alias("n"), F.sum("mrr").alias("m")).first()
        assert snap.n == r.active_customers and snap.m == pytest.approx(r.mrr, rel=1e-9)
    cells = subscriptions.survival_retention(subs).orderBy("cohort_month", "month_offset").collect()
    last = {}
    for c in cells:
        assert c.retained_pct <= last.get(c.cohort_month, 1.0) + 1e-12
        last[c.cohort_month] = c.retained_pct


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", [
    lambda s, d: storefront.monthly_revenue(storefront.clean_purchases(storefront.read_purchases(s, d)).orders),
    lambda s, d: subscriptions.mrr_trend(subscriptions.read_subscriptions(s, d)),
    lambda s, d: marketing.channel_summary(marketing.read_channel_spend(s, d)),
])
def test_plans_stay_in_the_jvm(spark, build):
    text = plan_text(build(spark, tables()))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_orphan_scan_prunes_columns(spark):
    df = storefront.orphan_purchases(storefront.read_purchases(spark, tables()), storefront.read_shoppers(spark, tables()))
    text = plan_text(df)
    assert "ReadSchema: struct<customer_id:string,order_date:date>" in text


def test_large_scale_paths_give_the_same_cleaning_and_scores(spark, monkeypatch):
    from kpiforge.operators import quantiles, ranking

    purchases = storefront.read_purchases(spark, tables())
    small_orders = storefront.clean_purchases(purchases).orders
    small = sorted(map(tuple, storefront.rfm_scores(storefront.rfm_metrics(small_orders)).collect()))
    monkeypatch.setattr(quantiles, "IN_MEMORY_LIMIT", 0)
    monkeypatch.setattr(quantiles, "ROWS_PER_BUCKET", 300)
    monkeypatch.setattr(ranking, "ROWS_PER_BUCKET", 40)
    big_orders = storefront.clean_purchases(purchases).orders
    cols = ["order_id", "ingested_at", "unit_price", "quantity", "discount_pct", "revenue"]
    assert sorted(map(tuple, big_orders.select(*cols).collect())) == sorted(map(tuple, small_orders.select(*cols).collect()))
    big = sorted(map(tuple, storefront.rfm_scores(storefront.rfm_metrics(big_orders)).collect()))
    assert big == small


def test_approx_monthly_buyers_exact_for_small_counts(spark):
    cleaned = storefront.clean_purchases(storefront.read_purchases(spark, tables("sf0.01"))).orders
    exact = {r.month: (r.orders,) for r in storefront.monthly_revenue(cleaned).collect()}
    buyers = {r.month: r.n for r in cleaned.groupBy(F.trunc("order_date", "month").alias("month"))
              .agg(F.count_distinct("customer_id").alias("n")).collect()}
    got = {r.month: r for r in storefront.approx_monthly_buyers(cleaned).collect()}
    assert got.keys() == exact.keys()
    for m, r in got.items():
        for value, want in ((r.buyers, buyers[m]), (r.orders, exact[m][0])):
            if want <= 1000:
                assert value == want
            else:
                assert abs(value - want) <= 0.05 * want


def test_stage_scope_removes_only_its_own_folder(spark):
    from kpiforge.session import materialize, stage_scope

    df = spark.range(10)
    outside = materialize(df, "kept")
    with stage_scope(spark, "probe") as folder:
        inside = materialize(df, "scratch")
        assert inside.count() == 10
    assert not os.path.exists(folder.replace("file:", ""))
    assert outside.count() == 10


def test_skew_safe_join_equals_plain_join(spark):
    from kpiforge.operators.joins import skew_safe_join

    fact = spark.createDataFrame([("hot", i) for i in range(30)] + [("a", 1), ("b", 2), (None, 3), ("zz", 4)],
                                 "k string, v int")
    dim = spark.createDataFrame([("hot", "H"), ("a", "A"), ("b", "B")], "k string, name string")
    for how in ("inner", "left"):
        want = sorted(map(tuple, fact.join(dim, "k", how).select("k", "v", "name").collect()), key=str)
        got = sorted(map(tuple, skew_safe_join(fact, dim, "k", how, hot_rows=10).select("k", "v", "name").collect()),
                     key=str)
        assert got == want


def test_sales_cube_with_hot_customers_split_off(spark, monkeypatch):
    from kpiforge.operators import joins
    from kpiforge.plans.sql import reference_sql
    from tests.compare import assert_same

    monkeypatch.setattr(joins, "HOT_ROWS", 20)
    d = tables()
    assert joins.hot_keys(storefront.read_purchases(spark, d), "customer_id")
    assert_same(storefront.run_storefront_sales_cube(spark, d), reference_sql("storefront_sales_cube"), d)


def test_orphan_audit_balances(spark):
    purchases = storefront.read_purchases(spark, tables())
    orphans = storefront.orphan_purchases(purchases, storefront.read_shoppers(spark, tables()))
    row = storefront.orphan_audit(purchases, orphans).first()
    matched = purchases.join(storefront.read_shoppers(spark, tables()).select("customer_id"), "customer_id").count()
    assert row.rows_before == purchases.count() and row.rows_after == matched


def test_bucketed_rank_windows_by_bucket(spark):
    from kpiforge.operators.ranking import global_rank

    df = spark.range(200).selectExpr("id % 7 AS f", "CAST(id AS STRING) AS k")
    text = plan_text(global_rank(df, ["f", "k"], "r", rows_per_bucket=20))
    windows = [line for line in text.split("\n") if "Window [" in line]
    assert windows and all("__b" in line for line in windows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_rfm_scores_match_pandas_qcut(spark, sf):
    import pandas as pd

    metrics = storefront.rfm_metrics(storefront.clean_purchases(storefront.read_purchases(spark, tables(sf))).orders)
    scored = storefront.rfm_scores(metrics).toPandas().set_index("customer_id").sort_index()
    frame = metrics.toPandas().set_index("customer_id").sort_index()
    r = pd.qcut(frame["recency"], 4, labels=[4, 3, 2, 1]).astype(int)
    f = pd.qcut(frame["frequency"].rank(method="first"), 4, labels=[1, 2, 3, 4]).astype(int)
    m = pd.qcut(frame["monetary"], 4, labels=[1, 2, 3, 4]).astype(int)
    assert (scored["r_score"] == r).all() and (scored["f_score"] == f).all() and (scored["m_score"] == m).all()


def test_censoring_twice_changes_nothing(spark):
    subs = subs_rows(spark, [(D(2024, 1, 1), D(2025, 2, 1), 10.0), (D(2024, 1, 1), D(2024, 6, 1), 10.0),
                             (D(2024, 3, 1), None, 10.0)])
    once = subscriptions.censor_churn(subs, D(2024, 12, 31))
    twice = subscriptions.censor_churn(once, D(2024, 12, 31))
    got = sorted(map(tuple, once.collect()), key=str)
    assert got == sorted(map(tuple, twice.collect()), key=str)
    assert [(r.churn_date, r.is_churned) for r in sorted(once.collect(), key=lambda r: r.customer_id)] == [
        (None, False), (D(2024, 6, 1), True), (None, False)]


def test_hazard_is_clipped(spark):
    # Made-up subscriptions for the test: one with every risk, one with every protection.
    rows = [("S1", D(2024, 1, 1), "Basic", "Organic", 29.0, 1.0, 5, -50.0, None, False),
            ("S2", D(2024, 1, 1), "Enterprise", "Sales-led", 499.0, 9.0, 0, 80.0, None, False)]
    got = {r.customer_id: r.hazard for r in subscriptions.hazard_score(spark.createDataFrame(rows, PLAN_SUBSCRIPTIONS)).collect()}
    assert got["S1"] == pytest.approx(0.028 + 0.035 + 0.03 + 0.02) and got["S2"] == 0.005


def test_risk_probability_is_null_when_all_scores_are_equal(spark):
    from kpiforge.plans import attrition
    from kpiforge.sources.schemas import EMPLOYEES

    # Made-up employees for the test, identical apart from the id.
    base = (40, "Sales", 2, 5000.0, 5, 1, 3.0, "No", 3.0, 3, 3, 3, 2, "No")
    df = spark.createDataFrame([("E1",) + base, ("E2",) + base], EMPLOYEES)
    rows = attrition.employee_risk_score(df).collect()
    assert all(r.risk == rows[0].risk and r.probability is None for r in rows)


def test_hot_branch_is_broadcast(spark):
    from kpiforge.operators.joins import skew_safe_join

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = spark.range(500).selectExpr("CASE WHEN id < 400 THEN 'hot' ELSE CAST(id AS STRING) END AS k", "id AS v")
        dim = spark.range(500).selectExpr("CAST(id AS STRING) AS k", "id AS w").unionByName(
            spark.createDataFrame([("hot", -1)], "k string, w long"))
        text = plan_text(skew_safe_join(fact, dim, "k", "left", hot_rows=100))
        assert "BroadcastHashJoin" in text and "SortMergeJoin" in text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
