"""Win-back lists: who is on them, in which group, and what is measured afterwards."""

import datetime as dt

from kpiforge.plans.campaigns import winback_holdout, winback_list

SEGMENTS = "customer_id string, recency int, frequency long, monetary double, segment string"


def test_list_has_known_customers_at_risk(spark):
    segments = spark.createDataFrame([(f"c{k}", 100, 2, 50.5, "At Risk" if k % 4 else "Champions") for k in range(400)], SEGMENTS)
    shoppers = spark.createDataFrame([(f"c{k}", " UK" if k % 2 else "UK", "Email") for k in range(390)],
                                     "customer_id string, country string, acquisition_channel string")
    listed = winback_list(segments, shoppers)
    groups = {r.customer_id: r.campaign_group for r in listed.customers.collect()}
    assert set(groups) == {f"c{k}" for k in range(390) if k % 4}
    assert {r.customer_id for r in listed.unknown.collect()} == {f"c{k}" for k in range(390, 400) if k % 4}
    assert {r.country for r in listed.customers.collect()} == {" UK", "United Kingdom"}
    assert 0.4 < sum(g == "control" for g in groups.values()) / len(groups) < 0.6
    fewer = winback_list(segments.where("customer_id like '%7'").repartition(7), shoppers).customers
    assert all(groups[r.customer_id] == r.campaign_group for r in fewer.collect())
    assert groups != {r.customer_id: r.campaign_group for r in winback_list(segments, shoppers, seed=1).customers.collect()}


def test_only_orders_in_the_window_count(spark):
    customers = spark.createDataFrame([(c, "control") for c in "abcdef"], "customer_id string, campaign_group string")
    day = dt.date(2024, 10, 1)
    orders = [("a", day, 1, "Toys"), ("a", day, 1, "Toys"), ("b", day + dt.timedelta(89), 0, "Toys"),
              ("c", day + dt.timedelta(90), 1, "Toys"), ("d", day - dt.timedelta(1), 1, "Toys"), ("e", day, -1, "Toys"),
              ("f", day, 1, None), ("g", day, 1, "Toys")]
    purchases = spark.createDataFrame(orders, "customer_id string, order_date date, quantity int, product_category string")
    found = {r.customer_id: r.reactivated for r in winback_holdout(customers, purchases).collect()}
    assert found == {"a": 1, "b": 1, "c": 0, "d": 0, "e": 0, "f": 0}
