"""Acquisition: when the shoppers that a paid channel brought in have spent more than its ads cost."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import month_diff, month_start
from kpiforge.operators.quality import dedupe_exact
from kpiforge.plans.marketing import clean_channel_spend, read_channel_spend
from kpiforge.plans.price_ledger import EXACT, price_ledger, price_rules, with_cleaned_price
from kpiforge.plans.storefront import is_sale, read_purchases, read_shoppers
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.tables import write_table

COHORT = ["channel", "cohort_month"]


class Payback(NamedTuple):
    months: DataFrame      # one row per cohort and month since signup
    unmatched: DataFrame   # spend of channels and months that brought in nobody


def customer_months(purchases: DataFrame) -> DataFrame:
    """(customer_id, month, revenue): cleaned revenue per customer and month of ordering."""
    orders = dedupe_exact(purchases).where(is_sale())
    rules = price_rules(materialize(price_ledger(dedupe_exact(purchases)), "price_ledger"))
    line = F.col("price") * F.col("quantity") * (1 - F.coalesce("discount_pct", F.lit(0.0)))
    return with_cleaned_price(orders, rules).groupBy("customer_id", month_start("order_date").alias("month")).agg(
        F.sum(line.cast("decimal(28,12)")).cast(EXACT).alias("revenue"))


def payback(shoppers: DataFrame, revenue: DataFrame, spend: DataFrame) -> Payback:
    """How much of its ad spend each cohort has returned by the end of every month since signup.

    A cohort is all shoppers of one channel and signup month, and counts if the channel advertised in that month.
    ``revenue`` has (customer_id, month, revenue), ``spend`` the cleaned campaign days. Cohorts run up to the last month
    with any orders; orders before signup count from the start.
    """
    member = shoppers.select("customer_id", F.col("acquisition_channel").alias("channel"), month_start("signup_date").alias("cohort_month"))
    costs = spend.groupBy("channel", month_start("date").alias("cohort_month")).agg(
        F.coalesce(F.sum(F.col("spend").cast("decimal(28,12)")).cast("double"), F.lit(0.0)).alias("ad_spend"))
    sizes = member.groupBy(*COHORT).agg(F.count("*").alias("shoppers"))
    cohorts = sizes.join(costs, COHORT)
    offset = F.greatest(F.lit(0), month_diff("cohort_month", "month"))
    earned = revenue.join(member, "customer_id").groupBy(*COHORT, offset.alias("month_offset")).agg(F.sum("revenue").alias("earned"))
    last = month_diff("cohort_month", "last_month")
    cells = cohorts.crossJoin(F.broadcast(revenue.agg(F.max("month").alias("last_month")))).where(last >= 0).withColumn(
        "month_offset", F.explode(F.sequence(F.lit(0), last)))
    total = F.sum("earned").over(Window.partitionBy(*COHORT).orderBy("month_offset"))
    months = cells.join(earned, [*COHORT, "month_offset"], "left").withColumn(
        "cumulative_revenue", F.coalesce(total.cast("double"), F.lit(0.0)))
    return Payback(months.select(*COHORT, "month_offset", "shoppers", "ad_spend", "cumulative_revenue",
                                 F.try_divide("cumulative_revenue", "ad_spend").alias("payback"),
                                 (F.col("cumulative_revenue") >= F.col("ad_spend")).alias("paid_back")),
                   costs.join(sizes, COHORT, "left_anti"))


def acquisition_payback(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole job: writes ``payback`` and ``spend_without_shoppers`` below ``out`` and returns the former."""
    with stage_scope(spark, "acquisition_payback"):
        out = out or run_folder(spark, "acquisition_payback")
        revenue = materialize(customer_months(read_purchases(spark, tables_dir)), "customer_months")
        found = payback(read_shoppers(spark, tables_dir), revenue, clean_channel_spend(read_channel_spend(spark, tables_dir)).spend)
        write_table(found.months.coalesce(1), f"{out}/payback")
        write_table(found.unmatched.coalesce(1), f"{out}/spend_without_shoppers")
        return spark.read.parquet(f"{out}/payback")


def run_acquisition_payback_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return acquisition_payback(spark, tables_dir)
