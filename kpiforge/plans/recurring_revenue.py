"""Recurring revenue by customer and month: how it moves, what starting cohorts keep, where billing has gaps.

``mrr_history`` has a row only for months in which a customer pays. A month that follows a gap, or that a customer does
not pay any more, shows in the rows around it, so nothing here builds a table of all customers by all months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import month_diff, month_start
from kpiforge.operators.quality import audit_table
from kpiforge.plans.subscriptions import OBS_END, clean_subscriptions, read_subscriptions
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.tables import read_table, write_table

#: Money is summed as decimals, so that sums do not depend on their order.
MONEY = "decimal(38,12)"


def read_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mrr_history")


def settled_history(history: DataFrame) -> DataFrame:
    """(customer_id, month, mrr, copies, revisions): the amount of the latest revision of each customer-month.

    ``month`` is its first day. Of several amounts in one revision the smallest counts. ``copies`` are the rows beyond
    the distinct ones, ``revisions`` the distinct rows that were superseded.
    """
    order = F.struct(F.col("revision"), -F.col("mrr"))
    return history.groupBy("customer_id", month_start("month").alias("month")).agg(
        F.max_by("mrr", order).alias("mrr"), F.count("*").alias("rows"),
        F.count_distinct("mrr", "revision").alias("versions")).select(
        "customer_id", "month", "mrr", (F.col("rows") - F.col("versions")).alias("copies"),
        (F.col("versions") - 1).alias("revisions"))


def history_log(settled: DataFrame) -> DataFrame:
    """The cleaning log of ``settled_history``: repeated and superseded rows."""
    counts = settled.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("copies", "revisions")],
                         F.count("*").alias("kept"))
    distinct = F.col("kept") + F.col("revisions")
    return audit_table(settled.sparkSession, counts, [
        ("drop_repeated_rows", distinct + F.col("copies"), "copies", distinct),
        ("drop_superseded_amounts", distinct, "revisions", "kept")])


def paid_months(settled: DataFrame) -> DataFrame:
    """Months with revenue: (customer_id, month, mrr, first_month, before, next_month).

    ``first_month`` is the customer's first with revenue, ``before`` the amount of the month before, 0 where there was
    none, and ``next_month`` the next with revenue. One customer has one row a month at most.
    """
    own = Window.partitionBy("customer_id").orderBy("month")
    adjacent = F.lag("month").over(own) == F.add_months("month", -1)
    return settled.where("mrr > 0").select(
        "customer_id", "month", F.col("mrr").cast(MONEY).alias("mrr"),
        F.first("month").over(own).alias("first_month"),
        F.when(adjacent, F.lag("mrr").over(own)).otherwise(0).cast(MONEY).alias("before"),
        F.lead("month").over(own).alias("next_month"))


def _calendar(settled: DataFrame) -> DataFrame:
    """(month): every month from the first to the last of the table."""
    span = settled.agg(F.min("month").alias("low"), F.max("month").alias("high"))
    return span.select(F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def revenue_movements(settled: DataFrame) -> DataFrame:
    """What each month's recurring revenue gained and lost against the month before, and the churn rates that follow."""
    b, a = F.col("mrr"), F.col("before")
    zero = F.lit(0).cast(MONEY)
    kinds = {"new_mrr": F.when((a == 0) & (F.col("month") == F.col("first_month")), b),
             "reactivated_mrr": F.when((a == 0) & (F.col("month") > F.col("first_month")), b),
             "expansion_mrr": F.when((a > 0) & (b > a), b - a), "contraction_mrr": F.when(a > b, a - b),
             "churned_mrr": zero, "opening_mrr": a, "closing_mrr": b}
    own = F.struct("month", *[F.coalesce(v, zero).cast(MONEY).alias(k) for k, v in kinds.items()],
                   F.when(a > 0, 1).otherwise(0).alias("opened"), F.lit(0).alias("left"))
    # A customer without revenue in the next month is churned there, whether for good or for a pause.
    gone = F.struct(F.add_months("month", 1).alias("month"),
                    *[(b if k in ("churned_mrr", "opening_mrr") else zero).alias(k) for k in kinds],
                    F.lit(1).alias("opened"), F.lit(1).alias("left"))
    stays = F.coalesce(F.col("next_month") == F.add_months("month", 1), F.lit(False))
    moves = paid_months(settled).select(F.inline(F.when(stays, F.array(own)).otherwise(F.array(own, gone))))
    sums = moves.groupBy("month").agg(*[F.sum(c).alias(c) for c in [*kinds, "opened", "left"]])
    months = _calendar(settled).join(sums, "month", "left").fillna(0)
    opening = F.col("opening_mrr")

    def share(part: Column) -> Column:
        return F.when(opening > 0, part.cast("double") / opening.cast("double"))

    return months.select(
        F.last_day("month").alias("month"),
        *[F.col(c).cast("double").alias(c) for c in ("opening_mrr", "new_mrr", "reactivated_mrr", "expansion_mrr",
                                                     "contraction_mrr", "churned_mrr", "closing_mrr")],
        share(F.col("contraction_mrr") + F.col("churned_mrr")).alias("revenue_churn_rate"),
        share(F.col("closing_mrr") - F.col("new_mrr") - F.col("reactivated_mrr")).alias("net_revenue_retention"),
        F.when(opening > 0, F.col("left") / F.col("opened")).alias("customer_churn_rate"))


def revenue_cohorts(settled: DataFrame) -> DataFrame:
    """For each first month with revenue, the customers and revenue left in every later month of the table.

    Customers may pause and return, and pay more than at first. A month in which nobody of a cohort pays has a row too.
    """
    cells = paid_months(settled).groupBy(F.col("first_month").alias("cohort_month"), month_diff("first_month", "month")
                                         .cast("int").alias("month_offset")).agg(
        F.count("*").alias("customers"), F.sum("mrr").alias("mrr"))
    # One row per cohort and month from here on.
    last = settled.agg(F.max("month").alias("last"))
    grid = cells.where("month_offset = 0").crossJoin(last).select(
        "cohort_month", F.col("customers").alias("at_first"), F.col("mrr").alias("mrr_at_first"),
        F.explode(F.sequence(F.lit(0), month_diff("cohort_month", "last").cast("int"))).alias("month_offset"))
    filled = grid.join(cells, ["cohort_month", "month_offset"], "left").fillna(0, ["customers", "mrr"])
    return filled.select("cohort_month", "month_offset", "customers", F.col("mrr").cast("double").alias("mrr"),
                         (F.col("customers") / F.col("at_first")).alias("customer_retention"),
                         (F.col("mrr").cast("double") / F.col("mrr_at_first").cast("double")).alias("revenue_retention"))


def billing_gaps(subscriptions: DataFrame, settled: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Unbroken runs of months in which a customer was subscribed but not billed, or billed but not subscribed.

    A customer is subscribed at a month end that any of their subscriptions covers. ``amount`` is what was billed
    without a subscription, or an estimate of what was missed: the last amount billed before, for each month of the run.
    """
    last = F.trunc(F.lit(obs_end).cast("date"), "month")
    last = F.when(F.last_day(last) <= F.lit(obs_end).cast("date"), last).otherwise(F.add_months(last, -1))
    until = F.least(last, F.coalesce(F.add_months(month_start("churn_date"), -1), last))
    spans = subscriptions.select("customer_id", month_start("signup_date").alias("low"), until.alias("high")).where("low <= high")
    subscribed = spans.select("customer_id", F.explode(F.sequence("low", "high", F.expr("INTERVAL 1 MONTH"))).alias("month"),
                              F.lit(1).alias("subscribed"), F.lit(None).cast(MONEY).alias("mrr"))
    billed = settled.where((F.col("mrr") > 0) & (F.col("month") <= last)).select(
        "customer_id", "month", F.lit(0).alias("subscribed"), F.col("mrr").cast(MONEY).alias("mrr"))
    months = subscribed.unionByName(billed).groupBy("customer_id", "month").agg(
        F.max("subscribed").alias("subscribed"), F.max("mrr").alias("mrr"))
    own = Window.partitionBy("customer_id").orderBy("month")
    issue = F.when(F.col("mrr").isNull(), "not billed").when(F.col("subscribed") == 0, "not subscribed")
    known = months.withColumn("issue", issue).withColumn("last_billed", F.last("mrr", ignorenulls=True).over(own))
    # Within a run the month number and the row number among equal issues rise together.
    place = F.row_number().over(Window.partitionBy("customer_id", "issue").orderBy("month"))
    runs = known.where("issue is not null").withColumn("run", F.year("month") * 12 + F.month("month") - place)
    per_run = runs.groupBy("customer_id", "issue", "run").agg(
        F.min("month").alias("low"), F.max("month").alias("high"), F.count("*").cast("int").alias("months"),
        F.sum("mrr").alias("billed"), F.max("last_billed").alias("last_billed"))
    amount = F.when(F.col("issue") == "not billed", F.col("months") * F.col("last_billed").cast("double")).otherwise(
        F.col("billed").cast("double"))
    return per_run.select("customer_id", F.last_day("low").alias("first_month"), F.last_day("high").alias("last_month"),
                          "issue", "months", amount.alias("amount"))


def run_revenue_churn_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaning log and the monthly movements below ``out``; return the movements."""
    with stage_scope(spark, "revenue_churn_report"):
        out = out or run_folder(spark, "revenue_churn_report")
        settled = materialize(settled_history(read_history(spark, tables_dir)), "settled_history")
        write_table(history_log(settled).coalesce(1), f"{out}/cleaning_log")
        write_table(revenue_movements(settled).coalesce(1), f"{out}/movements")
        return spark.read.parquet(f"{out}/movements")


def run_revenue_retention_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revenue_cohorts(materialize(settled_history(read_history(spark, tables_dir)), "settled_history"))


def run_billing_gap_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the cleaning logs of both tables and the billing gaps below ``out``; return the gaps."""
    with stage_scope(spark, "billing_gap_report"):
        out = out or run_folder(spark, "billing_gap_report")
        settled = materialize(settled_history(read_history(spark, tables_dir)), "settled_history")
        ledger = clean_subscriptions(read_subscriptions(spark, tables_dir))
        write_table(history_log(settled).coalesce(1), f"{out}/history_log")
        write_table(ledger.log.coalesce(1), f"{out}/subscription_log")
        write_table(billing_gaps(ledger.subscriptions, settled), f"{out}/gaps")
        return spark.read.parquet(f"{out}/gaps")
