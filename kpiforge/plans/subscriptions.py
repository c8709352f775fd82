"""Subscription jobs: ledger cleaning, MRR and logo churn, survival cohorts, churn drivers, LTV.

A subscription is the interval [signup_date, churn_date); a NULL churn date
means still active. It is active at a month end t when signup_date <= t and
(churn_date is NULL or churn_date > t). Observation ends on 2024-12-31
unless another ``obs_end`` is given.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import clip, month_diff, month_start, round_half_even
from kpiforge.operators.quality import audit_table, dedupe_ignoring, missing_profile
from kpiforge.operators.relational import pivot_matrix
from kpiforge.operators.scoring import rule_score
from kpiforge.operators.stats import box_stats, chi_square_tests, welch_tests
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.tables import read_table, write_table

OBS_END = dt.date(2024, 12, 31)
CATEGORICAL = ["plan", "acquisition_channel"]
NUMERIC = ["avg_logins_per_month", "support_tickets_opened", "nps_score"]
MAX_OFFSET = 12
FORECAST_END = dt.date(2025, 3, 31)


class CleanedLedger(NamedTuple):
    subscriptions: DataFrame
    log: DataFrame


def read_subscriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "plan_subscriptions")


def clean_subscriptions(subs: DataFrame, checkpoint: bool = True) -> CleanedLedger:
    """Rows equal in every column but customer_id are one subscription (smallest id kept); NPS gaps stay NULL."""
    cleaned = dedupe_ignoring(subs, "customer_id")
    if checkpoint:
        cleaned = materialize(cleaned)
    counts = subs.agg(F.count(F.lit(1)).alias("raw")).crossJoin(cleaned.agg(
        F.count(F.lit(1)).alias("kept"), F.count_if(F.col("nps_score").isNull()).alias("nps_missing")))
    log = audit_table(subs.sparkSession, counts, [
        ("dedupe_ignoring_customer_id", "raw", F.col("raw") - F.col("kept"), "kept"),
        ("nps_missing_kept", "kept", "nps_missing", "kept"),
    ]).withColumn("share", F.try_divide(F.col("rows_affected").cast("double"), F.col("rows_before").cast("double")))
    return CleanedLedger(cleaned, log)


def _obs(obs_end) -> Column:
    return F.lit(obs_end).cast("date")


def active_at(subs: DataFrame, as_of=OBS_END, start: str = "signup_date", end: str = "churn_date") -> DataFrame:
    """Point-in-time snapshot: started on or before ``as_of`` and not ended by it."""
    t = _obs(as_of)
    return subs.where((F.col(start) <= t) & (F.col(end).isNull() | (F.col(end) > t)))


def renewals(subs: DataFrame, as_of=OBS_END, until=FORECAST_END) -> DataFrame:
    """Each row active at ``as_of`` with every ``renewal_date`` after it, up to ``until`` and before the churn date.

    A subscription renews a whole number of months after signup, on the last day of months that lack that day: 31
    January is followed by 28 February and 31 March. Only renewals inside the window are computed, however long ago the
    customer signed up.
    """
    low, high = F.greatest(F.lit(1), month_diff("signup_date", _obs(as_of))), month_diff("signup_date", _obs(until))
    dated = active_at(subs, as_of).where(high >= low).withColumn("__months", F.explode(F.sequence(low, high)))
    dated = dated.withColumn("renewal_date", F.add_months("signup_date", F.col("__months"))).drop("__months")
    day = F.col("renewal_date")
    return dated.where((day > _obs(as_of)) & (day <= _obs(until)) & (F.col("churn_date").isNull() | (F.col("churn_date") > day)))


def renewal_billing(subs: DataFrame, as_of=OBS_END, until=FORECAST_END) -> DataFrame:
    """Renewals and the recurring revenue due on each day after ``as_of`` up to ``until`` that has any."""
    return renewals(subs, as_of, until).groupBy("renewal_date").agg(
        F.count("*").alias("renewals"), F.sum(F.col("mrr").cast("decimal(38,12)")).cast("double").alias("mrr_due"))


def monthly_ledger(subs: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Per month end from the first signup month to ``obs_end``: active customers, MRR, churns, opening.

    Each subscription adds (+1, +mrr) in its signup month and (-1, -mrr) in its
    churn month (never before the signup month, so inverted intervals cancel);
    a running sum over the few month rows gives the balances. MRR is summed as
    a decimal so the balances do not depend on the order of the additions.
    """
    signup_m = month_start("signup_date")
    exit_m = F.when(F.col("churn_date").isNotNull(), F.greatest(signup_m, month_start("churn_date")))
    money = F.col("mrr").cast("decimal(38,12)")
    moves = subs.select(F.explode(F.array(
        F.struct(signup_m.alias("m"), F.lit(1).alias("dn"), money.alias("dm"), F.lit(0).alias("churn")),
        F.struct(exit_m.alias("m"), F.lit(-1).alias("dn"), (-money).alias("dm"), F.lit(0).alias("churn")),
        F.struct(month_start("churn_date").alias("m"), F.lit(0).alias("dn"),
                 F.lit(0).cast("decimal(38,12)").alias("dm"), F.lit(1).alias("churn")),
    )).alias("x")).select("x.*").where(F.col("m").isNotNull())
    per_month = moves.groupBy("m").agg(F.sum("dn").alias("dn"), F.sum("dm").alias("dm"),
                                       F.sum("churn").alias("churned"))
    first = subs.agg(F.min(signup_m).alias("first"))
    spine = first.select(F.explode(F.sequence(F.col("first"), F.trunc(_obs(obs_end), "month"),
                                              F.expr("INTERVAL 1 MONTH"))).alias("m"))
    # Before the spine starts, only exits of inverted or pre-spine intervals can
    # exist; they net to zero, so only months inside the spine need balances.
    joined = spine.join(per_month, "m", "left").fillna({"dn": 0, "churned": 0})
    joined = joined.withColumn("dm", F.coalesce(F.col("dm"), F.lit(0).cast("decimal(38,12)")))
    # One row per month of the spine: an ordered window over a small table.
    running = Window.partitionBy(F.lit(0)).orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    out = (joined
           .withColumn("active_customers", F.sum("dn").over(running).cast("long"))
           .withColumn("mrr", F.sum("dm").over(running).cast("double"))
           .withColumn("opening", F.coalesce(F.lag("active_customers").over(
               Window.partitionBy(F.lit(0)).orderBy("m")), F.lit(0)).cast("long")))
    rate = F.when(F.col("opening") > 0, F.col("churned") / F.col("opening"))
    return out.select(F.last_day("m").alias("month"), "active_customers", "mrr",
                      F.col("churned").cast("long").alias("churned"), "opening",
                      rate.cast("double").alias("logo_churn_rate"))


def mrr_trend(subs: DataFrame, obs_end=OBS_END) -> DataFrame:
    return monthly_ledger(subs, obs_end).select("month", "active_customers", "mrr", "logo_churn_rate")


def logo_churn(subs: DataFrame, obs_end=OBS_END) -> DataFrame:
    return monthly_ledger(subs, obs_end).select("month", "opening", "churned", "logo_churn_rate")


def survival_retention(subs: DataFrame, obs_end=OBS_END, max_offset: int = MAX_OFFSET) -> DataFrame:
    """Share of each signup cohort still subscribed at the end of each month offset 0..max_offset.

    A customer is retained at offset k when the churn month lies after month
    cohort + k. Rows are first counted per (cohort, churn offset), so the work
    after that one aggregate runs on a table of cohorts x offsets.
    """
    cohort = month_start("signup_date")
    exit_offset = F.when(F.col("churn_date").isNull(), F.lit(max_offset + 1)).otherwise(
        F.least(F.lit(max_offset + 1), month_diff("signup_date", "churn_date")))
    counts = subs.groupBy(cohort.alias("cohort_month"), exit_offset.alias("__e")).agg(
        F.count(F.lit(1)).alias("__n"))
    sizes = counts.groupBy("cohort_month").agg(F.sum("__n").alias("cohort_size"))
    last_offset = F.least(F.lit(max_offset), month_diff("cohort_month", _obs(obs_end)))
    offsets = (sizes.where(last_offset >= 0)
               .withColumn("month_offset", F.explode(F.sequence(F.lit(0), last_offset))))
    cells = offsets.join(counts, "cohort_month").groupBy("cohort_month", "month_offset", "cohort_size").agg(
        F.sum(F.when(F.col("__e") > F.col("month_offset"), F.col("__n")).otherwise(F.lit(0))).alias("__kept"))
    return cells.select("cohort_month", F.col("month_offset").cast("int").alias("month_offset"),
                        F.col("cohort_size").cast("long").alias("cohort_size"),
                        (F.col("__kept") / F.col("cohort_size")).cast("double").alias("retained_pct"))


def survival_grid(retention: DataFrame, cohorts: int = 12, offsets: int = 7) -> DataFrame:
    """The first ``cohorts`` cohort months by offsets 0..offsets-1, one column per offset (m0, m1, ...).

    Offsets past the observation end have no cell and show as NULL.
    """
    first = retention.select("cohort_month").distinct().orderBy("cohort_month").limit(cohorts)
    kept = retention.join(F.broadcast(first), "cohort_month", "left_semi").where(F.col("month_offset") < offsets)
    wide = pivot_matrix(kept, "cohort_month", "month_offset", "retained_pct", list(range(offsets)), prefix="m")
    return first.join(wide, "cohort_month", "left").select(
        "cohort_month", *[F.col(f"m{k}").cast("double").alias(f"m{k}") for k in range(offsets)])


def churn_chi_square(cleaned: DataFrame) -> DataFrame:
    return chi_square_tests(cleaned, CATEGORICAL, "is_churned")


def churn_welch_tests(cleaned: DataFrame) -> DataFrame:
    return welch_tests(cleaned, NUMERIC, F.col("is_churned"), ("mean_churned", "mean_active"))


def plan_churn_share(cleaned: DataFrame) -> DataFrame:
    """Customers and churned share per plan, beside the overall share."""
    churned = F.when(F.col("is_churned"), F.lit(1.0)).otherwise(F.lit(0.0))
    per = cleaned.groupBy("plan").agg(F.count(F.lit(1)).alias("customers"), F.avg(churned).alias("churn_share"))
    overall = cleaned.agg(F.avg(churned).alias("overall_share"))
    return per.crossJoin(F.broadcast(overall))


def exposure_months(obs_end=OBS_END) -> Column:
    """Customer-months observed: calendar months from signup to churn (or ``obs_end``), at least 1."""
    end = F.coalesce(F.col("churn_date"), _obs(obs_end))
    return F.greatest(F.lit(1), month_diff("signup_date", end))


def exposure_churn_rate(cleaned: DataFrame, obs_end=OBS_END, by: str = "plan") -> DataFrame:
    """Churned customers over customer-months observed, per ``by`` (plan by default)."""
    per = cleaned.groupBy(by).agg(F.count_if(F.col("is_churned")).cast("long").alias("churned"),
                                      F.sum(exposure_months(obs_end)).cast("long").alias("exposure_months"))
    return per.withColumn("monthly_churn_rate", F.try_divide(F.col("churned").cast("double"),
                                                             F.col("exposure_months").cast("double")))


def ltv_by_plan(cleaned: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Mean MRR, monthly churn, expected lifetime and lifetime value per plan, ranked by value."""
    per = cleaned.groupBy("plan").agg(
        F.avg("mrr").alias("avg_mrr"),
        F.try_divide(F.count_if(F.col("is_churned")).cast("double"),
                     F.sum(exposure_months(obs_end)).cast("double")).alias("monthly_churn_rate"))
    rate = F.col("monthly_churn_rate")
    per = (per.withColumn("avg_lifetime_months", F.when(rate > 0, F.lit(1.0) / rate))
           .withColumn("estimated_ltv", F.when(rate > 0, F.col("avg_mrr") / rate)))
    # One row per plan.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("estimated_ltv").desc_nulls_last(), F.col("plan"))
    return per.withColumn("ltv_rank", F.row_number().over(order).cast("int"))


def value_curve(cleaned: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Per plan and month since signup: customers at risk, churned, share surviving and revenue expected up to then.

    Survival is the product of the months' kept shares (Kaplan-Meier): customers who are still active when the
    observation ends leave ``at_risk`` without counting as churned. Unlike one constant churn rate, the curve shows
    when customers leave. Plans run up to their longest tenure, months in which nobody leaves included.
    """
    mrr = F.col("mrr").cast("decimal(28,12)")
    tenures = censor_churn(cleaned, obs_end).groupBy("plan", exposure_months(obs_end).alias("tenure")).agg(
        F.count("*").alias("rows"), F.count("churn_date").alias("churned"), F.sum(mrr).alias("mrr"), F.count("mrr").alias("paying"))
    # From here on a plan has one row per month at most.
    plan, order = Window.partitionBy("plan"), Window.partitionBy("plan").orderBy("tenure")
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    steps = tenures.select(
        "plan", "tenure", "churned", F.sum("rows").over(rest).alias("at_risk"),
        (F.sum("mrr").over(plan).cast("double") / F.sum("paying").over(plan)).alias("mean_mrr"),
        F.lag("tenure", 1, 0).over(order).alias("before")).withColumn("month", F.explode(F.sequence(F.col("before") + 1, F.col("tenure"))))
    churned = F.when(F.col("month") == F.col("tenure"), F.col("churned")).otherwise(F.lit(0).cast("long"))
    months = Window.partitionBy("plan").orderBy("month")
    kept = steps.withColumn("churned", churned).withColumn(
        "survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(months))
    before = F.coalesce(F.sum("survival").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    return kept.select("plan", "month", "at_risk", "churned", "survival", (F.col("mean_mrr") * (1 + before)).alias("cumulative_value"))


def ltv_report(ltv: DataFrame) -> DataFrame:
    """LTV table rounded for publication: money 2 places, churn 4, lifetime 1."""
    return ltv.select("plan", round_half_even("avg_mrr", 2).alias("avg_mrr"),
                      round_half_even("monthly_churn_rate", 4).alias("monthly_churn_rate"),
                      round_half_even("avg_lifetime_months", 1).alias("avg_lifetime_months"),
                      round_half_even("estimated_ltv", 2).alias("estimated_ltv"), "ltv_rank")


def mrr_report(trend: DataFrame) -> DataFrame:
    return trend.select("month", "active_customers", round_half_even("mrr", 2).alias("mrr"),
                        round_half_even("logo_churn_rate", 4).alias("logo_churn_rate"))


def subscription_kpis(cleaned: DataFrame, trend: DataFrame, obs_end=OBS_END) -> DataFrame:
    """MRR at the month ending on ``obs_end``, mean monthly logo churn, overall churned share."""
    t = trend.agg(F.max(F.when(F.col("month") == F.last_day(_obs(obs_end)), F.col("mrr"))).alias("current_mrr"),
                  F.avg("logo_churn_rate").alias("avg_logo_churn"))
    share = cleaned.agg(F.avg(F.when(F.col("is_churned"), F.lit(1.0)).otherwise(F.lit(0.0)))
                        .alias("overall_churn_share"))
    return t.crossJoin(share)


def active_months(cleaned: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Each subscription with every month end at which it is active (through ``obs_end``)."""
    first = month_start("signup_date")
    last_active = F.least(F.trunc(_obs(obs_end), "month"),
                          F.when(F.col("churn_date").isNull(), F.trunc(_obs(obs_end), "month"))
                          .otherwise(F.add_months(month_start("churn_date"), -1)))
    spans = cleaned.select("customer_id", "plan", "mrr", first.alias("__a"), last_active.alias("__b"))
    spans = spans.where(F.col("__b") >= F.col("__a"))
    months = spans.select("customer_id", "plan", "mrr",
                          F.explode(F.sequence("__a", "__b", F.expr("INTERVAL 1 MONTH"))).alias("__m"))
    return months.select("customer_id", "plan", "mrr", F.last_day("__m").alias("month"))


def churn_box_stats(cleaned: DataFrame) -> DataFrame:
    return box_stats(cleaned, NUMERIC, ["is_churned"])


def censor_churn(subs: DataFrame, obs_end=OBS_END) -> DataFrame:
    """Churn dates after ``obs_end`` become NULL and ``is_churned`` is rederived from the date."""
    censored = F.when(F.col("churn_date") <= _obs(obs_end), F.col("churn_date"))
    return (subs.withColumn("churn_date", censored)
            .withColumn("is_churned", F.col("churn_date").isNotNull())
            .select(*subs.columns))


def hazard_score(subs: DataFrame) -> DataFrame:
    """Rule-based monthly churn hazard per row, clipped to [0.005, 0.20]."""
    c = F.col
    hazard = rule_score([
        (0.035, c("avg_logins_per_month") < 3), (0.03, c("nps_score") < 0),
        (0.02, c("support_tickets_opened") >= 3), (-0.018, c("plan") == "Enterprise"),
        (-0.012, c("acquisition_channel") == "Sales-led"),
    ], base=0.028)
    return subs.select("customer_id", clip(hazard, 0.005, 0.20).alias("hazard"))


def subscription_report(spark: SparkSession, tables_dir: str, out: str | None = None,
                        obs_end=OBS_END) -> DataFrame:
    """The whole subscription job; writes every table below ``out`` and returns the MRR trend.

    Analysis tables keep full precision; the ``*_report`` tables are rounded
    for publication (MRR and LTV 2 places, churn 4, lifetime 1).
    """
    with stage_scope(spark, "subscription_report"):
        out = out or run_folder(spark, "subscription_report")
        ledger = clean_subscriptions(read_subscriptions(spark, tables_dir))
        write_table(ledger.subscriptions, f"{out}/subscriptions_clean")
        write_table(ledger.log.coalesce(1), f"{out}/cleaning_log")
        cleaned = spark.read.parquet(f"{out}/subscriptions_clean")
        write_table(mrr_trend(cleaned, obs_end).coalesce(1), f"{out}/mrr_trend")
        trend = spark.read.parquet(f"{out}/mrr_trend")
        write_table(mrr_report(trend).coalesce(1), f"{out}/mrr_trend_report")
        write_table(survival_retention(cleaned, obs_end).coalesce(1), f"{out}/survival_cohorts")
        write_table(churn_chi_square(cleaned).coalesce(1), f"{out}/chi_square")
        write_table(churn_welch_tests(cleaned).coalesce(1), f"{out}/t_tests")
        write_table(ltv_by_plan(cleaned, obs_end).coalesce(1), f"{out}/ltv_by_plan")
        write_table(ltv_report(spark.read.parquet(f"{out}/ltv_by_plan")).coalesce(1), f"{out}/ltv_by_plan_report")
        write_table(subscription_kpis(cleaned, trend, obs_end).coalesce(1), f"{out}/kpis")
        return trend


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_subscriptions(read_subscriptions(spark, tables_dir)).subscriptions


def run_subscription_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the ledger; write it and its cleaning log; return the cleaned ledger."""
    with stage_scope(spark, "subscription_cleaning"):
        out = run_folder(spark, "subscription_cleaning")
        ledger = clean_subscriptions(read_subscriptions(spark, tables_dir))
        write_table(ledger.subscriptions, f"{out}/subscriptions_clean")
        write_table(ledger.log.coalesce(1), f"{out}/cleaning_log")
        return spark.read.parquet(f"{out}/subscriptions_clean")


def run_mrr_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mrr_trend(_cleaned(spark, tables_dir))


def run_logo_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logo_churn(_cleaned(spark, tables_dir))


def run_subscription_metrics_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_report(spark, tables_dir)


def run_survival_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    with stage_scope(spark, "survival_retention"):
        out = run_folder(spark, "survival_retention")
        write_table(survival_retention(_cleaned(spark, tables_dir)), f"{out}/cohorts")
        return spark.read.parquet(f"{out}/cohorts")


def run_survival_retention_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return survival_grid(survival_retention(_cleaned(spark, tables_dir)))


def run_churn_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_chi_square(_cleaned(spark, tables_dir))


def run_churn_welch_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_welch_tests(_cleaned(spark, tables_dir))


def run_plan_churn_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan_churn_share(_cleaned(spark, tables_dir))


def run_exposure_churn_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exposure_churn_rate(_cleaned(spark, tables_dir))


def run_exposure_churn_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly churn rate per acquisition channel: where churn comes from, beside the per-plan view."""
    return exposure_churn_rate(_cleaned(spark, tables_dir), by="acquisition_channel")


def run_ltv_by_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ltv_by_plan(_cleaned(spark, tables_dir))


def run_subscription_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    cleaned = _cleaned(spark, tables_dir)
    return subscription_kpis(cleaned, mrr_trend(cleaned))


def run_active_subscriptions_at(spark: SparkSession, tables_dir: str, as_of=OBS_END) -> DataFrame:
    return active_at(_cleaned(spark, tables_dir), as_of)


def run_renewal_billing_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return renewal_billing(_cleaned(spark, tables_dir))


def run_subscription_active_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return active_months(_cleaned(spark, tables_dir))


def run_churn_driver_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return churn_box_stats(_cleaned(spark, tables_dir))


def run_censor_churn_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return censor_churn(read_subscriptions(spark, tables_dir))


def run_subscription_hazard_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hazard_score(read_subscriptions(spark, tables_dir))


def run_subscription_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(_cleaned(spark, tables_dir))


def run_subscription_value_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_curve(_cleaned(spark, tables_dir))
