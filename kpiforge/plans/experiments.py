"""Checkout experiment jobs: arm summary, z-test, lift interval, per-arm error bars, device breakdown.

Counts are of logged rows, as the experiment export records them: a user
logged twice counts twice. :func:`repeat_assignments` lists those users.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.operators.stats import two_proportion_summary, two_proportion_tests
from kpiforge.session import run_folder
from kpiforge.sources.tables import read_table, write_table

ARMS = ("control", "treatment")
Z_95 = 1.96
#: The normal quantile of 80% power, and the conversion rates that the test was planned with.
Z_POWER = 0.8416
PLANNED_CONTROL, PLANNED_TREATMENT = 0.086, 0.101


def read_checkout_trial(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "checkout_trial")


def arm_summary(trial: DataFrame) -> DataFrame:
    """Per arm: rows with a user id, conversions and the mean conversion."""
    return trial.groupBy("arm").agg(F.count("user_id").alias("users"),
                                    F.sum("converted").cast("long").alias("conversions"),
                                    F.avg("converted").alias("conversion_rate"))


def experiment_test(trial: DataFrame) -> DataFrame:
    """One row: pooled z-test and unpooled 95% lift interval of treatment over control."""
    return two_proportion_summary(trial, "arm", "converted", *ARMS, z_crit=Z_95)


def ztest(trial: DataFrame) -> DataFrame:
    return experiment_test(trial).select("n_control", "n_treatment", "p_control", "p_treatment", "z",
                                         "p_value", "significant")


def lift_interval(trial: DataFrame) -> DataFrame:
    return experiment_test(trial).select("lift", "ci_low", "ci_high", "relative_lift")


def arm_intervals(trial: DataFrame, z_crit: float = Z_95) -> DataFrame:
    """Per arm: rows, conversion rate and its normal-approximation error bar, unclipped."""
    per = trial.where(F.col("arm").isin(*ARMS)).groupBy("arm").agg(
        F.count(F.lit(1)).alias("n"), F.avg("converted").alias("rate"))
    margin = F.lit(z_crit) * F.sqrt(F.col("rate") * (F.lit(1.0) - F.col("rate")) / F.col("n"))
    return (per.withColumn("margin", margin).withColumn("low", F.col("rate") - F.col("margin"))
            .withColumn("high", F.col("rate") + F.col("margin")))


def device_breakdown(trial: DataFrame) -> DataFrame:
    """Rows and conversion rate per (device, arm); descriptive only."""
    return trial.groupBy("device", "arm").agg(F.count(F.lit(1)).alias("users"),
                                              F.avg("converted").alias("conversion_rate"))


def repeat_assignments(trial: DataFrame) -> DataFrame:
    """Users logged more than once: rows, distinct arms and whether all their rows are identical."""
    every = F.struct(*[F.col(c) for c in trial.columns])
    per = trial.groupBy("user_id").agg(F.count(F.lit(1)).alias("rows"),
                                       F.count_distinct("arm").alias("arms"),
                                       F.count_distinct(every).alias("__versions"))
    return per.where(F.col("rows") > 1).select("user_id", "rows", F.col("arms").cast("long").alias("arms"),
                                               (F.col("__versions") == 1).alias("identical"))


def planned_users(p1: float = PLANNED_CONTROL, p2: float = PLANNED_TREATMENT) -> int:
    """The users each arm needs to tell rate ``p2`` from ``p1`` with 80% power at the 5% level."""
    return math.ceil((Z_95 + Z_POWER) ** 2 * (p1 * (1 - p1) + p2 * (1 - p2)) / (p2 - p1) ** 2)


def stopping_report(trial: DataFrame, p1: float = PLANNED_CONTROL, p2: float = PLANNED_TREATMENT) -> DataFrame:
    """Per day with assignments: the test over all rows up to then, and whether it may be read.

    ``readout`` is 'early' while an arm has fewer users than planned, 'final' on the first day when both have enough,
    and 'late' after it. Only the final row decides; a test that is read every day until it looks significant finds
    differences that are not there. The test is NULL where an arm is empty or nobody or everybody converted.
    """
    control, converted = F.col("arm") == ARMS[0], F.coalesce(F.col("converted").cast("double"), F.lit(0.0))
    days = trial.where(F.col("arm").isin(*ARMS)).groupBy(F.to_date("assigned_at").alias("day")).agg(
        F.count_if(control).alias("n_control"), F.count_if(~control).alias("n_treatment"),
        F.sum(F.when(control, converted).otherwise(0.0)).alias("x_control"),
        F.sum(F.when(control, 0.0).otherwise(converted)).alias("x_treatment"))
    # One row per day.
    order = Window.partitionBy(F.lit(0)).orderBy("day")
    running = days.select("day", *[F.sum(c).over(order).alias(c) for c in days.columns[1:]])
    users = planned_users(p1, p2)
    enough = F.least("n_control", "n_treatment") >= users
    tested = two_proportion_tests(running).withColumn("planned_users", F.lit(users).cast("long"))
    readout = F.when(~enough, "early").when(F.coalesce(F.lag(enough).over(order), F.lit(False)), "late").otherwise("final")
    return tested.select("day", "n_control", "n_treatment", "z", "p_value",
                         F.when(F.col("z").isNotNull(), F.col("significant")).alias("significant"), "planned_users",
                         readout.alias("readout"))


def checkout_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole experiment job; writes the arm summary and the test row, returns the test row."""
    out = out or run_folder(spark, "checkout_experiment_report")
    trial = read_checkout_trial(spark, tables_dir)
    write_table(arm_summary(trial).coalesce(1), f"{out}/arm_summary")
    write_table(experiment_test(trial).coalesce(1), f"{out}/test_result")
    return spark.read.parquet(f"{out}/test_result")


def run_ab_arm_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arm_summary(read_checkout_trial(spark, tables_dir))


def run_ab_ztest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ztest(read_checkout_trial(spark, tables_dir))


def run_ab_lift_interval(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lift_interval(read_checkout_trial(spark, tables_dir))


def run_checkout_experiment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_report(spark, tables_dir)


def run_ab_arm_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arm_intervals(read_checkout_trial(spark, tables_dir))


def run_ab_device_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return device_breakdown(read_checkout_trial(spark, tables_dir))


def run_checkout_repeat_assignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeat_assignments(read_checkout_trial(spark, tables_dir))


def run_checkout_stopping_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stopping_report(read_checkout_trial(spark, tables_dir))
