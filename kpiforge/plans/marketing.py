"""Marketing jobs: campaign-day cleaning, funnel ratios, channel ROI and the top channels' revenue.

Input is the daily ``channel_spend`` export (one row per campaign and day).
Cleaning drops exact re-exports and fills missing spend with the channel's
median; channel figures are ratios of sums, never means of row ratios.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import weekday
from kpiforge.operators.joins import keep_members
from kpiforge.operators.quality import audit_table, dedupe_exact, fill_group_median, missing_profile
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.tables import read_table, write_table

SPEND_COLUMNS = ["date", "channel", "campaign_id", "spend", "impressions", "clicks", "conversions", "revenue"]
TOP_CHANNELS = 3


class CleanedSpend(NamedTuple):
    spend: DataFrame
    log: DataFrame


def read_channel_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "channel_spend")


def clean_channel_spend(raw: DataFrame, checkpoint: bool = True) -> CleanedSpend:
    """Drop exact re-exports, then fill NULL spend with the exact median spend of the channel."""
    deduped = dedupe_exact(raw)
    if checkpoint:
        deduped = materialize(deduped)
    cleaned = fill_group_median(deduped, "spend", ["channel"]).select(*SPEND_COLUMNS)
    counts = raw.agg(F.count(F.lit(1)).alias("raw")).crossJoin(deduped.agg(
        F.count(F.lit(1)).alias("kept"), F.count_if(F.col("spend").isNull()).alias("null_spend")))
    log = audit_table(raw.sparkSession, counts, [
        ("dedupe_exact", "raw", F.col("raw") - F.col("kept"), "kept"),
        ("fill_spend_channel_median", "kept", "null_spend", "kept"),
    ])
    return CleanedSpend(cleaned, log)


def funnel_ratios(spend: DataFrame) -> DataFrame:
    """Per row: click-through, conversion rate, acquisition cost and return on spend; NULL without a denominator."""
    def d(numerator: str, denominator: str):
        return F.try_divide(F.col(numerator).cast("double"), F.col(denominator).cast("double"))

    return spend.withColumns({"ctr": d("clicks", "impressions"), "cvr": d("conversions", "clicks"),
                              "cac": d("spend", "conversions"), "roas": d("revenue", "spend")})


def channel_summary(spend: DataFrame) -> DataFrame:
    """Per channel: totals, CAC and ROAS as ratios of sums, rank by ROAS and the break-even flag."""
    per = spend.groupBy("channel").agg(
        F.sum("spend").alias("total_spend"), F.sum("conversions").cast("long").alias("total_conversions"),
        F.sum("revenue").alias("total_revenue"))
    per = (per.withColumn("cac", F.try_divide(F.col("total_spend"), F.col("total_conversions").cast("double")))
           .withColumn("roas", F.try_divide(F.col("total_revenue"), F.col("total_spend"))))
    # One row per channel.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("roas").desc_nulls_last(), F.col("channel"))
    return (per.withColumn("roas_rank", F.row_number().over(order).cast("int"))
            .withColumn("break_even", F.coalesce(F.col("roas") >= 1, F.lit(False))))


def top_channel_daily_revenue(spend: DataFrame, summary: DataFrame, k: int = TOP_CHANNELS) -> DataFrame:
    """Daily revenue of the ``k`` channels ranked best by ROAS; days without rows are absent."""
    top = summary.where(F.col("roas_rank") <= k).select("channel")
    return keep_members(spend, top, "channel").groupBy("date", "channel").agg(F.sum("revenue").alias("revenue"))


def weekday_performance(spend: DataFrame) -> DataFrame:
    """Per channel, year and weekday (Monday is 0): totals, return on spend, revenue per day and share of the year."""
    per = spend.groupBy("channel", F.year("date").alias("year"), weekday("date").alias("weekday")).agg(
        F.countDistinct("date").alias("days"), F.coalesce(F.sum("spend"), F.lit(0.0)).alias("spend"),
        F.sum("conversions").cast("long").alias("conversions"), F.sum("revenue").alias("revenue"))
    year = F.sum("revenue").over(Window.partitionBy("channel", "year"))
    return per.withColumns({"roas": F.try_divide("revenue", "spend"), "revenue_per_day": F.col("revenue") / F.col("days"),
                            "revenue_share": F.try_divide(F.col("revenue"), year)})


def campaign_calendar_gaps(raw: DataFrame) -> DataFrame:
    """Days between each campaign's first and last reported day on which it has no row."""
    spans = raw.groupBy("campaign_id").agg(F.min("date").alias("__a"), F.max("date").alias("__b"),
                                           F.min("channel").alias("channel"))
    days = spans.select("campaign_id", "channel", F.explode(F.sequence("__a", "__b")).alias("date"))
    seen = raw.select("campaign_id", "date").distinct()
    return days.join(seen, ["campaign_id", "date"], "left_anti").select("campaign_id", "channel", "date")


def channel_roi_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole marketing job; writes the cleaning log, cleaned rows, summary and top-channel revenue."""
    with stage_scope(spark, "channel_roi_report"):
        out = out or run_folder(spark, "channel_roi_report")
        cleaned = clean_channel_spend(read_channel_spend(spark, tables_dir))
        write_table(cleaned.spend, f"{out}/channel_spend_clean")
        write_table(cleaned.log.coalesce(1), f"{out}/cleaning_log")
        spend = spark.read.parquet(f"{out}/channel_spend_clean")
        write_table(channel_summary(spend).coalesce(1), f"{out}/channel_summary")
        summary = spark.read.parquet(f"{out}/channel_summary")
        write_table(top_channel_daily_revenue(spend, summary), f"{out}/top_channel_daily_revenue")
        return summary


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_channel_spend(read_channel_spend(spark, tables_dir)).spend


def run_channel_spend_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the export; write it and the cleaning log; return the cleaned rows."""
    with stage_scope(spark, "channel_spend_cleaning"):
        out = run_folder(spark, "channel_spend_cleaning")
        cleaned = clean_channel_spend(read_channel_spend(spark, tables_dir))
        write_table(cleaned.spend, f"{out}/channel_spend_clean")
        write_table(cleaned.log.coalesce(1), f"{out}/cleaning_log")
        return spark.read.parquet(f"{out}/channel_spend_clean")


def run_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_summary(_cleaned(spark, tables_dir))


def run_channel_roi_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return channel_roi_report(spark, tables_dir)


def run_channel_funnel_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel_ratios(_cleaned(spark, tables_dir))


def run_top_channel_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    spend = materialize(_cleaned(spark, tables_dir))
    return top_channel_daily_revenue(spend, channel_summary(spend))


def run_channel_weekday_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekday_performance(_cleaned(spark, tables_dir))


def run_campaign_calendar_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return campaign_calendar_gaps(read_channel_spend(spark, tables_dir))


def run_channel_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(read_channel_spend(spark, tables_dir))
