"""Win-back campaigns: the list of customers at risk, split into treatment and control, and what became of them."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from kpiforge.functions.expressions import seeded_hash
from kpiforge.operators.quality import standardize_values
from kpiforge.operators.stats import two_proportion_summary
from kpiforge.plans.storefront import (COUNTRY_FIXES, clean_purchases, is_sale, read_purchases, read_shoppers,
                                       rfm_metrics, rfm_scores, rfm_segments)
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.csv_files import read_csv, write_csv
from kpiforge.sources.tables import write_table

CAMPAIGN_LIST = StructType([
    StructField("customer_id", StringType()), StructField("country", StringType()),
    StructField("acquisition_channel", StringType()), StructField("recency", IntegerType()),
    StructField("frequency", LongType()), StructField("monetary", DoubleType()), StructField("campaign_group", StringType())])

HOLDOUT_START, HOLDOUT_DAYS = dt.date(2024, 10, 1), 90


class WinbackList(NamedTuple):
    customers: DataFrame   # the campaign list
    unknown: DataFrame     # customers at risk who are not in shoppers


def winback_list(segments: DataFrame, shoppers: DataFrame, seed: int = 42) -> WinbackList:
    """At Risk customers with their country, channel and campaign group.

    Half of them, chosen by a seeded hash of the customer_id alone, are the control group and get no campaign; whoever
    is in it stays there in every later list with that seed. Customers missing from ``shoppers`` cannot be written to
    and are kept apart.
    """
    at_risk = segments.where(F.col("segment") == "At Risk").select("customer_id", "recency", "frequency", "monetary")
    known = standardize_values(shoppers, "country", COUNTRY_FIXES).select("customer_id", "country", "acquisition_channel")
    group = F.when(seeded_hash("customer_id", "winback", seed) < 2 ** 31, "control").otherwise("treatment")
    customers = at_risk.join(known, "customer_id").withColumn("campaign_group", group)
    return WinbackList(customers.select(CAMPAIGN_LIST.fieldNames()), at_risk.join(known, "customer_id", "left_anti"))


def _segments(purchases: DataFrame) -> DataFrame:
    return materialize(rfm_segments(rfm_scores(materialize(rfm_metrics(clean_purchases(purchases).orders), "rfm_metrics"))),
                       "rfm_segments")


def winback_export(spark: SparkSession, tables_dir: str, out: str | None = None, seed: int = 42) -> DataFrame:
    """Write the campaign list as CSV below ``out`` and return it as read back from there.

    ``out/campaign_list`` takes the place of an earlier list; ``out/not_in_shoppers`` has the customers left out.
    """
    with stage_scope(spark, "winback_export"):
        out = out or run_folder(spark, "winback_export")
        listed = winback_list(_segments(read_purchases(spark, tables_dir)), read_shoppers(spark, tables_dir), seed)
        write_csv(listed.customers, f"{out}/campaign_list")
        write_table(listed.unknown, f"{out}/not_in_shoppers")
        return read_csv(spark, f"{out}/campaign_list", CAMPAIGN_LIST)


def winback_holdout(customers: DataFrame, purchases: DataFrame, start: dt.date = HOLDOUT_START,
                    days: int = HOLDOUT_DAYS) -> DataFrame:
    """(customer_id, campaign_group, reactivated): who ordered again within ``days`` of ``start``, returns aside."""
    again = purchases.where(is_sale() & F.col("order_date").between(F.lit(start), F.date_add(F.lit(start), days - 1)))
    buyers = again.select("customer_id").distinct().withColumn("__again", F.lit(1))
    return customers.join(buyers, "customer_id", "left").select(
        "customer_id", "campaign_group", F.coalesce("__again", F.lit(0)).alias("reactivated"))


def winback_readout(spark: SparkSession, tables_dir: str, out: str | None = None, start: dt.date = HOLDOUT_START,
                    days: int = HOLDOUT_DAYS, seed: int = 42) -> DataFrame:
    """Did the treatment group of a campaign that began on ``start`` order again more often than the control group?

    The list is made from what was known then: purchases ingested before ``start``.
    """
    with stage_scope(spark, "winback_readout"):
        out = out or run_folder(spark, "winback_readout")
        purchases = read_purchases(spark, tables_dir)
        before = purchases.where(F.col("ingested_at") < F.lit(start).cast("timestamp_ntz"))
        listed = winback_list(_segments(before), read_shoppers(spark, tables_dir), seed)
        write_table(winback_holdout(listed.customers, purchases, start, days), f"{out}/customers")
        test = two_proportion_summary(spark.read.parquet(f"{out}/customers"), "campaign_group", "reactivated").select(
            "n_control", "n_treatment", "p_control", "p_treatment", "lift", "ci_low", "ci_high", "z", "p_value", "significant")
        write_table(test.coalesce(1), f"{out}/test")
        return spark.read.parquet(f"{out}/test")


def run_winback_campaign_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winback_export(spark, tables_dir)


def run_winback_holdout_readout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return winback_readout(spark, tables_dir)
