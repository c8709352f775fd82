"""Declared schemas of the operational tables the jobs read.

Jobs read with these schemas instead of inferring types, so a drifted file
fails loudly at the scan instead of silently changing a column's type.
"""

from pyspark.sql.types import (BooleanType, DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SHOPPERS = _schema(
    ("customer_id", StringType()), ("signup_date", DateType()), ("country", StringType()),
    ("age", DoubleType()), ("acquisition_channel", StringType()))

PURCHASES = _schema(
    ("order_id", StringType()), ("customer_id", StringType()), ("order_date", DateType()),
    ("product_category", StringType()), ("unit_price", DoubleType()), ("quantity", IntegerType()),
    ("discount_pct", DoubleType()), ("ingested_at", TimestampNTZType()))

CHANNEL_SPEND = _schema(
    ("date", DateType()), ("channel", StringType()), ("campaign_id", LongType()), ("spend", DoubleType()),
    ("impressions", LongType()), ("clicks", LongType()), ("conversions", LongType()),
    ("revenue", DoubleType()))

CHECKOUT_TRIAL = _schema(
    ("user_id", StringType()), ("arm", StringType()), ("converted", IntegerType()), ("device", StringType()),
    ("session_duration_sec", DoubleType()), ("assigned_at", TimestampNTZType()))

EMPLOYEES = _schema(
    ("employee_id", StringType()), ("age", IntegerType()), ("department", StringType()),
    ("job_level", IntegerType()), ("monthly_income", DoubleType()), ("years_at_company", IntegerType()),
    ("years_since_last_promotion", IntegerType()), ("distance_from_home_km", DoubleType()),
    ("overtime", StringType()), ("job_satisfaction", DoubleType()), ("work_life_balance", IntegerType()),
    ("environment_satisfaction", IntegerType()), ("performance_rating", IntegerType()),
    ("training_times_last_year", IntegerType()), ("attrition", StringType()))

PLAN_SUBSCRIPTIONS = _schema(
    ("customer_id", StringType()), ("signup_date", DateType()), ("plan", StringType()),
    ("acquisition_channel", StringType()), ("mrr", DoubleType()), ("avg_logins_per_month", DoubleType()),
    ("support_tickets_opened", IntegerType()), ("nps_score", DoubleType()), ("churn_date", DateType()),
    ("is_churned", BooleanType()))

MRR_HISTORY = _schema(
    ("customer_id", StringType()), ("month", DateType()), ("mrr", DoubleType()), ("revision", IntegerType()))

SCHEMAS = {
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "channel_spend": CHANNEL_SPEND,
    "checkout_trial": CHECKOUT_TRIAL,
    "employees": EMPLOYEES,
    "plan_subscriptions": PLAN_SUBSCRIPTIONS,
    "mrr_history": MRR_HISTORY,
}
