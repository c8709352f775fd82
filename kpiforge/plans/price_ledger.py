"""Sales by month, category and price: a small table from which fences, medians and revenue follow.

Prices repeat, so however many orders there are, the ledger has one row per month, category and price. Ledgers of
separate sets of orders merge by adding them up, which lets a stream keep revenue current without reading its history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import month_start
from kpiforge.operators.joins import join_on
from kpiforge.operators.quality import dedupe_exact
from kpiforge.operators.quantiles import exact_quantiles
from kpiforge.plans.storefront import OUTLIER_K, is_sale, read_purchases
from kpiforge.session import materialize

KEYS = ["month", "product_category", "unit_price"]
#: Sums are kept as decimals, so that they do not depend on their order.
EXACT = "decimal(38,12)"


def price_ledger(purchases: DataFrame) -> DataFrame:
    """(month, product_category, unit_price, rows, units) of distinct purchase rows; returns are left out.

    ``units`` is the quantity sold, each unit counting for the part of its price that was paid after the discount.
    """
    units = F.col("quantity") * (1 - F.coalesce("discount_pct", F.lit(0.0)))
    return purchases.where(is_sale()).groupBy(month_start("order_date").alias("month"), "product_category", "unit_price").agg(
        F.count("*").alias("rows"), F.sum(units.cast("decimal(28,12)")).cast(EXACT).alias("units"))


def merge_ledgers(*ledgers: DataFrame) -> DataFrame:
    """The ledger of all orders together."""
    both = ledgers[0]
    for ledger in ledgers[1:]:
        both = both.unionByName(ledger)
    return both.groupBy(*KEYS).agg(F.sum("rows").alias("rows"), F.sum("units").cast(EXACT).alias("units"))


def price_rules(ledger: DataFrame, outlier_k: float = OUTLIER_K) -> DataFrame:
    """(product_category, fence, median): the highest plausible price, and the median of the prices up to it."""
    prices = materialize(ledger.groupBy("product_category", "unit_price").agg(F.sum("rows").alias("rows")), "category_prices")
    by = ["product_category"]
    quartiles = exact_quantiles(prices, "unit_price", [0.25, 0.75], by, names=["q1", "q3"], weight="rows")
    fences = quartiles.select(*by, (F.col("q3") + outlier_k * (F.col("q3") - F.col("q1"))).alias("fence"))
    plausible = join_on(prices, fences, by).where("unit_price <= fence")
    return join_on(fences, exact_quantiles(plausible, "unit_price", [0.5], by, names=["median"], weight="rows"), by, "left")


def with_cleaned_price(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``price``: the unit price, or the category's median where it is missing or above the fence."""
    ruled = join_on(rows, rules, ["product_category"], "left")
    price = F.when(F.col("unit_price") <= F.col("fence"), F.col("unit_price")).otherwise(F.col("median"))
    return ruled.withColumn("price", price).drop("fence", "median")


def ledger_revenue(ledger: DataFrame, by: str) -> DataFrame:
    """Cleaned revenue per ``by``, a column of the ledger."""
    line = (F.col("price") * F.col("units").cast("double")).cast(EXACT)
    return with_cleaned_price(ledger, price_rules(ledger)).groupBy(by).agg(F.sum(line).cast("double").alias("revenue"))


def _ledger(purchases: DataFrame) -> DataFrame:
    return materialize(price_ledger(dedupe_exact(purchases)), "price_ledger")


def run_monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and distinct orders per calendar month of order date; months without orders are absent."""
    purchases = read_purchases(spark, tables_dir)
    orders = purchases.where(is_sale()).groupBy(month_start("order_date").alias("month")).agg(
        F.count_distinct("order_id").alias("orders"))
    return ledger_revenue(_ledger(purchases), "month").join(orders, "month")


def run_category_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per category, its rank (largest first, ties by name) and its share of the total."""
    revenue = ledger_revenue(_ledger(read_purchases(spark, tables_dir)), "product_category")
    # One row per category.
    every = Window.partitionBy(F.lit(0))
    rank = F.row_number().over(every.orderBy(F.desc("revenue"), "product_category"))
    return revenue.select("product_category", "revenue", rank.alias("rank"),
                          F.try_divide("revenue", F.sum("revenue").over(every)).alias("share"))
