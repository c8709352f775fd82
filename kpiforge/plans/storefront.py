"""Storefront jobs: order cleaning, revenue tables, RFM segmentation, cohort activity, KPIs.

Inputs are the raw ``purchases`` and ``shoppers`` tables. Every job starts
from :func:`clean_purchases`, whose steps and their order are part of the
result: copies are dropped before returns are set aside, the price fence is
measured after that, and the fill median after blanking.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.expressions import (label_by_rules, money_text, month_diff, month_start, net_revenue,
                                            percent_text)
from kpiforge.operators.joins import hot_keys, join_on, skew_safe_join
from kpiforge.operators.quality import (AUDIT_SCHEMA, audit_table, dedupe_exact, fill_group_median,
                                        fill_median, null_outliers, standardize_values)
from kpiforge.operators.quantiles import approx_quantiles, exact_quantiles
from kpiforge.operators.ranking import global_rank, quantile_bin
from kpiforge.operators.relational import arg_max
from kpiforge.session import materialize, run_folder, run_parallel, stage_scope
from kpiforge.sources.tables import read_table, write_table

# Known misspellings of shopper countries and their canonical names (whole, case-sensitive values).
COUNTRY_FIXES = {"united kingdom": "United Kingdom", "UK": "United Kingdom", "USA": "United States"}

OUTLIER_K = 3.0
PURCHASE_COLUMNS = ["order_id", "customer_id", "order_date", "product_category", "unit_price", "quantity",
                    "discount_pct", "ingested_at"]


class CleanedPurchases(NamedTuple):
    orders: DataFrame      # cleaned rows with revenue
    returns: DataFrame     # rows with negative quantity, set aside
    audit: DataFrame       # one row per cleaning step
    flagged: DataFrame     # cleaned rows with revenue and the per-row step flags
    early_counts: dict     # raw, dedup, returns, null_qty, null_cat


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "purchases")


def read_shoppers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shoppers")


def is_sale() -> Column:
    """The row is an order of a known category: neither a return nor without a quantity."""
    return (F.col("quantity") >= 0) & F.col("product_category").isNotNull()


def screened_purchases(purchases: DataFrame) -> DataFrame:
    """Steps 1-3: exact copies dropped, rows with NULL or negative quantity dropped, NULL category dropped."""
    return dedupe_exact(purchases).where(is_sale())


AUDIT_STEPS = ("dedupe_exact", "drop_returns", "drop_missing_quantity", "drop_missing_category",
               "null_price_outliers", "fill_discount", "fill_price")


def audit_rows(c: dict) -> list[tuple]:
    """The seven audit rows (step_no, step, rows_before, rows_affected, rows_after) from step counts."""
    after_returns = c["dedup"] - c["returns"]
    after_qty = after_returns - c["null_qty"]
    after_cat = after_qty - c["null_cat"]
    final = c["final"]
    spans = [(c["raw"], c["raw"] - c["dedup"], c["dedup"]), (c["dedup"], c["returns"], after_returns),
             (after_returns, c["null_qty"], after_qty), (after_qty, c["null_cat"], after_cat),
             (after_cat, c["outliers"], final), (final, c["null_disc"], final), (final, c["null_price"], final)]
    return [(i + 1, name, int(b), int(a), int(o)) for i, (name, (b, a, o)) in enumerate(zip(AUDIT_STEPS, spans))]


def clean_purchases(purchases: DataFrame, outlier_k: float = OUTLIER_K, checkpoint: bool = True) -> CleanedPurchases:
    """Raw purchases to cleaned orders with revenue, the returns set aside and the step audit.

    Steps: (1) drop exact copies; (2) set aside negative quantities as returns
    and drop NULL quantities; (3) drop NULL categories; (4) blank unit prices
    above the category's Q3 + k*IQR; (5) NULL discount becomes 0; (6) NULL price
    becomes the category's median after step 4; (7) revenue.

    The deduplicated rows are written once; one aggregate over them gives the
    early audit counts and the sizes that choose the quantile plans.
    """
    spark = purchases.sparkSession
    deduped = dedupe_exact(purchases)
    if checkpoint:
        deduped = materialize(deduped, "purchases_deduped")
    keep = is_sale()
    early = deduped.agg(
        F.count(F.lit(1)).alias("dedup"),
        F.count_if(F.col("quantity") < 0).alias("returns"),
        F.count_if(F.col("quantity").isNull()).alias("null_qty"),
        F.count_if((F.col("quantity") >= 0) & F.col("product_category").isNull()).alias("null_cat"),
        F.count_if(keep & F.col("unit_price").isNotNull()).alias("priced"),
        F.approx_count_distinct(F.when(keep, F.col("product_category"))).alias("categories")).first().asDict()
    early["raw"] = purchases.count()
    sizes = (int(early["priced"]), int(early["categories"]))

    returns = deduped.where(F.col("quantity") < 0)
    screened = deduped.where(keep)
    blanked = null_outliers(screened, "unit_price", ["product_category"], outlier_k, flag_col="__outlier",
                            sizes=sizes)
    flagged = (blanked
               .withColumn("__disc_null", F.col("discount_pct").isNull())
               .withColumn("__price_null", F.col("unit_price").isNull())
               .fillna({"discount_pct": 0.0}))
    filled = fill_group_median(flagged, "unit_price", ["product_category"], sizes=sizes)
    with_revenue = filled.withColumn("revenue", net_revenue("unit_price", "quantity", "discount_pct"))
    orders = with_revenue.select(*PURCHASE_COLUMNS, "revenue")

    early_row = spark.createDataFrame(
        [tuple(int(early[k]) for k in ("raw", "dedup", "returns", "null_qty", "null_cat"))],
        "raw long, dedup long, returns long, null_qty long, null_cat long")
    late = with_revenue.agg(
        F.count(F.lit(1)).alias("final"),
        F.count_if("__outlier").alias("outliers"),
        F.count_if("__disc_null").alias("null_disc"),
        F.count_if("__price_null").alias("null_price"))
    counts = (early_row.crossJoin(late)
              .withColumn("after_returns", F.col("dedup") - F.col("returns"))
              .withColumn("after_qty", F.col("after_returns") - F.col("null_qty"))
              .withColumn("after_cat", F.col("after_qty") - F.col("null_cat")))
    audit = audit_table(spark, counts, [
        ("dedupe_exact", "raw", F.col("raw") - F.col("dedup"), "dedup"),
        ("drop_returns", "dedup", "returns", "after_returns"),
        ("drop_missing_quantity", "after_returns", "null_qty", "after_qty"),
        ("drop_missing_category", "after_qty", "null_cat", "after_cat"),
        ("null_price_outliers", "after_cat", "outliers", "final"),
        ("fill_discount", "final", "null_disc", "final"),
        ("fill_price", "final", "null_price", "final"),
    ])
    return CleanedPurchases(orders, returns.select(*PURCHASE_COLUMNS), audit, with_revenue, early)


def write_cleaned_purchases(cleaned: CleanedPurchases, out: str) -> tuple[DataFrame, DataFrame]:
    """Write the cleaned orders, the returns and the audit below ``out``; return (orders, audit) as written.

    The late audit counts are observed while the cleaned table is written, so
    the audit costs no extra pass over the data.
    """
    spark = cleaned.orders.sparkSession
    observed = Observation("purchase_cleaning")
    rows = cleaned.flagged.observe(
        observed, F.count(F.lit(1)).alias("final"), F.count_if("__outlier").alias("outliers"),
        F.count_if("__disc_null").alias("null_disc"), F.count_if("__price_null").alias("null_price"))
    run_parallel(lambda: write_table(rows.select(*PURCHASE_COLUMNS, "revenue"), f"{out}/orders"),
                 lambda: write_table(cleaned.returns, f"{out}/returns"))
    counts = {**cleaned.early_counts, **{k: int(v) for k, v in observed.get.items()}}
    audit = spark.createDataFrame(audit_rows(counts), AUDIT_SCHEMA)
    write_table(audit.coalesce(1), f"{out}/audit")
    return spark.read.parquet(f"{out}/orders"), spark.read.parquet(f"{out}/audit")


def price_outlier_report(purchases: DataFrame, outlier_k: float = OUTLIER_K) -> DataFrame:
    """Per category: quartiles, upper fence, prices strictly above it and all rows, after steps 1-3."""
    # Prices repeat, so one row per category and price stands for all rows that have it.
    prices = materialize(screened_purchases(purchases).groupBy("product_category", "unit_price")
                         .agg(F.count(F.lit(1)).alias("rows")), "category_prices")
    q = exact_quantiles(prices, "unit_price", [0.25, 0.75], ["product_category"], names=["q1", "q3"], weight="rows")
    q = q.withColumn("fence", F.col("q3") + F.lit(outlier_k) * (F.col("q3") - F.col("q1")))
    counted = join_on(prices, q, ["product_category"], "left").groupBy("product_category").agg(
        F.first("q1").alias("q1"), F.first("q3").alias("q3"), F.first("fence").alias("fence"),
        F.sum(F.when(F.col("unit_price") > F.col("fence"), F.col("rows")).otherwise(0)).alias("flagged"),
        F.sum("rows").alias("rows"))
    return counted


def approx_category_price_quartiles(purchases: DataFrame, outlier_k: float = OUTLIER_K,
                                    relative_rank_error: float = 0.001) -> DataFrame:
    """Per category q1, median, q3 and fence from a mergeable quantile sketch (bounded memory per group)."""
    screened = screened_purchases(purchases)
    q = approx_quantiles(screened, "unit_price", [0.25, 0.5, 0.75], ["product_category"],
                         names=["q1", "median", "q3"], relative_rank_error=relative_rank_error)
    return q.withColumn("fence", F.col("q3") + F.lit(outlier_k) * (F.col("q3") - F.col("q1")))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue and distinct orders per calendar month of order date; months without orders are absent."""
    return orders.groupBy(month_start("order_date").alias("month")).agg(
        F.sum("revenue").alias("revenue"), F.count_distinct("order_id").alias("orders"))


# Sketch estimates up to this value are replaced by exact counts (sketches are exact only in expectation).
EXACT_BELOW = 1000


def approx_monthly_buyers(orders: DataFrame, relative_error: float = 0.01, exact_below: int = EXACT_BELOW) -> DataFrame:
    """Distinct buyers and orders per month: HyperLogLog++ sketches, exact where the count is small.

    Months whose sketch estimate could be at or below ``exact_below`` are
    recounted exactly over their own rows only, so large months keep the
    bounded-memory estimate while small counts are never approximated.
    """
    month = month_start("order_date").alias("month")
    approx = orders.groupBy(month).agg(
        F.approx_count_distinct("customer_id", relative_error).alias("__b"),
        F.approx_count_distinct("order_id", relative_error).alias("__o"))
    margin = 1.0 + 6.0 * relative_error
    small = approx.where((F.col("__b") <= F.lit(exact_below * margin)) | (F.col("__o") <= F.lit(exact_below * margin)))
    # One row per calendar month present: a small table.
    exact = (orders.select(month, "customer_id", "order_id")
             .join(F.broadcast(small.select("month")), "month", "left_semi")
             .groupBy("month").agg(F.count_distinct("customer_id").alias("__xb"),
                                   F.count_distinct("order_id").alias("__xo")))
    out = approx.join(exact, "month", "left")
    def pick(exact_col: str, approx_col: str):
        exact_value = F.col(exact_col)
        return F.when(exact_value.isNotNull() & (exact_value <= exact_below), exact_value).otherwise(F.col(approx_col))

    return out.select("month", pick("__xb", "__b").cast("long").alias("buyers"),
                      pick("__xo", "__o").cast("long").alias("orders"))


def category_revenue(orders: DataFrame) -> DataFrame:
    """Revenue per category, its rank (largest first, ties by name) and share of the total."""
    per = orders.groupBy("product_category").agg(F.sum("revenue").alias("revenue"))
    # One row per category: the windows below run over a table of a few rows.
    everything = Window.partitionBy(F.lit(0))
    ranked = per.withColumn("rank", F.row_number().over(
        everything.orderBy(F.col("revenue").desc(), F.col("product_category").asc())).cast("int"))
    return ranked.withColumn("share", F.try_divide(F.col("revenue"), F.sum("revenue").over(everything)))


def second_order_timing(orders: DataFrame) -> DataFrame:
    """Customers by the 30-day block, counted from their first order, in which they ordered again (NULL: never).

    An order_id counts once, on its earliest day, so corrected copies are no second order. What is kept per customer is
    at most one entry per calendar day.
    """
    dated = orders.groupBy("customer_id", "order_id").agg(F.min("order_date").alias("day"))
    days = dated.groupBy("customer_id", "day").agg(F.count("*").alias("n"))
    per = days.groupBy("customer_id").agg(F.min_by("n", "day").alias("n"), F.array_sort(F.collect_set("day")).alias("days"))
    gap = F.when(F.col("n") > 1, 0).otherwise(F.datediff(F.get("days", 1), F.get("days", 0)))
    blocks = per.groupBy(F.floor(gap / 30).cast("int").alias("block")).agg(F.count("*").alias("customers"))
    # One row per block.
    every = Window.partitionBy(F.lit(0))
    so_far = F.sum("customers").over(every.orderBy(F.col("block").asc_nulls_last()))
    total = F.sum("customers").over(every)
    return blocks.select("block", "customers", (F.col("customers") / total).alias("share"),
                         F.when(F.col("block").isNotNull(), so_far / total).alias("cumulative_share"))


def rfm_metrics(orders: DataFrame) -> DataFrame:
    """Per customer: days from the last order to the snapshot, distinct orders, total revenue.

    The snapshot is the day after the latest order in the table.
    """
    snapshot = orders.agg(F.date_add(F.max("order_date"), 1).alias("__snapshot"))
    per = orders.groupBy("customer_id").agg(
        F.max("order_date").alias("__last"),
        F.count_distinct("order_id").alias("frequency"),
        F.sum("revenue").alias("monetary"))
    return per.crossJoin(F.broadcast(snapshot)).select(
        "customer_id",
        F.datediff(F.col("__snapshot"), F.col("__last")).cast("int").alias("recency"),
        F.col("frequency").cast("long").alias("frequency"),
        "monetary")


def _edge_check(cols, label: str):
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    dup = None
    for a, b in pairs:
        c = F.coalesce(F.col(a) == F.col(b), F.lit(True))
        dup = c if dup is None else dup | c
    return F.when(dup, F.raise_error(F.lit(f"RFM {label} quartile edges are not distinct"))).otherwise(F.lit(True))


def rfm_scores(rfm: DataFrame, approximate: bool = False, relative_rank_error: float = 0.001,
               rows_per_bucket: int | None = None, allow_equal_edges: bool = False) -> DataFrame:
    """Quartile scores 1-4 for recency (reversed), frequency rank and monetary, and their sum.

    Edges are the 0/25/50/75/100% quantiles; a value's bin is 1 plus the number
    of inner edges it exceeds. Frequency is scored by its unique rank ordered by
    (frequency, customer_id). Repeated edges fail the job, unless
    ``allow_equal_edges`` is set (repeated edges then leave bins empty) or
    ``approximate`` is set, which takes recency and monetary edges from a
    quantile sketch instead.
    """
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    names = [f"e{i}" for i in range(5)]
    stacked = rfm.select(F.explode(F.array(
        F.struct(F.lit("r").alias("__name"), F.col("recency").cast("double").alias("__value")),
        F.struct(F.lit("m").alias("__name"), F.col("monetary").cast("double").alias("__value")),
    )).alias("__s")).select("__s.*")
    if approximate:
        q = approx_quantiles(stacked, "__value", probs, ["__name"], names, relative_rank_error)
    else:
        q = exact_quantiles(stacked, "__value", probs, ["__name"], names)
    edges = q.agg(*[F.max(F.when(F.col("__name") == v, F.col(e))).alias(f"{v}_{e}")
                    for v in ("r", "m") for e in names])
    n = rfm.agg(F.count(F.lit(1)).cast("double").alias("__n"))
    edges = edges.crossJoin(n)
    for i in range(5):
        edges = edges.withColumn(f"f_e{i}", F.lit(1.0) + (F.col("__n") - 1) * F.lit(probs[i]))
    if not (approximate or allow_equal_edges):
        edges = edges.withColumn("__ok", _edge_check([f"r_{e}" for e in names], "recency")
                                 & _edge_check([f"m_{e}" for e in names], "monetary")
                                 & _edge_check([f"f_{e}" for e in names], "frequency rank"))
    else:
        edges = edges.withColumn("__ok", F.lit(True))

    ranked = global_rank(rfm, ["frequency", "customer_id"], "__rank", rows_per_bucket=rows_per_bucket)
    scored = ranked.crossJoin(F.broadcast(edges)).where(F.col("__ok"))
    scored = scored.select(
        "customer_id", "recency", "frequency", "monetary",
        (F.lit(5) - quantile_bin("recency", "r_e1", "r_e2", "r_e3")).cast("int").alias("r_score"),
        quantile_bin("__rank", "f_e1", "f_e2", "f_e3").alias("f_score"),
        quantile_bin("monetary", "m_e1", "m_e2", "m_e3").alias("m_score"))
    return scored.withColumn("rfm_score", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))


def rfm_segments(scores: DataFrame) -> DataFrame:
    """Segment per customer from its scores, first matching rule wins."""
    r, f, total = F.col("r_score"), F.col("f_score"), F.col("rfm_score")
    segment = label_by_rules([
        (total >= 10, "Champions"),
        (total >= 8, "Loyal Customers"),
        ((r <= 2) & (f >= 3), "At Risk"),
        ((r <= 2) & (f <= 2), "Lost / Churned"),
    ], "Potential Loyalist")
    return scores.withColumn("segment", segment)


def segment_summary(segments: DataFrame) -> DataFrame:
    """Customers, mean and total monetary per segment, ranked by total (ties by name)."""
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("monetary").alias("avg_monetary"),
        F.sum("monetary").alias("total_monetary"))
    # At most five rows.
    order = Window.partitionBy(F.lit(0)).orderBy(F.col("total_monetary").desc(), F.col("segment").asc())
    return per.withColumn("revenue_rank", F.row_number().over(order).cast("int"))


def segment_report_display(summary: DataFrame) -> DataFrame:
    """Segment summary as report text: counts with separators, pounds, and each segment's customer share."""
    share = F.col("customers") / F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return summary.select(
        "segment",
        F.format_number(F.col("customers"), 0).alias("customers_text"),
        money_text("total_monetary", "£", 0).alias("total_text"),
        money_text("avg_monetary", "£", 2).alias("avg_text"),
        percent_text(share, 1).alias("share_text"))


def standardize_shoppers(shoppers: DataFrame) -> DataFrame:
    """Canonical country names for known misspellings; NULL ages filled with the exact median age."""
    fixed = standardize_values(shoppers, "country", COUNTRY_FIXES)
    return fill_median(fixed, ["age"]).select(*shoppers.columns)


def _cohort_cells(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    # Distinct (buyer, month) first: repeat orders, and a single account holding a
    # large share of all rows, collapse map-side before the join to shoppers.
    buyer_months = orders.select("customer_id", month_start("order_date").alias("__order_month")).distinct()
    # Two columns of millions of shoppers are a small file but a large hash table, so the join is never a broadcast.
    joined = buyer_months.join(shoppers.select("customer_id", "signup_date").hint("merge"), "customer_id")
    return joined.select(
        "customer_id",
        month_start("signup_date").alias("cohort_month"),
        month_diff("signup_date", "__order_month").cast("int").alias("month_offset"))


def activity_retention(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct buyers per (signup cohort, month offset) over the cohort's buyers at the table's smallest offset."""
    cells = _cohort_cells(orders, shoppers)
    buyers = cells.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    base_offset = buyers.agg(F.min("month_offset").alias("__base"))
    base = (buyers.crossJoin(F.broadcast(base_offset))
            .where(F.col("month_offset") == F.col("__base"))
            .select("cohort_month", F.col("buyers").alias("__base_buyers")))
    out = buyers.join(base, "cohort_month", "left")
    return out.select("cohort_month", "month_offset", "buyers",
                      F.try_divide(F.col("buyers").cast("double"), F.col("__base_buyers").cast("double"))
                      .alias("retention"))


def activity_retention_by_cohort_size(orders: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Distinct buyers per (signup cohort, month offset) over all shoppers who signed up in that month."""
    cells = _cohort_cells(orders, shoppers)
    buyers = cells.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers"))
    sizes = shoppers.groupBy(month_start("signup_date").alias("cohort_month")).agg(
        F.count(F.lit(1)).alias("cohort_size"))
    out = buyers.join(sizes, "cohort_month", "left")
    return out.select("cohort_month", "month_offset", "buyers", "cohort_size",
                      F.try_divide(F.col("buyers").cast("double"), F.col("cohort_size").cast("double"))
                      .alias("retention"))


def sales_kpis(orders: DataFrame, segments: DataFrame) -> DataFrame:
    """One row: revenue, distinct orders, average order value, top category, Champions share, At Risk size and value."""
    totals = orders.agg(F.sum("revenue").alias("total_revenue"),
                        F.count_distinct("order_id").alias("total_orders"))
    per_cat = orders.groupBy("product_category").agg(F.sum("revenue").alias("__rev"))
    top = arg_max(per_cat, "product_category", "__rev", out="top_category")
    seg = segments.agg(
        F.try_divide(F.count_if(F.col("segment") == "Champions").cast("double"),
                     F.count(F.lit(1)).cast("double")).alias("champions_share"),
        F.count_if(F.col("segment") == "At Risk").alias("at_risk_customers"),
        F.coalesce(F.sum(F.when(F.col("segment") == "At Risk", F.col("monetary"))), F.lit(0.0))
        .alias("at_risk_value"))
    row = totals.crossJoin(top).crossJoin(seg)
    return row.select(
        "total_revenue", F.col("total_orders").cast("long").alias("total_orders"),
        F.try_divide(F.col("total_revenue"), F.col("total_orders").cast("double")).alias("avg_order_value"),
        "top_category", "champions_share", F.col("at_risk_customers").cast("long").alias("at_risk_customers"),
        "at_risk_value")


def sales_cube(orders: DataFrame, shoppers_std: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Revenue, distinct orders and distinct buyers by (month, category, standardized country).

    Unknown customers keep their rows with a NULL country. Lines are first
    summed per (month, category, customer, order), so repeated order lines
    shrink before the join, and a customer holding a large share of the
    orders joins through a broadcast of its own row.
    """
    lines = orders.groupBy(month_start("order_date").alias("month"), "product_category", "customer_id",
                           "order_id").agg(F.sum("revenue").alias("__rev"))
    joined = skew_safe_join(lines, shoppers_std.select("customer_id", "country"), "customer_id", "left",
                            hot=hot_customers)
    return joined.groupBy("month", "product_category", "country").agg(
        F.sum("__rev").alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"))


def channel_revenue(orders: DataFrame, shoppers_std: DataFrame, hot_customers: list | None = None) -> DataFrame:
    """Cleaned revenue, distinct orders and buyers by the shopper's acquisition channel and standardized country.

    Orders of customers missing from shoppers drop out (inner join); order
    lines are first summed per (customer, order), so repeated lines shrink
    before the join.
    """
    per_customer = orders.groupBy("customer_id", "order_id").agg(F.sum("revenue").alias("__rev"))
    joined = skew_safe_join(per_customer, shoppers_std.select("customer_id", "acquisition_channel", "country"),
                            "customer_id", hot=hot_customers)
    return joined.groupBy("acquisition_channel", "country").agg(
        F.sum("__rev").alias("revenue"), F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("buyers"))


def purchase_returns(purchases: DataFrame) -> DataFrame:
    """Rows with negative quantity after exact copies are dropped."""
    return dedupe_exact(purchases).where(F.col("quantity") < 0).select(*PURCHASE_COLUMNS)


def orphan_purchases(purchases: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Purchase customer_ids absent from shoppers: raw rows, first and last order date."""
    per = purchases.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"))
    return per.join(shoppers.select("customer_id"), "customer_id", "left_anti")


# ---------------------------------------------------------------------------
# Jobs over the stored tables, one per published result.


def run_storefront_order_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean purchases; write the cleaned table, the returns and the audit; return the cleaned table."""
    with stage_scope(spark, "storefront_order_cleaning"):
        out = run_folder(spark, "storefront_order_cleaning")
        orders, _ = write_cleaned_purchases(clean_purchases(read_purchases(spark, tables_dir)), out)
        return orders


def run_order_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    with stage_scope(spark, "order_quality_audit"):
        out = run_folder(spark, "order_quality_audit")
        # Only the audit is published: its late counts come from one aggregate, no cleaned table is written.
        write_table(clean_purchases(read_purchases(spark, tables_dir)).audit.coalesce(1), f"{out}/audit")
        return spark.read.parquet(f"{out}/audit")


def run_purchase_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "purchase_returns")
    write_table(purchase_returns(read_purchases(spark, tables_dir)), f"{out}/returns")
    return spark.read.parquet(f"{out}/returns")


def run_price_outlier_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outlier_report(read_purchases(spark, tables_dir))


def run_approx_category_price_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_category_price_quartiles(read_purchases(spark, tables_dir))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_purchases(read_purchases(spark, tables_dir)).orders


def run_second_order_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return second_order_timing(_cleaned(spark, tables_dir))


def run_approx_monthly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_monthly_buyers(_cleaned(spark, tables_dir))


def run_rfm_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_metrics(_cleaned(spark, tables_dir))


def run_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores(materialize(rfm_metrics(_cleaned(spark, tables_dir))))


def run_approx_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rfm_scores(materialize(rfm_metrics(_cleaned(spark, tables_dir))), approximate=True)


def run_rfm_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and segment every ordering customer; write and return the per-customer table."""
    with stage_scope(spark, "rfm_segments"):
        out = run_folder(spark, "rfm_segments")
        segments = rfm_segments(rfm_scores(materialize(rfm_metrics(_cleaned(spark, tables_dir)))))
        write_table(segments, f"{out}/segments")
        return spark.read.parquet(f"{out}/segments")


def run_activity_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    with stage_scope(spark, "activity_retention"):
        out = run_folder(spark, "activity_retention")
        matrix = activity_retention(_cleaned(spark, tables_dir), read_shoppers(spark, tables_dir))
        write_table(matrix, f"{out}/cohorts")
        return spark.read.parquet(f"{out}/cohorts")


def run_activity_retention_by_cohort_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_retention_by_cohort_size(_cleaned(spark, tables_dir), read_shoppers(spark, tables_dir))


def run_shopper_standardization(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "shopper_standardization")
    write_table(standardize_shoppers(read_shoppers(spark, tables_dir)), f"{out}/shoppers")
    return spark.read.parquet(f"{out}/shoppers")


def run_storefront_sales_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cube of cleaned sales; customers are measured for hotness on the raw purchases (one cheap scan)."""
    purchases = read_purchases(spark, tables_dir)
    return sales_cube(clean_purchases(purchases).orders, standardize_shoppers(read_shoppers(spark, tables_dir)),
                      hot_customers=hot_keys(purchases, "customer_id"))


def run_storefront_channel_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    purchases = read_purchases(spark, tables_dir)
    return channel_revenue(clean_purchases(purchases).orders, standardize_shoppers(read_shoppers(spark, tables_dir)),
                           hot_customers=hot_keys(purchases, "customer_id"))


def orphan_audit(purchases: DataFrame, orphans: DataFrame) -> DataFrame:
    """Audit row for the join to shoppers: purchase rows before, rows with no shopper, rows that find one."""
    counts = purchases.agg(F.count(F.lit(1)).alias("raw")).crossJoin(
        orphans.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("orphans")))
    return audit_table(purchases.sparkSession, counts, [
        ("orphan_customer_rows", "raw", "orphans", F.col("raw") - F.col("orphans"))])


def run_orphan_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List purchase customers missing from shoppers; write the list and its audit row; return the list."""
    out = run_folder(spark, "orphan_purchases")
    purchases = read_purchases(spark, tables_dir)
    write_table(orphan_purchases(purchases, read_shoppers(spark, tables_dir)), f"{out}/orphans")
    orphans = spark.read.parquet(f"{out}/orphans")
    write_table(orphan_audit(purchases, orphans).coalesce(1), f"{out}/audit")
    return orphans


class StorefrontReport(NamedTuple):
    folder: str
    segment_summary: DataFrame


def storefront_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> StorefrontReport:
    """The whole storefront job: every table it publishes is written below ``out``.

    Writes the standardized shoppers, cleaning audit, cleaned orders, returns,
    orphan purchases and their audit row, per-customer RFM table, segment summary, monthly and
    category revenue, activity cohort matrix and the KPI row. Later steps read
    the written tables, so each stage runs once; independent tables are
    written as concurrent jobs.
    """
    with stage_scope(spark, "storefront_report"):
        out = out or run_folder(spark, "storefront_report")
        shoppers = read_shoppers(spark, tables_dir)
        purchases = read_purchases(spark, tables_dir)

        def shoppers_step():
            write_table(standardize_shoppers(shoppers), f"{out}/shoppers_standardized")

        def orders_step():
            write_cleaned_purchases(clean_purchases(purchases), out)

        def orphans_step():
            write_table(orphan_purchases(purchases, shoppers), f"{out}/orphan_purchases")
            orphans = spark.read.parquet(f"{out}/orphan_purchases")
            write_table(orphan_audit(purchases, orphans).coalesce(1), f"{out}/orphan_audit")

        run_parallel(shoppers_step, orders_step, orphans_step)
        shoppers_std = spark.read.parquet(f"{out}/shoppers_standardized")
        orders = spark.read.parquet(f"{out}/orders")

        def segments_step():
            write_table(rfm_segments(rfm_scores(materialize(rfm_metrics(orders), "rfm_metrics"))), f"{out}/rfm_segments")
            segments = spark.read.parquet(f"{out}/rfm_segments")
            run_parallel(lambda: write_table(segment_summary(segments).coalesce(1), f"{out}/segment_summary"),
                         lambda: write_table(sales_kpis(orders, segments).coalesce(1), f"{out}/sales_kpis"))

        run_parallel(segments_step,
                     lambda: write_table(monthly_revenue(orders), f"{out}/monthly_revenue"),
                     lambda: write_table(category_revenue(orders), f"{out}/category_revenue"),
                     lambda: write_table(activity_retention(orders, shoppers_std), f"{out}/activity_retention"))
        return StorefrontReport(out, spark.read.parquet(f"{out}/segment_summary"))


def run_storefront_segment_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return storefront_report(spark, tables_dir).segment_summary


def run_sales_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    with stage_scope(spark, "sales_kpis"):
        out = run_folder(spark, "sales_kpis")
        orders = materialize(_cleaned(spark, tables_dir), "orders_clean")
        segments = rfm_segments(rfm_scores(materialize(rfm_metrics(orders), "rfm_metrics")))
        write_table(sales_kpis(orders, segments).coalesce(1), f"{out}/kpis")
        return spark.read.parquet(f"{out}/kpis")


def run_segment_report_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = _cleaned(spark, tables_dir)
    summary = segment_summary(rfm_segments(rfm_scores(materialize(rfm_metrics(orders)))))
    return segment_report_display(summary)
