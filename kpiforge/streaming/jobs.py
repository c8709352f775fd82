"""Streaming jobs over a folder that receives arriving parquet files.

Every job reads the folder as a stream with the table's declared schema,
keeps its progress in ``checkpoint_dir`` and runs with an available-now
trigger: it processes what has arrived and stops. Running it again with the
same checkpoint resumes after the last committed micro-batch, which is how a
stopped job is restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructField, StructType

from kpiforge.functions.expressions import month_start, net_revenue
from kpiforge.plans.orders import merge_latest
from kpiforge.plans.price_ledger import (EXACT, ledger_revenue, merge_ledgers, price_ledger, price_rules,
                                         with_cleaned_price)
from kpiforge.plans.storefront import is_sale, rfm_scores, rfm_segments
from kpiforge.session import materialize
from kpiforge.sources.schemas import CHANNEL_SPEND, CHECKOUT_TRIAL, PURCHASES
from kpiforge.streaming.sinks import newest_batch, read_batch, read_newest, write_batch

# The partitions of the landing table.
LANDED = StructType([StructField("batch_id", IntegerType()), StructField("ingested_on", DateType())])

# Files per micro-batch: arrival order is kept one file at a time.
FILES_PER_TRIGGER = 1

_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"


def prefer_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state (deduplication keys, running aggregates) in RocksDB on local disk.

    Only when the session still uses the default in-memory provider; the
    choice is recorded in each query's checkpoint, so restarts keep it.
    """
    if spark.conf.get(_STATE_PROVIDER, _IN_MEMORY) == _IN_MEMORY:
        spark.conf.set(_STATE_PROVIDER, _ROCKSDB)


def read_arrivals(spark: SparkSession, source_dir: str, schema, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(source_dir))


def _run(writer, checkpoint_dir: str) -> None:
    query = writer.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _land(batch: DataFrame, landing_dir: str, batch_id: int) -> DataFrame:
    """Write the rows of ``batch`` that have not landed before; return them as written.

    Identical rows carry the same ``ingested_at``, so the batch is compared only with the landed rows of the days it
    contains. Each batch has its own folder, partitioned by day: a batch that is repeated after a failure replaces its
    own output.
    """
    spark = batch.sparkSession
    rows = batch.dropDuplicates().withColumn("ingested_on", F.to_date("ingested_at"))
    if newest_batch(spark, landing_dir, below=batch_id) is not None:
        days = [r.ingested_on for r in rows.select("ingested_on").distinct().collect()]
        # With a declared schema, batches without rows are no obstacle.
        landed = spark.read.schema(StructType([*PURCHASES, *LANDED])).parquet(landing_dir)
        landed = landed.where((F.col("batch_id") < batch_id) & F.col("ingested_on").isin(days))
        same = [rows[c].eqNullSafe(landed[c]) for c in PURCHASES.fieldNames()]
        rows = rows.join(landed, same, "left_anti")
    write_batch(rows, landing_dir, batch_id, ("ingested_on",))
    return read_batch(spark, landing_dir, batch_id, PURCHASES).select(*PURCHASES.fieldNames())


def ingest_purchases(spark: SparkSession, source_dir: str, landing_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Append arriving purchases to a landing table, one row per group of identical rows, however late they arrive.

    Read the table with ``read_all_batches``.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        _land(batch, landing_dir, batch_id)

    _run(read_arrivals(spark, source_dir, PURCHASES, files_per_trigger).writeStream.foreachBatch(land), checkpoint_dir)


def channel_daily_totals(spark: SparkSession, source_dir: str, totals_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Keep per (date, channel) totals over distinct arriving campaign-day rows.

    Re-exported copies may arrive at any time, so every distinct row stays in
    the deduplication state; the totals table is rewritten per micro-batch.
    """
    prefer_rocksdb_state(spark)
    rows = read_arrivals(spark, source_dir, CHANNEL_SPEND, files_per_trigger).dropDuplicates()
    totals = rows.groupBy("date", "channel").agg(
        F.sum(F.coalesce(F.col("spend"), F.lit(0.0))).alias("spend"),
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks"),
        F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue"),
        F.count(F.lit(1)).alias("rows"))
    _run(totals.writeStream.outputMode("complete")
         .foreachBatch(lambda df, batch_id: write_batch(df, totals_dir, batch_id)), checkpoint_dir)


def arm_day_counts(spark: SparkSession, source_dir: str, counts_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Per (arm, day) assignments and conversions with running totals per arm, as rows arrive."""
    prefer_rocksdb_state(spark)
    rows = read_arrivals(spark, source_dir, CHECKOUT_TRIAL, files_per_trigger)
    counts = rows.groupBy("arm", F.to_date("assigned_at").alias("day")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("converted").cast("long").alias("conversions"))

    def publish(df: DataFrame, batch_id: int) -> None:
        # The complete result holds one row per (arm, day): a small table.
        upto = Window.partitionBy("arm").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        write_batch(df.withColumn("cum_users", F.sum("users").over(upto))
                    .withColumn("cum_conversions", F.sum("conversions").over(upto)), counts_dir, batch_id)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish), checkpoint_dir)


def _update_ledger(fresh: DataFrame, ledger_dir: str, batch_id: int) -> DataFrame:
    """Add new rows to the price ledger of the batch before and write it as that of this batch."""
    spark = fresh.sparkSession
    own, before = price_ledger(fresh), newest_batch(spark, ledger_dir, below=batch_id)
    write_batch(own if before is None else merge_ledgers(read_batch(spark, ledger_dir, before, own.schema), own),
                ledger_dir, batch_id)
    return read_batch(spark, ledger_dir, batch_id, own.schema)


def _new_orders(fresh: DataFrame, keys: list[str], orders_dir: str, batch_id: int) -> DataFrame:
    """(month, *keys) of sales that no earlier batch had in that month; written, partitioned by month.

    Corrected copies of an order arrive later under the same order_id. Only the months of this batch are compared.
    """
    spark = fresh.sparkSession
    own = fresh.where(is_sale()).select(month_start("order_date").alias("month"), *keys).distinct()
    schema = own.schema
    if newest_batch(spark, orders_dir, below=batch_id) is not None:
        months = [r.month for r in own.select("month").distinct().collect()]
        known = spark.read.schema(StructType([*schema, LANDED["batch_id"]])).parquet(orders_dir)
        known = known.where((F.col("batch_id") < batch_id) & F.col("month").isin(months))
        own = own.join(known, ["month", *keys], "left_anti")
    write_batch(own, orders_dir, batch_id, ("month",))
    return read_batch(spark, orders_dir, batch_id, schema).select(*schema.fieldNames())


def live_monthly_revenue(spark: SparkSession, source_dir: str, landing_dir: str, monthly_dir: str,
                         checkpoint_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Monthly cleaned revenue, kept current as purchases arrive, late rows included.

    Price fences and medians change with every batch, and with them the revenue of old orders. They all follow from the
    price ledger (``monthly_dir`` + "_ledger"), to which each batch adds its new rows; the history is not read again. The
    months' order_ids are kept in ``monthly_dir`` + "_orders". At any time the newest monthly table equals the batch job
    over all rows so far.
    """
    rows = read_arrivals(spark, source_dir, PURCHASES, files_per_trigger)

    def publish(df: DataFrame, batch_id: int) -> None:
        fresh = _land(df, landing_dir, batch_id)
        revenue = ledger_revenue(_update_ledger(fresh, f"{monthly_dir}_ledger", batch_id), "month")
        counts = _new_orders(fresh, ["order_id"], f"{monthly_dir}_orders", batch_id).groupBy("month").agg(
            F.count("*").alias("orders"))
        before = newest_batch(spark, monthly_dir, below=batch_id)
        if before is not None:
            counts = counts.unionByName(read_batch(spark, monthly_dir, before).select("month", "orders"))
        orders = counts.groupBy("month").agg(F.sum("orders").alias("orders"))
        write_batch(revenue.join(orders, "month").select("month", "revenue", "orders"), monthly_dir, batch_id)

    _run(rows.writeStream.foreachBatch(publish), checkpoint_dir)


def segment_migration(spark: SparkSession, source_dir: str, landing_dir: str, snapshot_dir: str,
                      changes_dir: str, checkpoint_dir: str,
                     files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Follow every customer's RFM segment as orders arrive and record each change of segment.

    Each customer's last order date, number of orders and revenue are kept up to date from the new rows of a batch alone;
    rows are valued by the price fences and medians of their arrival. Changes of batch n land in ``changes_dir/batch_id=n``
    as (customer_id, previous_segment, segment); a customer's first segment is a change from NULL. Quartile edges may
    repeat while few customers have ordered, so repeated edges leave bins empty here instead of failing the stream.
    ``snapshot_dir`` has the totals and segment of every customer after each batch; the price ledger and the orders
    counted so far are beside it.
    """
    rows = read_arrivals(spark, source_dir, PURCHASES, files_per_trigger)

    def publish(df: DataFrame, batch_id: int) -> None:
        fresh = _land(df, landing_dir, batch_id)
        rules = price_rules(_update_ledger(fresh, f"{snapshot_dir}_ledger", batch_id))
        line = net_revenue("price", "quantity", F.coalesce("discount_pct", F.lit(0.0))).cast(EXACT)
        spent = with_cleaned_price(fresh.where(is_sale()), rules).groupBy("customer_id").agg(
            F.max("order_date").alias("last_order"), F.sum(line).alias("spent"), F.lit(0).cast("long").alias("orders"))
        placed = _new_orders(fresh, ["customer_id", "order_id"], f"{snapshot_dir}_orders", batch_id)
        counted = placed.groupBy("customer_id").agg(F.count("*").alias("orders"))
        totals = spent.unionByName(counted, allowMissingColumns=True)
        before = newest_batch(spark, snapshot_dir, below=batch_id)
        previous = None if before is None else read_batch(spark, snapshot_dir, before)
        if previous is not None:
            totals = totals.unionByName(previous.select("customer_id", "last_order", "spent", "orders"))
        totals = totals.groupBy("customer_id").agg(F.max("last_order").alias("last_order"), F.sum("spent").cast(EXACT).alias("spent"),
                                                   F.sum("orders").alias("orders"))
        totals = materialize(totals, "customer_totals")
        latest = totals.agg(F.date_add(F.max("last_order"), 1).alias("__snapshot"))
        metrics = totals.crossJoin(F.broadcast(latest)).select(
            "customer_id", F.datediff("__snapshot", "last_order").alias("recency"), F.col("orders").alias("frequency"),
            F.col("spent").cast("double").alias("monetary"))
        segments = rfm_segments(rfm_scores(metrics, allow_equal_edges=True)).select("customer_id", "segment")
        write_batch(totals.join(segments, "customer_id"), snapshot_dir, batch_id)
        current = read_batch(spark, snapshot_dir, batch_id).select("customer_id", "segment")
        if previous is None:
            moved = current.withColumn("previous_segment", F.lit(None).cast("string"))
        else:
            moved = current.join(previous.select("customer_id", F.col("segment").alias("previous_segment")), "customer_id", "left")
        moved = moved.where(~F.col("segment").eqNullSafe(F.col("previous_segment")))
        write_batch(moved.select("customer_id", "previous_segment", "segment"), changes_dir, batch_id)

    _run(rows.writeStream.foreachBatch(publish), checkpoint_dir)


# Parts of the order table that are rewritten together.
ORDER_BUCKETS = 64
_PARTS = "bucket int, stored_in long"


def upsert_latest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                  files_per_trigger: int = FILES_PER_TRIGGER, buckets: int = ORDER_BUCKETS) -> None:
    """Merge each arriving batch of purchases into an order table with one row per order_id; ``read_latest`` reads it.

    The table is split by order_id. A batch rewrites the buckets that it has orders for, in a folder of its own, and then
    ``table_dir`` + "_buckets" records where each bucket is now: readers see all of a batch or nothing, and a repeated
    batch starts from the same table. Buckets that were replaced stay on disk; folders that no record names may be deleted.
    Choose ``buckets`` once, for the size that the table will have.
    """
    record_dir = f"{table_dir}_buckets"

    def merge(df: DataFrame, batch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("order_id"), F.lit(buckets)).cast("int")
        touched = {r[0] for r in df.select(bucket).distinct().collect()}
        before = newest_batch(spark, record_dir, below=batch_id)
        parts = {} if before is None else dict(map(tuple, read_batch(spark, record_dir, before).collect()))
        current = _read_buckets(spark, table_dir, {b: n for b, n in parts.items() if b in touched})
        write_batch(merge_latest(current, df).withColumn("bucket", bucket), table_dir, batch_id, ("bucket",))
        parts |= dict.fromkeys(touched, batch_id)
        write_batch(spark.createDataFrame(sorted(parts.items()), _PARTS).coalesce(1), record_dir, batch_id)

    _run(read_arrivals(spark, source_dir, PURCHASES, files_per_trigger).writeStream.foreachBatch(merge), checkpoint_dir)


def _read_buckets(spark: SparkSession, table_dir: str, parts: dict[int, int]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], PURCHASES)
    return spark.read.schema(PURCHASES).parquet(*[f"{table_dir}/batch_id={n}/bucket={b}" for b, n in parts.items()])


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    """The order table that ``upsert_latest`` keeps, as it is after the last completed batch."""
    parts = read_newest(spark, f"{table_dir}_buckets")
    return _read_buckets(spark, table_dir, {} if parts is None else dict(map(tuple, parts.collect())))
