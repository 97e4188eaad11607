"""Streaming order cleaning, delivery KPI and item-fact loading.

Raw files are read with the file stream source; each micro-batch is handled
in ``foreachBatch``:

* rows are deduplicated inside the batch by arrival order (file, row position);
* an anti join against rows stored by *earlier* batches keeps the first
  arrival of every key, however late a copy comes;
* the batch's result is appended as its own ``_batch=<id>`` partition, unless
  that batch already committed it.

Arrival order is the order in which the file source takes files (by
modification time), then row position within a file.

A batch rerun after a stop therefore neither duplicates nor loses rows, and
progress is kept in the stream's checkpoint folder, so a stopped run resumes
where it left off. No arrival is too late: there is no watermark.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.time import round_half_away
from orderlens.operators.keys import with_dense_key
from orderlens.plans.warehouse import CLEAN_ORDER_COLUMNS, clean_orders, item_fact_rows
from orderlens.schema import RAW_SCHEMAS, WAREHOUSE
from orderlens.sources.raw import ORD, conform, parquet_arrival_order

BATCH = "_batch"


def raw_stream(spark: SparkSession, path: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's Parquet files as a stream, typed, with arrival order."""
    schema = ", ".join(f"`{c}` {t}" for c, t in RAW_SCHEMAS[table])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform(reader.parquet(path), table, parquet_arrival_order())


def _earlier(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """Rows stored by batches before ``batch_id`` (None before the first write)."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return None
    return stored.where(F.col(BATCH) < batch_id)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's rows as partition ``_batch=<id>``, replacing that partition whole.
    A batch that runs again after a stop, even one in the middle of the write, leaves its
    rows exactly once."""
    rows = df.withColumn(BATCH, F.lit(batch_id).cast("long"))
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)


def _run(stream: DataFrame, handle, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def clean_orders_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Clean raw orders as they arrive. Keeps three tables under ``work_dir``:
    ``clean_orders`` (one row per order, first arrival winning whole),
    ``kpi_deltas`` (per batch and purchase year: sum and count of whole
    delivery days of the orders that batch added) and ``kpi_published`` (after
    each batch, the per-year mean delivery days over all orders so far)."""
    cleaned_path = os.path.join(work_dir, "clean_orders")
    kpi_path = os.path.join(work_dir, "kpi_deltas")
    published_path = os.path.join(work_dir, "kpi_published")

    def handle(batch: DataFrame, batch_id: int) -> None:
        cleaned = clean_orders(batch)
        earlier = _earlier(batch.sparkSession, cleaned_path, batch_id)
        new = cleaned if earlier is None else cleaned.join(earlier.select("order_id"), "order_id", "left_anti")
        _write_batch(new.select(*CLEAN_ORDER_COLUMNS, ORD), cleaned_path, batch_id)
        added = batch.sparkSession.read.parquet(cleaned_path).where(F.col(BATCH) == batch_id)
        delivered = added.where(F.col("order_actual_delivery_days").isNotNull())
        delta = delivered.groupBy(F.year("order_purchase_timestamp").alias("year")).agg(
            F.sum(F.col("order_actual_delivery_days").cast("long")).alias("days"),
            F.count(F.lit(1)).alias("orders"),
        )
        _write_batch(delta, kpi_path, batch_id)
        # Deltas are one row per batch and year: a small table to re-total.
        totals = batch.sparkSession.read.parquet(kpi_path).where(F.col(BATCH) <= batch_id)
        _write_batch(_kpi_means(totals), published_path, batch_id)

    stream = raw_stream(spark, source, "raw_orders", max_files_per_trigger)
    return _run(stream, handle, os.path.join(work_dir, "progress_orders"), available_now)


def cleaned_orders(spark: SparkSession, work_dir: str) -> DataFrame:
    """The cleaned-orders table kept by :func:`clean_orders_stream`."""
    return spark.read.parquet(os.path.join(work_dir, "clean_orders")).select(*CLEAN_ORDER_COLUMNS)


def _kpi_means(deltas: DataFrame) -> DataFrame:
    agg = deltas.groupBy("year").agg(F.sum("days").alias("_s"), F.sum("orders").alias("_n"))
    return agg.select(F.col("year").cast("int").alias("year"), round_half_away("_s", "_n", 2).alias("avg_delivery_days"))


def delivery_kpi(spark: SparkSession, work_dir: str) -> DataFrame:
    """The latest published mean whole-day delivery time per purchase year,
    rounded to 2 decimals with halves away from zero."""
    published = spark.read.parquet(os.path.join(work_dir, "kpi_published"))
    latest = published.agg(F.max(BATCH)).scalar()
    return published.where(F.col(BATCH) == latest).select("year", "avg_delivery_days")


def item_facts_stream(
    spark: SparkSession,
    source: str,
    work_dir: str,
    orders: DataFrame,
    reviews: DataFrame,
    dates: DataFrame,
    product_ids: DataFrame,
    seller_ids: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Load item facts as raw item lines arrive, against static cleaned orders,
    first reviews, dates and product / seller ids (materialise them first).
    A line whose (order, product, seller) already arrived is ignored; kept
    lines are keyed in arrival order, continuing from the stored maximum. Files
    arrive in order of their modification time, so keys equal those of a batch
    build only where that is also the order of their paths."""
    facts_path = os.path.join(work_dir, "fact_order_items")
    cols = WAREHOUSE["fact_order_items"].column_names

    def handle(batch: DataFrame, batch_id: int) -> None:
        facts = item_fact_rows(batch, orders, reviews, dates, product_ids, seller_ids)
        triple = ["order_id", "product_id", "seller_id"]
        earlier = _earlier(batch.sparkSession, facts_path, batch_id)
        if earlier is None:
            new, top = facts, F.lit(0).cast("long")
        else:
            new = facts.join(earlier.select(*triple), triple, "left_anti")
            top = F.coalesce(earlier.agg(F.max("order_item_key")).scalar(), F.lit(0).cast("long"))
        keyed = with_dense_key(new, "_rank").withColumn("order_item_key", top + F.col("_rank"))
        _write_batch(keyed.select(*cols), facts_path, batch_id)

    stream = raw_stream(spark, source, "raw_order_items", max_files_per_trigger)
    return _run(stream, handle, os.path.join(work_dir, "progress_items"), available_now)


def streamed_item_facts(spark: SparkSession, work_dir: str) -> DataFrame:
    """The item-fact table kept by :func:`item_facts_stream`."""
    cols = WAREHOUSE["fact_order_items"].column_names
    return spark.read.parquet(os.path.join(work_dir, "fact_order_items")).select(*cols)
