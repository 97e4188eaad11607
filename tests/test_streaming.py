"""Streaming jobs give the batch results, whatever the batch sizes, also after
a stop and a resume from saved progress."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderlens.plans import reports
from orderlens.plans.warehouse import CLEAN_ORDER_COLUMNS, WarehouseBuilder, first_reviews
from orderlens.schema import RAW_TABLES
from orderlens.sources.raw import open_raw
from orderlens.streaming import orders as streams


def _arrive(path, i):
    """Give file ``i`` a modification time after file ``i - 1``: the file
    stream source takes files in modification-time order."""
    os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def _split_files(src_dir, dst_dir, table, parts, first=None):
    """Copy a raw table into ``dst_dir``/<table>.parquet/ as ``parts`` files in
    arrival order (file names sort in that order); write only the first
    ``first`` files when given."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    folder = os.path.join(dst_dir, f"{table}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = -(-t.num_rows // parts)
    for i in range(parts if first is None else first):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        _arrive(path, i)
    return folder


def _copy_others(src_dir, dst_dir, skip):
    for name in RAW_TABLES:
        if name != skip:
            pq.write_table(pq.read_table(os.path.join(src_dir, f"{name}.parquet")), os.path.join(dst_dir, f"{name}.parquet"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_orders_stream_resumes_and_matches_batch(spark, data_dir, tmp_dir):
    src = os.path.join(data_dir, "odd")
    raw_dir = os.path.join(tmp_dir, "raw")
    os.makedirs(raw_dir)
    _copy_others(src, raw_dir, "raw_orders")
    source = _split_files(src, raw_dir, "raw_orders", 5, first=2)
    work = os.path.join(tmp_dir, "work")
    streams.clean_orders_stream(spark, source, work, max_files_per_trigger=1)
    partial = streams.cleaned_orders(spark, work).count()
    # The KPI published after the first files equals the batch report over those files.
    so_far = reports.avg_delivery_by_year(WarehouseBuilder(open_raw(spark, raw_dir), keys=False))
    assert _same(streams.delivery_kpi(spark, work), so_far)
    _split_files(src, raw_dir, "raw_orders", 5)
    streams.clean_orders_stream(spark, source, work, max_files_per_trigger=2)
    got = streams.cleaned_orders(spark, work)
    batch = WarehouseBuilder(open_raw(spark, raw_dir)).clean_orders.select(*CLEAN_ORDER_COLUMNS)
    assert 0 < partial < got.count()
    assert _same(got, batch)
    kpi = streams.delivery_kpi(spark, work)
    expected = reports.avg_delivery_by_year(WarehouseBuilder(open_raw(spark, raw_dir), keys=False))
    assert _same(kpi, expected)


def test_late_copy_never_replaces_first_arrival(spark, raw_dir, tmp_dir):
    import pyarrow as pa

    # Made-up orders: o1 arrives, then a later copy of o1 with another status.
    cols = ["order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
            "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
    folder = os.path.join(tmp_dir, "raw_orders.parquet")
    os.makedirs(folder)
    first = [["o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, "2017-01-04 10:00:00", "2017-01-09 00:00:00"]]
    later = [["o1", "c1", "canceled", "2017-01-01 10:00:00", None, None, None, "2017-01-09 00:00:00"],
             ["o2", "c2", "shipped", "NA", None, None, None, "2017-01-09 00:00:00"]]
    for i, rows in enumerate([first, later]):
        table = pa.table({c: pa.array([r[j] for r in rows], type=pa.string()) for j, c in enumerate(cols)})
        pq.write_table(table, os.path.join(folder, f"part-{i}.parquet"))
        _arrive(os.path.join(folder, f"part-{i}.parquet"), i)
    work = os.path.join(tmp_dir, "work")
    streams.clean_orders_stream(spark, folder, work, max_files_per_trigger=1)
    out = {r.order_id: r for r in streams.cleaned_orders(spark, work).collect()}
    assert out["o1"].order_status == "delivered" and out["o1"].order_actual_delivery_days == 3
    assert out["o2"].order_purchase_timestamp is None


def test_item_fact_stream_matches_batch_keys_included(spark, data_dir, tmp_dir):
    src = os.path.join(data_dir, "odd")
    raw_dir = os.path.join(tmp_dir, "raw")
    os.makedirs(raw_dir)
    _copy_others(src, raw_dir, "raw_order_items")
    source = _split_files(src, raw_dir, "raw_order_items", 4, first=1)
    raw = open_raw(spark, raw_dir)
    b = WarehouseBuilder(raw, keys=False)
    static = dict(
        orders=b.clean_orders.checkpoint(),
        reviews=first_reviews(raw.table("raw_order_reviews")).checkpoint(),
        dates=b.dim_date.checkpoint(),
        product_ids=raw.table("raw_products").select("product_id").distinct(),
        seller_ids=raw.table("raw_sellers").select("seller_id").distinct(),
    )
    work = os.path.join(tmp_dir, "work")
    streams.item_facts_stream(spark, source, work, max_files_per_trigger=1, **static)
    _split_files(src, raw_dir, "raw_order_items", 4)
    streams.item_facts_stream(spark, source, work, max_files_per_trigger=1, **static)
    got = streams.streamed_item_facts(spark, work)
    batch = WarehouseBuilder(open_raw(spark, raw_dir)).fact_order_items
    assert _same(got, batch)
    assert got.agg(F.max("order_item_key")).first()[0] == got.count()


def test_rerun_batch_writes_once(spark, tmp_dir):
    path = os.path.join(tmp_dir, "out")
    rows = spark.range(5).withColumnRenamed("id", "k")
    for _ in range(2):
        streams._write_batch(rows, path, 0)
    streams._write_batch(rows.where("k < 2"), path, 1)
    # A stop in the middle of batch 2 left two of its rows in place.
    rows.where("k < 2").write.parquet(os.path.join(path, "_batch=2"))
    streams._write_batch(rows, path, 2)
    assert sorted(r.k for r in spark.read.parquet(path).where("_batch = 2").collect()) == [0, 1, 2, 3, 4]
    out = spark.read.parquet(path)
    assert out.where("_batch = 0").count() == 5 and out.where("_batch = 1").count() == 2
