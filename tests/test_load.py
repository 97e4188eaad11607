"""Stored warehouse: sample rows and their reports, full refresh, validation
before writing, insert-or-ignore loads, reload cascade and raw landing."""

import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.plans import load, reports
from orderlens.plans.seed import load_sample
from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.schema import COUNTED_TABLES, WAREHOUSE
from orderlens.sources.raw import open_raw
from orderlens.sources.warehouse import StoredWarehouse


def _store(spark, tmp_dir):
    return StoredWarehouse(spark, f"t_{uuid.uuid4().hex[:8]}").create(os.path.join(tmp_dir, "wh"))


def test_sample_rows_answer_the_reports(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    counts = {r.table_name: r.row_count for r in load_sample(store).collect()}
    assert counts == {"dim_date": 10, "dim_customer": 8, "dim_product": 8, "dim_seller": 8, "dim_order": 7,
                      "dim_geolocation": 7, "fact_order_items": 7, "fact_order_delivery": 7}
    by_year = [(r.year, r.total_sales) for r in reports.sales_by_year(store).collect()]
    assert by_year == [(2016, Decimal("55.00")), (2017, Decimal("710.00")), (2018, Decimal("45.00"))]
    roll = {(r.year, r.month): r.total_sales for r in reports.sales_rollup(store).collect()}
    assert len(roll) == 11 and roll[(None, None)] == Decimal("901.00")
    assert (roll[(2016, None)], roll[(2017, None)], roll[(2018, None)]) == (Decimal("64.00"), Decimal("785.00"), Decimal("52.00"))
    ranks = [(r.year, r.product_category_name) for r in reports.category_rank_by_year(store).collect()]
    assert ranks == [
        (2016, "books_general"), (2016, "toys_babies"),
        (2017, "furniture_living_room"), (2017, "computers_accessories"), (2017, "automotive"), (2017, "fashion_bags_accessories"),
        (2018, "health_beauty"),
    ]
    new = sorted((r.customer_id, r.customer_city) for r in reports.new_customers(store).collect())
    assert new == [("c_2017_1", "curitiba"), ("c_2017_2", "belo horizonte"), ("c_2017_3", "porto alegre"), ("c_2018_1", "salvador")]
    avg = [(r.year, r.avg_delivery_days) for r in reports.avg_delivery_by_year(store).collect()]
    assert avg == [(2016, 11.0), (2017, 8.75), (2018, 5.0)]
    rev = [(r.product_id, int(r.most_sold_product)) for r in reports.product_revenue(store).collect()]
    assert rev == [("p_2017_3", 300), ("p_2017_1", 200), ("p_2017_2", 150), ("p_2018_1", 60), ("p_2018_2", 45), ("p_2016_1", 30), ("p_2016_2", 25)]


def test_full_refresh_is_repeatable_and_replaces_everything(spark, data_dir, tmp_dir):
    raw = open_raw(spark, os.path.join(data_dir, "odd"))
    store = _store(spark, tmp_dir)
    load_sample(store)
    first = {r.table_name: r.row_count for r in load.full_refresh(raw, store).collect()}
    assert set(first) == set(COUNTED_TABLES)
    assert store.table("dim_order").where(F.col("order_id") == "o_2016_1").count() == 0
    second = {r.table_name: r.row_count for r in load.full_refresh(raw, store).collect()}
    assert first == second
    built = WarehouseBuilder(raw)
    assert first["dim_order"] == built.clean_orders.count()
    assert store.table("fact_order_items").exceptAll(built.fact_order_items).count() == 0


def test_insert_ignore_twice_changes_nothing(spark, data_dir, tmp_dir):
    store = _store(spark, tmp_dir)
    batch = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd"))).fact_order_items.checkpoint()
    key = ["order_id", "product_id", "seller_id"]
    n1 = load.insert_ignore(store, "fact_order_items", batch, key)
    n2 = load.insert_ignore(store, "fact_order_items", batch, key)
    stored = store.table("fact_order_items")
    assert n1 == batch.count() and n2 == 0
    assert stored.exceptAll(batch).count() == 0 and batch.exceptAll(stored).count() == 0


def test_insert_ignore_keeps_stored_rows_and_continues_keys(spark, tmp_dir):
    store = _store(spark, tmp_dir)
    cols = WAREHOUSE["fact_order_delivery"].column_names
    first = spark.createDataFrame([(1, "a", "c", 1, None, 1, Decimal("5.00"), 1, 1, 0)], ", ".join(f"{c} {t}" for c, t in WAREHOUSE["fact_order_delivery"].columns))
    load.insert_ignore(store, "fact_order_delivery", first, ["order_id"])
    batch = spark.createDataFrame(
        [(1, "a", "c", 1, None, 9, Decimal("9.00"), 1, 1, 0), (2, "b", "c", 1, None, 2, Decimal("2.00"), 1, 1, 0),
         (3, "b", "x", 1, None, 3, Decimal("3.00"), 1, 1, 0), (4, None, "c", 1, None, 4, Decimal("4.00"), 1, 1, 0)],
        ", ".join(f"{c} {t}" for c, t in WAREHOUSE["fact_order_delivery"].columns),
    )
    load.insert_ignore(store, "fact_order_delivery", batch, ["order_id"])
    load.insert_ignore(store, "fact_order_delivery", batch, ["order_id"])
    rows = sorted((r.delivery_key, r.order_id, r.num_items) for r in store.table("fact_order_delivery").select(*cols).collect())
    # NULL order ids are always appended, on every load.
    assert rows == [(1, "a", 1), (2, "b", 2), (3, None, 4), (4, None, 4)]


def test_reload_dimension_cascades_to_facts(spark, data_dir, tmp_dir):
    raw = open_raw(spark, os.path.join(data_dir, "odd"))
    store = _store(spark, tmp_dir)
    load.full_refresh(raw, store)
    before = {r.table_name: r.row_count for r in store.row_counts(list(WAREHOUSE)).collect()}
    after = {r.table_name: r.row_count for r in load.reload_dimension(store, "dim_product", WarehouseBuilder(raw).dim_product).collect()}
    assert after["fact_order_items"] == 0
    assert after["dim_product"] == raw.table("raw_products").select("product_id").distinct().count()
    assert all(after[t] == before[t] for t in WAREHOUSE if t not in ("fact_order_items", "dim_product"))
    keys = sorted(r.product_key for r in store.table("dim_product").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_land_raw_keeps_rows_and_order(spark, data_dir, tmp_dir):
    raw = open_raw(spark, os.path.join(data_dir, "odd"))
    out = {r.table_name: r for r in load.land_raw(raw, os.path.join(tmp_dir, "landed")).collect()}
    assert out["raw_orders"].row_count == raw.table("raw_orders").count()
    assert out["raw_orders"].missing_text_cells > 0
    landed = open_raw(spark, os.path.join(tmp_dir, "landed"))
    a = landed.table("raw_orders").orderBy("_src_ord").select("order_id", "order_status").collect()
    assert a == raw.table("raw_orders").orderBy("_src_ord").select("order_id", "order_status").collect()
    # The landed copies build the same warehouse as the raw files.
    x, y = WarehouseBuilder(landed).fact_order_items, WarehouseBuilder(raw).fact_order_items
    assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0


def test_bucketed_store_joins_orders_without_shuffle(spark, data_dir, tmp_dir, capsys):
    from orderlens.plans import delivery

    raw = open_raw(spark, os.path.join(data_dir, "odd"))
    store = StoredWarehouse(spark, f"b_{uuid.uuid4().hex[:8]}", buckets=4).create(os.path.join(tmp_dir, "bwh"))
    load.full_refresh(raw, store)
    files = [f for f in os.listdir(os.path.join(tmp_dir, "bwh", "fact_order_items")) if f.endswith(".parquet")]
    assert len(files) <= 4
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = store.fact_order_items.join(store.dim_order, "order_id")
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        rows = delivery.delivery_dataset(store)
        built = delivery.delivery_dataset(WarehouseBuilder(raw, keys=False))
        assert rows.exceptAll(built).count() == 0 and built.exceptAll(rows).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
