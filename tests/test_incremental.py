"""Updates with newly arrived rows: equal to a full refresh, all or nothing, and only where something changed."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from orderlens.plans import incremental, load
from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.schema import FACTS, RAW_SCHEMAS, WAREHOUSE
from orderlens.sources.raw import open_raw
from orderlens.sources.versioned import VersionedWarehouse

GROWING = ("raw_orders", "raw_order_items", "raw_order_reviews")


def arrivals(folder, cuts):
    """The rows of a folder as several arrivals: growing tables in equal shares, the others with the first one."""
    folders = [tempfile.mkdtemp(prefix="orderlens-drop-") for _ in range(cuts)]
    for name in RAW_SCHEMAS:
        rows = pq.read_table(os.path.join(folder, f"{name}.parquet"))
        for i, out in enumerate(folders):
            n = rows.num_rows
            a, b = (n * i // cuts, n * (i + 1) // cuts) if name in GROWING else (0, n if i == 0 else 0)
            pq.write_table(rows.slice(a, b - a), os.path.join(out, f"{name}.parquet"))
    return folders


def rows_of(df, name):
    """Sorted rows; the generated keys of facts only need to be unique."""
    columns = [c for c in WAREHOUSE[name].column_names if not (name in FACTS and c == WAREHOUSE[name].key)]
    return sorted((tuple(r) for r in df.select(columns).collect()), key=repr)


@pytest.mark.parametrize("sample,cuts", [("odd", 3), ("sf0.001", 2)])
def test_updates_equal_a_full_refresh(spark, data_dir, tmp_dir, sample, cuts):
    folder = os.path.join(data_dir, sample)
    store = VersionedWarehouse(spark, os.path.join(tmp_dir, "dw")).create()
    for drop in arrivals(folder, cuts):
        before = store.snapshot()
        report = {r.table_name: r for r in incremental.update(open_raw(spark, drop), store).collect()}
        after = store.snapshot()
        assert set(report) == set(WAREHOUSE) and after.version == before.version + 1
        for name, r in report.items():
            key = WAREHOUSE[name].key
            stored = {row[key]: tuple(row) for row in before.table(name).collect()}
            now = {row[key]: tuple(row) for row in after.table(name).collect()}
            assert len(now) == r.rows_after == r.rows_before + r.rows_added and len(stored) == r.rows_before
            assert sum(now[k] != v for k, v in stored.items()) == r.rows_changed
    assert report["fact_order_items"].rows_changed and report["fact_order_delivery"].rows_changed
    built = WarehouseBuilder(open_raw(spark, folder))
    for name in WAREHOUSE:
        assert rows_of(store.table(name), name) == rows_of(built.table(name), name), name


def test_a_stopped_update_changes_nothing_and_can_be_repeated(spark, data_dir, tmp_dir, monkeypatch):
    first, second = arrivals(os.path.join(data_dir, "odd"), 2)
    store = VersionedWarehouse(spark, os.path.join(tmp_dir, "dw")).create()
    incremental.update(open_raw(spark, first), store)
    before = store.snapshot()

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(VersionedWarehouse, "publish", stop)  # everything is written but not yet in force
        with pytest.raises(KeyboardInterrupt):
            incremental.update(open_raw(spark, second), store)
    assert store.snapshot().parts == before.parts
    incremental.update(open_raw(spark, second), store)
    built = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd")))
    for name in FACTS:
        assert rows_of(store.table(name), name) == rows_of(built.table(name), name)


def test_stopped_insert_leaves_no_rows(spark, data_dir, tmp_dir, monkeypatch):
    store = VersionedWarehouse(spark, os.path.join(tmp_dir, "dw")).create()
    batch = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd"))).fact_order_items.checkpoint()
    key = ["order_id", "product_id", "seller_id"]
    with monkeypatch.context() as m:
        m.setattr(VersionedWarehouse, "publish", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            load.insert_ignore(store, "fact_order_items", batch, key)
    assert store.table("fact_order_items").count() == 0
    assert load.insert_ignore(store, "fact_order_items", batch, key) == batch.count()
    assert load.insert_ignore(store, "fact_order_items", batch, key) == 0
    assert sorted(map(tuple, store.table("fact_order_items").collect())) == sorted(map(tuple, batch.collect()))


def test_unseen_rows_and_null_ids(spark, tmp_dir, capsys):
    rows = spark.createDataFrame([("a",), ("b",), (None,)], "seller_id string")
    store = VersionedWarehouse(spark, os.path.join(tmp_dir, "warehouse")).create()
    first = incremental._unseen(rows, store.snapshot(), "dim_seller", "seller_id")
    assert {r[0] for r in first.collect()} == {"a", "b", None}
    first.explain()
    assert "Join" not in capsys.readouterr().out  # nothing is stored yet, so no row needs a shuffle
    for stored, left in [("a", {"b", None}), (None, {"b"})]:
        store.append("dim_seller", spark.createDataFrame([(1, stored, "x", "y")], "seller_key long, seller_id string, seller_city string, seller_state string"))
        assert {r[0] for r in incremental._unseen(rows, store.snapshot(), "dim_seller", "seller_id").collect()} == left
