"""Warehouse build rules on small raw tables written by the tests (made-up ids
and values, with the odd rows the rules exist for)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from orderlens.plans import reports
from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.sources.raw import open_raw


def _order(oid, cust, purchase, delivered=None, estimated="2017-01-20 00:00:00", status="delivered"):
    return {
        "order_id": oid,
        "customer_id": cust,
        "order_status": status,
        "order_purchase_timestamp": purchase,
        "order_approved_at": None,
        "order_delivered_carrier_date": None,
        "order_delivered_customer_date": delivered,
        "order_estimated_delivery_date": estimated,
    }


def _item(oid, pid="p1", sid="s1", price=10, freight=1, n=1):
    return {"order_id": oid, "order_item_id": n, "product_id": pid, "seller_id": sid,
            "shipping_limit_date": "2017-01-01 00:00:00", "price": price, "freight_value": freight}


BASE = {
    "raw_customers": [
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "01037", "customer_city": "NA", "customer_state": "SP"},
        {"customer_id": "c2", "customer_unique_id": "u1", "customer_zip_code_prefix": "01037", "customer_city": "rio", "customer_state": None},
        {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "01037", "customer_city": "later", "customer_state": "RJ"},
    ],
    "raw_products": [
        {"product_id": "p1", "product_category_name": None, "product_weight_g": 0},
        {"product_id": "p2", "product_category_name": "toys"},
    ],
    "raw_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "1", "seller_city": "x / SP", "seller_state": "sp"}],
}


def _wh(spark, raw_dir, **tables):
    return WarehouseBuilder(open_raw(spark, raw_dir({**BASE, **tables})))


def test_first_arrival_and_unknown_fill(spark, raw_dir):
    wh = _wh(spark, raw_dir)
    rows = {r.customer_id: r for r in wh.dim_customer.collect()}
    assert rows["c1"].customer_city == "Unknown" and rows["c1"].customer_state == "SP"
    assert rows["c2"].customer_state == "Unknown" and rows["c2"].customer_key == 2
    p = {r.product_id: r for r in wh.dim_product.collect()}
    assert p["p1"].product_category_name == "Unknown" and p["p1"].product_weight_g == Decimal("0.00")
    s = wh.dim_seller.first()
    assert (s.seller_city, s.seller_state) == ("x / SP", "sp")


def test_date_keys_follow_first_appearance_and_default_to_one(spark, raw_dir):
    orders = [
        _order("o1", "c1", "2017-03-05 10:00:00"),
        _order("o2", "c1", "2017-01-01 10:00:00"),
        _order("o3", "c1", "bad"),
        _order("o4", "c1", "2017-03-05T23:00:00"),
    ]
    wh = _wh(spark, raw_dir, raw_orders=orders)
    dates = {r.full_date: r.date_key for r in wh.dim_date.collect()}
    assert dates == {dt.date(2017, 3, 5): 1, dt.date(2017, 1, 1): 2}
    keys = {r.order_id: r.date_key for r in wh.fact_order_delivery.collect()}
    assert keys == {"o1": 1, "o2": 2, "o3": 1, "o4": 1}


def test_item_fact_collapses_repeats_and_delivery_fact_counts_raw_lines(spark, raw_dir):
    orders = [_order("o1", "c1", "2017-01-01 12:00:00", "2017-01-05 18:00:00", "2017-01-05 00:00:00"), _order("o2", "c2", "2017-01-02 12:00:00")]
    items = [_item("o1", price=10), _item("o1", price=10), _item("o1", pid="zz"), _item("o9")]
    reviews = [
        {"review_id": "r1", "order_id": "o1", "review_score": None},
        {"review_id": "r2", "order_id": "o1", "review_score": 5},
    ]
    wh = _wh(spark, raw_dir, raw_orders=orders, raw_order_items=items, raw_order_reviews=reviews)
    facts = wh.fact_order_items.collect()
    assert len(facts) == 1
    f = facts[0]
    assert (f.price, f.quantity, f.review_score, f.customer_id, f.order_item_key) == (Decimal("10.00"), 1, None, "c1", 1)
    d = {r.order_id: r for r in wh.fact_order_delivery.collect()}
    assert (d["o1"].num_items, d["o1"].total_order_value) == (3, Decimal("30.00"))
    assert (d["o2"].num_items, d["o2"].total_order_value) == (0, Decimal("0.00"))
    assert (d["o1"].order_actual_delivery_days, d["o1"].order_estimated_delivery_days, d["o1"].delivery_delay_days) == (4, 3, 1)


def test_order_copies_first_wins_whole(spark, raw_dir):
    orders = [
        _order("o1", "c1", "2017-01-01 12:00:00", "2017-01-03 12:00:00"),
        _order("o2", "c1", "2017-01-02 12:00:00"),
        _order("o1", "c2", "2017-01-01 12:00:00", None, status="shipped"),
    ]
    wh = _wh(spark, raw_dir, raw_orders=orders)
    out = {r.order_id: r for r in wh.dim_order.collect()}
    assert out["o1"].order_status == "delivered" and out["o1"].order_key == 1 and out["o2"].order_key == 2
    clean = {r.order_id: r for r in wh.clean_orders.collect()}
    assert clean["o1"].customer_id == "c1" and clean["o1"].order_actual_delivery_days == 2


def test_new_customers_not_in_semantics(spark, raw_dir):
    orders = [
        _order("o1", "c1", "2016-05-01 10:00:00"),
        _order("o2", "c1", "2017-05-01 10:00:00"),
        _order("o3", "c2", "2017-06-01 10:00:00"),
        _order("o4", "c2", "2017-07-01 10:00:00"),
    ]
    items = [_item("o1"), _item("o2"), _item("o3"), _item("o4")]
    wh = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_orders": orders, "raw_order_items": items})), keys=False)
    got = sorted(r.customer_id for r in reports.new_customers(wh).collect())
    assert got == ["c2", "c2"]
    # An old-year item with a NULL customer empties the result.
    orders_null = orders + [_order("o5", None, "2016-07-01 10:00:00")]
    wh2 = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_orders": orders_null, "raw_order_items": items + [_item("o5")]})), keys=False)
    assert reports.new_customers(wh2).count() == 0
    # No old-year items at all: every new-year item is listed.
    assert reports.new_customers(wh, new_year=2017, old_year=1990).count() == 3


def test_rank_ties_and_null_totals_first(spark, raw_dir):
    products = [{"product_id": f"p{i}", "product_category_name": f"k{i}"} for i in range(4)]
    orders = [_order("o1", "c1", "2017-01-01 10:00:00")]
    items = [_item("o1", pid="p0", price=None), _item("o1", pid="p1", price=9), _item("o1", pid="p2", price=9), _item("o1", pid="p3", price=5)]
    wh = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_products": products, "raw_orders": orders, "raw_order_items": items})), keys=False)
    got = {r.product_category_name: r.rank_per_year for r in reports.category_rank_by_year(wh).collect()}
    assert got == {"k0": 1, "k1": 2, "k2": 2, "k3": 4}


def test_rollup_without_items_is_one_null_row(spark, raw_dir):
    wh = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_orders": [_order("o1", "c1", "2017-01-01 10:00:00")]})), keys=False)
    rows = reports.sales_rollup(wh).collect()
    assert [tuple(r) for r in rows] == [(None, None, None)]


def test_average_rounds_half_away_from_zero(spark, raw_dir):
    orders = [
        _order(f"o{i}", "c1", "2017-01-01 00:00:00", "2017-01-03 00:00:00" if i == 0 else "2017-01-02 00:00:00")
        for i in range(200)
    ]
    wh = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_orders": orders})), keys=False)
    assert reports.avg_delivery_by_year(wh).first().avg_delivery_days == 1.01
    assert wh.fact_order_delivery.select(F.sum("order_actual_delivery_days")).first()[0] == 201


def test_delivery_days_by_distance(spark, raw_dir, data_dir):
    import os

    from orderlens import jobs

    # Made-up positions: zips 00001 and 00002 one degree of latitude apart (about 111.2 km).
    tables = {
        **BASE,
        "raw_customers": [
            {"customer_id": "c1", "customer_unique_id": "u1", "customer_zip_code_prefix": "00001", "customer_city": "a", "customer_state": "SP"},
            {"customer_id": "c2", "customer_unique_id": "u2", "customer_zip_code_prefix": "99999", "customer_city": "b", "customer_state": "SP"},
        ],
        "raw_sellers": [{"seller_id": "s1", "seller_zip_code_prefix": "00002", "seller_city": "x", "seller_state": "SP"}],
        "raw_geolocation": [
            {"geolocation_zip_code_prefix": "00001", "geolocation_lat": -10.0, "geolocation_lng": -50.0},
            {"geolocation_zip_code_prefix": "00001", "geolocation_lat": -10.0, "geolocation_lng": -50.0},
            {"geolocation_zip_code_prefix": "00002", "geolocation_lat": -11.0, "geolocation_lng": -50.0},
        ],
        "raw_orders": [
            _order("o1", "c1", "2017-01-01 00:00:00", "2017-01-03 12:00:00"),
            _order("o2", "c2", "2017-01-01 00:00:00", "2017-01-02 00:00:00"),
        ],
        "raw_order_items": [_item("o1"), _item("o2")],
    }
    out = {r.distance_from_km: r for r in jobs.delivery_days_by_distance(spark, raw_dir(tables)).collect()}
    assert set(out) == {100, None}
    assert abs(out[100].avg_distance_km - 111.195) < 0.01 and out[100].avg_delivery_days == 2.5
    assert out[None].n == 1 and out[None].avg_delivery_days == 1.0
    odd = os.path.join(data_dir, "odd")
    total = sum(r.n for r in jobs.delivery_days_by_distance(spark, odd).collect())
    assert total == jobs.delivery_dataset(spark, odd).count()


def test_sales_reports_on_hand_worked_rows(spark, raw_dir):
    orders = [_order("o1", "c1", "2016-12-31 23:59:59"), _order("o2", "c2", "2017-01-01 00:00:00"), _order("o3", "c2", "2017-03-01 08:00:00")]
    items = [_item("o1", price=10), _item("o2", price=20), _item("o2", pid="p2", price="0.50", n=2), _item("o3", pid="p2", price=5), _item("o3", pid="p2", price=5, n=2)]
    wh = WarehouseBuilder(open_raw(spark, raw_dir({**BASE, "raw_orders": orders, "raw_order_items": items})), keys=False)
    assert [tuple(r) for r in reports.sales_by_year(wh).collect()] == [(2016, Decimal("10.00")), (2017, Decimal("25.50"))]
    # The repeated product of o3 is one item fact.
    assert [tuple(r)[-1] for r in reports.product_revenue(wh).collect()] == [Decimal("30.00"), Decimal("5.50")]
    # The rollup adds price and freight (1 per line) of each item fact.
    totals = {(r[0], r[1]): r[2] for r in reports.sales_rollup(wh).collect()}
    assert totals == {
        (2016, 12): Decimal("11.00"), (2016, None): Decimal("11.00"), (2017, 1): Decimal("22.50"), (2017, 3): Decimal("6.00"),
        (2017, None): Decimal("28.50"), (None, None): Decimal("39.50"),
    }


def test_changed_input_files_are_noticed(spark, raw_dir):
    from conftest import write_raw
    from orderlens.jobs import _input_files

    folder = raw_dir(BASE)
    before = _input_files(spark, folder)
    assert _input_files(spark, folder) == before
    write_raw(folder, {**BASE, "raw_orders": [_order("o1", "c1", "2017-01-01 10:00:00")]})
    assert _input_files(spark, folder) != before


def test_rejected_rows_are_stored(spark, raw_dir):
    import os

    from orderlens import jobs

    folder = raw_dir({**BASE, "raw_orders": [_order("o1", "c1", "bad")], "raw_order_items": [_item("o1"), _item("nowhere")]})
    for job, rows in ((jobs.unparsable_order_timestamps, [("o1", "order_purchase_timestamp", "bad")]), (jobs.orphan_order_items, [("nowhere", 1, "p1", "s1", "unknown_order")])):
        found = job(spark, folder)
        assert [tuple(r) for r in found.collect()] == rows
        assert all("quarantine" in os.path.dirname(f) for f in found.inputFiles())
