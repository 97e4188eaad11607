"""Persons, baskets, sellers, city names and delivery forecasts: hand-worked rows and stated laws."""

import os
import random
from collections import Counter
from itertools import combinations
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators.ranks import with_total_before
from orderlens.plans.addresses import customer_address_history
from orderlens.plans.baskets import products_bought_together
from orderlens.plans.cities import city_name_lookup
from orderlens.plans.complaints import review_complaint_words


def order(i, customer, when, delivered=None, limit=None):
    return {"order_id": i, "customer_id": customer, "order_status": "delivered", "order_purchase_timestamp": when, "order_delivered_carrier_date": limit,
            "order_delivered_customer_date": delivered, "order_estimated_delivery_date": "2017-03-01 00:00:00"}


def line(i, product, seller="s", price=10, limit="2017-01-05 00:00:00", n=1):
    return {"order_id": i, "order_item_id": n, "product_id": product, "seller_id": seller, "price": price, "freight_value": 1, "shipping_limit_date": limit}


def customer(i, person):
    return {"customer_id": i, "customer_unique_id": person, "customer_zip_code_prefix": "1", "customer_city": "a", "customer_state": "AA"}


@pytest.fixture
def shop(raw_dir):
    """Made-up orders of persons a to e, who order 1, 1, 1, 2 and 3 times."""
    people = ["a", "b", "c", "d", "d", "e", "e", "e"]
    orders = [order(f"o{i}", f"c{i}", f"2017-0{1 + i % 3}-0{1 + i} 12:00:00", f"2017-04-0{1 + i} 12:00:00", f"2017-01-0{1 + i} 00:00:00") for i in range(8)]
    lines = [line("o0", "x"), line("o0", "y", n=2), line("o0", "x", "t", n=3), line("o1", "x"), line("o1", "y", n=2), line("o2", "x"), line("o7", "z", limit="bad")]
    return raw_dir({
        "raw_orders": orders, "raw_order_items": lines, "raw_customers": [customer(f"c{i}", p) for i, p in enumerate(people)],
        "raw_products": [{"product_id": p} for p in "xyz"], "raw_sellers": [{"seller_id": s, "seller_zip_code_prefix": "1", "seller_state": "BB"} for s in "st"],
        "raw_order_reviews": [{"review_id": "r", "order_id": "o0", "review_score": 2}, {"review_id": "q", "order_id": "o1", "review_score": 5}],
    })


def test_scores_of_persons(spark, shop):
    rows = {r.customer_unique_id: r for r in jobs.customer_rfm_scores(spark, shop).collect()}
    assert [rows[p].frequency_score for p in "abcde"] == [1, 1, 1, 4, 5]
    assert all(1 <= s <= 5 for r in rows.values() for s in r[4:])
    assert min(r.recency_days for r in rows.values()) == 0


def test_cohorts_add_up(spark, data_dir):
    rows = jobs.customer_cohort_retention(spark, os.path.join(data_dir, "odd")).collect()
    assert all(r.retention == 1 for r in rows if r.months_since == 0) and all(0 < r.retention <= 1 for r in rows)
    persons = jobs.customer_rfm_scores(spark, os.path.join(data_dir, "odd")).count()
    assert sum(r.persons for r in rows if r.months_since == 0) == persons


def test_pairs_and_lift(spark, shop):
    (pair,) = jobs.products_bought_together(spark, shop).collect()
    assert tuple(pair)[:5] == ("x", "y", 2, 3, 2) and pair.lift == pytest.approx(4 / 3)


def test_large_orders_are_tiled(spark):
    rng = random.Random(1)
    held = {(o, f"p{rng.randint(0, 60)}") for o in range(5) for _ in range(90)} | {(9, "p1"), (10, "p1"), (10, "p2")}
    facts = spark.createDataFrame([(str(o), p) for o, p in held] * 2, "order_id string, product_id string")
    expected = Counter(pair for o in {o for o, _ in held} for pair in combinations(sorted(p for x, p in held if x == o), 2))
    for tile in (7, 1000):
        rows = products_bought_together(SimpleNamespace(fact_order_items=facts), tile_products=tile).collect()
        assert {(r.product_a, r.product_b): r.orders for r in rows} == expected and len(rows) == len(expected)


def test_a_seller_counts_each_order_once(spark, shop):
    rows = {r.seller_id: tuple(r)[1:] for r in jobs.seller_scorecard(spark, shop).collect()}
    # o7 has no readable limit; all orders came after the estimate.
    assert rows["s"][1:2] == (4,) and rows["s"][3:5] == (3, 0) and rows["s"][5:] == (4, 4, 3.5)
    assert rows["t"][0] == "BB" and rows["t"][1:2] == (1,) and rows["t"][7] == 2


def test_city_spellings_meet(spark):
    rows = ["São Rita"] * 2 + [" sao rita "] * 2 + ["SAO RITA", "sao rita / NR", "sao \tRita", None, " ", "Rita", "x / 12"]
    got = {r.city_text: r.city_name for r in city_name_lookup(spark.createDataFrame([(r,) for r in rows], "city string")).collect()}
    assert got == {t: " sao rita " for t in rows[:7]} | {"Rita": "Rita", "x / 12": "x / 12"}


def test_running_totals_match_plain_sums(spark):
    rng = random.Random(2)
    rows = [(g, v, rng.randint(1, 9)) for g in ("a", "b", None) for v in [None, *rng.sample(range(1000), 200)]]
    df = spark.createDataFrame(rows, "g string, v int, n long")
    low = lambda v: -1 if v is None else v
    got = {(r.g, r.v): r.before for r in with_total_before(df, "v", "n", "before", group="g").collect()}
    assert got == {(g, v): sum(n for h, w, n in rows if h == g and low(w) < low(v)) for g, v, _ in rows}
    alone = spark.createDataFrame([(v, 1) for v in range(500)], "v int, n long")
    assert all(r.v == r.before for r in with_total_before(alone, "v", "n", "before").collect())


def test_forecast_beats_the_mean_and_ignores_its_own_order(spark, data_dir, raw_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = {r.order_id: r for r in jobs.delivery_forecast(spark, folder).collect()}
    done = [r for r in rows.values() if r.delivery_days is not None]
    mean = sum(r.delivery_days for r in done) / len(done)
    assert all(r.predicted_days is not None for r in rows.values()) and len(done) < len(rows)
    assert sum((r.predicted_days - r.delivery_days) ** 2 for r in done) < sum((mean - r.delivery_days) ** 2 for r in done)

    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in ("raw_orders", "raw_order_items", "raw_customers", "raw_products", "raw_sellers")}
    changed = done[0].order_id
    for r in tables["raw_orders"]:
        if r["order_id"] == changed:
            r["order_delivered_customer_date"] = "2019-12-31 00:00:00"
    again = {r.order_id: r for r in jobs.delivery_forecast(spark, raw_dir(tables)).collect()}
    assert again[changed].delivery_days != rows[changed].delivery_days
    assert again[changed].predicted_days == pytest.approx(rows[changed].predicted_days, rel=1e-6)
    assert sum(abs(again[i].predicted_days - rows[i].predicted_days) > 1e-6 for i in rows) > len(rows) / 2


def test_forecast_without_deliveries(spark, raw_dir):
    folder = raw_dir({"raw_orders": [order("o", "c", "2017-02-01 00:00:00")], "raw_order_items": [line("o", "x")], "raw_customers": [customer("c", "p")],
                      "raw_products": [{"product_id": "x"}], "raw_sellers": [{"seller_id": "s", "seller_zip_code_prefix": "1"}]})
    assert [tuple(r) for r in jobs.delivery_forecast(spark, folder).collect()] == [("o", None, 28.0, 0.0)]


def test_words_of_low_reviews(spark):
    # Made-up comments.
    rows = [(1, "Ruim", "quebrado!"), (2, "RÚIM", None), (1, None, "tarde ²"), (5, "bom", None), (4, "bom", "NA"), (5, "ótimo", ""), (4, "ok_2", None), (3, "ruim", None), (1, "nan", "  ")]
    reviews = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)] + [(0, *rows[0])], "review_id int, review_score int, review_comment_title string, review_comment_message string")
    got = {r.word: tuple(r)[1:] for r in review_complaint_words(reviews).collect()}
    assert got["ruim"] == (2, 0, pytest.approx(15)) and got["bom"][:2] == (0, 2) and set(got) == {"ruim", "quebrado", "tarde", "bom", "otimo", "ok", "2"}


def test_address_history(spark):
    """Compared with plain Python; one person spans several ranges."""
    rng = random.Random(6)
    customers = [(f"c{i}", rng.choice(["a", "a", "a", "b", f"p{i}", None]), rng.choice(["1", "2", None]), f"city{i}", "S") for i in range(900)]
    orders = [(f"o{rng.random()}", c[0], rng.choice([None, *range(1, 28)])) for c in customers]
    c = spark.createDataFrame(customers, "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    o = spark.createDataFrame(orders, "order_id string, customer_id string, day int")
    o = o.withColumn("order_purchase_timestamp", F.expr("make_timestamp_ntz(2017, 1, day, 0, 0, 0)"))
    by_id, expected = {x[0]: x for x in customers}, {}
    for order_id, customer_id, day in sorted((x for x in orders if x[2]), key=lambda x: (x[2], x[0])):
        _, person, zip_, city, _ = by_id[customer_id]
        runs = expected.setdefault(person, [])
        if runs and runs[-1][0] == zip_:
            runs[-1][3] += 1
        else:
            runs.append([zip_, city, day, 1])
    expected = {(p, i): (*r[:3], runs[i][2] if i < len(runs) else None, r[3]) for p, runs in expected.items() if p for i, r in enumerate(runs, 1)}
    day = lambda t: t and t.day
    rows = customer_address_history(o, c).collect()
    got = {(r.customer_unique_id, r.version): (r.customer_zip_code_prefix, r.customer_city, day(r.valid_from), day(r.valid_to), r.orders) for r in rows}
    assert got == expected and len(rows) == len(got)


def test_sales_forecast_learns_only_from_the_past(spark, data_dir, raw_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = jobs.sales_forecast(spark, folder).collect()
    weeks = sorted({r.week_start for r in rows})
    assert len(weeks) == 16 and all((b - a).days == 7 for a, b in zip(weeks, weeks[1:], strict=False))
    assert len(rows) == 16 * len({r.product_category_name for r in rows}) and all(r.predicted_sales >= 0 for r in rows)
    assert all((r.actual_sales is None) == (r.week_start >= weeks[8]) for r in rows)
    tables = {name: pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist() for name in ("raw_orders", "raw_order_items", "raw_products", "raw_sellers")}
    late = {r["order_id"] for r in tables["raw_orders"] if str(weeks[0]) <= (r["order_purchase_timestamp"] or "")[:10] <= "2030"}
    for r in tables["raw_order_items"]:
        r["price"] = r["price"] * 10 if r["order_id"] in late else r["price"]
    again = {(r.product_category_name, r.week_start): r for r in jobs.sales_forecast(spark, raw_dir(tables)).collect()}
    checked = [(r, again[r.product_category_name, r.week_start]) for r in rows if r.week_start < weeks[8]]
    assert all(a.predicted_sales == pytest.approx(b.predicted_sales) for a, b in checked) and any(a.actual_sales != b.actual_sales for a, b in checked)
