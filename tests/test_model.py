"""Delivery-time model: training rows, split, encodings fitted on the training
side, the forest's laws, metrics and importances."""

import os
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators.sampling import capped_sample
from orderlens.plans import model
from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.session import staged
from orderlens.sources.raw import open_raw

SMALL_FOREST = model.ForestParams(num_trees=12, max_depth=6)


@pytest.fixture(scope="module")
def run(spark, data_dir):
    wh = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd")))
    return model.run_model(wh, model.ModelParams(cap=2000, forest=SMALL_FOREST))


def test_training_rows_capped_and_labelled(spark, data_dir):
    wh = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd")))
    full = model.training_dataset(wh, cap=None)
    n = full.count()
    assert full.where(F.col("delivery_days").isNull()).count() == 0
    capped = model.training_dataset(wh, cap=1000, seed=42)
    keys = [r.order_item_key for r in capped.collect()]
    assert len(keys) == len(set(keys)) == 1000 < n
    assert sorted(keys) == sorted(r.order_item_key for r in model.training_dataset(wh, cap=1000, seed=42).collect())


@pytest.mark.parametrize("labelled_every", [1, 40])
def test_draw_joins_few_items(spark, data_dir, monkeypatch, labelled_every):
    wh = WarehouseBuilder(open_raw(spark, os.path.join(data_dir, "odd")))
    tables = {name: staged(wh.table(name), name) for name in ("dim_order", "dim_customer", "dim_seller", "dim_date", "dim_product", "fact_order_items")}
    delivered = F.when(F.crc32("order_id") % labelled_every == 0, F.col("order_delivered_customer_date"))
    tables["dim_order"] = tables["dim_order"].withColumn("order_delivered_customer_date", delivered)
    wh = SimpleNamespace(**tables)
    joined, join = [], model.labelled_rows
    monkeypatch.setattr(model, "labelled_rows", lambda wh, items=None: joined.append((wh.fact_order_items if items is None else items).count()) or join(wh, items))
    drawn = {r.order_item_key for r in model.training_dataset(wh, cap=20).collect()}
    assert joined[0] < wh.fact_order_items.count() / 4
    assert len(joined) == 1 or labelled_every > 1  # rare labels need more items
    assert drawn == {r.order_item_key for r in capped_sample(join(wh), ["order_item_key"], 20, 42).collect()} and len(drawn) == 20


def test_split_sizes(run):
    counts = {r.split: r["count"] for r in run.split.groupBy("split").count().collect()}
    assert counts == {"train": 1400, "test": 600}


def test_encoding_fitted_on_train_and_unseen_is_zero(spark):
    rows = [(i, s, t, 2017, 1, None, 10.0, 2.0, 3.0, 1, v, 1.0, float(d)) for i, (s, t, v, d) in enumerate(
        [("a", "x", 1.0, 5), ("b", "x", 2.0, 6), ("b", "y", 3.0, 7), ("a", "y", 10.0, 8), ("a", "x", None, 9)]
    )]
    schema = ("order_item_key long, customer_state string, seller_state string, year int, month int, "
              "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double, "
              "quantity int, price double, freight_value double, delivery_days double")
    train = spark.createDataFrame(rows, schema).withColumn("split", F.lit("train"))
    fitted = model.fit(train, forest=None)
    assert fitted.feature_names[:4] == ["cat__customer_state_a", "cat__customer_state_b", "cat__seller_state_x", "cat__seller_state_y"]
    assert "num__product_weight_g" not in fitted.feature_names and fitted.medians["price"] == 2.5
    test = spark.createDataFrame([(99, "z", None, 2018, 2, 1.0, 1.0, 1.0, 1.0, 1, None, 1.0, 3.0)], schema).withColumn("split", F.lit("test"))
    vec = model.features(fitted, test).first().features
    assert vec[:4] == [0.0, 0.0, 0.0, 0.0] and vec[4 + fitted.feature_names[4:].index("num__price")] == 2.5
    slots = model.state_slots(train).orderBy("position").collect()
    assert [(r.position, r.feature) for r in slots] == list(enumerate(fitted.feature_names[:4]))
    med = {r.column_name: r.median for r in model.column_medians(train).collect()}
    assert "product_weight_g" not in med and med["price"] == 2.5


def test_forest_laws(run):
    train_labels = [r.delivery_days for r in run.split.where("split = 'train'").select("delivery_days").collect()]
    lo, hi = min(train_labels), max(train_labels)
    preds = run.scored.collect()
    assert len(preds) == 600
    assert all(lo <= p.prediction <= hi for p in preds)
    labels = np.array([p.label for p in preds])
    mae = np.mean(np.abs(labels - np.array([p.prediction for p in preds])))
    assert mae < np.mean(np.abs(labels - np.mean(train_labels)))
    m = run.metrics.first()
    assert abs(m.MAE - mae) < 1e-9 and m.R2 <= 1 and (m.train_size, m.test_size) == (1400, 600)


def test_importances(run):
    imp = run.importances.collect()
    assert abs(sum(r.importance for r in imp) - 1) < 1e-6 and all(r.importance >= 0 for r in imp)
    assert {r.feature for r in imp} == set(run.model.feature_names)
    assert [r.importance for r in imp] == sorted((r.importance for r in imp), reverse=True)
    assert any(r.importance > 0 for r in imp if r.feature.startswith("cat__"))
    top = model.top_importances(run.importances, 5).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5] and min(r.importance for r in top) >= imp[5].importance


def test_model_outputs_written(spark, run, tmp_dir):
    paths = model.write_model_outputs(run, os.path.join(tmp_dir, "out"))
    csv = spark.read.option("header", True).csv(paths["importances"])
    assert csv.columns == ["feature", "importance"] and csv.count() == len(run.model.feature_names)
    js = spark.read.json(paths["metrics"])
    assert sorted(js.columns) == ["MAE", "R2", "test_size", "train_size"] and js.count() == 1


def test_forest_depends_on_rows_not_on_their_layout(run):
    train, test = (run.split.where(F.col("split") == s) for s in ("train", "test"))
    few = model.ForestParams(num_trees=3, max_depth=5)
    found = []
    for parts in (1, 5):
        fitted = model.fit(model.fit_layout(train.repartition(parts)), few)
        found.append(sorted((r.order_item_key, r.prediction) for r in model.predictions(fitted, test).collect()))
    assert found[0] == found[1]


def test_equal_labels_have_no_r2(spark):
    scored = spark.range(196, numPartitions=4).selectExpr("0.1D + 0.2D AS label", "CAST(id AS DOUBLE) AS prediction")
    split = spark.createDataFrame([(1, "train"), (2, "test")], "order_item_key long, split string")
    assert model.regression_metrics(scored, split).first().R2 is None
