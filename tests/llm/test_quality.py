import numpy as np
from pyspark.sql import functions as F

from orderlens.llm.common import read_table
from orderlens.llm.quality import FEATURES, features, fit, keep_good, quality_report, score_documents


def test_odd_texts_have_finite_features():
    for text in (None, "", " \n", "!", "a", "é" * 1000, "x " * 100_000):
        values = features(text)
        assert len(values) == len(FEATURES) and np.isfinite(values).all()


def test_pairs_learn_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = quality_report(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").select("score", "quality", "predicted").collect()
    good = np.array([r.score for r in rows if r.quality == 1])
    bad = np.array([r.score for r in rows if r.quality == 0])
    assert (good[:, None] > bad).mean() > 0.95
    assert np.mean([r.predicted == r.quality for r in rows]) > 0.95


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "a b", None)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(1, 1), (1, None), (None, 0)], "doc_id long, quality int")
    assert score_documents(docs, labels).where("score between 0 and 1").count() == 3
    assert keep_good(docs, labels.limit(0)).columns == docs.columns
    assert score_documents(docs.limit(0), labels).count() == 0
    assert score_documents(docs, labels.where(F.lit(False))).where("score = 0.5").count() == 3
