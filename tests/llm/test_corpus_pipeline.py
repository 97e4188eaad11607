from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm.common import read_table


def test_stages_keep_columns_and_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = read_table(spark, folder, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        out = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        if name != "tokens":
            assert out.columns == docs.columns
        docs = out
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] >= sizes[3] > 0 and sizes[5] == sizes[4] >= sizes[3]


def test_empty_and_null_documents(spark, data_dir):
    docs = spark.createDataFrame([(1, None, None, None, None), (2, "", "en", "s", 0), (None, "a text", None, "s", 6)], "doc_id long, text string, lang string, source string, n_chars long")
    for rows in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES[1:]:
            assert stage(spark, rows, f"{data_dir}/sf0.001").count() == rows.count(), name


def test_clashing_columns(spark, data_dir):
    """Columns named like those that the stages work with change nothing."""
    names = ["copies", "copy", "gone", "flags", "line", "first", "rate", "score", "class", "component", "kept", "node", "domain", "row", "_id"]
    docs = read_table(spark, f"{data_dir}/sf0.001", "documents").limit(60)
    more = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, more, f"{data_dir}/sf0.001")
        assert out.columns == more.columns, name
        assert sorted(map(tuple, out.select(docs.columns).collect()), key=repr) == sorted(map(tuple, stage(spark, docs, f"{data_dir}/sf0.001").collect()), key=repr), name
