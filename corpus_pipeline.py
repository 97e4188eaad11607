"""From raw documents to token ids: the corpus preparation pipeline.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the stage before it
kept. Stages are written as Parquet in the shared work folder and read again, so a
lost executor costs one stage's tasks at most. All but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.bpe import encode
from orderlens.llm.common import read_table, stored
from orderlens.llm.lines import drop_shared_lines
from orderlens.llm.mixing import LANGUAGE_TARGETS, language_labels, repeat_documents
from orderlens.llm.near_text import near_duplicates
from orderlens.llm.quality import keep_good


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects.

    Null and empty texts are scored like others. Repeated rows share a score, so they stay or go together.
    """
    return keep_good(docs, read_table(spark, sf_dir, "labels"))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete lines shared with an earlier document; a document that had nothing else goes.

    Null and empty texts and rows with a null id stay. Rows that share an id are not compared with each other.
    """
    left = drop_shared_lines(docs)
    emptied = F.col("removed_lines").isNotNull() & (F.trim("text") == "")
    return _sized(left.where(~emptied), docs.columns)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with a similarity of 0.8 or more, the one with the smallest id.

    Texts without words and rows with a null id stay. Rows that share an id stay or go together.
    """
    copies = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of languages that fall short of their share; none is dropped.

    Null and empty texts stay once. Repeated rows are repeated each.
    """
    return repeat_documents(docs, language_labels(docs, read_table(spark, sf_dir, "labels")), LANGUAGE_TARGETS)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document. Null and empty texts give no ids; repeated rows are encoded each."""
    return encode(docs)


STAGES = [("quality", quality), ("line dedup", line_dedup), ("near dedup", near_dedup), ("mixing", mix), ("tokens", tokens)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs


def _sized(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Bring ``n_chars`` up to date with the text."""
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.when(F.col("removed_lines").isNull(), F.col("n_chars")).otherwise(F.char_length("text").cast("long")))
    return docs.select(columns)
