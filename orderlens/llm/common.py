"""Helpers shared by the operators: table reading, stored steps, connected groups."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.session import new_work_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write rows to the shared work folder and read them back.

    Cuts lineage; the files survive a lost executor.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def block_count(docs: DataFrame, text: str, block_bytes: int) -> int:
    """Number of blocks of about ``block_bytes`` that the texts fill (1 at least)."""
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(1, math.ceil(total / block_bytes))


def connected_groups(edges: DataFrame, max_passes: int = 60) -> DataFrame:
    """Smallest reachable id of every node: rows ``(node, component)``.

    ``edges`` has long columns ``a`` and ``b``; direction, repeats and
    self-links do not matter. Alternates two steps until nothing changes: every
    node hands its larger neighbours to its smallest one, then its smaller
    neighbours. Both keep the groups connected and end in stars around the
    smallest ids after a number of passes that grows with the logarithm of the
    group size. A node's minimum is a pre-aggregated ``min``, so a hub with very
    many links is not gathered in one task.
    """
    now = stored(_directed(edges), "links")
    before = None
    for _ in range(max_passes):
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = _directed(large)
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a")
        small = small.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", "m"))
        now = stored(_directed(small), "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return nodes.union(now.select("b", "b").distinct())
        before = state
    raise RuntimeError(f"groups still change after {max_passes} passes")


def _directed(edges: DataFrame) -> DataFrame:
    """Distinct links from the larger id to the smaller."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
