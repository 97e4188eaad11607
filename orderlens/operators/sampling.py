"""Seeded, exact-size sampling and splitting, independent of row order and
partitioning: every row gets a uniform 64-bit hash of (seed, key), and rows are
ranked by it. The rank is computed without a global window: hashes are cut
into order-preserving buckets by their top bits, each bucket is ranked by a
bounded window, and bucket offsets are running totals of bucket counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import floor_div

BUCKET_BITS = 18


def seeded_hash(seed: int, keys: list[str], salt: str = "") -> Column:
    """Uniform hash of (seed, salt, keys) as a non-negative long; ``salt`` makes
    independent draws (e.g. the sample and the split) from one seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit(salt), *[F.col(k) for k in keys]), 1)


def seeded_rank(df: DataFrame, keys: list[str], seed: int, name: str = "_rank", salt: str = "") -> DataFrame:
    """Add ``name`` = 1..n, a uniformly random permutation fixed by ``seed``
    and the key values (ties in the hash are broken by the keys)."""
    h = seeded_hash(seed, keys, salt)
    staged = df.select("*", h.alias("_h")).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 63 - BUCKET_BITS))
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    # One row per non-empty bucket (at most 2^BUCKET_BITS rows).
    running = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_b", F.coalesce(F.sum("_bn").over(running), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy("_h", *keys)
    ranked = staged.withColumn("_rn", F.row_number().over(within)).join(offsets, "_b")
    return ranked.select(*df.columns, (F.col("_off") + F.col("_rn")).cast("long").alias(name))


def capped_sample(df: DataFrame, keys: list[str], cap: int, seed: int) -> DataFrame:
    """Exactly ``cap`` distinct rows drawn uniformly without replacement (all
    rows when there are at most ``cap``): the ``cap`` smallest seeded hashes.

    Rows are counted per order-preserving hash bucket (one partial
    aggregation); the first bucket whose running count reaches ``cap`` bounds
    the candidates, so only about ``cap`` rows plus one bucket reach the final
    top-k, however many partitions or rows the input has."""
    h = seeded_hash(seed, keys, "sample")
    staged = df.select("*", h.alias("_h")).withColumn("_b", F.shiftrightunsigned(F.col("_h"), 63 - BUCKET_BITS))
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_bn"))
    # One row per non-empty bucket (at most 2^BUCKET_BITS rows).
    running = F.sum("_bn").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    boundary = counts.select("_b", running.alias("_run")).where(F.col("_run") >= cap).agg(F.min("_b")).scalar()
    candidates = staged.where(boundary.isNull() | (F.col("_b") <= boundary))
    return candidates.orderBy("_h", *keys).limit(cap).drop("_h", "_b")


def exact_split(df: DataFrame, keys: list[str], test_share: float, seed: int) -> DataFrame:
    """Assign every row to 'train' or 'test': test gets ceil(test_share * n)
    rows chosen uniformly at random by ``seed``; adds column ``split``."""
    parts = round(test_share * 1_000_000)
    n = df.select(F.count(F.lit(1))).scalar()
    # ceil(n * test_share) in exact integer arithmetic.
    n_test = floor_div(n * F.lit(parts) + F.lit(999_999), F.lit(1_000_000).cast("long"))
    ranked = seeded_rank(df, keys, seed, "_rank", salt="split")
    return ranked.select(
        *df.columns, F.when(F.col("_rank") <= n_test, F.lit("test")).otherwise(F.lit("train")).alias("split")
    )
