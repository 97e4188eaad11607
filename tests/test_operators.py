import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.operators import stats
from orderlens.operators.dedup import first_by_arrival
from orderlens.operators.keys import with_dense_key
from orderlens.operators.sampling import capped_sample, exact_split, seeded_hash, seeded_rank


def _ord(file, row):
    return F.struct(F.lit(file).alias("file"), F.lit(0).cast("long").alias("block"), F.lit(row).cast("long").alias("row"))


def test_first_by_arrival_keeps_first_row_whole_across_partitions(spark):
    rows = [("b", "x2", 5), ("a", None, 1), ("a", "later", 9), (None, "n1", 3), (None, "n2", 2), ("b", "x1", 4)]
    df = spark.createDataFrame(rows, "id string, city string, pos long").repartition(3)
    df = df.withColumn("_src_ord", F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"), F.col("pos").alias("row")))
    out = {r.id: (r.city, r.pos) for r in first_by_arrival(df, "id").collect()}
    assert out == {"a": (None, 1), "b": ("x1", 4), None: ("n2", 2)}


def test_first_by_arrival_hot_key(spark):
    n = 20000
    df = spark.range(n).select(
        (F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))).alias("k"),
        F.col("id").alias("v"),
        F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"), (n - F.col("id")).alias("row")).alias("_src_ord"),
    )
    out = first_by_arrival(df, "k")
    hot = out.where("k = 'hot'").first()
    assert hot.v == max(i for i in range(n) if i % 3 == 0)
    assert out.count() == 1 + sum(1 for i in range(n) if i % 3)


@pytest.mark.parametrize("chunk", [1, 3, 1 << 20])
@pytest.mark.parametrize("contiguous", [False, True])
def test_dense_key_matches_sorted_positions(spark, chunk, contiguous):
    random.seed(7)
    rows = []
    for f in ["b", "a", "c"]:
        n = random.randint(1, 17)
        keep = range(n) if contiguous else sorted(random.sample(range(40), n))
        rows += [(f, r) for r in keep]
    df = spark.createDataFrame(rows, "file string, row long").repartition(4)
    df = df.withColumn("_src_ord", F.struct("file", F.lit(0).cast("long").alias("block"), "row"))
    got = {(r.file, r.row): r.k for r in with_dense_key(df, "k", chunk_rows=chunk, contiguous=contiguous).collect()}
    expected = {pos: i + 1 for i, pos in enumerate(sorted(rows))}
    assert got == expected


def test_histogram_edges_and_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (1.0,), (39.0,), (40.0,), (None,)], "v double")
    h = {r.bin: r for r in stats.equal_width_histogram(df, "v", 40).collect()}
    assert len(h) == 40
    assert (h[1].n, h[2].n, h[40].n) == (1, 1, 2)
    assert sum(r.n for r in h.values()) == 4
    assert h[1].bin_lo == 0.0 and h[40].bin_hi == 40.0


def test_histogram_constant_and_empty(spark):
    df = spark.createDataFrame([(7.0,), (7.0,)], "v double")
    h = {r.bin: r for r in stats.equal_width_histogram(df, "v", 40).collect()}
    assert h[1].bin_lo == 6.5 and h[40].bin_hi == 7.5 and h[21].n == 2
    assert sum(r.n for r in h.values()) == 2
    empty = spark.createDataFrame([(None,)], "v double")
    assert stats.equal_width_histogram(empty, "v", 40).count() == 0


def test_histogram_against_numpy(spark):
    rng = np.random.default_rng(3)
    vals = rng.gamma(2.0, 4.0, 3000) - 2
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    got = [r.n for r in stats.equal_width_histogram(df, "v", 40).orderBy("bin").collect()]
    expected, _ = np.histogram(vals, bins=40)
    assert sum(got) == 3000
    assert np.abs(np.array(got) - expected).sum() <= 2  # only values on an inner edge may move


def test_box_stats_example_and_whiskers(spark):
    vals = [1, 2, 3, 4, 5, 100]
    df = spark.createDataFrame([("s", float(v)) for v in vals] + [("t", 3.0)], "state string, d double")
    out = {r.state: r for r in stats.box_stats(df, "state", "d").collect()}
    s = out["s"]
    assert (s.n, s.q1, s.median, s.q3) == (6, 2.25, 3.5, 4.75)
    assert (s.whisker_lo, s.whisker_hi, s.n_outliers) == (1.0, 5.0, 1)
    t = out["t"]
    assert (t.q1, t.whisker_lo, t.whisker_hi, t.n_outliers) == (3.0, 3.0, 3.0, 0)
    rows = stats.outlier_rows(df, "state", "d").collect()
    assert [r.d for r in rows] == [100.0]


def test_box_stats_approx_within_rank_tolerance(spark):
    rng = np.random.default_rng(5)
    data = [("a", float(v)) for v in rng.normal(10, 3, 5000)] + [("b", float(v)) for v in rng.exponential(2, 300)]
    df = spark.createDataFrame(data, "state string, d double")
    for r in stats.box_stats_approx(df, "state", "d").collect():
        vals = np.sort([v for s, v in data if s == r.state])
        n = len(vals)
        for p, q in [(0.25, r.q1), (0.5, r.median), (0.75, r.q3)]:
            rank = np.searchsorted(vals, q)
            assert vals[rank] == q
            assert abs(rank - p * (n - 1)) <= max(1, 0.01 * n)
        assert r.whisker_lo <= r.q1 <= r.median <= r.q3 <= r.whisker_hi


def test_correlation_pairwise_and_constant(spark):
    rows = [(1.0, 2.0, 1.0), (2.0, 4.0, 1.0), (3.0, 5.0, 1.0), (100.0, None, 1.0), (None, 9.0, 1.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    out = {(r.col_a, r.col_b): r.r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert len(out) == 9
    assert round(out[("a", "b")], 6) == 0.981981 and out[("a", "b")] == out[("b", "a")]
    assert out[("a", "a")] == 1.0 and out[("c", "c")] is None and out[("a", "c")] is None


def test_approx_quantiles_against_exact(spark):
    vals = [float(v) for v in np.random.default_rng(9).lognormal(2, 0.5, 4000)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    ps = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
    out = stats.approx_quantiles(df, "v", ps).orderBy("p").collect()
    s = np.sort(vals)
    prev = -math.inf
    for r in out:
        rank = np.searchsorted(s, r.value)
        assert abs(rank - r.p * (len(s) - 1)) <= max(1, 0.01 * len(s))
        assert r.value >= prev
        prev = r.value


def test_seeded_rank_is_a_permutation_independent_of_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "k")
    a = {r.k: r._rank for r in seeded_rank(df.repartition(7), ["k"], 42).collect()}
    b = {r.k: r._rank for r in seeded_rank(df.repartition(2), ["k"], 42).collect()}
    assert a == b and sorted(a.values()) == list(range(1, 5001))


@pytest.mark.parametrize("n,train,test", [(7, 4, 3), (20, 14, 6), (1, 0, 1), (10, 7, 3)])
def test_exact_split_sizes(spark, n, train, test):
    df = spark.range(n).withColumnRenamed("id", "order_item_key")
    out = exact_split(df, ["order_item_key"], 0.3, 42)
    counts = {r.split: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts.get("train", 0) == train and counts.get("test", 0) == test
    assert out.select("order_item_key").distinct().count() == n


def test_capped_sample_exact_and_stable(spark):
    df = spark.range(2001).withColumnRenamed("id", "k")
    a = capped_sample(df.repartition(5), ["k"], 200, 42)
    b = capped_sample(df.repartition(3), ["k"], 200, 42)
    ka = sorted(r.k for r in a.collect())
    assert len(set(ka)) == 200 and ka == sorted(r.k for r in b.collect())
    assert capped_sample(df, ["k"], 5000, 42).count() == 2001


def test_capped_sample_is_the_smallest_hashes(spark):
    df = spark.range(30000).select((F.col("id") * 7).alias("k"), (F.col("id") % 5).alias("v"))
    hashes = sorted((r.h, r.k) for r in df.select("k", seeded_hash(42, ["k"], "sample").alias("h")).collect())
    expected = sorted(k for _, k in hashes[:1234])
    got = sorted(r.k for r in capped_sample(df.repartition(9), ["k"], 1234, 42).collect())
    assert got == expected


def test_correlation_of_a_constant_column_is_null(spark):
    from orderlens.operators.stats import correlation_matrix

    for rows in (49, 103):
        x = spark.range(4 * rows, numPartitions=4).selectExpr("CAST(id % 7 AS DOUBLE) AS a", "1 AS quantity")
        cells = {(r.col_a, r.col_b): r.r for r in correlation_matrix(x, ["a", "quantity"]).collect()}
        assert cells == {("a", "a"): 1.0, ("a", "quantity"): None, ("quantity", "a"): None, ("quantity", "quantity"): None}
