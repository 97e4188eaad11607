"""Differential checks against pandas, NumPy and Python arithmetic, and
independence from partitioning."""

import datetime as dt
import math
import os
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.time import round_half_away, whole_days
from orderlens.operators import stats
from orderlens.operators.dedup import first_by_arrival

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(0, 9)), min_size=1, max_size=40), st.integers(1, 5))
def test_dedup_matches_pandas_keep_first(spark, rows, parts):
    pdf = pd.DataFrame(rows, columns=["k", "v"])
    expected = sorted(pdf.drop_duplicates(subset="k", keep="first").itertuples(index=False, name=None), key=repr)
    df = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(rows)], "k string, v long, pos long").repartition(parts)
    df = df.withColumn("_src_ord", F.struct(F.lit("f").alias("file"), F.lit(0).cast("long").alias("block"), F.col("pos").alias("row")))
    got = sorted(((r.k, r.v) for r in first_by_arrival(df.drop("pos"), "k").collect()), key=repr)
    assert got == expected


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(-10**9, 10**9)), min_size=1, max_size=30))
def test_whole_days_match_python_floor(spark, pairs):
    base = dt.datetime(2017, 6, 1)
    rows = [(base + dt.timedelta(seconds=a), base + dt.timedelta(seconds=b)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    assert got == [(b - a) // dt.timedelta(days=1) for a, b in rows]


@SETTINGS
@given(st.lists(st.tuples(st.integers(-10**6, 10**6), st.integers(1, 10**4)), min_size=1, max_size=30))
def test_rounding_matches_decimal_half_up(spark, pairs):
    df = spark.createDataFrame(pairs, "s long, n long")
    got = [r[0] for r in df.select(round_half_away("s", "n", 2)).collect()]
    expected = [float((Decimal(s) / Decimal(n)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for s, n in pairs]
    assert got == expected


def test_correlation_matches_pandas_pairwise(spark):
    rng = np.random.default_rng(11)
    n = 500
    a = rng.normal(size=n)
    b = a * 0.5 + rng.normal(size=n)
    c = rng.exponential(size=n)
    for arr, share in [(a, 0.05), (b, 0.1), (c, 0.02)]:
        arr[rng.random(n) < share] = np.nan
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    expected = pdf.corr()
    df = spark.createDataFrame([tuple(None if math.isnan(x) else float(x) for x in row) for row in pdf.itertuples(index=False)], "a double, b double, c double")
    for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect():
        assert math.isclose(r.r, expected.loc[r.col_a, r.col_b], rel_tol=1e-9, abs_tol=1e-12)


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(13)
    data = {g: rng.lognormal(2, 0.6, size) for g, size in [("x", 200), ("y", 57), ("z", 2), ("most", 3000)]}
    df = spark.createDataFrame([(g, float(v)) for g, vs in data.items() for v in vs], "g string, v double")
    for r in stats.box_stats(df, "g", "v").collect():
        vs = np.sort(data[r.state])
        q1, med, q3 = np.percentile(vs, [25, 50, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        assert np.allclose([r.q1, r.median, r.q3], [q1, med, q3])
        assert r.whisker_lo == min(vs[vs >= lo].min(), q1) and r.whisker_hi == max(vs[vs <= hi].max(), q3)
        assert r.n_outliers == int(((vs < lo) | (vs > hi)).sum()) and r.n == len(vs)


def test_reports_do_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    old = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ["3", "17"]:
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    sorted(tuple(r) for r in jobs.category_rank_by_year(spark, folder).collect()),
                    sorted(tuple(r) for r in jobs.dim_customer(spark, folder).collect()),
                    sorted(tuple(r) for r in jobs.delivery_days_histogram(spark, folder).collect()),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert results[0] == results[1]


def test_duplicate_ids_match_pandas(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    tokens = ["", "NA", "N/A", "null", "NULL", "nan", "None"]
    ids = {"raw_customers": "customer_id", "raw_orders": "order_id", "raw_products": "product_id", "raw_sellers": "seller_id"}
    expected = set()
    for table, id_col in ids.items():
        pdf = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
        for c in pdf.columns:
            if pdf[c].dtype == object:
                pdf[c] = pdf[c].where(~pdf[c].isin(tokens), None)
        rows = pdf.astype(object).where(pdf.notna(), None)
        for key, group in rows.groupby(id_col, dropna=False):
            if len(group) > 1:
                distinct = {tuple(r) for r in group.itertuples(index=False, name=None)}
                expected.add((table, key, len(group), len(distinct) > 1))
    got = {(r.table_name, r.id, r.copies, r.conflicting) for r in jobs.raw_duplicate_ids(spark, folder).collect()}
    assert got == expected and any(c for *_, c in got) and not all(c for *_, c in got)
