"""Each query with reference SQL gives the same rows in Spark and in DuckDB,
over the odd-rows tables and a generated sample."""

import datetime as dt
import decimal
import math
import os

import duckdb
import pytest

from orderlens import jobs
from orderlens.oracle import oracle_queries
from orderlens.schema import RAW_TABLES

QUERIES = oracle_queries()
# Queries that store tables or run streams: checked on one folder only.
HEAVY = {
    "warehouse_full_refresh",
    "warehouse_row_counts",
    "dimension_reload_cascade",
    "fact_items_insert_ignore",
    "fact_delivery_insert_ignore",
    "orders_stream_clean",
    "fact_items_stream_load",
}


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _sort_key(row):
    return tuple((x is None, round(x, 6) if isinstance(x, float) else x) if not isinstance(x, str) else (False, x) for x in row)


def _compare(expected, got):
    e = sorted((tuple(_norm(x) for x in r) for r in expected), key=lambda r: repr(_sort_key(r)))
    g = sorted((tuple(_norm(x) for x in r) for r in got), key=lambda r: repr(_sort_key(r)))
    assert len(e) == len(g)
    for re_, rg in zip(e, g):
        assert len(re_) == len(rg)
        assert all(_same(x, y) for x, y in zip(re_, rg)), (re_, rg)


def _duck(folder):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_rows(spark, data_dir, name):
    folder = os.path.join(data_dir, "odd")
    expected = _duck(folder).execute(QUERIES[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    _compare(expected, got)


@pytest.mark.parametrize("name", sorted(set(QUERIES) - HEAVY))
def test_sample(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.001")
    expected = _duck(folder).execute(QUERIES[name]).fetchall()
    got = getattr(jobs, name)(spark, folder).collect()
    _compare(expected, got)
