"""The query plans stay in the JVM: no Python UDF operator in any report or
analytics plan, and the raw scans read only the columns a query uses."""

import os
import re

import pytest

from orderlens import jobs
from orderlens.plans import warehouse

PURE_JOBS = [
    "clean_orders", "dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order", "dim_geolocation",
    "fact_order_items", "fact_order_delivery", "unparsable_order_timestamps", "orphan_order_items",
    "raw_duplicate_ids", "payment_reconciliation", "sales_by_year", "sales_rollup", "category_rank_by_year",
    "new_customers", "avg_delivery_by_year", "product_revenue", "sales_by_weekday", "category_monthly_sales",
    "seller_revenue_rank_by_state", "freight_share_by_category", "late_delivery_rate_by_state",
    "on_time_rate_by_month", "repeat_customers", "order_status_by_year", "review_score_distribution",
    "zip_prefix_locations", "delivery_dataset", "delivery_days_histogram", "delay_days_histogram",
    "monthly_delivery_trend", "delivery_box_by_customer_state", "delivery_box_by_seller_state",
    "delivery_box_approx_by_customer_state", "delivery_outlier_rows", "delivery_correlation",
    "delivery_days_quantiles_approx", "delivery_by_state_pair", "review_score_by_delay",
    "delivery_days_by_distance", "training_dataset",
]
PYTHON_OPERATORS = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonMapInArrow")


@pytest.mark.parametrize("name", PURE_JOBS)
def test_no_python_operators(spark, data_dir, name, capsys):
    df = getattr(jobs, name)(spark, os.path.join(data_dir, "sf0.001"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    assert "FileScan parquet" in plan
    assert not PYTHON_OPERATORS.search(plan)


def test_sales_report_scans_only_used_columns(spark, data_dir, capsys):
    df = jobs.sales_by_year(spark, os.path.join(data_dir, "sf0.001"))
    capsys.readouterr()
    df.explain()
    plan = capsys.readouterr().out
    items_scan = next(line for line in plan.splitlines() if "raw_order_items.parquet" in line and "FileScan" in line)
    assert "shipping_limit_date" not in items_scan
    reviews_scans = [line for line in plan.splitlines() if "raw_order_reviews.parquet" in line]
    assert not reviews_scans


def test_item_fact_is_built_once(spark, data_dir, capsys, monkeypatch):
    built = []
    monkeypatch.setattr(warehouse, "staged", lambda df, name, stage=warehouse.staged: built.append(df) or stage(df, name))
    df = jobs.fact_order_items(spark, os.path.join(data_dir, "sf0.001"))
    scans = []
    for plan in (*built, df):
        capsys.readouterr()
        plan.explain()
        scans.append(sum("FileScan" in x and "raw_order_items.parquet" in x for x in capsys.readouterr().out.splitlines()))
    assert scans == [1, 0]
