"""Runnable jobs: one function per report or load step, each taking a Spark
session and the folder holding the raw order tables (``raw_<name>.parquet``)
and returning the result as a DataFrame.

Jobs that store tables (the warehouse, streams, landed copies, model files)
write under a new folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.plans import addresses, baskets, cities, complaints, customers, delivery, forecast, load, model, outlook, quality, reports, sellers, stages
from orderlens.plans.warehouse import CLEAN_ORDER_COLUMNS, WarehouseBuilder, first_reviews
from orderlens.schema import WAREHOUSE
from orderlens.session import new_work_dir
from orderlens.operators.dedup import first_by_arrival
from orderlens.sources.raw import ORD, open_raw
from orderlens.sources.versioned import VersionedWarehouse
from orderlens.sources.warehouse import StoredWarehouse
from orderlens.streaming import orders as streams

# ---------------------------------------------------------------- helpers


def _builder(spark: SparkSession, raw_dir: str, keys: bool | set[str] = True) -> WarehouseBuilder:
    return WarehouseBuilder(open_raw(spark, raw_dir), keys=keys)


def _report_wh(spark: SparkSession, raw_dir: str) -> WarehouseBuilder:
    """Warehouse plans for reports, which never read surrogate keys."""
    return _builder(spark, raw_dir, keys=False)


def _rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    return delivery.delivery_dataset(_report_wh(spark, raw_dir))


def _new_store(spark: SparkSession, name: str) -> StoredWarehouse:
    location = new_work_dir(spark, name)
    db = f"{name}_{uuid.uuid4().hex[:10]}"
    return StoredWarehouse(spark, db).create(location)


def _refreshed_store(spark: SparkSession, raw_dir: str, name: str) -> StoredWarehouse:
    store = _new_store(spark, name)
    load.full_refresh(open_raw(spark, raw_dir), store)
    return store


_MODEL_RUNS: dict[tuple, model.ModelRun] = {}


def _input_files(spark: SparkSession, raw_dir: str) -> tuple:
    """Path, size and time of every file that the model's rows come from."""
    files = []
    for table in ("raw_customers", "raw_orders", "raw_order_items", "raw_order_reviews", "raw_products", "raw_sellers"):
        rows = spark.read.parquet(f"{raw_dir}/{table}.parquet")
        state = rows.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files += sorted(map(tuple, state.collect()))
    return tuple(files)


def _model_run(spark: SparkSession, raw_dir: str) -> model.ModelRun:
    """The model run over the present input files, shared by the model reports.

    Only the latest run is kept; changed files give a new one."""
    key = (spark.sparkContext.applicationId, _input_files(spark, raw_dir))
    if key not in _MODEL_RUNS:
        wh = _builder(spark, raw_dir, keys={"fact_order_items"})
        run = model.run_model(wh, model.ModelParams())
        _MODEL_RUNS.clear()
        _MODEL_RUNS[key] = run
    return _MODEL_RUNS[key]


def _quarantined(rows: DataFrame, name: str) -> DataFrame:
    """Write rejected rows to a new quarantine table and return what it holds."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.mode("errorifexists").parquet(path)
    return rows.sparkSession.read.parquet(path)


# ---------------------------------------------------------------- warehouse build


def raw_ingest(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load.land_raw(open_raw(spark, raw_dir), new_work_dir(spark, "raw_landed"))


def clean_orders(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _builder(spark, raw_dir).clean_orders.select(*CLEAN_ORDER_COLUMNS)


def _table(name: str):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return _builder(spark, raw_dir).table(name).select(*WAREHOUSE[name].column_names)

    job.__name__ = name
    job.__doc__ = f"Build the {name} warehouse table from the raw tables."
    return job


dim_date = _table("dim_date")
dim_customer = _table("dim_customer")
dim_product = _table("dim_product")
dim_seller = _table("dim_seller")
dim_order = _table("dim_order")
dim_geolocation = _table("dim_geolocation")
fact_order_items = _table("fact_order_items")
fact_order_delivery = _table("fact_order_delivery")


# ---------------------------------------------------------------- quality


def constraint_check(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.constraint_check(load.staged_warehouse(open_raw(spark, raw_dir)))


def unparsable_order_timestamps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Order timestamp texts that cannot be read, stored in a quarantine table."""
    rejected = quality.unparsable_order_timestamps(open_raw(spark, raw_dir).table("raw_orders"))
    return _quarantined(rejected, "quarantine_timestamps")


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Item lines that the item fact drops, stored in a quarantine table."""
    raw = open_raw(spark, raw_dir)
    b = WarehouseBuilder(raw, keys=False)
    dropped = quality.orphan_order_items(
        raw.table("raw_order_items"),
        b.clean_orders,
        raw.table("raw_products").select("product_id"),
        raw.table("raw_sellers").select("seller_id"),
    )
    return _quarantined(dropped, "quarantine_items")


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each cleaned order's raw payments against its raw lines (price + freight)."""
    raw = open_raw(spark, raw_dir)
    orders = WarehouseBuilder(raw, keys=False).clean_orders
    return quality.payment_reconciliation(orders, raw.table("raw_order_items"), raw.table("raw_order_payments"))


def raw_duplicate_ids(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = open_raw(spark, raw_dir)
    return quality.duplicate_ids({t: raw.table(t) for t in quality.ID_COLUMNS})


# ---------------------------------------------------------------- load jobs


def warehouse_full_refresh(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _new_store(spark, "warehouse")
    return load.full_refresh(open_raw(spark, raw_dir), store)


def warehouse_row_counts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return load.warehouse_row_counts(_refreshed_store(spark, raw_dir, "warehouse"))


def fact_items_insert_ignore(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = VersionedWarehouse(spark, new_work_dir(spark, "items_load")).create()
    batch = _builder(spark, raw_dir).fact_order_items.checkpoint(eager=True)
    for _ in range(2):
        load.insert_ignore(store, "fact_order_items", batch, ["order_id", "product_id", "seller_id"])
    return store.table("fact_order_items")


def fact_delivery_insert_ignore(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = VersionedWarehouse(spark, new_work_dir(spark, "delivery_load")).create()
    batch = _builder(spark, raw_dir).fact_order_delivery.checkpoint(eager=True)
    for _ in range(2):
        load.insert_ignore(store, "fact_order_delivery", batch, ["order_id"])
    return store.table("fact_order_delivery")


def dimension_reload_cascade(spark: SparkSession, raw_dir: str) -> DataFrame:
    store = _refreshed_store(spark, raw_dir, "warehouse")
    rebuilt = _builder(spark, raw_dir).dim_product
    return load.reload_dimension(store, "dim_product", rebuilt)


# ---------------------------------------------------------------- reports


def _report(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(_report_wh(spark, raw_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


sales_by_year = _report(reports.sales_by_year)
sales_rollup = _report(reports.sales_rollup)
category_rank_by_year = _report(reports.category_rank_by_year)
new_customers = _report(reports.new_customers)
avg_delivery_by_year = _report(reports.avg_delivery_by_year)
product_revenue = _report(reports.product_revenue)
sales_by_weekday = _report(reports.sales_by_weekday)
category_monthly_sales = _report(reports.category_monthly_sales)
seller_revenue_rank_by_state = _report(reports.seller_revenue_rank_by_state)
freight_share_by_category = _report(reports.freight_share_by_category)
late_delivery_rate_by_state = _report(reports.late_delivery_rate_by_state)
on_time_rate_by_month = _report(reports.on_time_rate_by_month)
repeat_customers = _report(reports.repeat_customers)
order_status_by_year = _report(reports.order_status_by_year)
review_score_distribution = _report(reports.review_score_distribution)
zip_prefix_locations = _report(reports.zip_prefix_locations)


customer_rfm_scores = _report(customers.customer_rfm_scores)
customer_cohort_retention = _report(customers.customer_cohort_retention)
products_bought_together = _report(baskets.products_bought_together)


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, sales, lateness and review score per seller."""
    raw = open_raw(spark, raw_dir)
    wh = WarehouseBuilder(raw, keys=False)
    return sellers.seller_scorecard(wh, wh.clean_orders, raw.table("raw_order_items"))


def city_name_lookup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The common name of every city spelling in the raw customers, sellers and locations."""
    raw = open_raw(spark, raw_dir)
    texts = {"raw_customers": "customer_city", "raw_sellers": "seller_city", "raw_geolocation": "geolocation_city"}
    return cities.city_name_lookup(*[raw.table(table).select(column) for table, column in texts.items()])


def delivery_stage_times(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Days in approval, handling and transit, for late and punctual orders of each month."""
    return stages.delivery_stage_times(_report_wh(spark, raw_dir).clean_orders)


def review_complaint_words(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Words of review comments with their odds of marking a bad review."""
    return complaints.review_complaint_words(spark.read.parquet(os.path.join(raw_dir, "raw_order_reviews.parquet")))


def customer_address_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every person's delivery addresses over time, written as a table of a new warehouse."""
    raw = open_raw(spark, raw_dir)
    wh = WarehouseBuilder(raw, keys=False)
    zips = first_by_arrival(raw.table("raw_customers").select("customer_id", "customer_zip_code_prefix", ORD), "customer_id").drop(ORD)
    history = addresses.customer_address_history(wh.clean_orders, wh.dim_customer.join(zips, "customer_id"))
    table = _new_store(spark, "warehouse").name("customer_address_history")
    history.write.saveAsTable(table)
    return spark.table(table)


sales_forecast = _report(outlook.sales_forecast)


# ---------------------------------------------------------------- delivery analytics


def _analysis(fn):
    def job(spark: SparkSession, raw_dir: str) -> DataFrame:
        return fn(_rows(spark, raw_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def delivery_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _rows(spark, raw_dir)


delivery_days_histogram = _analysis(delivery.delivery_days_histogram)
delay_days_histogram = _analysis(delivery.delay_days_histogram)
monthly_delivery_trend = _analysis(delivery.monthly_delivery_trend)
delivery_box_by_customer_state = _analysis(delivery.delivery_box_by_customer_state)
delivery_box_by_seller_state = _analysis(delivery.delivery_box_by_seller_state)
delivery_box_approx_by_customer_state = _analysis(delivery.delivery_box_approx_by_customer_state)
delivery_outlier_rows = _analysis(delivery.delivery_outlier_rows)
delivery_correlation = _analysis(delivery.delivery_correlation)
delivery_days_quantiles_approx = _analysis(delivery.delivery_days_quantiles_approx)
delivery_by_state_pair = _analysis(delivery.delivery_by_state_pair)
review_score_by_delay = _analysis(delivery.review_score_by_delay)


def delivery_days_by_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery time per band of customer-to-seller distance."""
    raw = open_raw(spark, raw_dir)
    customers = first_by_arrival(raw.table("raw_customers").select("customer_id", "customer_zip_code_prefix", ORD), "customer_id")
    sellers = first_by_arrival(raw.table("raw_sellers").select("seller_id", "seller_zip_code_prefix", ORD), "seller_id")
    return delivery.delivery_days_by_distance(WarehouseBuilder(raw, keys=False), customers.drop(ORD), sellers.drop(ORD))


def delivery_descriptive_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the delivery rows once (checkpointed), write the six result tables
    under a new folder, and report each table's row count."""
    out = new_work_dir(spark, "descriptive")
    rows = _rows(spark, raw_dir).checkpoint(eager=True)
    counts = [("delivery_dataset", rows.count())]
    for name, fn in delivery.DESCRIPTIVE_REPORTS.items():
        path = os.path.join(out, name)
        fn(rows).write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, row_count bigint")


# ---------------------------------------------------------------- model


def training_dataset(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.training_dataset(_builder(spark, raw_dir, keys={"fact_order_items"}))


def train_test_split(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model_run(spark, raw_dir).split.select("order_item_key", "split")


def _train(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model_run(spark, raw_dir).split.where(F.col("split") == "train")


def one_hot_state_encoding(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.state_slots(_train(spark, raw_dir))


def median_impute(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.column_medians(_train(spark, raw_dir))


def feature_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    run = _model_run(spark, raw_dir)
    return model.features(run.model, run.split)


def forest_train(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The fitted forest, one row per tree: its weight, depth and node count."""
    forest = _model_run(spark, raw_dir).model.forest
    rows = [(i, float(w), t.depth, t.numNodes) for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(rows, "tree int, weight double, depth int, nodes int")


def forest_predict(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model_run(spark, raw_dir).scored


def regression_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model_run(spark, raw_dir).metrics


def feature_importances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _model_run(spark, raw_dir).importances


def top_feature_importances(spark: SparkSession, raw_dir: str) -> DataFrame:
    return model.top_importances(_model_run(spark, raw_dir).importances, 20)


def delivery_model_job(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The whole predictive job, writing importances (CSV) and metrics (JSON)."""
    run = _model_run(spark, raw_dir)
    model.write_model_outputs(run, new_work_dir(spark, "delivery_model"))
    return run.metrics


delivery_forecast = _report(forecast.delivery_forecast)


# ---------------------------------------------------------------- streaming


def _raw_path(raw_dir: str, table: str) -> str:
    """Stream source path of a raw table: its folder, or, when the table is a
    single file, a glob matching just that file (the file stream source lists
    folders and globs, not single files)."""
    path = os.path.join(raw_dir, f"{table}.parquet")
    return path if os.path.isdir(path) else f"{path[:-1]}[{path[-1]}]"


def orders_stream_clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    work = new_work_dir(spark, "orders_stream")
    streams.clean_orders_stream(spark, _raw_path(raw_dir, "raw_orders"), work)
    return streams.cleaned_orders(spark, work)


def delivery_kpi_stream(spark: SparkSession, raw_dir: str) -> DataFrame:
    work = new_work_dir(spark, "kpi_stream")
    streams.clean_orders_stream(spark, _raw_path(raw_dir, "raw_orders"), work)
    return streams.delivery_kpi(spark, work)


def fact_items_stream_load(spark: SparkSession, raw_dir: str) -> DataFrame:
    raw = open_raw(spark, raw_dir)
    b = WarehouseBuilder(raw, keys=False)
    orders = b.clean_orders.checkpoint(eager=True)
    dates = b.dim_date.checkpoint(eager=True)
    reviews = first_reviews(raw.table("raw_order_reviews")).checkpoint(eager=True)
    products = raw.table("raw_products").select("product_id").distinct().checkpoint(eager=True)
    sellers = raw.table("raw_sellers").select("seller_id").distinct().checkpoint(eager=True)
    work = new_work_dir(spark, "items_stream")
    streams.item_facts_stream(
        spark, _raw_path(raw_dir, "raw_order_items"), work, orders, reviews, dates, products, sellers
    )
    return streams.streamed_item_facts(spark, work)
