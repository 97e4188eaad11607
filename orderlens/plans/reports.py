"""Business reports over the warehouse: sales by time, category and seller,
new customers, delivery KPIs and order-level shares.

Each report takes a warehouse (anything with the eight table attributes: a
:class:`~orderlens.plans.warehouse.WarehouseBuilder` or a stored warehouse) and
returns a DataFrame. No report filters on order status or applies quantity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import round_half_away


def _items_dated(wh) -> DataFrame:
    """Item facts with their date's year, month and weekday (dim_date is one row
    per calendar date, so it is broadcast)."""
    dates = F.broadcast(wh.dim_date.select("date_key", "year", "month", "weekday"))
    return wh.fact_order_items.join(dates, "date_key")


def sales_by_year(wh) -> DataFrame:
    """Sum of item price per purchase year, by year."""
    return (
        _items_dated(wh)
        .groupBy("year")
        .agg(F.sum("price").cast("decimal(28,2)").alias("total_sales"))
        .orderBy("year")
    )


def sales_rollup(wh) -> DataFrame:
    """Summed item payment (price + freight) per (year, month), per year
    (month NULL) and overall (both NULL).

    The facts are aggregated once to (year, month); subtotals and the grand
    total roll up that small result. The grand total is a global aggregate, so
    it is present (NULL) even with no item facts."""
    detail = (
        _items_dated(wh)
        .groupBy("year", "month")
        .agg(F.sum(F.col("price") + F.col("freight_value")).alias("total_sales"))
    )
    years = detail.groupBy("year").agg(F.sum("total_sales").alias("total_sales"))
    grand = detail.agg(F.sum("total_sales").alias("total_sales"))
    t = F.col("total_sales").cast("decimal(29,2)").alias("total_sales")
    return (
        detail.select("year", "month", t)
        .unionByName(years.select("year", F.lit(None).cast("int").alias("month"), t))
        .unionByName(grand.select(F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"), t))
    )


def category_rank_by_year(wh) -> DataFrame:
    """Summed item price per (year, category), ranked within the year, highest
    first; ties share a rank and the next rank skips; a NULL total ranks first."""
    products = wh.dim_product.select("product_id", "product_category_name")
    totals = (
        _items_dated(wh)
        .join(products, "product_id")
        .groupBy("year", "product_category_name")
        .agg(F.sum("price").cast("decimal(28,2)").alias("total_sales"))
    )
    w = Window.partitionBy("year").orderBy(F.col("total_sales").desc_nulls_first())
    return totals.withColumn("rank_per_year", F.rank().over(w).cast("int")).orderBy("year", "rank_per_year")


def new_customers(wh, new_year: int = 2017, old_year: int = 2016) -> DataFrame:
    """Items of ``new_year`` whose customer bought nothing in ``old_year``, one
    row per item, with the customer's city.

    SQL ``NOT IN`` semantics: a NULL customer among the old year's items empties
    the result. One pass over the items of both years counts, per customer, what
    was bought in each; a customer's row is then repeated once per new item."""
    both = _items_dated(wh).select("customer_id", "year").where(F.col("year").isin(new_year, old_year))
    count = lambda year: F.count(F.when(F.col("year") == year, 1))
    bought = both.groupBy("customer_id").agg(count(new_year).cast("int").alias("new"), count(old_year).alias("old"))
    old_has_null = bought.where(F.col("customer_id").isNull()).agg(F.max(F.col("old"))).scalar()
    customers = wh.dim_customer.select("customer_id", "customer_city")
    fresh = bought.where((F.col("old") == 0) & (F.col("new") > 0)).join(customers, "customer_id")
    repeated = fresh.where(F.coalesce(old_has_null, F.lit(0)) == 0)
    return repeated.select("customer_id", "customer_city", F.explode(F.array_repeat(F.lit(0), F.col("new")))).drop("col")


def avg_delivery_by_year(wh) -> DataFrame:
    """Mean whole-day delivery time of delivered orders per purchase year,
    rounded to 2 decimals with halves away from zero (exact arithmetic)."""
    dates = F.broadcast(wh.dim_date.select("date_key", "year"))
    d = wh.fact_order_delivery.where(F.col("order_actual_delivery_days").isNotNull()).join(dates, "date_key")
    agg = d.groupBy("year").agg(
        F.sum(F.col("order_actual_delivery_days").cast("long")).alias("_s"), F.count(F.lit(1)).alias("_n")
    )
    return agg.select("year", round_half_away("_s", "_n", 2).alias("avg_delivery_days")).orderBy("year")


def product_revenue(wh) -> DataFrame:
    """Summed item price per sold product, highest first, NULL sums first."""
    products = wh.dim_product.select("product_id")
    return (
        wh.fact_order_items.join(products, "product_id")
        .groupBy("product_id")
        .agg(F.sum("price").cast("decimal(28,2)").alias("most_sold_product"))
        .orderBy(F.col("most_sold_product").desc_nulls_first())
    )


def sales_by_weekday(wh) -> DataFrame:
    """Item count and summed price per weekday of purchase."""
    return _items_dated(wh).groupBy("weekday").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("total_sales")
    )


def category_monthly_sales(wh) -> DataFrame:
    """Item count and summed price per (year, month, category)."""
    products = wh.dim_product.select("product_id", "product_category_name")
    return (
        _items_dated(wh)
        .join(products, "product_id")
        .groupBy("year", "month", "product_category_name")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("price").cast("decimal(28,2)").alias("total_sales"))
    )


def seller_revenue_rank_by_state(wh) -> DataFrame:
    """Summed item price per seller and its rank among sellers of its state.
    The aggregation is partial, so a seller holding a large share of lines is
    reduced before the shuffle; the rank window sees one row per seller."""
    sellers = wh.dim_seller.select("seller_id", "seller_state")
    totals = (
        wh.fact_order_items.groupBy("seller_id")
        .agg(F.sum("price").alias("_t"))
        .join(sellers, "seller_id")
        .select("seller_id", "seller_state", F.col("_t").cast("decimal(28,2)").alias("total_sales"))
    )
    w = Window.partitionBy("seller_state").orderBy(F.col("total_sales").desc_nulls_first())
    return totals.withColumn("rank_in_state", F.rank().over(w).cast("int"))


def freight_share_by_category(wh) -> DataFrame:
    """Freight relative to price per category: items, price summed over facts
    with freight, summed freight, and their ratio."""
    products = wh.dim_product.select("product_id", "product_category_name")
    has_freight = F.col("freight_value").isNotNull()
    agg = (
        wh.fact_order_items.join(products, "product_id")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.when(has_freight, F.col("price"))).cast("decimal(28,2)").alias("total_price"),
            F.sum("freight_value").cast("decimal(28,2)").alias("total_freight"),
        )
    )
    share = F.when(
        F.col("total_price") != 0, F.col("total_freight").cast("double") / F.col("total_price").cast("double")
    )
    return agg.withColumn("freight_share", share)


def late_delivery_rate_by_state(wh) -> DataFrame:
    """Share of delivered orders that arrived after the estimate, per customer state."""
    customers = wh.dim_customer.select("customer_id", "customer_state")
    d = wh.fact_order_delivery.where(F.col("delivery_delay_days").isNotNull()).join(customers, "customer_id")
    agg = d.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("delivery_delay_days") > 0, 1)).alias("late_orders"),
    )
    return agg.withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))


def on_time_rate_by_month(wh) -> DataFrame:
    """Share of delivered orders that arrived by their estimate, per purchase month."""
    dates = F.broadcast(wh.dim_date.select("date_key", "year", "month"))
    d = wh.fact_order_delivery.where(F.col("delivery_delay_days").isNotNull()).join(dates, "date_key")
    agg = d.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.count(F.when(F.col("delivery_delay_days") <= 0, 1)).alias("on_time_orders"),
    )
    return agg.withColumn("on_time_share", F.col("on_time_orders") / F.col("delivered_orders"))


def repeat_customers(wh) -> DataFrame:
    """Persons (customer_unique_id) with two or more delivery facts, their order
    count and summed order value."""
    customers = wh.dim_customer.select("customer_id", "customer_unique_id")
    agg = (
        wh.fact_order_delivery.join(customers, "customer_id")
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").cast("decimal(28,2)").alias("total_value"))
    )
    return agg.where(F.col("orders") >= 2)


def order_status_by_year(wh) -> DataFrame:
    """Orders per purchase year (NULL without a valid purchase time) and status."""
    o = wh.dim_order.select(F.year("order_purchase_timestamp").alias("year"), "order_status")
    return o.groupBy("year", "order_status").agg(F.count(F.lit(1)).alias("orders"))


def review_score_distribution(wh) -> DataFrame:
    """Item facts per purchase year and review score, NULL scores included."""
    return _items_dated(wh).groupBy("year", "review_score").agg(F.count(F.lit(1)).alias("item_facts"))


def zip_prefix_locations(wh) -> DataFrame:
    """Points, mean position and distinct city spellings per zip prefix."""
    return wh.dim_geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"),
        F.avg("latitude").alias("avg_latitude"),
        F.avg("longitude").alias("avg_longitude"),
        F.countDistinct("geolocation_city").alias("cities"),
    )
