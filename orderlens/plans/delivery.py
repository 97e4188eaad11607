"""Descriptive delivery analytics: one delivery row per item fact, then the
figures behind the charts (histograms, monthly trend, box plots, correlation)
as tables. Each item row weighs once, so an order weighs by its item count."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import fractional_days
from orderlens.operators import stats

CORRELATION_COLUMNS = ["delivery_days", "delay_days", "freight_value", "price", "quantity", "review_score"]
# Percentiles reported by the approximate quantile summary.
QUANTILE_PROBABILITIES = [0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99]
HISTOGRAM_BINS = 40


def delivery_dataset(wh) -> DataFrame:
    """Item facts joined to customer, seller, date and order (inner), with
    fractional delivery days (delivered - purchased) and delay days (delivered
    - estimated, positive when late); rows without delivery days dropped.

    The NULL filter reaches the order scan side before the joins; dim_date is
    broadcast (one row per calendar date), other joins are left to the planner.
    """
    orders = wh.dim_order.select(
        "order_id",
        fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        fractional_days("order_estimated_delivery_date", "order_delivered_customer_date").alias("delay_days"),
    ).where(F.col("delivery_days").isNotNull())
    customers = wh.dim_customer.select("customer_id", "customer_state")
    sellers = wh.dim_seller.select("seller_id", "seller_state")
    dates = F.broadcast(wh.dim_date.select("date_key", "year", "month"))
    f = wh.fact_order_items.select(
        "order_id", "customer_id", "seller_id", "date_key", "quantity", "price", "freight_value", "review_score"
    )
    rows = f.join(orders, "order_id").join(customers, "customer_id").join(sellers, "seller_id").join(dates, "date_key")
    return rows.select(
        "order_id",
        "customer_state",
        "seller_state",
        "year",
        "month",
        "quantity",
        "price",
        "freight_value",
        "delivery_days",
        "delay_days",
        "review_score",
    )


def delivery_days_histogram(rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Delivery days in equal-width bins from the shortest to the longest."""
    return stats.equal_width_histogram(rows, "delivery_days", bins)


def delay_days_histogram(rows: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Non-null delay days in equal-width bins; positive delays are late."""
    return stats.equal_width_histogram(rows, "delay_days", bins)


def monthly_delivery_trend(rows: DataFrame) -> DataFrame:
    """Mean delivery days per observed (year, month), indexed 0, 1, ... in time
    order; months without rows are skipped. The index window sees one row per
    month, a table bounded by the calendar."""
    monthly = rows.groupBy("year", "month").agg(F.avg("delivery_days").alias("avg_delivery_days"))
    idx = F.row_number().over(Window.orderBy("year", "month")) - 1
    return monthly.select(idx.cast("int").alias("month_index"), "year", "month", "avg_delivery_days")


def delivery_box_by_customer_state(rows: DataFrame) -> DataFrame:
    """Exact box-plot figures of delivery days per customer state."""
    return stats.box_stats(rows, "customer_state", "delivery_days")


def delivery_box_by_seller_state(rows: DataFrame) -> DataFrame:
    """Exact box-plot figures of delivery days per seller state."""
    return stats.box_stats(rows, "seller_state", "delivery_days")


def delivery_box_approx_by_customer_state(rows: DataFrame) -> DataFrame:
    """Box-plot figures per customer state from quantile sketches, for states
    too large for exact quartiles."""
    return stats.box_stats_approx(rows, "customer_state", "delivery_days")


def delivery_outlier_rows(rows: DataFrame) -> DataFrame:
    """Delivery rows beyond 1.5 IQR of their customer state's quartiles."""
    out = stats.outlier_rows(rows, "customer_state", "delivery_days")
    return out.select("order_id", "customer_state", "delivery_days")


def delivery_correlation(rows: DataFrame) -> DataFrame:
    """Pearson matrix (36 cells) of delivery, delay, freight, price, quantity
    and review score, pairwise over rows where both are present."""
    return stats.correlation_matrix(rows, CORRELATION_COLUMNS)


def delivery_days_quantiles_approx(rows: DataFrame) -> DataFrame:
    """Approximate percentiles of delivery days over all delivery rows."""
    return stats.approx_quantiles(rows, "delivery_days", QUANTILE_PROBABILITIES)


def delivery_by_state_pair(rows: DataFrame) -> DataFrame:
    """Rows, mean delivery days and mean delay per (customer state, seller state)."""
    return rows.groupBy("customer_state", "seller_state").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg("delay_days").alias("avg_delay_days"),
    )


def review_score_by_delay(rows: DataFrame) -> DataFrame:
    """Per whole day of delay (floored, negative when early): rows, scored rows
    and mean review score."""
    d = rows.where(F.col("delay_days").isNotNull())
    return d.groupBy(F.floor("delay_days").cast("long").alias("delay_bucket")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("review_score").alias("n_scored"),
        F.avg("review_score").alias("avg_review_score"),
    )


# Result tables of the descriptive job, named after their reports.
DESCRIPTIVE_REPORTS = {
    "delivery_days_histogram": delivery_days_histogram,
    "delay_days_histogram": delay_days_histogram,
    "monthly_delivery_trend": monthly_delivery_trend,
    "delivery_box_by_customer_state": delivery_box_by_customer_state,
    "delivery_box_by_seller_state": delivery_box_by_seller_state,
    "delivery_correlation": delivery_correlation,
}


EARTH_RADIUS_KM = 6371.0088  # mean Earth radius
DISTANCE_BAND_KM = 100


def zip_positions(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude per zip prefix (one row per prefix)."""
    return geolocation.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lng")
    )


def haversine_km(lat1, lng1, lat2, lng2):
    """Great-circle distance in km between two positions given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlng = p2 - p1, F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlng / 2), 2)
    # Clamp rounding above 1; NULL stays NULL (least() would skip it).
    root = F.sqrt(a)
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(root > 1, F.lit(1.0)).otherwise(root))


def delivery_days_by_distance(wh, customer_zips: DataFrame, seller_zips: DataFrame, band_km: int = DISTANCE_BAND_KM) -> DataFrame:
    """Delivery rows (one per item fact with a delivery time) per band of
    customer-to-seller distance: rows, mean distance and mean delivery days.
    Distance runs between the mean positions of the two zip prefixes; rows
    whose customer or seller has no known position form the NULL band, so n
    sums to the delivery rows. ``customer_zips`` / ``seller_zips``: one row per
    id with its zip prefix. The positions table has one row per zip prefix."""
    orders = wh.dim_order.select(
        "order_id",
        fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    ).where(F.col("delivery_days").isNotNull())
    pos = zip_positions(wh.dim_geolocation)
    cpos = customer_zips.join(
        pos.withColumnsRenamed({"geolocation_zip_code_prefix": "zip", "lat": "c_lat", "lng": "c_lng"}),
        F.col("customer_zip_code_prefix") == F.col("zip"),
        "left",
    ).select("customer_id", "c_lat", "c_lng")
    spos = seller_zips.join(
        pos.withColumnsRenamed({"geolocation_zip_code_prefix": "zip", "lat": "s_lat", "lng": "s_lng"}),
        F.col("seller_zip_code_prefix") == F.col("zip"),
        "left",
    ).select("seller_id", "s_lat", "s_lng")
    facts = wh.fact_order_items.select("order_id", "customer_id", "seller_id")
    customers = wh.dim_customer.select("customer_id")
    sellers = wh.dim_seller.select("seller_id")
    rows = (
        facts.join(orders, "order_id")
        .join(customers, "customer_id")
        .join(sellers, "seller_id")
        .join(cpos, "customer_id", "left")
        .join(spos, "seller_id", "left")
        .withColumn("distance_km", haversine_km("c_lat", "c_lng", "s_lat", "s_lng"))
    )
    band = (F.floor(F.col("distance_km") / band_km) * band_km).cast("int")
    agg = rows.groupBy(band.alias("distance_from_km")).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("distance_km").alias("avg_distance_km"),
        F.avg("delivery_days").alias("avg_delivery_days"),
    )
    return agg.select(
        "distance_from_km",
        (F.col("distance_from_km") + band_km).alias("distance_to_km"),
        "n",
        "avg_distance_km",
        "avg_delivery_days",
    )
