"""Build the star-schema warehouse from the raw order tables.

Six dimensions (date, customer, product, seller, order, geolocation) and two
facts (order items, order delivery). "First" always means arrival order
(``_src_ord``: file, then row position); surrogate keys number rows 1..N in that
order. Nothing is collected. Every table is a lazy plan, except that a numbered
item fact stages its rows first; the caller decides whether to write or query it.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import parse_timestamp, weekday_name, whole_days
from orderlens.operators.dedup import first_by_arrival
from orderlens.operators.keys import with_dense_key
from orderlens.schema import WAREHOUSE
from orderlens.session import staged
from orderlens.sources.raw import ORD, RawSource

ORDER_TIMESTAMPS = [
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]

CLEAN_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    *ORDER_TIMESTAMPS,
    "order_actual_delivery_days",
    "order_estimated_delivery_days",
    "delivery_delay_days",
]

UNKNOWN = "Unknown"


def clean_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per order_id (first arrival wins whole), five parsed timestamps
    and floored whole-day counts: purchase to delivery, purchase to estimate,
    and their difference. Keeps ``_src_ord`` of the winning row."""
    first = first_by_arrival(raw_orders.select("order_id", "customer_id", "order_status", *ORDER_TIMESTAMPS, ORD), "order_id")
    parsed = first.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS],
        ORD,
    )
    actual = whole_days("order_purchase_timestamp", "order_delivered_customer_date")
    estimated = whole_days("order_purchase_timestamp", "order_estimated_delivery_date")
    return parsed.select(
        *parsed.columns[:-1],
        actual.alias("order_actual_delivery_days"),
        estimated.alias("order_estimated_delivery_days"),
        (actual - estimated).alias("delivery_delay_days"),
        ORD,
    )


def order_purchases(raw_orders: DataFrame, *columns: str) -> DataFrame:
    """The purchase time and only the given other columns of each cleaned order.

    The first row per order is kept whole, so columns that nobody reads would be
    shuffled with it."""
    first = first_by_arrival(raw_orders.select("order_id", *columns, "order_purchase_timestamp", ORD), "order_id")
    return first.withColumn("order_purchase_timestamp", parse_timestamp("order_purchase_timestamp"))


def dim_date(orders: DataFrame) -> DataFrame:
    """One row per calendar date of a valid purchase, keyed 1, 2, ... in order
    of the first cleaned order purchased on it.

    The keying window runs over one row per distinct date, a table bounded by
    the calendar (a few hundred rows per year), not by the data."""
    dates = (
        orders.select(F.to_date("order_purchase_timestamp").alias("full_date"), ORD)
        .where(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.min(ORD).alias(ORD))
    )
    d = F.col("full_date")
    return dates.select(
        F.row_number().over(Window.orderBy(ORD)).cast("long").alias("date_key"),
        d,
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.year(d).alias("year"),
        weekday_name(d).alias("weekday"),
        F.quarter(d).alias("quarter"),
    )


def _fill_unknown(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.select(*[F.coalesce(F.col(c), F.lit(UNKNOWN)).alias(c) if c in cols else F.col(c) for c in df.columns])


def _keyed(df: DataFrame, key: str, keys: bool, contiguous: bool = False) -> DataFrame:
    if keys:
        return with_dense_key(df, key, contiguous=contiguous).drop(ORD)
    return df.select(F.lit(None).cast("long").alias(key), *[c for c in df.columns if c != ORD])


def dim_customer(raw_customers: DataFrame, keys: bool = True) -> DataFrame:
    """One row per customer_id, first arrival wins; missing city or state is 'Unknown'."""
    cols = ["customer_id", "customer_unique_id", "customer_city", "customer_state"]
    first = first_by_arrival(raw_customers.select(*cols, ORD), "customer_id")
    return _keyed(_fill_unknown(first, ["customer_city", "customer_state"]), "customer_key", keys)


def dim_product(raw_products: DataFrame, keys: bool = True) -> DataFrame:
    """One row per product_id, first arrival wins; missing category is 'Unknown'."""
    cols = [c for c, _ in WAREHOUSE["dim_product"].columns[1:]]
    first = first_by_arrival(raw_products.select(*cols, ORD), "product_id")
    return _keyed(_fill_unknown(first, ["product_category_name"]), "product_key", keys)


def dim_seller(raw_sellers: DataFrame, keys: bool = True) -> DataFrame:
    """One row per seller_id, first arrival wins; missing city or state is 'Unknown'."""
    cols = ["seller_id", "seller_city", "seller_state"]
    first = first_by_arrival(raw_sellers.select(*cols, ORD), "seller_id")
    return _keyed(_fill_unknown(first, ["seller_city", "seller_state"]), "seller_key", keys)


def dim_geolocation(raw_geolocation: DataFrame, keys: bool = True) -> DataFrame:
    """Every raw point, repeats kept, coordinates renamed, missing city or state
    'Unknown', keyed in file order."""
    g = raw_geolocation.select(
        "geolocation_zip_code_prefix",
        F.coalesce("geolocation_city", F.lit(UNKNOWN)).alias("geolocation_city"),
        F.coalesce("geolocation_state", F.lit(UNKNOWN)).alias("geolocation_state"),
        F.col("geolocation_lat").alias("latitude"),
        F.col("geolocation_lng").alias("longitude"),
        ORD,
    )
    return _keyed(g, "geolocation_key", keys, contiguous=True)


def dim_order(orders: DataFrame, keys: bool = True) -> DataFrame:
    """Every cleaned order, any status: id, status and the five timestamps."""
    return _keyed(orders.select("order_id", "order_status", *ORDER_TIMESTAMPS, ORD), "order_key", keys)


def first_reviews(raw_reviews: DataFrame) -> DataFrame:
    """The score of each order's first review row (NULL score kept)."""
    w = raw_reviews.groupBy("order_id").agg(F.min(F.struct(ORD, "review_score")).alias("_w"))
    return w.select("order_id", F.col("_w.review_score").alias("review_score"))


def _date_keys(df: DataFrame, dates: DataFrame) -> DataFrame:
    """Attach date_key for the purchase date ``_pdate``; 1 when there is none.
    dim_date has one row per calendar date, so it is always broadcast."""
    lookup = F.broadcast(dates.select(F.col("full_date").alias("_pdate"), "date_key"))
    out = df.join(lookup, "_pdate", "left")
    return out.withColumn("date_key", F.coalesce(F.col("date_key"), F.lit(1).cast("long")))


def item_fact_rows(
    raw_items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    dates: DataFrame,
    product_ids: DataFrame,
    seller_ids: DataFrame,
) -> DataFrame:
    """One row per (order, product, seller) of lines whose order, product and
    seller are known; the first such line wins with quantity 1. Adds the
    order's customer, its first review score and its purchase date key.

    Plan: the join to orders and the review lookup are on order_id, and the
    dedup's key starts with order_id, so all three share one shuffle of the
    lines; product and seller tests are semi joins against the dimensions'
    id sets (``product_ids``, ``seller_ids``: one id column each, repeats
    allowed), which are small and broadcast at run time when they fit.
    Keeps the winning line's ``_src_ord``.
    """
    lines = raw_items.select("order_id", "product_id", "seller_id", "price", "freight_value", ORD)
    order_cols = orders.select("order_id", "customer_id", F.to_date("order_purchase_timestamp").alias("_pdate"))
    kept = lines.join(order_cols, "order_id")
    first = first_by_arrival(kept, ["order_id", "product_id", "seller_id"])
    scored = first.join(reviews, "order_id", "left")
    known = scored.join(product_ids.select("product_id"), "product_id", "left_semi").join(
        seller_ids.select("seller_id"), "seller_id", "left_semi"
    )
    dated = _date_keys(known, dates)
    out = dated.select(
        "order_id",
        "product_id",
        "seller_id",
        "customer_id",
        "date_key",
        "price",
        "freight_value",
        F.lit(None).cast("decimal(18,2)").alias("payment_value"),
        "review_score",
        F.lit(1).alias("quantity"),
        ORD,
    )
    return out


def fact_order_items(
    raw_items: DataFrame,
    orders: DataFrame,
    reviews: DataFrame,
    dates: DataFrame,
    product_ids: DataFrame,
    seller_ids: DataFrame,
    keys: bool = True,
) -> DataFrame:
    """The item fact: :func:`item_fact_rows` keyed 1..N in line arrival order.

    Numbering reads its rows twice (to count and to number), so they are staged
    first and the joins run once."""
    rows = item_fact_rows(raw_items, orders, reviews, dates, product_ids, seller_ids)
    return _keyed(staged(rows, "item_fact_rows") if keys else rows, "order_item_key", keys)


def fact_order_delivery(orders: DataFrame, raw_items: DataFrame, dates: DataFrame, keys: bool = True) -> DataFrame:
    """One row per cleaned order: raw line count and raw price total (repeats
    and lines with unknown references included, no freight), purchase date key
    and the whole-day counts."""
    totals = raw_items.groupBy("order_id").agg(
        F.count("order_item_id").alias("_n"), F.sum("price").alias("_total")
    )
    base = orders.select(
        "order_id",
        "customer_id",
        F.to_date("order_purchase_timestamp").alias("_pdate"),
        "order_estimated_delivery_days",
        "order_actual_delivery_days",
        "delivery_delay_days",
        ORD,
    ).join(totals, "order_id", "left")
    dated = _date_keys(base, dates)
    out = dated.select(
        "order_id",
        "customer_id",
        "date_key",
        F.lit(None).cast("long").alias("geolocation_id"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("int").alias("num_items"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("decimal(18,2)").alias("total_order_value"),
        "order_estimated_delivery_days",
        "order_actual_delivery_days",
        "delivery_delay_days",
        ORD,
    )
    return _keyed(out, "delivery_key", keys)


class WarehouseBuilder:
    """The eight warehouse tables as lazy plans over one raw source.

    ``keys=False`` leaves the surrogate keys other than ``date_key`` NULL, for
    reports that never read them (numbering costs a shuffle per table); a set
    of table names numbers only those tables.
    Each table is built once per builder and shared by the tables using it.
    """

    def __init__(self, raw: RawSource, keys: bool | set[str] = True):
        self.raw = raw
        self._keys = keys

    def keyed(self, table: str) -> bool:
        return self._keys if isinstance(self._keys, bool) else table in self._keys

    @cached_property
    def clean_orders(self) -> DataFrame:
        return clean_orders(self.raw.table("raw_orders"))

    @cached_property
    def dim_date(self) -> DataFrame:
        return dim_date(order_purchases(self.raw.table("raw_orders")))

    @cached_property
    def dim_customer(self) -> DataFrame:
        return dim_customer(self.raw.table("raw_customers"), self.keyed("dim_customer"))

    @cached_property
    def dim_product(self) -> DataFrame:
        return dim_product(self.raw.table("raw_products"), self.keyed("dim_product"))

    @cached_property
    def dim_seller(self) -> DataFrame:
        return dim_seller(self.raw.table("raw_sellers"), self.keyed("dim_seller"))

    @cached_property
    def dim_geolocation(self) -> DataFrame:
        return dim_geolocation(self.raw.table("raw_geolocation"), self.keyed("dim_geolocation"))

    @cached_property
    def dim_order(self) -> DataFrame:
        return dim_order(self.clean_orders, self.keyed("dim_order"))

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return fact_order_items(
            self.raw.table("raw_order_items"),
            order_purchases(self.raw.table("raw_orders"), "customer_id"),
            first_reviews(self.raw.table("raw_order_reviews")),
            self.dim_date,
            self.raw.table("raw_products").select("product_id"),
            self.raw.table("raw_sellers").select("seller_id"),
            self.keyed("fact_order_items"),
        )

    @cached_property
    def fact_order_delivery(self) -> DataFrame:
        return fact_order_delivery(
            self.clean_orders, self.raw.table("raw_order_items"), self.dim_date, self.keyed("fact_order_delivery")
        )

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in WAREHOUSE}
