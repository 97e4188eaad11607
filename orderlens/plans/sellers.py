"""How well each seller sells and ships."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import parse_timestamp


def seller_scorecard(wh, clean_orders: DataFrame, raw_items: DataFrame) -> DataFrame:
    """One row per seller with item facts: orders, sales, late hand-overs, late deliveries and mean review score.

    Item facts and raw lines are first reduced to one row per seller and order, so that an order
    counts once whatever its items. An order is handed over late if the carrier got it after the
    earliest readable shipping limit of the seller's lines, and delivered late if its whole-day delay
    is above 0. The totals per seller are partial sums, so a seller with most of the orders is no hot spot.
    """
    sold = wh.fact_order_items.groupBy("seller_id", "order_id").agg(F.sum("price").alias("sales"), F.max("review_score").alias("score"))
    limits = raw_items.groupBy("seller_id", "order_id").agg(F.min(parse_timestamp("shipping_limit_date")).alias("limit"))
    orders = clean_orders.select("order_id", F.col("order_delivered_carrier_date").alias("handed_over"), "delivery_delay_days")
    each = sold.join(limits, ["seller_id", "order_id"], "left").join(orders, "order_id", "left")
    shipped = F.col("handed_over").isNotNull() & F.col("limit").isNotNull()
    count = lambda condition: F.count(F.when(condition, 1))
    cards = each.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("sales").cast("decimal(28,2)").alias("total_sales"),
        count(shipped).alias("shipped_orders"),
        count(shipped & (F.col("handed_over") > F.col("limit"))).alias("late_shipments"),
        count(F.col("delivery_delay_days").isNotNull()).alias("delivered_orders"),
        count(F.col("delivery_delay_days") > 0).alias("late_deliveries"),
        F.avg("score").alias("avg_review_score"),
    )
    sellers = wh.dim_seller.select("seller_id", "seller_state")
    return cards.join(sellers, "seller_id").select("seller_id", "seller_state", *cards.columns[1:])
