"""Delivery-time forecasts for all orders, delivered or still under way.

Every delivered order teaches the forecast, but none teaches its own: orders are dealt into
folds by their id, and each fold is scored by a model fitted on the other folds. The model is
a linear regression, fitted from one pass of sums over all rows, so it needs no cap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import fractional_days
from orderlens.session import staged

CATEGORIES = ["customer_state", "seller_state", "month", "weekday"]
NUMBERS = ["promised_days", "same_state", "price", "freight", "weight", "items"]
#: Slots that features are hashed into; the sums of one fit are a matrix of this size.
FEATURE_SLOTS = 512


def purchase_features(wh) -> DataFrame:
    """One row per order with item facts and a purchase time: what is known at purchase, and the delivery time if any.

    An order of several sellers takes the state of its dearest item's seller.
    """
    orders = wh.dim_order.where("order_purchase_timestamp is not null").select(
        "order_id", "order_purchase_timestamp", "order_estimated_delivery_date",
        fractional_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
    )
    sellers = wh.dim_seller.select("seller_id", "seller_state")
    weights = wh.dim_product.select("product_id", "product_weight_g")
    lines = wh.fact_order_items.join(sellers, "seller_id", "left").join(weights, "product_id", "left")
    items = lines.groupBy("order_id", "customer_id").agg(
        F.max(F.struct("price", "seller_state")).getField("seller_state").alias("seller_state"),
        F.sum("price").cast("double").alias("price"), F.sum("freight_value").cast("double").alias("freight"),
        F.sum("product_weight_g").cast("double").alias("weight"), F.count(F.lit(1)).cast("double").alias("items"),
    )
    known = items.join(orders, "order_id").join(wh.dim_customer.select("customer_id", "customer_state"), "customer_id", "left")
    promised = fractional_days("order_purchase_timestamp", "order_estimated_delivery_date")
    known = known.withColumns({
        "promised_days": promised, "same_state": (F.col("customer_state") == F.col("seller_state")).cast("double"),
        "month": F.month("order_purchase_timestamp").cast("string"), "weekday": F.dayofweek("order_purchase_timestamp").cast("string"),
    })
    return known.select("order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "delivery_days", *CATEGORIES, *NUMBERS)


def delivery_forecast(wh, folds: int = 5) -> DataFrame:
    """``(order_id, delivery_days, predicted_days, predicted_delay_days)`` for every order with item facts.

    ``predicted_delay_days`` is positive for an order that will come later than promised, and null
    without a promised date. Missing features count as 0. A forecast is never below 0. Where no other
    order was delivered, it is the promised time, or 0 without one.
    """
    rows = purchase_features(wh).withColumn("fold", F.pmod(F.xxhash64("order_id"), F.lit(folds)).cast("int"))
    filled = rows.fillna(0.0, NUMBERS).fillna("", CATEGORIES).withColumnRenamed("promised_days", "promised")
    hasher = FeatureHasher(inputCols=[*CATEGORIES, "promised", *NUMBERS[1:]], outputCol="features", numFeatures=FEATURE_SLOTS)
    ready = staged(hasher.transform(filled).select("order_id", "order_purchase_timestamp", "order_estimated_delivery_date", "delivery_days", "promised", "fold", "features"), "forecast-rows")
    delivered = ready.where("delivery_days is not null")
    taught = {r["fold"]: r["count"] for r in delivered.groupBy("fold").count().collect()}
    regression = LinearRegression(labelCol="delivery_days", solver="normal", regParam=0.01)
    scored = []
    for fold in range(folds):
        own = ready.where(F.col("fold") == fold)
        if sum(n for f, n in taught.items() if f != fold):
            scored.append(regression.fit(delivered.where(F.col("fold") != fold)).transform(own))
        else:
            scored.append(own.withColumn("prediction", F.col("promised")))
    predicted = F.greatest(F.lit(0.0), F.col("prediction"))
    out = reduce(DataFrame.unionByName, scored).withColumn("predicted_days", predicted)
    late = fractional_days("order_estimated_delivery_date", "order_purchase_timestamp") + F.col("predicted_days")
    return out.select("order_id", "delivery_days", "predicted_days", late.alias("predicted_delay_days"))
