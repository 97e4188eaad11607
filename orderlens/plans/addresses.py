"""The history of where each person had orders delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import staged


def customer_address_history(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per unbroken run of a person's orders with the same zip prefix.

    ``orders`` are cleaned orders; ``customers`` has one row per customer id with its person, zip
    prefix, city and state. A person's orders are taken by purchase time, then by order id. City and
    state are those of a run's first order. ``valid_to`` is the start of the next run, null in the last.

    Orders are sorted into ranges, and a person with very many orders spans several of them. What a
    range must know of the ones before it, the last prefix and the number of runs, is one row per
    person and range.
    """
    placed = orders.where("order_purchase_timestamp is not null").join(customers.where("customer_unique_id is not null"), "customer_id")
    placed = placed.select("customer_unique_id", F.col("order_purchase_timestamp").alias("at"), "order_id", F.col("customer_zip_code_prefix").alias("zip"), "customer_city", "customer_state")
    order = ["customer_unique_id", "at", "order_id"]
    rows = staged(placed.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "address-ranges")
    here = ["customer_unique_id", "range"]
    inside, ranges = Window.partitionBy(*here).orderBy("at", "order_id"), Window.partitionBy("customer_unique_id").orderBy("range")

    last = rows.groupBy(*here).agg(F.max(F.struct("at", "order_id", "zip")).alias("last"))
    last = last.select(*here, F.lag("last").over(ranges).alias("earlier"))
    before = F.coalesce(F.lag(F.struct("at", "order_id", "zip")).over(inside), F.col("earlier"))
    moved = rows.join(last, here).withColumn("before", before)
    moved = staged(moved.withColumn("moved", (F.col("before").isNull() | ~F.col("zip").eqNullSafe(F.col("before.zip"))).cast("int")).drop("before", "earlier"), "address-moves")

    sums = moved.groupBy(*here).agg(F.sum("moved").alias("n"))
    sums = sums.select(*here, F.coalesce(F.sum("n").over(ranges.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("runs"))
    version = F.sum("moved").over(inside.rowsBetween(Window.unboundedPreceding, 0)) + F.col("runs")
    runs = moved.join(sums, here).withColumn("version", version.cast("int")).groupBy("customer_unique_id", "version").agg(
        F.min(F.struct("at", "order_id", "zip", "customer_city", "customer_state")).alias("first"), F.count(F.lit(1)).alias("orders")
    )
    runs = staged(runs, "address-runs")
    following = runs.select("customer_unique_id", (F.col("version") - 1).alias("version"), F.col("first.at").alias("valid_to"))
    return runs.join(following, ["customer_unique_id", "version"], "left").select(
        "customer_unique_id", "version", F.col("first.zip").alias("customer_zip_code_prefix"), "first.customer_city", "first.customer_state",
        F.col("first.at").alias("valid_from"), "valid_to", "orders",
    )
