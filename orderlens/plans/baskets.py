"""Products that are bought in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import staged

#: Products of one order that a task pairs with each other; larger orders are cut into tiles of this size.
TILE_PRODUCTS = 1000


def products_bought_together(wh, tile_products: int = TILE_PRODUCTS) -> DataFrame:
    """Orders that hold two products, for every pair with at least one, and the lift over chance.

    A product counts once per order, whoever sells it. ``lift`` is orders * N / (orders_a * orders_b),
    with N all orders. A very large order is cut into tiles, and every two tiles are paired by a task
    of their own. Pairs are counted before they are shuffled, so a pair of popular products is no hot spot.
    """
    held = staged(wh.fact_order_items.select("order_id", "product_id").distinct(), "order-products")
    sizes = held.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    # At most one row per tile_products rows of the input.
    large = F.broadcast(sizes.where(F.col("n") > tile_products).select("order_id", F.ceil(F.col("n") / tile_products).cast("int").alias("tiles")))
    dealt = held.join(sizes.where("n > 1").select("order_id"), "order_id", "left_semi").join(large, "order_id", "left")
    dealt = dealt.withColumn("tiles", F.coalesce("tiles", F.lit(1)))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("product_id"), "tiles").cast("int"))
    left = dealt.select("order_id", F.col("own").alias("i"), F.explode(F.sequence("own", F.col("tiles") - 1)).alias("j"), F.col("product_id").alias("x"))
    right = dealt.select("order_id", F.explode(F.sequence(F.lit(0), "own")).alias("i"), F.col("own").alias("j"), F.col("product_id").alias("y"))
    both = left.join(right, ["order_id", "i", "j"]).where("i < j or x < y")
    pairs = both.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(F.count(F.lit(1)).alias("orders"))

    single = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    a, b = (single.select(F.col("product_id").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab")
    everything = sizes.select(F.count(F.lit(1))).scalar().cast("double")
    lift = F.col("orders") * everything / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "orders", "orders_a", "orders_b", lift.alias("lift"))
