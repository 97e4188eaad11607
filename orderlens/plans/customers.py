"""Reports on persons: how well they buy, and whether they come back.

A person is a ``customer_unique_id``; every order carries a customer id of its own. Orders
of any status count. Orders without a valid purchase time or a known person are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.time import whole_days
from orderlens.operators.ranks import with_total_before
from orderlens.session import staged


def _person_orders(wh) -> DataFrame:
    orders = wh.dim_order.select("order_id", F.col("order_purchase_timestamp").alias("purchased")).where("purchased is not null")
    persons = wh.dim_customer.select("customer_id", "customer_unique_id").where("customer_unique_id is not null")
    facts = wh.fact_order_delivery.select("order_id", "customer_id", "total_order_value")
    return facts.join(orders, "order_id").join(persons, "customer_id")


def customer_rfm_scores(wh, levels: int = 5) -> DataFrame:
    """Recency, frequency and value of each person, scored from 1 (worst) to ``levels``.

    A score is 1 + floor(levels * worse / persons), where ``worse`` counts the persons with a
    strictly worse value, so equal values get equal scores. Ranks come from counts per distinct value.
    """
    persons = _person_orders(wh).groupBy("customer_unique_id").agg(
        F.max("purchased").alias("last"), F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").cast("decimal(28,2)").alias("total_value")
    )
    persons = staged(persons, "persons")
    newest, everyone = persons.agg(F.max("last")).scalar(), persons.select(F.count(F.lit(1))).scalar()
    scored = persons.select("customer_unique_id", whole_days("last", newest).cast("long").alias("recency_days"), "orders", "total_value")
    better = {"recency_score": -F.col("recency_days"), "frequency_score": F.col("orders"), "value_score": F.col("total_value")}
    cells = [F.struct(F.lit(name).alias("score"), value.cast("decimal(28,2)").alias("value")) for name, value in better.items()]
    values = scored.select(F.explode(F.array(*cells)).alias("c")).groupBy("c.score", "c.value").agg(F.count(F.lit(1)).alias("n"))
    ranks = staged(with_total_before(values, "value", "n", "worse", group="score"), "value-ranks")
    for name, value in better.items():
        level = (1 + F.floor(levels * F.col("worse") / everyone)).cast("int")
        rank = ranks.where(F.col("score") == name).select(F.col("value").alias("_value"), level.alias(name))
        scored = scored.join(rank, value.cast("decimal(28,2)") == F.col("_value")).drop("_value")
    return scored


def customer_cohort_retention(wh) -> DataFrame:
    """Who orders again: persons, orders and value per month of first purchase and month since.

    Orders are reduced to one row per person and month first, so a person with very many orders is
    no burden; the first month is found among those rows.
    """
    month = F.year("purchased") * 12 + F.month("purchased") - 1
    months = _person_orders(wh).groupBy("customer_unique_id", month.alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_order_value").alias("value")
    )
    dated = months.withColumn("first", F.min("month").over(Window.partitionBy("customer_unique_id")))
    cohorts = dated.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("persons"), F.sum("orders").alias("orders"), F.sum("value").cast("decimal(28,2)").alias("total_value")
    )
    size: Column = F.max("persons").over(Window.partitionBy("first"))  # all of them order in the first month
    return cohorts.select(
        F.floor(F.col("first") / 12).cast("int").alias("cohort_year"), (F.col("first") % 12 + 1).alias("cohort_month"),
        "months_since", "persons", "orders", "total_value", (F.col("persons") / size).alias("retention"),
    )
