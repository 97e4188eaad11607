"""Where late orders lose their time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.time import fractional_days
from orderlens.operators.stats import group_quantiles

# Each stage runs from one timestamp to the next.
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handling": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
}


def delivery_stage_times(clean_orders: DataFrame) -> DataFrame:
    """Days spent in approval, handling and transit, per purchase month, for late and for punctual orders.

    Orders need all five timestamps. An order is late if its whole-day delay is above 0. Times that run
    backwards count as negative. Mean, median and 90th percentile all come from counts per distinct duration.
    """
    complete = clean_orders.dropna(subset=["order_purchase_timestamp", "order_approved_at", "order_delivered_carrier_date",
                                           "order_delivered_customer_date", "order_estimated_delivery_date"])
    cells = [F.struct(F.lit(name).alias("stage"), fractional_days(*ends).alias("days")) for name, ends in STAGES.items()]
    purchased = F.col("order_purchase_timestamp")
    each = complete.select(F.year(purchased).alias("year"), F.month(purchased).alias("month"), (F.col("delivery_delay_days") > 0).alias("late"), F.explode(F.array(*cells)).alias("c"))
    counts = each.groupBy(F.struct("year", "month", "late", "c.stage").alias("_g"), F.col("c.days").alias("_v")).agg(F.count(F.lit(1)).alias("_f"))
    quantiles, counts = group_quantiles(counts, [0.5, 0.9])
    means = counts.groupBy("_g").agg((F.sum(F.col("_v") * F.col("_f")) / F.sum("_f")).alias("mean_days"))
    return quantiles.join(means, "_g").select("_g.*", F.col("n").alias("orders"), "mean_days", F.col("_q")[0].alias("median_days"), F.col("_q")[1].alias("p90_days"))
