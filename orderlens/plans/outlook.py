"""Weekly sales forecasts per product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.session import staged

#: Full weeks that a trend is learned from, at most.
TREND_WEEKS = 26


def sales_forecast(wh, weeks: int = 8, trend_weeks: int = TREND_WEEKS) -> DataFrame:
    """Forecast item sales for the next ``weeks`` weeks, and check the forecast on the last ones.

    Weeks have seven days, and the last one ends on the latest purchase date. Returns one row per
    category and week: ``product_category_name``, ``week_start``, ``actual_sales`` (null in weeks to
    come) and ``predicted_sales``. A category's forecast is the line that fits its latest full weeks
    best, weeks without sales included, and never below 0. Forecasts of the last weeks learn only
    from weeks before them. Sales are summed per category and week first; all else works on these sums.
    """
    dates = wh.dim_order.select("order_id", F.to_date("order_purchase_timestamp").alias("date")).where("date is not null")
    products = wh.dim_product.select("product_id", "product_category_name")
    sold = wh.fact_order_items.select("order_id", "product_id", "price").join(dates, "order_id").join(products, "product_id")
    daily = staged(sold.groupBy("product_category_name", "date").agg(F.sum("price").alias("sales")), "daily-sales")
    last, first = daily.agg(F.max("date")).scalar(), daily.agg(F.min("date")).scalar()
    week = F.floor(F.date_diff(last, "date") / 7)  # 0 is the last week
    weekly = daily.groupBy("product_category_name", week.alias("week")).agg(F.sum("sales").alias("sales"))

    # A line through n weeks, numbered backwards from 0, needs only their summed sales and summed number * sales.
    since = F.explode(F.array(F.lit(weeks), F.lit(0)))  # the newest week to learn from: before the checked weeks, or the last
    learned = weekly.select("*", since.alias("since")).withColumn("i", F.col("week") - F.col("since"))
    full = F.greatest(F.lit(1), F.least(F.lit(trend_weeks), F.floor((F.date_diff(last, first) + 1) / 7) - F.col("since")))
    used = F.col("i").between(0, full - 1)
    value = F.col("sales").cast("double")
    sums = learned.groupBy("product_category_name", "since").agg(
        F.sum(F.when(used, value).otherwise(0.0)).alias("y"), F.sum(F.when(used, value * F.col("i")).otherwise(0.0)).alias("iy")
    )
    n = full.cast("double")
    i, ii = n * (n - 1) / 2, (n - 1) * n * (2 * n - 1) / 6
    slope = F.when(n > 1, (n * F.col("iy") - i * F.col("y")) / F.when(n > 1, n * ii - i * i)).otherwise(0.0)
    lines = sums.withColumn("slope", slope).withColumn("level", (F.col("y") - F.col("slope") * i) / n)

    ahead = lines.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
    ahead = ahead.withColumn("week", (F.col("since") - F.col("ahead")).cast("long"))
    out = ahead.join(weekly, ["product_category_name", "week"], "left")
    actual = F.when(F.col("week") >= 0, F.coalesce("sales", F.lit(0))).cast("decimal(28,2)")
    start = F.date_sub(last, (F.col("week") * 7 + 6).cast("int"))
    predicted = F.greatest(F.lit(0.0), F.col("level") - F.col("slope") * F.col("ahead"))
    return out.select("product_category_name", start.alias("week_start"), actual.alias("actual_sales"), predicted.alias("predicted_sales"))
