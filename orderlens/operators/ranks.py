"""Exact ranks and running totals without a window that one task runs over all rows.

Rows are cut into ranges of their value, each range is totalled by a window of its own, and
a range's offset is the running total of the ranges before it. Only the table of offsets,
with one row per range and group, is computed in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import staged


def with_total_before(counts: DataFrame, value: str, amount: str, name: str, group: str | None = None) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the rows with a smaller ``value``, of the same ``group`` if one is given.

    ``counts`` has one row per value, or per group and value. Nulls come first. With row counts as
    the amount, ``name`` is the number of rows before a value, and equal values share it.
    """
    groups = [group] if group else []
    rows = counts.repartitionByRange(*groups, value).withColumn("_range", F.spark_partition_id())
    rows = staged(rows, "value-ranges")  # a range must stay the same for its total and its rows
    before = lambda w: F.coalesce(F.sum("_sum" if w is ranges else amount).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranges = Window.partitionBy(*groups).orderBy("_range")
    offsets = rows.groupBy(*groups, "_range").agg(F.sum(amount).alias("_sum")).select(*groups, "_range", before(ranges).alias("_offset"))
    inside = rows.withColumn("_inside", before(Window.partitionBy(*groups, "_range").orderBy(value)))
    same = [inside[c].eqNullSafe(offsets[c]) for c in [*groups, "_range"]]
    return inside.join(offsets, same).select(*[inside[c] for c in counts.columns], (F.col("_inside") + F.col("_offset")).alias(name))
