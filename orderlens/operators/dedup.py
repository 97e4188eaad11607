"""Keep the first row per key, by arrival order.

Planned as a grouped ``min`` over struct(order, columns): Spark runs it with a
map-side partial aggregation, so a key held by a huge number of copies is
collapsed before the shuffle and never lands whole in one task (unlike a
``row_number`` window, which shuffles every copy). Each task sorts its own rows
to do so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.sources.raw import ORD


def first_by_arrival(df: DataFrame, keys: list[str] | str, order: str = ORD) -> DataFrame:
    """One row per distinct ``keys`` value: the row with the smallest ``order``,
    kept whole. NULL keys form one group, like any other value."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    winner = F.min(F.struct(F.col(order).alias(order), *[F.col(c) for c in rest])).alias("_w")
    out = df.groupBy(*keys).agg(winner)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order, *rest]]).select(*df.columns)
