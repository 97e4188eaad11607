"""Dense surrogate keys 1..N in a given order, without a global window.

A global ``row_number()`` runs in one task. Here rows are cut into chunks of at
most ``chunk_rows`` consecutive positions of one file (so a huge file, or one
source holding most rows, is still split), each chunk is numbered by a window
of bounded size, and a chunk's offset is the running total of the row counts of
the chunks before it. The offsets table has one row per chunk (rows / chunk_rows
plus one per file) and is the only thing computed in one place.

The numbering is deterministic: rerunning a lost task gives the same keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.sources.raw import ORD

CHUNK_ROWS = 1 << 20


def _chunk_cols(order: str, chunk_rows: int) -> list[Column]:
    return [
        F.col(f"{order}.file").alias("_k_file"),
        F.col(f"{order}.block").alias("_k_block"),
        F.floor(F.col(f"{order}.row") / F.lit(chunk_rows)).cast("long").alias("_k_chunk"),
    ]


def with_dense_key(
    df: DataFrame,
    key: str,
    order: str = ORD,
    chunk_rows: int = CHUNK_ROWS,
    contiguous: bool = False,
) -> DataFrame:
    """Add ``key`` = 1, 2, ... N following ``order`` (a struct(file, block, row)
    whose values are distinct). ``contiguous=True`` promises the rows are every
    row of their files (rows 0..n-1 in each), which skips the per-chunk window.
    The key becomes the first column."""
    chunk = ["_k_file", "_k_block", "_k_chunk"]
    staged = df.select("*", *_chunk_cols(order, chunk_rows))
    counts = staged.groupBy(*chunk).agg(
        F.count(F.lit(1)).alias("_k_n"), F.min(F.col(f"{order}.row")).alias("_k_first")
    )
    # One row per chunk: a bounded table, ordered in a single task.
    running = Window.orderBy(*chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *chunk, "_k_first", F.coalesce(F.sum("_k_n").over(running), F.lit(0)).alias("_k_off")
    )
    if contiguous:
        joined = staged.join(offsets, chunk)
        pos = F.col(f"{order}.row") - F.col("_k_first") + 1
    else:
        within = Window.partitionBy(*chunk).orderBy(F.col(f"{order}.row"))
        joined = staged.withColumn("_k_rn", F.row_number().over(within)).join(offsets, chunk)
        pos = F.col("_k_rn")
    out = joined.withColumn(key, (F.col("_k_off") + pos).cast("long"))
    return out.select(key, *df.columns)


def order_by_column(col: str) -> Column:
    """Wrap a distinct long column as an order struct for :func:`with_dense_key`."""
    return F.struct(
        F.lit("").alias("file"), F.lit(0).cast("long").alias("block"), F.col(col).cast("long").alias("row")
    )
