"""Load jobs: land raw files, fully refresh the stored warehouse (validated
before the first write), load facts incrementally with insert-or-ignore,
reload one dimension with its cascade, and report row counts."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import first_by_arrival
from orderlens.operators.keys import order_by_column, with_dense_key
from orderlens.plans.quality import require_no_violations
from orderlens.plans.warehouse import WarehouseBuilder
from orderlens.schema import COUNTED_TABLES, RAW_SCHEMAS, WAREHOUSE, referencing_facts
from orderlens.session import staged
from orderlens.sources.raw import RawSource
from orderlens.sources.versioned import VersionedWarehouse
from orderlens.sources.warehouse import StoredWarehouse


def land_raw(raw: RawSource, out_dir: str) -> DataFrame:
    """Write a typed copy of each raw table (missing tokens as NULL, arrival
    order kept in ``_src_ord``) as ``out_dir``/<table>.parquet, a folder that
    :func:`~orderlens.sources.raw.open_raw` reads like the raw files, then report
    (table_name, row_count, missing_text_cells) from the landed copies.
    Writing with no shuffle keeps each file's row order in its output file."""
    spark = raw.spark
    parts = []
    for name in RAW_SCHEMAS:
        path = os.path.join(out_dir, f"{name}.parquet")
        raw.table(name).write.mode("errorifexists").parquet(path)
        landed = spark.read.parquet(path)
        text = [c for c, t in RAW_SCHEMAS[name] if t == "string"]
        missing = reduce(lambda a, b: a + b, [F.col(c).isNull().cast("long") for c in text])
        parts.append(
            landed.agg(F.count(F.lit(1)).alias("row_count"), F.sum(missing).alias("missing_text_cells")).select(
                F.lit(name).alias("table_name"),
                "row_count",
                F.coalesce("missing_text_cells", F.lit(0)).cast("long").alias("missing_text_cells"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def staged_warehouse(raw: RawSource) -> dict[str, DataFrame]:
    """Build the eight tables and stage each once as Parquet (in the shared
    checkpoint folder), so validation and the write read the same rows, each
    constraint rule reads only its own columns, and the build is not repeated.
    Shared inputs (cleaned orders, dates) are staged first and reused by the
    tables built from them."""
    b = WarehouseBuilder(raw)
    b.__dict__["clean_orders"] = staged(b.clean_orders, "clean_orders")
    tables = {}
    for name in ["dim_date", "dim_customer", "dim_product", "dim_seller", "dim_order", "dim_geolocation"]:
        tables[name] = staged(b.table(name), name)
        b.__dict__[name] = tables[name]
    for name in ["fact_order_items", "fact_order_delivery"]:
        tables[name] = staged(b.table(name), name)
    return tables


def full_refresh(raw: RawSource, store: StoredWarehouse) -> DataFrame:
    """Build, validate and replace all eight stored tables; return the stored
    row counts of the six counted tables. When any rule is violated nothing is
    written and :class:`~orderlens.plans.quality.ConstraintViolation` names the violations."""
    tables = staged_warehouse(raw)
    require_no_violations(tables)
    store.create()
    for name in WAREHOUSE:
        store.replace(name, tables[name])
    return store.row_counts(COUNTED_TABLES)


def insert_ignore(store: VersionedWarehouse | StoredWarehouse, name: str, batch: DataFrame, key_columns: list[str]) -> int:
    """Append the batch rows whose ``key_columns`` are not stored yet.

    Batch order is the order of the batch's own surrogate key. Among batch rows
    sharing a key the first wins; rows with a NULL key column are always
    appended; stored rows never change. New surrogate keys continue from the
    stored maximum in batch order. The new rows are checkpointed before the
    append, so the append never reads the table it writes, and a rerun appends
    nothing twice. In a :class:`VersionedWarehouse` an append that stops part-way
    leaves no rows, so a rerun also gives the keys of an uninterrupted load.
    Returns the number of rows appended."""
    spec = WAREHOUSE[name]
    key = spec.key
    b = batch.select(*spec.column_names).withColumn("_bord", order_by_column(key))
    complete = reduce(lambda a, c: a & F.col(c).isNotNull(), key_columns, F.lit(True))
    first = first_by_arrival(b.where(complete), key_columns, order="_bord")
    stored = store.table(name)
    fresh = first.join(stored.select(*key_columns), key_columns, "left_anti").unionByName(b.where(~complete))
    top = stored.agg(F.max(key)).scalar()
    numbered = with_dense_key(fresh.drop(key), "_rank", order="_bord")
    new = numbered.select(
        *[(F.coalesce(top, F.lit(0)) + F.col("_rank")).alias(key) if c == key else F.col(c) for c in spec.column_names]
    ).checkpoint(eager=True)
    n = new.count()
    if n:
        store.append(name, new)
    return n


def reload_dimension(store: StoredWarehouse, name: str, rows: DataFrame) -> DataFrame:
    """Replace a dimension's rows (keys as built, restarting at 1) after
    emptying every fact table that references it; return all row counts."""
    for fact in referencing_facts(name):
        store.truncate(fact)
    store.replace(name, rows.checkpoint(eager=True))
    return store.row_counts(list(WAREHOUSE))


def warehouse_row_counts(store: StoredWarehouse) -> DataFrame:
    """The load's closing check: stored rows of the six counted tables."""
    return store.row_counts(COUNTED_TABLES)


def open_store(spark: SparkSession, database: str, location: str | None = None) -> StoredWarehouse:
    """Open (creating if needed) a stored warehouse namespace."""
    return StoredWarehouse(spark, database).create(location)

