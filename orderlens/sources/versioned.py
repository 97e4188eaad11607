"""A warehouse whose tables change together.

Each table is a list of Parquet parts. A change first writes new parts, which nobody reads
yet, and then publishes one small list that names the parts of all tables. That list is a
single file, so readers see the whole change or nothing of it, and a load that stops
part-way leaves the last version in force.

Fact parts hold blocks of purchase dates. A change to stored facts rewrites only the blocks
that it touches, new rows are added as parts of their own, and all other parts stay.
"""

from __future__ import annotations

import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import FACTS, WAREHOUSE

#: Purchase dates in one block of the fact tables.
BLOCK_DATES = 32

#: Tables that loads keep for later loads: lines whose order, product or seller is unknown so far, and each order's first review.
LOAD_STATE = {
    "waiting_items": "order_id string, order_item_id int, product_id string, seller_id string, price decimal(18,2), "
    "freight_value decimal(18,2), _src_ord struct<file:string,block:bigint,row:bigint>",
    "first_reviews": "order_id string, review_score int",
}


def table_schema(name: str) -> str:
    if name in LOAD_STATE:
        return LOAD_STATE[name]
    return ", ".join(f"{c} {t}" for c, t in WAREHOUSE[name].columns)


def date_block() -> Column:
    """The block that a fact row belongs to."""
    return F.floor(F.col("date_key") / BLOCK_DATES).cast("int")


@dataclass(frozen=True)
class Part:
    """A Parquet folder with rows of one table, all from one block if the table has blocks."""

    table_name: str
    block: int | None
    path: str


class Snapshot:
    """All tables as of one version. Reports take it like any other warehouse."""

    def __init__(self, spark: SparkSession, version: int, parts: list[Part]):
        self.spark = spark
        self.version = version
        self.parts = parts

    def table(self, name: str, blocks: set[int] | None = None) -> DataFrame:
        """The rows of a table, or those of the given blocks only."""
        schema = table_schema(name)
        paths = [p.path for p in self.parts if p.table_name == name and (blocks is None or p.block in blocks)]
        # The filter tells the optimizer that there are no rows, so that joins with them go.
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema).where("false")

    def __getattr__(self, item: str) -> DataFrame:
        if item in WAREHOUSE:
            return self.table(item)
        raise AttributeError(item)

    def changed(self, new: list[Part], replaced: set[tuple[str, int | None]] = frozenset()) -> Snapshot:
        """This snapshot with new parts, and without all earlier parts of the ``replaced`` tables' blocks."""
        kept = [p for p in self.parts if (p.table_name, p.block) not in replaced]
        return Snapshot(self.spark, self.version, kept + new)


class VersionedWarehouse:
    """The warehouse stored in folder ``root``. One load at a time may write to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._log = os.path.join(root, "versions")

    def create(self) -> VersionedWarehouse:
        """Start an empty warehouse in a new folder."""
        self._publish(0, [], "errorifexists")
        return self

    def snapshot(self) -> Snapshot:
        """The tables of the last published version."""
        log = self.spark.read.schema("version long, table_name string, block int, path string").parquet(self._log)
        rows = log.where(F.col("version") == log.agg(F.max("version")).scalar()).collect()
        parts = [Part(r.table_name, r.block, os.path.join(self.root, r.path)) for r in rows if r.path]
        return Snapshot(self.spark, rows[0].version, parts)

    def table(self, name: str) -> DataFrame:
        return self.snapshot().table(name)

    def stage(self, name: str, rows: DataFrame) -> list[Part]:
        """Write rows (columns matched by name) as new parts, which count once they are published."""
        path = os.path.join(self.root, name, uuid.uuid4().hex)
        columns = self.spark.createDataFrame([], table_schema(name)).schema
        out = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in columns])
        if name not in FACTS:
            out.write.parquet(path)
            return [Part(name, None, path)]
        # Rebalancing gathers small blocks in few files and spreads large ones over many tasks.
        out.withColumn("block", date_block()).hint("rebalance", "block").write.partitionBy("block").parquet(path)
        written = self.spark.read.schema("block int").option("basePath", path).parquet(path)
        return [Part(name, r.block, f"{path}/block={r.block}") for r in written.distinct().collect()]

    def publish(self, new: Snapshot) -> Snapshot:
        """Make a changed snapshot the next version."""
        self._publish(new.version + 1, new.parts, "append")
        return Snapshot(self.spark, new.version + 1, new.parts)

    def append(self, name: str, rows: DataFrame) -> None:
        """Add rows to one table."""
        self.publish(self.snapshot().changed(self.stage(name, rows)))

    def _publish(self, version: int, parts: list[Part], mode: str) -> None:
        rows = [(version, p.table_name, p.block, os.path.relpath(p.path, self.root)) for p in parts]
        listed = self.spark.createDataFrame([*rows, (version, None, None, None)], "version long, table_name string, block int, path string")
        listed.coalesce(1).write.mode(mode).parquet(self._log)
