"""The stored warehouse: eight typed Parquet tables in one catalog namespace.

Tables are created from the registry in :mod:`orderlens.schema`, replaced with
``INSERT OVERWRITE``, appended with ``INSERT INTO`` and emptied with
``TRUNCATE TABLE``. Readers may see part of a change while Spark moves its files,
and a load that stops then must be run again. Loads that need all or nothing use
:mod:`orderlens.sources.versioned`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.schema import WAREHOUSE


# Tables joined on order_id: bucketed alike, their joins need no shuffle.
ORDER_BUCKETED = ("dim_order", "fact_order_items", "fact_order_delivery")


class StoredWarehouse:
    """The warehouse tables of catalog namespace ``database``.

    With ``buckets``, the order dimension and both facts are bucketed by
    order_id into that many buckets, so the star joins on order_id read
    co-located buckets instead of shuffling both sides; writes repartition by
    order_id first, so each write adds one file per bucket.
    """

    def __init__(self, spark: SparkSession, database: str, buckets: int | None = None):
        self.spark = spark
        self.database = database
        self.buckets = buckets

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self, location: str | None = None) -> StoredWarehouse:
        """Create the namespace and any missing table, empty and typed."""
        loc = f" LOCATION '{location}'" if location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{loc}")
        for t in WAREHOUSE.values():
            clustered = ""
            if self.buckets and t.name in ORDER_BUCKETED:
                clustered = f" CLUSTERED BY (order_id) INTO {int(self.buckets)} BUCKETS"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(t.name)} ({t.ddl()}) USING parquet{clustered}")
        return self

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.name(name))

    def __getattr__(self, item: str) -> DataFrame:
        if item in WAREHOUSE:
            return self.table(item)
        raise AttributeError(item)

    def _conform(self, name: str, df: DataFrame) -> DataFrame:
        out = df.select(*[F.col(c).cast(t).alias(c) for c, t in WAREHOUSE[name].columns])
        if self.buckets and name in ORDER_BUCKETED:
            out = out.repartition(int(self.buckets), "order_id")
        return out

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace all rows of a table (columns matched by name)."""
        self._conform(name, df).write.insertInto(self.name(name), overwrite=True)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table (columns matched by name)."""
        self._conform(name, df).write.insertInto(self.name(name), overwrite=False)

    def truncate(self, name: str) -> None:
        self.spark.sql(f"TRUNCATE TABLE {self.name(name)}")

    def row_counts(self, names: list[str] | tuple[str, ...]) -> DataFrame:
        """(table_name, row_count) of the stored tables."""
        parts = [
            self.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
            for n in names
        ]
        return reduce(DataFrame.unionByName, parts)


def export_jdbc(
    store: StoredWarehouse,
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 5000,
    tables: list[str] | None = None,
) -> DataFrame:
    """Append each stored table to the same-named table of a relational database,
    in batches of ``batch_size`` rows, columns matched by name. Returns
    (table_name, rows_written). Nothing is deduplicated, so a rerun appends again."""
    names = tables or list(WAREHOUSE)
    written = []
    for name in names:
        df = store.table(name)
        (
            df.write.format("jdbc")
            .option("url", url)
            .option("dbtable", name)
            .option("batchsize", batch_size)
            .options(**(properties or {}))
            .mode("append")
            .save()
        )
        written.append(name)
    return store.row_counts(written).withColumnRenamed("row_count", "rows_written")


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a table of an outside relational database. With a numeric
    ``partition_column`` and its bounds, the read is split into
    ``num_partitions`` parallel range queries instead of one connection."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or spark.sparkContext.defaultParallelism)
        )
    return reader.load()
