"""Reading raw order tables.

Each raw table is read with its declared column types; every text column has
the missing-value tokens turned into NULL. Arrival order is kept in one column,
``_src_ord`` = struct(file, block, row): file path, then position in the file.
"First row wins" rules and the dense keys in arrival order are all defined on
it, so no step relies on Spark's (unordered) row order.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.text import nan_to_null, null_if_missing
from orderlens.schema import CSV_FILE_NAMES, RAW_SCHEMAS, RAW_TABLES

ORD = "_src_ord"


def parquet_arrival_order() -> Column:
    """Arrival order of a Parquet row: its file, then its row position."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.lit(0).cast("long").alias("block"),
        F.col("_metadata.row_index").alias("row"),
    )


def csv_arrival_order() -> Column:
    """Arrival order of a CSV row: file, split start, then position in the split
    (monotonically increasing ids rise with the row position inside a split)."""
    return F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
    )


def typed_columns(table: str) -> list[Column]:
    """Declared columns of a raw table, cast, with missing text and NaN as NULL."""
    cols = []
    for name, dtype in RAW_SCHEMAS[table]:
        c = F.col(name).cast(dtype)
        if dtype == "string":
            c = null_if_missing(c)
        elif dtype == "double":
            c = nan_to_null(c)
        cols.append(c.alias(name))
    return cols


def conform(df: DataFrame, table: str, order: Column) -> DataFrame:
    """Select a raw table's declared columns by name and attach arrival order."""
    if ORD in df.columns:
        order = F.col(ORD)
    return df.select(*typed_columns(table), order.alias(ORD))


def read_raw_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table (a Parquet file or folder of files)."""
    return conform(spark.read.parquet(path), table, parquet_arrival_order())


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one raw table from headered CSV text.

    Values are read as text and cast to the declared types. Review comments may
    hold quoted newlines, so only that table is read with ``multiLine`` (which
    stops a file from being split across tasks).
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", table == "raw_order_reviews")
    )
    df = reader.csv(path)
    typed = []
    for name, dtype in RAW_SCHEMAS[table]:
        c = null_if_missing(F.col(name)) if name in df.columns else F.lit(None)
        if dtype != "string":
            c = c.try_cast(dtype)
        typed.append(c.alias(name))
    return df.select(*typed, csv_arrival_order().alias(ORD))


@dataclass
class RawTables:
    """The eight raw order tables, typed, each with ``_src_ord``."""

    customers: DataFrame
    orders: DataFrame
    order_items: DataFrame
    order_reviews: DataFrame
    order_payments: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {f"raw_{k}": v for k, v in self.__dict__.items()}


class RawSource:
    """Lazily opens the raw tables of one folder, one table at a time, so a job
    scans only the files it reads. Parquet tables are ``<table>.parquet`` (a
    file or a folder of files); CSV files are named by ``csv_names`` (default
    ``<table>.csv``)."""

    def __init__(
        self, spark: SparkSession, folder: str, fmt: str = "parquet", csv_names: dict[str, str] | None = None
    ):
        self.spark = spark
        self.folder = folder
        self.fmt = fmt
        self.csv_names = {**CSV_FILE_NAMES, **(csv_names or {})}
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in RAW_SCHEMAS:
            raise KeyError(name)
        if name not in self._cache:
            if self.fmt == "parquet":
                path = os.path.join(self.folder, f"{name}.parquet")
                self._cache[name] = read_raw_parquet(self.spark, path, name)
            elif self.fmt == "csv":
                path = os.path.join(self.folder, self.csv_names[name])
                self._cache[name] = read_raw_csv(self.spark, path, name)
            else:
                raise ValueError(f"unknown raw format {self.fmt!r}")
        return self._cache[name]

    def __getattr__(self, item: str) -> DataFrame:
        if item.startswith("_"):
            raise AttributeError(item)
        name = f"raw_{item}"
        if name in RAW_SCHEMAS:
            return self.table(name)
        raise AttributeError(item)

    def all(self) -> RawTables:
        """All eight tables (in the order of :data:`~orderlens.schema.RAW_TABLES`)."""
        return RawTables(*[self.table(t) for t in RAW_TABLES])


def open_raw(
    spark: SparkSession, folder: str, fmt: str = "parquet", csv_names: dict[str, str] | None = None
) -> RawSource:
    """Open the raw order tables stored in ``folder``."""
    return RawSource(spark, folder, fmt, csv_names)
