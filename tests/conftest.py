import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from orderlens.schema import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="orderlens-test-ckpt-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def tmp_dir():
    return tempfile.mkdtemp(prefix="orderlens-test-")


_ARROW = {
    "string": pa.string(),
    "int": pa.int32(),
    "double": pa.float64(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(12,2)": pa.decimal128(12, 2),
}


def write_raw(folder: str, tables: dict[str, list[dict]]) -> str:
    """Write raw tables as Parquet files in row order; missing tables are empty."""
    from decimal import Decimal

    os.makedirs(folder, exist_ok=True)
    for name, cols in RAW_SCHEMAS.items():
        rows = tables.get(name, [])
        arrays = []
        for c, t in cols:
            vals = [r.get(c) for r in rows]
            if t.startswith("decimal"):
                vals = [None if v is None else Decimal(str(v)).quantize(Decimal("0.01")) for v in vals]
            arrays.append(pa.array(vals, type=_ARROW[t]))
        table = pa.Table.from_arrays(arrays, names=[c for c, _ in cols])
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"), row_group_size=max(1, len(rows) // 2 or 1))
    return folder


@pytest.fixture
def raw_dir():
    """Factory: write the given raw rows to a new folder and return its path."""

    def make(tables: dict[str, list[dict]]) -> str:
        return write_raw(tempfile.mkdtemp(prefix="orderlens-raw-"), tables)

    return make
