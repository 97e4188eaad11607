"""Reference SQL (DuckDB dialect) for the queries whose result plain SQL can
state, over the raw tables registered as views under their own names.

``plans/sql/warehouse.sql`` states the warehouse build as CTEs; each
``plans/sql/<query>.sql`` is the final SELECT of one query. Tests run them in
DuckDB and compare with the Spark jobs, as an independent check.
"""

from __future__ import annotations

import os
from functools import cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "plans", "sql")
PRELUDE = "warehouse"


@cache
def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        return f.read()


def oracle_query(name: str) -> str:
    """The full DuckDB statement for one query: warehouse CTEs, then its SELECT."""
    return _read(PRELUDE).rstrip() + "\n" + _read(name)


def oracle_queries() -> dict[str, str]:
    names = sorted(f[:-4] for f in os.listdir(SQL_DIR) if f.endswith(".sql") and f[:-4] != PRELUDE)
    return {n: oracle_query(n) for n in names}
