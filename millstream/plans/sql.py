"""SQL (DuckDB dialect) stating what some report queries return.

Each file beside this module holds one query over views named after the
tables (``work_orders``, ``sensor_metrics``, ...).  Tests run them on DuckDB
and compare the rows with the Spark plans.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def sql_for(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
