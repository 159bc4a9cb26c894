"""Run DuckDB queries against the text tables."""

from __future__ import annotations

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq


def run_duckdb_sql(
    sql: str, data_dir: str | None = None, **tables: pa.Table
) -> pa.Table:
    """Run ``sql`` against the Parquet tables in ``data_dir`` if given, otherwise against ``tables``."""
    if data_dir:
        names = "documents", "benchmark", "labels", "pages", "conversations"
        tables = {name: pq.read_table(f"{data_dir}/{name}.parquet") for name in names}
    with duckdb.connect(config={"threads": 2}) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))
