"""The test table folders and DuckDB views over them.

The folder holding the sf0.001, sf0.01 and sf0.1 tables is taken from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os

import duckdb

TABLES = [
    "activity_log", "event_csv_rows", "song_records", "raw_arrivals",
    "demographics", "airport_codes", "port_lines", "country_lines",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_dirs() -> dict[str, str]:
    """The smallest scale and, when present, the small copy with NULLs and repeated keys."""
    root = data_root()
    dirs = {"sf0.001": f"{root}/sf0.001"}
    if os.path.isdir(f"{root}/odd"):
        dirs["odd"] = f"{root}/odd"
    return dirs


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each input table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con
