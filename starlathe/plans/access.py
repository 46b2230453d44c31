"""Ways to look at the tables: one month of the log, a caller's parameterised SQL, and a
preview of a table's first rows in some order."""

from __future__ import annotations

import calendar
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.sources.tables import Tables

# Inputs registered as views for caller SQL.
SQL_TABLES = ["activity_log", "song_records", "event_csv_rows", "raw_arrivals", "demographics",
              "airport_codes", "port_lines", "country_lines"]

# A caller's default select: matched plays per song year and level, for one page value.
DEFAULT_SQL = """
SELECT s.year, l.level, count(*) AS plays
FROM activity_log l JOIN song_records s ON l.song = s.title AND l.artist = s.artist_name
WHERE l.page = :page
GROUP BY s.year, l.level
"""
DEFAULT_PARAMS = {"page": "NextSong"}


def month_bounds_ms(year: int, month: int) -> tuple[int, int]:
    """[start, end) of a UTC calendar month in epoch milliseconds."""
    start = calendar.timegm((year, month, 1, 0, 0, 0))
    nxt = (year + 1, 1) if month == 12 else (year, month + 1)
    end = calendar.timegm((*nxt, 1, 0, 0, 0))
    return start * 1000, end * 1000


def log_period_slice(spark: SparkSession, tables_dir: str, year: int = 2025, month: int = 12) -> DataFrame:
    """Activity-log rows of one UTC calendar month, unchanged.

    The month is turned into a range of epoch milliseconds, a plain comparison on the stored
    ``ts`` column that the Parquet scan pushes down to skip row groups outside it.
    """
    start, end = month_bounds_ms(year, month)
    log = Tables(spark, tables_dir)("activity_log")
    return log.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))


def sql_transform(
    spark: SparkSession,
    tables_dir: str,
    sql: str = DEFAULT_SQL,
    params: Mapping[str, object] = DEFAULT_PARAMS,
    tables: Sequence[str] = SQL_TABLES,
) -> DataFrame:
    """Run a caller's select with named, bound parameters (``:name``) over the input tables,
    each available under its own name; values are bound, never pasted into the text."""
    t = Tables(spark, tables_dir)
    for name in tables:
        t(name).createOrReplaceTempView(name)
    return spark.sql(sql, args=dict(params))


def table_preview(
    spark: SparkSession,
    tables_dir: str,
    table: str = "activity_log",
    n: int = 5,
    order: Sequence[Column] | None = None,
) -> DataFrame:
    """The first ``n`` rows of ``table`` in ``order`` (default: newest ``ts`` first).

    An ordered limit runs as a top-n: each task keeps its best ``n`` rows and only those reach
    the final merge, so the table is never sorted as a whole.
    """
    df = Tables(spark, tables_dir)(table)
    if order is None and table == "activity_log":
        order = [F.col("ts").desc()]
    return (df.orderBy(*order) if order else df).limit(n)


