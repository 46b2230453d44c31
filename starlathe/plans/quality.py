"""Data-quality jobs: row counts, threshold checks, duplicate keys, required columns, the
arrivals count checks and the profiles of the arrivals inputs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import schemas
from starlathe.operators.checks import (
    Check,
    check_count_preserved,
    check_non_empty,
    check_report,
    duplicate_keys,
    evaluate_checks,
    fail_on_failed,
    missing_value_report,
)
from starlathe.operators.profile import duplicate_row_count as duplicate_rows_of
from starlathe.operators.profile import null_counts, numeric_summary, row_count
from starlathe.plans.arrivals import (
    arrivals_fact_from,
    city_dimension_from,
    port_dimension_from,
    written_clean_arrivals,
)
from starlathe.plans.common import is_play
from starlathe.session import work_dir
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables

INPUT_TABLES = [
    "activity_log", "event_csv_rows", "song_records", "raw_arrivals",
    "demographics", "airport_codes", "port_lines", "country_lines",
]
ARRIVALS_INPUTS = ["raw_arrivals", "demographics", "airport_codes"]
DEFAULT_KEYS = {"song_records": ["song_id"], "raw_arrivals": ["admnum"]}
DEMOGRAPHICS_NUMBERS = [
    "median_age", "male_population", "female_population", "total_population",
    "number_of_veterans", "foreign_born", "average_household_size", "count",
]
PLAY_REQUIRED = ["ts", "userId", "sessionId", "level"]


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def table_row_counts(spark: SparkSession, tables_dir: str, tables: Sequence[str] = INPUT_TABLES) -> DataFrame:
    """Row count of every named table below ``tables_dir``."""
    t = Tables(spark, tables_dir)
    return _union([row_count(t(name), name) for name in tables])


def row_count_threshold_checks(
    spark: SparkSession,
    tables_dir: str,
    checks: Sequence[Check] | None = None,
) -> DataFrame:
    """Evaluate scalar checks (by default: each of four inputs holds at least one row), print
    the whole report, then fail once naming every failed check."""
    t = Tables(spark, tables_dir)
    if checks is None:
        checks = [
            Check(name, lambda name=name: t(name).agg(F.count(F.lit(1))), 1)
            for name in ("activity_log", "event_csv_rows", "song_records", "raw_arrivals")
        ]
    report = evaluate_checks(spark, checks).cache()
    report.show(truncate=False)
    return fail_on_failed(report)


def duplicate_key_report(
    spark: SparkSession, tables_dir: str, keys: Mapping[str, Sequence[str]] = DEFAULT_KEYS
) -> DataFrame:
    """Primary-key values found on more than one row, per table and key."""
    t = Tables(spark, tables_dir)
    return _union([duplicate_keys(t(name), name, cols) for name, cols in keys.items()])


def write_if_filled(
    df: DataFrame,
    path: str,
    required: Sequence[str],
    blank_is_missing: Sequence[str] = (),
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``path`` only if no row misses a required column; return the report of
    the required columns either way, so a stopped write says why."""
    report = missing_value_report(df, required, blank_is_missing).cache()
    if report.where(~F.col("passed")).limit(1).count() == 0:
        write_parquet(df, path, partition_by=partition_by)
    return report


def required_column_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that every play carries ts, userId, sessionId and level before the plays are
    written; the write is skipped when any of them is missing."""
    plays = Tables(spark, tables_dir)("activity_log").where(is_play())
    return write_if_filled(plays, work_dir(spark, "plays"), PLAY_REQUIRED, blank_is_missing=["userId"])


def arrivals_count_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean and enriched arrivals are non-empty, and enrichment kept the row count.

    The clean arrivals are written once, so both counts start from stored rows rather than
    deduplicating the raw records once per count.
    """
    t = Tables(spark, tables_dir)
    clean = written_clean_arrivals(spark, t("raw_arrivals"), f"{work_dir(spark, 'arrival_checks')}/clean")
    fact = arrivals_fact_from(clean, port_dimension_from(t("port_lines")), city_dimension_from(t("demographics")))
    filled = [check_non_empty(clean, "arrivals_clean_non_empty"), check_non_empty(fact, "arrivals_fact_non_empty")]
    return check_report(spark, [*filled, check_count_preserved(filled[0][1], filled[1][1], "count_preserved")])


def column_null_counts(spark: SparkSession, tables_dir: str, tables: Sequence[str] = ARRIVALS_INPUTS) -> DataFrame:
    """NULLs per column of each arrivals input."""
    t = Tables(spark, tables_dir)
    return _union([null_counts(t(name), name) for name in tables])


def duplicate_row_count(spark: SparkSession, tables_dir: str, tables: Sequence[str] = ARRIVALS_INPUTS) -> DataFrame:
    """Whole-row duplicates of each arrivals input."""
    t = Tables(spark, tables_dir)
    return _union([duplicate_rows_of(t(name), name) for name in tables])


def numeric_column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of the demographics' numeric text
    columns, read as numbers."""
    return numeric_summary(Tables(spark, tables_dir)("demographics"), DEMOGRAPHICS_NUMBERS)


# --- the same results as SQL ---------------------------------------------------------------
# The profiles above stated as plain SQL over the input tables (DuckDB dialect), used by the tests.

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}" for name in INPUT_TABLES
)

DUPLICATE_KEY_REPORT_SQL = """
SELECT 'song_records' AS table_name, song_id AS key_value, count(*) AS rows
FROM song_records WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_arrivals', CAST(CAST(admnum AS DECIMAL(38, 0)) AS VARCHAR), count(*)
FROM raw_arrivals WHERE admnum IS NOT NULL GROUP BY admnum HAVING count(*) > 1
"""

REQUIRED_COLUMN_REPORT_SQL = """
WITH p AS (SELECT * FROM activity_log WHERE page = 'NextSong'),
m AS (SELECT 'ts' AS column_name, count(*) FILTER (WHERE ts IS NULL) AS missing FROM p
      UNION ALL SELECT 'userId', count(*) FILTER (WHERE userId IS NULL OR userId = '') FROM p
      UNION ALL SELECT 'sessionId', count(*) FILTER (WHERE sessionId IS NULL) FROM p
      UNION ALL SELECT 'level', count(*) FILTER (WHERE level IS NULL) FROM p)
SELECT column_name, missing, missing = 0 AS passed FROM m
"""

COLUMN_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{col}' AS column_name, count(*) FILTER (WHERE \"{col}\" IS NULL) AS null_count "
    f"FROM {table}"
    for table in ARRIVALS_INPUTS
    for col in schemas.INPUTS[table].fieldNames()
)

DUPLICATE_ROW_COUNT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS total_rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS duplicate_rows"
    for t in ARRIVALS_INPUTS
)

NUMERIC_COLUMN_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(TRY_CAST(\"{c}\" AS DOUBLE)) AS count, avg(TRY_CAST(\"{c}\" AS DOUBLE)) AS mean, "
    f"stddev_samp(TRY_CAST(\"{c}\" AS DOUBLE)) AS stddev, min(TRY_CAST(\"{c}\" AS DOUBLE)) AS min, "
    f"max(TRY_CAST(\"{c}\" AS DOUBLE)) AS max FROM demographics"
    for c in DEMOGRAPHICS_NUMBERS
)
