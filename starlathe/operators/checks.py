"""Data-quality checks: thresholds on scalar results, required columns and duplicate keys.

A check reports every result before failing, so one run shows all problems at once; the run
then fails once, with every failed check named in the error.  Only scalars and small reports
reach the driver; the counting itself is done by Spark over the whole tables.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECK_REPORT_DDL = "check_name string, observed bigint, expected bigint, passed boolean"


class DataQualityError(RuntimeError):
    """Raised when one or more data-quality checks fail."""


def require(condition: bool, what: str) -> None:
    """Fail with :class:`DataQualityError` unless ``condition`` holds; ``what`` names the check."""
    if not condition:
        raise DataQualityError(f"check failed: {what}")


@dataclass(frozen=True)
class Check:
    """A scalar check: ``query`` returns a DataFrame whose first value of its first row is
    compared with ``expected`` by ``comparison`` ('>=' or '=')."""

    name: str
    query: Callable[[], DataFrame]
    expected: int
    comparison: str = ">="


def passes(observed: int | None, expected: int, comparison: str) -> bool:
    """Whether ``observed`` satisfies the check; a missing observation fails."""
    if observed is None:
        return False
    if comparison == ">=":
        return observed >= expected
    if comparison == "=":
        return observed == expected
    raise ValueError(f"unknown comparison {comparison!r}")


def check_report(spark: SparkSession, rows: Sequence[tuple[str, int | None, int, str]]) -> DataFrame:
    """Report of already observed checks: (name, observed, expected, comparison) tuples."""
    return spark.createDataFrame(
        [(name, obs, exp, passes(obs, exp, cmp)) for name, obs, exp, cmp in rows], CHECK_REPORT_DDL
    )


def check_non_empty(df: DataFrame, name: str) -> tuple[str, int, int, str]:
    """A report row with the row count of ``df``, which must be at least one."""
    return (name, df.count(), 1, ">=")


def check_count_preserved(before: int, after: int, name: str) -> tuple[str, int, int, str]:
    """A report row saying whether a step kept the row count (no join fan-out, no loss)."""
    return (name, after, before, "=")


def evaluate_checks(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Evaluate every check (one small job each, only the scalar reaches the driver) and return
    the report; no check is skipped because an earlier one failed."""
    rows = []
    for check in checks:
        first = check.query().limit(1).first()
        observed = None if first is None or first[0] is None else int(first[0])
        rows.append((check.name, observed, check.expected, check.comparison))
    return check_report(spark, rows)


def fail_on_failed(report: DataFrame) -> DataFrame:
    """Raise :class:`DataQualityError` naming every failed check of ``report``; else return it."""
    failed = [r["check_name"] for r in report.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise DataQualityError("checks failed: " + ", ".join(failed))
    return report


def unpivot_one_row(row: DataFrame, name_col: str, value_col: str, columns: Sequence[str]) -> DataFrame:
    """Turn a one-row DataFrame of per-column results into one row per column."""
    pairs = F.array(*(F.struct(F.lit(c).alias(name_col), F.col(f"`{c}`").alias(value_col)) for c in columns))
    return row.select(F.inline(pairs))


def missing_value_report(df: DataFrame, required: Sequence[str], blank_is_missing: Sequence[str] = ()) -> DataFrame:
    """One row per required column: how many rows miss it (NULL, or '' for the columns in
    ``blank_is_missing``) and whether none does.  All columns are counted in one pass."""
    def missing(c: str) -> Column:
        cond = F.col(f"`{c}`").isNull()
        if c in blank_is_missing:
            cond = cond | (F.col(f"`{c}`") == "")
        return F.count_if(cond).alias(c)

    counts = df.agg(*(missing(c) for c in required))
    report = unpivot_one_row(counts, "column_name", "missing", required)
    return report.withColumn("passed", F.col("missing") == 0)


def require_keys(df: DataFrame, keys: Sequence[str], table_name: str) -> None:
    """Raise :class:`DataQualityError` if a key of ``df`` is NULL in part or occurs twice.  Only the
    key columns are read."""
    missing = reduce(lambda a, b: a | b, (F.col(f"`{k}`").isNull() for k in keys))
    counted = df.groupBy(*keys).count().where(missing | (F.col("count") > 1))
    require(counted.isEmpty(), f"{table_name} has a NULL or repeated key, nothing written")


def key_text(df: DataFrame, key: str) -> Column:
    """A key column as text; floating-point keys holding whole numbers are written without a
    fraction or exponent."""
    kind = df.schema[key].dataType.simpleString()
    col = F.col(f"`{key}`")
    if kind in ("double", "float"):
        return col.cast("decimal(38,0)").cast("string")
    return col.cast("string")


def duplicate_keys(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Key values (all parts non-null) carried by two or more rows, exact repeats included.

    A grouped count with map-side partial aggregation: a key held by a third of all rows is
    reduced to one partial count per input task before the shuffle.
    """
    present = df.where(reduce(lambda a, b: a & b, (F.col(f"`{k}`").isNotNull() for k in keys)))
    parts = [key_text(df, k) for k in keys]
    value = parts[0] if len(parts) == 1 else F.concat_ws("|", *parts)
    counted = present.groupBy(value.alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
    return counted.where(F.col("rows") > 1).select(F.lit(table_name).alias("table_name"), "key_value", "rows")
