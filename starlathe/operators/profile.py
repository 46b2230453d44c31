"""Table profiles: row counts, NULLs per column, whole-row duplicates and numeric summaries.

Each profile is one aggregation pass over its table (two for duplicates, which must group on
every column); per-column results are computed side by side in a single aggregate and then
turned into one row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.operators.checks import unpivot_one_row


def row_count(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, row_count) over every row, repeats and NULLs included."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(table_name).alias("table_name"), "row_count")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, column_name, null_count) for every column; '' and NaN are values."""
    cols = df.columns
    counts = df.agg(*(F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in cols))
    return unpivot_one_row(counts, "column_name", "null_count", cols).select(
        F.lit(table_name).alias("table_name"), "column_name", "null_count"
    )


def duplicate_row_count(df: DataFrame, table_name: str) -> DataFrame:
    """(table_name, total_rows, distinct_rows, duplicate_rows); NULLs compare equal.

    Grouping on all columns merges copies map-side, so a row repeated a million times leaves
    each input task as a single partial count.
    """
    groups = df.groupBy(*(F.col(f"`{c}`") for c in df.columns)).agg(F.count(F.lit(1)).alias("n"))
    totals = groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return totals.select(
        F.lit(table_name).alias("table_name"),
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, count, mean, stddev, min, max) of text columns read as numbers; text that
    is not a number is NULL and is left out.  Sample standard deviation, NULL below two values."""
    stats = ("count", "mean", "stddev", "min", "max")
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").try_cast("double")
        aggs += [
            F.count(x).alias(f"count_{i}"),
            F.avg(x).alias(f"mean_{i}"),
            F.stddev_samp(x).alias(f"stddev_{i}"),
            F.min(x).alias(f"min_{i}"),
            F.max(x).alias(f"max_{i}"),
        ]
    row = df.agg(*aggs)
    per_column = F.array(
        *(
            F.struct(F.lit(c).alias("column_name"), *(F.col(f"{s}_{i}").alias(s) for s in stats))
            for i, c in enumerate(columns)
        )
    )
    return row.select(F.inline(per_column))
