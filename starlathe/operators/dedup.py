"""One row per key: arbitrary-but-deterministic, first or last in a total order.

All of these are grouped aggregates (``min``/``min_by``/``max_by`` over a struct), never a
window partitioned by the key.  Spark therefore combines rows map-side before the shuffle, so a
key that holds a third of all rows costs one small partial row per task instead of one huge
sorted partition in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROW = "__row"
_ORDER = "__order"


def _value_columns(df: DataFrame, keys: Sequence[str], exclude: Sequence[str] = ()) -> list[str]:
    return [c for c in df.columns if c not in keys and c not in exclude]


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one whole row per key; NULL keys form one group.

    The row kept is the smallest by its remaining columns (NULLs first), so the choice is
    repeatable across runs and partitionings.
    """
    values = _value_columns(df, keys)
    if not values:
        return df.select(*keys).distinct()
    return (
        df.groupBy(*keys)
        .agg(F.min(F.struct(*values)).alias(_ROW))
        .select(*keys, *(F.col(f"{_ROW}.{c}").alias(c) for c in values))
        .select(*df.columns)
    )


def _order_struct(order: Sequence[str | Column]) -> Column:
    return F.struct(*(F.col(c) if isinstance(c, str) else c for c in order))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row with the smallest ``order`` value (a total order over the key's rows)."""
    values = _value_columns(df, keys)
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*values), _order_struct(order)).alias(_ROW))
        .select(*keys, *(F.col(f"{_ROW}.{c}").alias(c) for c in values))
        .select(*df.columns)
    )


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, per key, the row with the largest ``order`` value (the newest or last-written row)."""
    values = _value_columns(df, keys)
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), _order_struct(order)).alias(_ROW))
        .select(*keys, *(F.col(f"{_ROW}.{c}").alias(c) for c in values))
        .select(*df.columns)
    )


def first_and_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    first_cols: Sequence[str],
    last_cols: Sequence[str],
) -> DataFrame:
    """Per key, ``first_cols`` from the first row in ``order`` and ``last_cols`` from the last.

    This is an upsert's outcome computed in one grouped pass: columns that an insert sets once
    keep their first value, and columns that each later insert overwrites take the last one.
    """
    o = _order_struct(order)
    first = F.min_by(F.struct(*first_cols), o).alias("__first")
    last = F.max_by(F.struct(*last_cols), o).alias("__last")
    out = df.groupBy(*keys).agg(first, last)
    return out.select(
        *keys,
        *(F.col(f"__first.{c}").alias(c) for c in first_cols),
        *(F.col(f"__last.{c}").alias(c) for c in last_cols),
    )
