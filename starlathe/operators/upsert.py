"""Load modes for tables stored as Parquet: insert-ignore, column upserts and last-write-wins.

Parquet files cannot be updated in place, so each mode computes the table's next state as a
DataFrame from the current table and a batch; the caller writes it to a new location and then
points readers at it (:func:`starlathe.sources.storage.replace_table`).  The "current" side is
always ordered before the batch, and within the batch an explicit order decides which row came
first, so the result never depends on file listing or task scheduling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.operators.dedup import first_and_last, first_per_key, last_per_key

_SIDE = "__side"


def _tagged(target: DataFrame | None, batch: DataFrame, order: Sequence[str | Column]) -> tuple[DataFrame, list[Column]]:
    """Union target (side 0) and batch (side 1) so that every target row sorts first."""
    cols = batch.columns
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    parts = []
    if target is not None:
        parts.append(target.select(*cols, F.lit(0).alias(_SIDE)))
    parts.append(batch.select(*cols, F.lit(1).alias(_SIDE)))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union, [F.col(_SIDE), *order_cols]


def insert_ignore(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING``: a key already present keeps its row, and within the
    batch the first row per key in ``order`` wins."""
    union, full_order = _tagged(target, batch, order)
    return first_per_key(union, keys, full_order).drop(_SIDE).select(*batch.columns)


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """``INSERT ... ON CONFLICT DO UPDATE SET update_cols``: named columns take the last value per
    key, every other column keeps the first."""
    union, full_order = _tagged(target, batch, order)
    kept = [c for c in batch.columns if c not in keys and c not in update_cols]
    merged = first_and_last(union, keys, full_order, kept, list(update_cols))
    return merged.select(*batch.columns)


def upsert_last_write(target: DataFrame | None, batch: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """An insert on an existing key replaces the row: the last row per key in ``order`` wins,
    and any batch row beats the target's."""
    union, full_order = _tagged(target, batch, order)
    return last_per_key(union, keys, full_order).drop(_SIDE).select(*batch.columns)
