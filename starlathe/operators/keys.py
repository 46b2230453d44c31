"""Row keys: dense identity numbers, partition-dependent unique ids and hashed text keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def identity_key(
    df: DataFrame,
    name: str,
    bucket: Column,
    order: Sequence[str],
    seed: int = 0,
    step: int = 1,
) -> DataFrame:
    """Number rows ``seed, seed + step, ...`` in (``bucket``, ``order``) order, like an identity column.

    A single ordered window over the whole table would run in one task.  Instead rows are
    numbered within each bucket (for example the hour of an event), and each bucket's starting
    offset comes from a running total of the per-bucket counts.  That count table has one row per
    bucket and is joined back; the numbering itself runs in
    parallel over the buckets.
    """
    keyed = df.withColumn("__bucket", bucket)
    counts = keyed.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(F.col("__bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__bucket", F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"))
    within = Window.partitionBy("__bucket").orderBy(*order)
    numbered = keyed.join(offsets, keyed["__bucket"].eqNullSafe(offsets["__bucket"])).drop(
        offsets["__bucket"]
    )
    position = F.col("__offset") + F.row_number().over(within) - 1
    return numbered.withColumn(name, (F.lit(seed) + F.lit(step) * position).cast("bigint")).drop(
        "__bucket", "__offset"
    )


def spaced_key(seed: int = 0, step: int = 1) -> Column:
    """A number for each row that no other row gets: ``seed`` plus a multiple of ``step``.  Every task
    numbers its own rows, so there are gaps and no shuffle; which row gets which number is open."""
    return F.lit(seed).cast("bigint") + F.lit(step).cast("bigint") * F.monotonically_increasing_id()


def monotonic_key(df: DataFrame, name: str) -> DataFrame:
    """Unique non-negative 64-bit ids without a shuffle; values depend on the partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())
