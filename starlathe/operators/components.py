"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlathe.sources.storage import stored


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang neighbours onto the smallest node around: the larger neighbours of every node, or the
    node itself and its smaller neighbours."""
    if large:
        around = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    hung = around.join(least, "a")
    if large:
        moved = hung.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = hung.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every node of ``links(a, b)``: the smallest node it is connected to,
    by ways of any length.  The number of rounds grows with the logarithm of the longest way."""
    current = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        current = stored(_star(_star(current, large=True), large=False), "links")
    ends = current.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return ends.union(current.select(F.col("b"), F.col("b")).distinct())
