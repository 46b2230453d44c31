"""Top-k with competition ranks (1 + number of groups with a larger score), ties kept.

A global ``rank()`` window would pull every group into one task.  Ranks only depend on how many
groups hold each score, so the job ranks the score histogram instead: one row per distinct score
value, which is small (a table with N total events has at most about sqrt(2N) distinct counts).
The ranks at or below k then cover at most k distinct scores, so the table joined back to the
groups has at most k rows and is broadcast safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_ranked(groups: DataFrame, score: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Rows of ``groups`` whose competition rank by descending ``score`` is at most ``k``."""
    if k < 1:
        return groups.withColumn(rank_col, F.lit(None).cast("int")).limit(0)
    histogram = groups.groupBy(score).agg(F.count(F.lit(1)).alias("__groups"))
    higher = Window.orderBy(F.col(score).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked_scores = histogram.select(
        score, (F.coalesce(F.sum("__groups").over(higher), F.lit(0)) + 1).cast("int").alias(rank_col)
    ).where(F.col(rank_col) <= k)
    return groups.join(F.broadcast(ranked_scores), score)
