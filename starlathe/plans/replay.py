"""Replay of the activity log into the users dimension, block after block in arrival order.

The log is cut, in table order, into ``blocks`` consecutive pieces, and each piece is merged
into the users table before the next is read, as a daily load would.  To make the outcome
independent of the cut, the stored table keeps, next to each user's answer, the order key
(ts, sessionId, itemInSession) of the play the names came from and of the play the level came
from; a merge keeps the smaller first key and the larger last key, so a late row can still
replace names, and merging a block twice changes nothing.

Positions in table order come from the file metadata: per-file row counts (one row per file)
give each file's offset, so a row's global position is its file's offset plus its row index.
The tagged plays are written once, partitioned by block, so each merge reads only its own block.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.plans.common import plays, user_int
from starlathe.session import work_dir
from starlathe.sources.storage import read_current, replace_table
from starlathe.sources.tables import SOURCE_FILE, SOURCE_ROW, Tables

USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]


def _order(prefix: str) -> list[str]:
    return [f"{prefix}_ts", f"{prefix}_session", f"{prefix}_item"]


STATE_COLUMNS = [*USER_COLUMNS, *_order("first"), *_order("last")]


def with_block(positioned: DataFrame, blocks: int) -> DataFrame:
    """Tag every row with its block number, 0 .. blocks - 1, cutting the table in arrival order
    into consecutive pieces of near-equal size."""
    spark = positioned.sparkSession
    per_file = positioned.groupBy(SOURCE_FILE).agg(F.count(F.lit(1)).alias("rows")).orderBy(SOURCE_FILE).collect()
    offsets, total = [], 0
    for r in per_file:
        offsets.append((r[SOURCE_FILE], total))
        total += r["rows"]
    files = spark.createDataFrame(offsets, f"{SOURCE_FILE} string, file_offset bigint")
    position = F.col("file_offset") + F.col(SOURCE_ROW)
    block = F.least(F.floor(position * F.lit(blocks) / F.lit(max(total, 1))), F.lit(blocks - 1)).cast("int")
    return positioned.join(files, SOURCE_FILE).withColumn("block", block)


def block_state(block_plays: DataFrame) -> DataFrame:
    """One state row per user of a block: names from the user's first play, level from the last."""
    order = F.struct("ts", "sessionId", "itemInSession")
    agg = block_plays.groupBy("user_id").agg(
        F.min_by(F.struct("firstName", "lastName", "gender"), order).alias("names"),
        F.max_by(F.col("level"), order).alias("level"),
        F.min(order).alias("first"),
        F.max(order).alias("last"),
    )
    return agg.select(
        "user_id",
        F.col("names.firstName").alias("first_name"),
        F.col("names.lastName").alias("last_name"),
        F.col("names.gender").alias("gender"),
        "level",
        F.col("first.ts").alias("first_ts"), F.col("first.sessionId").alias("first_session"),
        F.col("first.itemInSession").alias("first_item"),
        F.col("last.ts").alias("last_ts"), F.col("last.sessionId").alias("last_session"),
        F.col("last.itemInSession").alias("last_item"),
    )


def merge_state(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Combine stored and new state rows per user: the smaller first key wins the names, the
    larger last key wins the level.  Idempotent: merging the same rows again changes nothing."""
    both = batch if current is None else current.select(*STATE_COLUMNS).unionByName(batch.select(*STATE_COLUMNS))
    first = F.struct(*_order("first"))
    last = F.struct(*_order("last"))
    agg = both.groupBy("user_id").agg(
        F.min_by(F.struct("first_name", "last_name", "gender", *_order("first")), first).alias("f"),
        F.max_by(F.struct("level", *_order("last")), last).alias("l"),
    )
    return agg.select(
        "user_id",
        *(F.col(f"f.{c}").alias(c) for c in ("first_name", "last_name", "gender")),
        F.col("l.level").alias("level"),
        *(F.col(f"f.{c}").alias(c) for c in _order("first")),
        *(F.col(f"l.{c}").alias(c) for c in _order("last")),
    )


def daily_replay_star_merge(
    spark: SparkSession, tables_dir: str, blocks: int = 30, out_root: str | None = None
) -> DataFrame:
    """Merge the plays of the log into a users table one arrival-order block at a time,
    writing the table after each block; returns the final table."""
    root = out_root.rstrip("/") if out_root else work_dir(spark, "replay")
    positioned = Tables(spark, tables_dir).positioned("activity_log")
    tagged = with_block(positioned, blocks)
    user_plays = plays(tagged).select(
        user_int().alias("user_id"), "firstName", "lastName", "gender", "level",
        "ts", "sessionId", "itemInSession", "block",
    ).where(F.col("user_id").isNotNull())
    blocks_path = f"{root}/blocks-{uuid.uuid4().hex[:12]}"  # a folder for each run, so that a replay can be repeated
    user_plays.write.partitionBy("block").parquet(blocks_path)
    staged = spark.read.parquet(blocks_path)
    for b in range(blocks):
        batch = block_state(staged.where(F.col("block") == b))
        merged = merge_state(read_current(spark, root, "users"), batch)
        replace_table(spark, merged, root, "users")
    final = read_current(spark, root, "users")
    if final is None:
        return spark.createDataFrame([], "user_id int, first_name string, last_name string, gender string, level string")
    return final.select(*USER_COLUMNS)
