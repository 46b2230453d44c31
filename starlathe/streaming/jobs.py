"""The streaming jobs.  Each reads its input table as a stream of files, keeps its progress in a
checkpoint below its output folder, and returns the output as it stands once every available
file is processed.  Pass the same ``out_root`` again to resume or to pick up new files.

Late and repeated rows: files can be backfilled in any order, so no job has a watermark that would
drop rows as late.  Deduplication keeps the key of every event seen, in a state store on local disk
(see :func:`starlathe.streaming.sources.stream_table`), not in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import schemas
from starlathe.operators.dedup import last_per_key
from starlathe.operators.upsert import upsert_last_write
from starlathe.plans.arrivals import CLEAN_COLUMNS, arrivals_typed
from starlathe.plans.common import PLAY_KEY, is_play, ts_millis, user_int
from starlathe.plans.music_star import plays_hashed_from
from starlathe.plans.star_loads import staged_activity_log
from starlathe.session import work_dir
from starlathe.sources.buckets import BucketTable
from starlathe.sources.tables import Tables
from starlathe.streaming.sources import run_available, stream_table


def _root(spark: SparkSession, out_root: str | None, job: str) -> str:
    return out_root.rstrip("/") if out_root else work_dir(spark, job)


def incremental_fact_load(
    spark: SparkSession, tables_dir: str, out_root: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the hashed play fact of each newly arrived log file to ``songplays``, each file
    exactly once; plays are matched against the song records read as a static table."""
    root = _root(spark, out_root, "incremental_fact")
    log = stream_table(spark, tables_dir, "activity_log", max_files_per_trigger)
    fact = plays_hashed_from(log, Tables(spark, tables_dir)("song_records"))
    run_available(fact.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoint", f"{root}/songplays")
    return spark.read.schema(schemas.SONGPLAYS_HASHED).parquet(f"{root}/songplays")


def streaming_log_dedup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write each activity-log event once, typed as in staging, however often it is delivered."""
    root = _root(spark, out_root, "log_dedup")
    events = staged_activity_log(stream_table(spark, tables_dir, "activity_log"))
    once = events.dropDuplicates(PLAY_KEY)
    run_available(once.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoint", f"{root}/events")
    return spark.read.schema(schemas.STAGED_ACTIVITY_LOG).parquet(f"{root}/events")


def streaming_hourly_plays(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Plays per UTC hour, kept current from the log stream.

    Plays are deduplicated on their key, then counted in one-hour event-time windows; each micro-batch emits the windows it changed with their running
    counts, and those replace the stored rows of the hourly table, of which only their buckets are written.
    """
    root = _root(spark, out_root, "hourly_plays")
    plays = (
        stream_table(spark, tables_dir, "activity_log")
        .where(is_play())
        .select(ts_millis().alias("event_time"), *PLAY_KEY)
        .dropDuplicates(PLAY_KEY)
    )
    hourly = plays.groupBy(F.window("event_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("plays"))
    hourly = hourly.select(F.col("w.start").alias("window_start"), "plays")

    def merge(batch: DataFrame, batch_id: int) -> None:
        hours(batch.sparkSession).merge(batch, lambda current, new: upsert_last_write(current, new, ["window_start"], []))

    def hours(session: SparkSession) -> BucketTable:
        return BucketTable(session, root, "hourly_plays", schemas.HOURLY_PLAYS, "window_start")

    run_available(hourly.writeStream.outputMode("update").foreachBatch(merge), f"{root}/_checkpoint")
    return hours(spark).read()


# Stored columns of the streamed users table: the answer plus the rest of its event's order key.
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level", "location", "last_seen"]
USER_ORDER = ["last_seen", "session_id", "item_in_session"]


def streaming_user_upsert(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Keep a users table holding, per integer user id, the attributes of the user's newest
    event by (ts, sessionId, itemInSession); older late rows change nothing."""
    root = _root(spark, out_root, "user_upsert")
    events = stream_table(spark, tables_dir, "activity_log").select(
        user_int().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        "location",
        ts_millis().alias("last_seen"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
    ).where(F.col("user_id").isNotNull())

    def merge(batch: DataFrame, batch_id: int) -> None:
        newest = last_per_key(batch, ["user_id"], USER_ORDER)
        users(batch.sparkSession).merge(newest, lambda current, new: last_per_key(current.unionByName(new), ["user_id"], USER_ORDER))

    def users(session: SparkSession) -> BucketTable:
        return BucketTable(session, root, "users", events.schema, "user_id")

    run_available(events.writeStream.outputMode("append").foreachBatch(merge), f"{root}/_checkpoint")
    return users(spark).read().select(*USER_COLUMNS)


def streaming_arrivals_dedup(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Typed arrival records from a stream, each non-null admission number written once.

    Admission numbers carry no event time, so the deduplication state holds every number seen
    so far; the state store keeps it on local disk instead of executor memory.
    """
    root = _root(spark, out_root, "arrivals_dedup")
    typed = arrivals_typed(stream_table(spark, tables_dir, "raw_arrivals")).where(F.col("admnum").isNotNull())
    once = typed.dropDuplicates(["admnum"])
    run_available(once.writeStream.format("parquet").outputMode("append"), f"{root}/_checkpoint", f"{root}/arrivals")
    return spark.read.schema(schemas.ARRIVALS_CLEAN).parquet(f"{root}/arrivals").select(*CLEAN_COLUMNS)
