"""Upkeep of stored tables: days of the play fact are rebuilt after late deliveries, and listeners who
ask for it are removed for good."""

from __future__ import annotations

import datetime
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe import schemas
from starlathe.functions.text import hashed_key
from starlathe.plans.music_star import plays_hashed_from, users_latest_from
from starlathe.plans.star_loads import staged_activity_log
from starlathe.session import work_dir
from starlathe.sources.buckets import BucketTable
from starlathe.sources.sinks import replace_partitions, write_parquet
from starlathe.sources.tables import Tables

PLAYS_BY_DAY = T.StructType([*schemas.SONGPLAYS_HASHED.fields, T.StructField("day", T.DateType())])


def _with_day(fact: DataFrame) -> DataFrame:
    return fact.withColumn("day", F.to_date("start_time"))


def rebuild_days(log: DataFrame, records: DataFrame, path: str, date_from: datetime.date, date_to: datetime.date) -> None:
    """Replace the plays of some days, both ends included, in the fact stored by day at ``path``.

    Only these days are read from the log and written; the files of all others stay as they are."""
    start, end = (F.unix_millis(F.lit(d).cast("timestamp")) for d in (date_from, date_to + datetime.timedelta(days=1)))
    chosen = log.where((F.col("ts") >= start) & (F.col("ts") < end))
    replace_partitions(_with_day(plays_hashed_from(chosen, records)), path, "day", F.col("day").between(date_from, date_to))


def play_fact_backfill(
    spark: SparkSession, tables_dir: str, date_from: str = "2025-12-01", date_to: str = "2025-12-31", out_root: str | None = None
) -> DataFrame:
    """Store the play fact as it was before the song catalogue came, then rebuild the days from
    ``date_from`` to ``date_to`` with the catalogue, and return the whole fact."""
    path = f"{out_root or work_dir(spark, 'play_backfill')}/songplays"
    t = Tables(spark, tables_dir)
    log, records = t("activity_log"), t("song_records")
    write_parquet(_with_day(plays_hashed_from(log, records.limit(0))), path, partition_by=["day"])
    rebuild_days(log, records, path, *map(datetime.date.fromisoformat, (date_from, date_to)))
    return spark.read.schema(PLAYS_BY_DAY).parquet(path)


# --- listeners -----------------------------------------------------------------------------------

def listener_tables(spark: SparkSession, root: str) -> dict[str, BucketTable]:
    """The stored tables that hold personal data, in buckets by listener."""
    users = T.StructType([*schemas.USERS.fields, T.StructField("ts", T.TimestampType())])
    specs = {
        "staging_events": (schemas.STAGED_ACTIVITY_LOG, "userId"), "users": (users, "user_id"), "songplays": (schemas.SONGPLAYS_HASHED, "user_id"),
    }
    return {name: BucketTable(spark, root, name, schema, key) for name, (schema, key) in specs.items()}


def erase_listeners(spark: SparkSession, root: str, user_ids: Collection[int]) -> DataFrame:
    """Remove all rows of these listeners from the tables below ``root`` and from every earlier copy of
    them; returns what each table held, lost and kept.  Fails if a row is left anywhere."""
    report = []
    for name, table in listener_tables(spark, root).items():
        counted = table.read().agg(F.count("*"), F.count_if(F.col(table.key).isin(*user_ids))).first()
        table.remove(user_ids)
        report.append((name, *counted, table.read().count()))
    return spark.createDataFrame(report, "table_name string, rows_before bigint, removed bigint, remaining bigint")


def listener_erasure(spark: SparkSession, tables_dir: str, user_ids: Collection[int] = (42,), out_root: str | None = None) -> DataFrame:
    """Store the typed log, the users and the play fact, then remove the listeners ``user_ids``."""
    root = out_root or work_dir(spark, "listener_erasure")
    t = Tables(spark, tables_dir)
    log = t("activity_log")
    contents = {"staging_events": staged_activity_log(log), "users": users_latest_from(log), "songplays": plays_hashed_from(log, t("song_records"))}
    derived = {"songplays": {"songplay_id": hashed_key(F.col("session_id"), F.col("start_time"))}}
    for name, table in listener_tables(spark, root).items():
        table.write(contents[name], derived=derived.get(name, {}))
    return erase_listeners(spark, root, user_ids)
