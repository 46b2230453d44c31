"""Streaming jobs fed file by file: resuming from the checkpoint, rerunning with no new files,
and picking up files added later all end at the same result as the one-batch computation."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlathe.operators.dedup import last_per_key
from starlathe.plans.arrivals import arrivals_typed
from starlathe.plans import music_star
from starlathe.plans.common import PLAY_KEY, ts_millis
from starlathe.sources.tables import Tables
from starlathe.streaming import jobs


def split_tables(source_dir: str, parts: int = 3) -> tuple[str, list]:
    """A new table folder holding song_records as is and activity_log and raw_arrivals as
    folders of ``parts`` files in arrival order; only the first file of each is in place, the
    rest are returned to be added later."""
    folder = tempfile.mkdtemp(prefix="starlathe-stream-")
    pending = []
    pq.write_table(pq.read_table(f"{source_dir}/song_records.parquet"), f"{folder}/song_records.parquet")
    for name in ("activity_log", "raw_arrivals"):
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        os.makedirs(f"{folder}/{name}.parquet")
        step = -(-table.num_rows // parts)
        for i in range(parts):
            target = f"{folder}/{name}.parquet/part-{i:03d}.parquet"
            piece = table.slice(i * step, step)
            if i == 0:
                pq.write_table(piece, target)
            else:
                pending.append((piece, target))
    return folder, pending


def add_files(pending) -> None:
    for piece, target in pending:
        pq.write_table(piece, target + ".tmp")
        os.rename(target + ".tmp", target)


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def streamed(spark, small_dir):
    """Run every streaming job on the first file, again with nothing new, then after the other
    files arrive; yields the final outputs and the folder of the whole tables."""
    folder, pending = split_tables(small_dir)
    out = {name: tempfile.mkdtemp(prefix=f"starlathe-{name}-") for name in
           ("fact", "hourly", "dedup", "users", "arrivals")}
    runs = {
        "fact": lambda: jobs.incremental_fact_load(spark, folder, out["fact"]),
        "hourly": lambda: jobs.streaming_hourly_plays(spark, folder, out["hourly"]),
        "dedup": lambda: jobs.streaming_log_dedup(spark, folder, out["dedup"]),
        "users": lambda: jobs.streaming_user_upsert(spark, folder, out["users"]),
        "arrivals": lambda: jobs.streaming_arrivals_dedup(spark, folder, out["arrivals"]),
    }
    first = {name: run().count() for name, run in runs.items()}
    again = {name: run().count() for name, run in runs.items()}
    assert again == first
    add_files(pending)
    yield {name: run() for name, run in runs.items()}


def test_fact_equals_plays_hashed(streamed, spark, small_dir):
    assert same(streamed["fact"], music_star.plays_hashed(spark, small_dir))


def test_hourly_plays_equal_one_batch(streamed, spark, small_dir):
    log = Tables(spark, small_dir)("activity_log").where(F.col("page") == "NextSong").dropDuplicates(PLAY_KEY)
    expected = log.groupBy(F.date_trunc("hour", ts_millis()).alias("window_start")).agg(
        F.count(F.lit(1)).alias("plays"))
    assert same(streamed["hourly"], expected)


def test_users_hold_their_newest_event(streamed, spark, small_dir):
    log = Tables(spark, small_dir)("activity_log").select(
        F.col("userId").try_cast("int").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level", "location", ts_millis().alias("last_seen"),
        F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
    ).where(F.col("user_id").isNotNull())
    expected = last_per_key(log, ["user_id"], jobs.USER_ORDER).select(*jobs.USER_COLUMNS)
    assert same(streamed["users"], expected)


def test_arrivals_once_per_admission_number(streamed, spark, small_dir):
    got = streamed["arrivals"]
    raw = Tables(spark, small_dir)("raw_arrivals")
    assert got.count() == raw.where(F.col("admnum").isNotNull()).select("admnum").distinct().count()
    assert got.exceptAll(arrivals_typed(raw)).count() == 0
