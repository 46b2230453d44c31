"""Laws of the star loads: reruns, batch splits, resets and checks, on the smallest tables."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from starlathe.plans import arrivals, music_star, replay
from starlathe.sources.tables import Tables

DIMENSIONS = ["users", "songs", "artists", "time"]


def counts(report):
    return {r["table_name"]: r["row_count"] for r in report.collect()}


def fresh() -> str:
    return tempfile.mkdtemp(prefix="starlathe-load-")


def table_rows(spark, root, name):
    from starlathe.sources.storage import read_current
    return sorted(map(tuple, read_current(spark, root, name).collect()), key=str)


@pytest.mark.parametrize("blocks", [1, 3])
def test_replay_matches_one_load_whatever_the_blocks(spark, small_dir, blocks):
    got = replay.daily_replay_star_merge(spark, small_dir, blocks=blocks, out_root=fresh())
    expected = music_star.users_upserted(spark, small_dir)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_replay_merge_twice_changes_nothing(spark, small_dir):
    t = Tables(spark, small_dir)("activity_log")
    plays = t.where(F.col("page") == "NextSong").select(
        F.col("userId").try_cast("int").alias("user_id"), "firstName", "lastName", "gender", "level",
        "ts", "sessionId", "itemInSession").where(F.col("user_id").isNotNull())
    state = replay.block_state(plays)
    once = replay.merge_state(None, state)
    twice = replay.merge_state(once, state)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
