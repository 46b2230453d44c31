"""Weekly song charts from a play fact and a time table that are stored to be joined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.plans.common import PLAY_KEY, plays, ts_millis
from starlathe.plans.music_star import time_rows
from starlathe.session import work_dir
from starlathe.sources.sinks import stored_for_joins
from starlathe.sources.tables import Tables

SONG = ["song", "artist"]


def stored_plays_and_times(log: DataFrame, root: str, buckets: int = 16) -> tuple[DataFrame, DataFrame]:
    """Each play once, and the calendar parts of every start time, both laid out by start time."""
    named = plays(log).where("song is not null and artist is not null")
    once = named.select(*PLAY_KEY, ts_millis().alias("start_time"), *SONG).distinct().select("start_time", *SONG)
    stored_plays = stored_for_joins(once, f"{root}/plays", "start_time", buckets)
    times = time_rows(stored_plays.select("start_time").distinct(), "monday")
    return stored_plays, stored_for_joins(times, f"{root}/time", "start_time", buckets)


def plays_by_week(stored_plays: DataFrame, times: DataFrame) -> DataFrame:
    """Plays of each song in each week, named by its Monday."""
    monday = F.date_sub(F.to_date("start_time"), F.col("weekday")).alias("week_start")
    return stored_plays.join(times, "start_time").groupBy(monday, *SONG).agg(F.count("*").alias("plays"))


def ranked_in_week(weekly: DataFrame) -> DataFrame:
    """Add ``rank``: one more than the number of songs with more plays that week.

    Ranks are worked out for each number of plays, of which a week has few, not for each song."""
    levels = weekly.groupBy("week_start", "plays").agg(F.count("*").alias("songs"))
    above = Window.partitionBy("week_start").orderBy(F.desc("plays")).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("songs").over(above), F.lit(0)) + 1).cast("int").alias("rank")
    return weekly.join(levels.select("week_start", "plays", rank), ["week_start", "plays"])


def weekly_song_chart(spark: SparkSession, tables_dir: str, k: int = 100, out_root: str | None = None) -> DataFrame:
    """The songs ranked ``k`` or better in each week, with their rank in the week before."""
    root = out_root or work_dir(spark, "weekly_chart")
    ranked = ranked_in_week(plays_by_week(*stored_plays_and_times(Tables(spark, tables_dir)("activity_log"), root)))
    before = ranked.select(F.date_add("week_start", 7).alias("week_start"), *SONG, F.col("rank").alias("previous_rank"))
    return ranked.where(F.col("rank") <= k).join(before, ["week_start", *SONG], "left").select(
        "week_start", *SONG, "plays", "rank", "previous_rank"
    )


WEEKLY_SONG_CHART_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, song, artist FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
w AS (SELECT CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start, song, artist, count(*) AS plays
      FROM p GROUP BY ALL),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY week_start ORDER BY plays DESC) AS INTEGER) AS rank FROM w)
SELECT r.week_start, r.song, r.artist, r.plays, r.rank, b.rank AS previous_rank
FROM r LEFT JOIN r b ON b.week_start + 7 = r.week_start AND b.song = r.song AND b.artist = r.artist
WHERE r.rank <= 100
"""
