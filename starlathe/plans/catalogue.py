"""Reports on how plays meet the song catalogue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.operators.components import components
from starlathe.plans.common import PLAY_KEY, plays, ts_millis
from starlathe.sources.tables import Tables


def song_match_rate_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: plays, plays that some catalogue record matches on title, artist name and
    duration, and the matched share.  Repeated plays count each time.

    The catalogue is reduced to its distinct match keys first, so the left join adds at most one
    row per play and the daily counts stay exact.
    """
    t = Tables(spark, tables_dir)
    keys = t("song_records").select("title", "artist_name", "duration").distinct().withColumn("hit", F.lit(1))
    play = plays(t("activity_log")).select("song", "artist", "length", "ts")
    joined = play.join(
        keys,
        (play["song"] == keys["title"]) & (play["artist"] == keys["artist_name"]) & (play["length"] == keys["duration"]),
        "left",
    )
    return (
        joined.groupBy(F.to_date(ts_millis()).alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count("hit").alias("matched_plays"))
        .withColumn("match_rate", F.col("matched_plays") / F.col("plays"))
    )


def ambiguous_song_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, artist name, duration) keys shared by two or more song ids, with record counts."""
    records = Tables(spark, tables_dir)("song_records").where(F.col("song_id").isNotNull())
    return (
        records.groupBy("title", "artist_name", "duration")
        .agg(F.count_distinct("song_id").alias("song_ids"), F.count(F.lit(1)).alias("records"))
        .where(F.col("song_ids") >= 2)
    )


def artist_catalogue_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per artist name as logged in plays: plays, plays that a catalogue record matches exactly
    on title, artist name and duration, and the catalogue's distinct song ids under that name.

    Plays with no artist name form one NULL row, which no catalogue record can match.  Both
    sides are aggregated to one row per artist before they meet, so an artist holding most
    plays costs one partial row per task, and the final join is between two small tables.
    """
    t = Tables(spark, tables_dir)
    records = t("song_records")
    keys = records.select("title", "artist_name", "duration").distinct().withColumn("hit", F.lit(1))
    play = plays(t("activity_log")).select("song", "artist", "length")
    per_artist = (
        play.join(
            keys,
            (play["song"] == keys["title"]) & (play["artist"] == keys["artist_name"]) & (play["length"] == keys["duration"]),
            "left",
        )
        .groupBy("artist")
        .agg(F.count(F.lit(1)).alias("plays"), F.count("hit").alias("matched_plays"))
    )
    songs = (
        records.where(F.col("artist_name").isNotNull())
        .groupBy(F.col("artist_name").alias("artist"))
        .agg(F.count_distinct("song_id").alias("catalogue_songs"))
    )
    return (
        per_artist.join(songs, "artist", "left")
        .select("artist", "plays", "matched_plays", F.coalesce("catalogue_songs", F.lit(0)).alias("catalogue_songs"))
    )


# --- the same results as SQL ---------------------------------------------------------------
# The reports stated as plain SQL over the input tables (DuckDB dialect), used by the tests.

SONG_MATCH_RATE_DAILY_SQL = """
WITH p AS (SELECT CAST(epoch_ms(l.ts) AS DATE) AS day,
                  EXISTS (SELECT 1 FROM song_records s
                          WHERE s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length) AS matched
           FROM activity_log l WHERE l.page = 'NextSong')
SELECT day, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched_plays,
       count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM p GROUP BY day
"""

AMBIGUOUS_SONG_MATCHES_SQL = """
SELECT title, artist_name, duration, count(DISTINCT song_id) AS song_ids, count(*) AS records
FROM song_records WHERE song_id IS NOT NULL
GROUP BY title, artist_name, duration HAVING count(DISTINCT song_id) >= 2
"""

ARTIST_CATALOGUE_COVERAGE_SQL = """
WITH p AS (SELECT l.artist,
                  EXISTS (SELECT 1 FROM song_records s
                          WHERE s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length) AS matched
           FROM activity_log l WHERE l.page = 'NextSong'),
     c AS (SELECT artist_name, count(DISTINCT song_id) AS catalogue_songs
           FROM song_records WHERE artist_name IS NOT NULL GROUP BY artist_name)
SELECT p.artist, count(*) AS plays, count(*) FILTER (WHERE matched) AS matched_plays,
       coalesce(any_value(c.catalogue_songs), 0) AS catalogue_songs
FROM p LEFT JOIN c ON c.artist_name = p.artist
GROUP BY p.artist
"""


# --- repairs -------------------------------------------------------------------------------------

def _plain(text: str) -> Column:
    """A title or name without its case and outer spaces."""
    return F.lower(F.trim(text))


def play_match_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Songs as played that no catalogue record matches exactly, with the catalogue song meant.

    That is the one with the same title and artist, case and outer spaces aside, whose length is
    nearest; songs without one are missing in the catalogue.  Plays are counted by title, artist and
    length before they meet the catalogue, so a popular song is looked up once."""
    t = Tables(spark, tables_dir)
    played = plays(t("activity_log")).where("song is not null and artist is not null")
    songs = played.select(*PLAY_KEY, "song", "artist", "length").distinct().groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    records = t("song_records").where("song_id is not null").select("song_id", "title", "artist_name", "duration").distinct()
    exact = records.select(F.col("title").alias("song"), F.col("artist_name").alias("artist"), F.col("duration").alias("length")).distinct()
    unmatched = songs.join(exact, ["song", "artist", "length"], "left_anti").withColumns({"_title": _plain("song"), "_artist": _plain("artist")})
    near = records.select(_plain("title").alias("_title"), _plain("artist_name").alias("_artist"), "song_id", "duration")
    gap = F.round(F.abs(F.col("duration") - F.col("length")), 5).alias("duration_gap")
    found = unmatched.join(near, ["_title", "_artist"], "left").groupBy("song", "artist", "length", "plays").agg(
        F.min(F.when(F.col("song_id").isNotNull(), F.struct(gap, "song_id"))).alias("best")
    )
    return found.select("song", "artist", "length", "plays", "best.song_id", "best.duration_gap")


PLAY_MATCH_REPAIR_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, song, artist, length FROM activity_log
           WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL),
r AS (SELECT DISTINCT song_id, title, artist_name, duration FROM song_records WHERE song_id IS NOT NULL),
u AS (SELECT song, artist, length, count(*) AS plays FROM p
      WHERE NOT EXISTS (SELECT 1 FROM r WHERE title = song AND artist_name = artist AND duration = length) GROUP BY ALL),
c AS (SELECT u.*, r.song_id, round(abs(r.duration - u.length), 5) AS duration_gap,
             row_number() OVER (PARTITION BY song, artist, length ORDER BY round(abs(r.duration - u.length), 5), song_id) AS n
      FROM u LEFT JOIN r ON lower(trim(title, ' ')) = lower(trim(song, ' ')) AND lower(trim(artist_name, ' ')) = lower(trim(artist, ' ')))
SELECT song, artist, length, plays, song_id, duration_gap FROM c WHERE n = 1
"""


def song_catalogue_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One master id for all song ids that denote the same song: ids with the same title and the same
    artist id or artist name, directly or by way of others.

    Every id is linked to the smallest one with its title and artist, not to all of them, so a common
    title adds no more links than it has songs."""
    records = Tables(spark, tables_dir)("song_records").where("song_id is not null")
    shared = records.select("song_id", _plain("title").alias("title"), F.explode(F.array(
        F.struct(F.lit("id").alias("kind"), F.col("artist_id").alias("artist")), F.struct(F.lit("name").alias("kind"), _plain("artist_name").alias("artist")),
    )).alias("by")).where("by.artist is not null and title is not null").distinct()
    least = shared.groupBy("title", "by").agg(F.min("song_id").alias("b"))
    linked = components(shared.join(least, ["title", "by"]).select(F.col("song_id").alias("a"), "b"))
    named = records.select("song_id").distinct().join(linked, F.col("song_id") == F.col("id"), "left").select(
        "song_id", F.coalesce("component", "song_id").alias("master_id")
    )
    return named.join(named.groupBy("master_id").agg(F.count("*").alias("song_ids")), "master_id").select("song_id", "master_id", "song_ids")
