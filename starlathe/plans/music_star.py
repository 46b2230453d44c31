"""Builders of the music star: songs, artists, users and time dimensions and four play facts.

The play facts differ in how a play is matched to the song catalogue (title and artist, with or
without duration), what happens to unmatched plays and repeated log rows, and how the fact row
is keyed; each variant is its own builder so callers name the meaning they want.

Catalogue matches are equi-joins on the match columns.  Spark picks a broadcast join only when
the catalogue side's measured size is below ``spark.sql.autoBroadcastJoinThreshold``; otherwise
both sides are shuffled on the match key and AQE splits the partitions of very popular songs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.functions.calendar import calendar_parts, epoch_whole_seconds
from starlathe.functions.text import hashed_key
from starlathe.operators.dedup import first_and_last, last_per_key, one_per_key
from starlathe.operators.keys import spaced_key
from starlathe.plans.common import EVENT_ORDER, plays, ts_millis, user_int
from starlathe.sources.tables import Tables, read_with_position

FACT_COLUMNS = [
    "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
    "location", "user_agent",
]


# --- songs and artists -------------------------------------------------------------------------

def song_rows(records: DataFrame) -> DataFrame:
    return records.select("song_id", "title", "artist_id", "year", "duration")


def artist_rows(records: DataFrame) -> DataFrame:
    return records.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )


def songs_by_key_from(records: DataFrame, with_artist_name: bool = False) -> DataFrame:
    cols = ["song_id", "title", "artist_id", "year", "duration"] + (["artist_name"] if with_artist_name else [])
    return one_per_key(records.where(F.col("song_id").isNotNull()).select(*cols), ["song_id"])


def songs_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per non-null song_id; where a song's records disagree, one of them is kept
    (the smallest by its columns, so the choice is repeatable)."""
    return songs_by_key_from(Tables(spark, tables_dir)("song_records"))


def songs_distinct_from(records: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    rows = song_rows(records)
    if not keep_null_ids:
        rows = rows.where(F.col("song_id").isNotNull())
    return rows.distinct()


def songs_distinct(spark: SparkSession, tables_dir: str, keep_null_ids: bool = False) -> DataFrame:
    """Distinct song rows of the raw records; a song id whose records differ repeats."""
    return songs_distinct_from(Tables(spark, tables_dir)("song_records"), keep_null_ids)


def artists_by_key_from(records: DataFrame) -> DataFrame:
    return one_per_key(artist_rows(records.where(F.col("artist_id").isNotNull())), ["artist_id"])


def artists_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exactly one row per non-null artist_id, copied from one of its records."""
    return artists_by_key_from(Tables(spark, tables_dir)("song_records"))


def artists_distinct_from(records: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    rows = artist_rows(records)
    if not keep_null_ids:
        rows = rows.where(F.col("artist_id").isNotNull())
    return rows.distinct()


def artists_distinct(spark: SparkSession, tables_dir: str, keep_null_ids: bool = False) -> DataFrame:
    """Distinct artist rows of the raw records; spellings of one artist stay separate rows."""
    return artists_distinct_from(Tables(spark, tables_dir)("song_records"), keep_null_ids)


# --- users ---------------------------------------------------------------------------------------

def _user_plays(log: DataFrame) -> DataFrame:
    return plays(log).select(
        user_int().alias("user_id"), "firstName", "lastName", "gender", "level", *EVENT_ORDER
    ).where(F.col("user_id").isNotNull())


def users_upserted_from(log: DataFrame) -> DataFrame:
    merged = first_and_last(
        _user_plays(log), ["user_id"], EVENT_ORDER, ["firstName", "lastName", "gender"], ["level"]
    )
    return merged.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )


def users_with_order_from(log: DataFrame) -> DataFrame:
    """The rows of :func:`users_upserted_from` with ``level_order``, the place of the play that the
    level comes from in the order of events."""
    order = F.struct(*EVENT_ORDER)
    first = F.struct(F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender")
    merged = _user_plays(log).groupBy("user_id").agg(
        F.min_by(first, order).alias("names"), F.max_by("level", order).alias("level"), F.max(order).alias("level_order")
    )
    return merged.select("user_id", "names.*", "level", "level_order")


def users_upserted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: name and gender of the first play, level of the last (in ts, session, item order)."""
    return users_upserted_from(Tables(spark, tables_dir)("activity_log"))


def users_distinct_from(log: DataFrame, keep_null_ids: bool = False) -> DataFrame:
    rows = plays(log).select(
        user_int().alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
    )
    if not keep_null_ids:
        rows = rows.where(F.col("user_id").isNotNull())
    return rows.distinct()


def users_distinct(spark: SparkSession, tables_dir: str, keep_null_ids: bool = False) -> DataFrame:
    """Distinct user rows seen in plays; a level or name change adds a row."""
    return users_distinct_from(Tables(spark, tables_dir)("activity_log"), keep_null_ids)


def users_latest_from(log: DataFrame) -> DataFrame:
    newest = last_per_key(_user_plays(log), ["user_id"], EVENT_ORDER)
    return newest.select(
        "user_id",
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender",
        "level",
        ts_millis().alias("ts"),
    )


def users_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, every attribute of the newest play and that play's time."""
    return users_latest_from(Tables(spark, tables_dir)("activity_log"))


# --- time ----------------------------------------------------------------------------------------

def time_rows(start_times: DataFrame, weekday: str) -> DataFrame:
    ts = F.col("start_time")
    parts = calendar_parts(ts, weekday)
    return start_times.select("start_time", *(c.alias(name) for name, c in parts.items()))


def time_from_log_from(log: DataFrame) -> DataFrame:
    starts = plays(log).select(ts_millis().alias("start_time")).distinct()
    return time_rows(starts, "monday")


def time_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per distinct play start time (milliseconds kept), Monday as weekday 0."""
    return time_from_log_from(Tables(spark, tables_dir)("activity_log"))


def time_from_fact_from(fact: DataFrame, distinct: bool = False) -> DataFrame:
    starts = fact.select("start_time")
    if distinct:
        starts = starts.distinct()
    return time_rows(starts, "sunday")


def time_from_fact(spark: SparkSession, tables_dir: str, distinct: bool = False) -> DataFrame:
    """Calendar rows of the hashed play fact's start times, Sunday as weekday 0; one row per fact
    row unless ``distinct``."""
    return time_from_fact_from(plays_hashed(spark, tables_dir), distinct)


# --- play facts ----------------------------------------------------------------------------------

def _fact_columns(df: DataFrame, start_time, songplay_id) -> DataFrame:
    return df.select(
        songplay_id.alias("songplay_id"),
        start_time.alias("start_time"),
        user_int().alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def plays_hashed_from(log: DataFrame, records: DataFrame) -> DataFrame:
    """Every play left-joined to all catalogue records with equal title, artist name and duration;
    start time cut to whole seconds; id = MD5 of session id and start time text."""
    play = plays(log).select(
        "song", "artist", "length", "ts", "userId", "level", "sessionId", "location", "userAgent"
    )
    catalogue = records.select("title", "artist_name", "duration", "song_id", "artist_id")
    joined = play.join(
        catalogue,
        (play["song"] == catalogue["title"])
        & (play["artist"] == catalogue["artist_name"])
        & (play["length"] == catalogue["duration"]),
        "left",
    )
    start = epoch_whole_seconds(F.col("ts"))
    return _fact_columns(joined, start, hashed_key(F.col("sessionId"), start))


def plays_hashed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship play fact: every play, matched on title, artist and duration, MD5 text ids."""
    t = Tables(spark, tables_dir)
    return plays_hashed_from(t("activity_log"), t("song_records"))


def plays_first_match_from(positioned_log: DataFrame, records: DataFrame) -> DataFrame:
    """One fact row per play; ids from one catalogue record with equal title, artist name and
    duration (to 5 decimals), NULL without a match; id = the row's position in its log file."""
    catalogue = one_per_key(
        records.where(F.col("song_id").isNotNull() & F.col("artist_id").isNotNull()).select(
            "title", "artist_name", F.round("duration", 5).alias("duration5"), "song_id", "artist_id"
        ),
        ["title", "artist_name", "duration5"],
    )
    play = plays(positioned_log).select(
        "song", "artist", F.round("length", 5).alias("length5"), "ts", "userId", "level",
        "sessionId", "location", "userAgent", "source_row",
    )
    joined = play.join(
        catalogue,
        (play["song"] == catalogue["title"])
        & (play["artist"] == catalogue["artist_name"])
        & (play["length5"] == catalogue["duration5"]),
        "left",
    )
    return _fact_columns(joined, ts_millis(), F.col("source_row"))


def plays_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Play fact with exactly one row per play, keyed by the play's position in its file."""
    t = Tables(spark, tables_dir)
    return plays_first_match_from(read_with_position(spark, tables_dir, "activity_log"), t("song_records"))


def plays_matched_distinct_from(log: DataFrame, records: DataFrame, seed: int = 0, step: int = 1) -> DataFrame:
    """Plays inner-joined to every catalogue record with equal title and artist name, distinct
    fact rows, each with an id of its own: ``seed`` plus a multiple of ``step``."""
    play = plays(log).select("song", "artist", "ts", "userId", "level", "sessionId", "location", "userAgent")
    catalogue = records.select("title", "artist_name", "song_id", "artist_id")
    joined = play.join(
        catalogue, (play["song"] == catalogue["title"]) & (play["artist"] == catalogue["artist_name"])
    )
    facts = _fact_columns(joined, ts_millis(), F.lit(0)).drop("songplay_id").distinct()
    return facts.select(spaced_key(seed, step).alias("songplay_id"), *facts.columns)


def plays_matched_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched plays on title and artist, duplicates removed, identity-numbered."""
    t = Tables(spark, tables_dir)
    return plays_matched_distinct_from(t("activity_log"), t("song_records"))


def plays_matched_from(log: DataFrame, songs_with_artist: DataFrame) -> DataFrame:
    """Plays inner-joined to the keyed song dimension on title and artist name; repeated plays
    stay; year and month columns for a partitioned layout."""
    play = plays(log).select("song", "artist", "ts", "userId", "level", "sessionId", "location", "userAgent")
    songs = songs_with_artist.select("title", "artist_name", "song_id", "artist_id")
    joined = play.join(songs, (play["song"] == songs["title"]) & (play["artist"] == songs["artist_name"]))
    facts = _fact_columns(joined, ts_millis(), F.monotonically_increasing_id())
    return facts.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))


def plays_matched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays matched to the one-row-per-song dimension, repeated plays kept."""
    t = Tables(spark, tables_dir)
    return plays_matched_from(t("activity_log"), songs_by_key_from(t("song_records"), with_artist_name=True))


# --- the same results as SQL ---------------------------------------------------------------
# The dimensions and the flagship fact stated as plain SQL over the input tables (DuckDB
# dialect), used by the tests.

SONGS_DISTINCT_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records WHERE song_id IS NOT NULL
"""

ARTISTS_DISTINCT_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude
FROM song_records WHERE artist_id IS NOT NULL
"""

USERS_DISTINCT_SQL = """
SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, firstName AS first_name, lastName AS last_name, gender, level
FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL
"""

USERS_UPSERTED_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession
           FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS first_n,
             row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS last_n
      FROM p)
SELECT f.user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
FROM o f JOIN o l ON f.user_id = l.user_id AND l.last_n = 1
WHERE f.first_n = 1
"""

TIME_FROM_LOG_SQL = """
WITH s AS (SELECT DISTINCT epoch_ms(ts) AS start_time FROM activity_log WHERE page = 'NextSong')
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(isodow(start_time) - 1 AS INTEGER) AS weekday
FROM s
"""

PLAYS_HASHED_SQL = """
SELECT md5(CAST(l.sessionId AS VARCHAR) || strftime(epoch_ms(l.ts - l.ts % 1000), '%Y-%m-%d %H:%M:%S')) AS songplay_id,
       epoch_ms(l.ts - l.ts % 1000) AS start_time, TRY_CAST(l.userId AS INTEGER) AS user_id, l.level,
       s.song_id, s.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
FROM activity_log l
LEFT JOIN song_records s ON s.title = l.song AND s.artist_name = l.artist AND s.duration = l.length
WHERE l.page = 'NextSong'
"""

USERS_LATEST_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, firstName, lastName, gender, level, ts, sessionId, itemInSession,
                  row_number() OVER (PARTITION BY TRY_CAST(userId AS INTEGER)
                                     ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS newest
           FROM activity_log WHERE page = 'NextSong' AND TRY_CAST(userId AS INTEGER) IS NOT NULL)
SELECT user_id, firstName AS first_name, lastName AS last_name, gender, level, epoch_ms(ts) AS ts
FROM p WHERE newest = 1
"""

TIME_FROM_FACT_SQL = f"""
WITH f AS ({PLAYS_HASHED_SQL})
SELECT start_time, CAST(hour(start_time) AS INTEGER) AS hour, CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week, CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year, CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM f
"""
