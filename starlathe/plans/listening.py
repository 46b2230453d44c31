"""Listening reports over the activity log: top songs and artists, hourly and daily volume,
sessions and the history of each user's subscription level.

Every report counts a play once per (sessionId, itemInSession) unless it says otherwise, because
the log carries repeated deliveries of the same event.  All grouping is done with grouped
aggregates, which Spark combines map-side before the shuffle, so a user or song holding a large
share of the log does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.operators.ranking import top_k_ranked
from starlathe.plans.common import (
    PLAY_KEY,
    is_play,
    listener,
    plays,
    ts_millis,
    unique_events,
    user_int,
)
from starlathe.sources.tables import Tables


def top_played_songs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played (song, artist) pairs as logged, with competition ranks; ties kept."""
    log = Tables(spark, tables_dir)("activity_log")
    counts = (
        unique_events(plays(log).select("song", "artist", *PLAY_KEY))
        .groupBy("song", "artist")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return top_k_ranked(counts, "plays", k).select("song", "artist", "plays", "rank")


def top_artists_by_listeners(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k artists with the most distinct logged-in listeners, with their play counts."""
    log = Tables(spark, tables_dir)("activity_log")
    counts = (
        unique_events(plays(log).select("artist", "userId", *PLAY_KEY))
        .groupBy("artist")
        .agg(F.count_distinct(listener()).alias("listeners"), F.count(F.lit(1)).alias("plays"))
    )
    return top_k_ranked(counts, "listeners", k).select("artist", "listeners", "plays", "rank")


def plays_by_hour_and_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays and distinct listeners per UTC hour of day and subscription level."""
    log = Tables(spark, tables_dir)("activity_log")
    return (
        unique_events(plays(log).select("ts", "level", "userId", *PLAY_KEY))
        .groupBy(F.hour(ts_millis()).alias("hour"), "level")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_distinct(listener()).alias("listeners"))
    )


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day: distinct logged-in users, those of them on the paid level that day, and plays.

    The three distinct counts are computed in one aggregate over a per-(day, user) rollup and a
    per-(day, play) rollup, so repeated deliveries and the hot users collapse before the final
    grouping by day.
    """
    log = Tables(spark, tables_dir)("activity_log").where(F.col("userId") != "")
    dated = log.select(
        F.to_date(ts_millis()).alias("day"), "userId", "level", "page", *PLAY_KEY
    )
    users = (
        dated.groupBy("day", "userId")
        .agg(F.max((F.col("level") == "paid").cast("int")).alias("paid"))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("paid").cast("bigint").alias("paid_users"))
    )
    day_plays = (
        dated.where(is_play())
        .select("day", *PLAY_KEY)
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return (
        users.join(day_plays, "day", "left")
        .select("day", "active_users", "paid_users", F.coalesce("plays", F.lit(0)).cast("bigint").alias("plays"))
    )


def session_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per session: its user, first and last event time, events, plays and seconds played.

    The log is hash-partitioned once on sessionId; both the per-event dedup and the per-session
    aggregate reuse that partitioning, so the job shuffles the (pruned) log a single time.
    """
    log = Tables(spark, tables_dir)("activity_log").select(
        "sessionId", "itemInSession", "userId", "ts", "page", "length"
    )
    events = (
        log.repartition("sessionId")
        .groupBy(*PLAY_KEY)
        .agg(
            F.first("userId").alias("userId"),
            F.first("ts").alias("ts"),
            F.first("page").alias("page"),
            F.first("length").alias("length"),
        )
    )
    uid = user_int()
    play = is_play()
    return events.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.min_by(uid, F.when(uid.isNotNull(), F.col("itemInSession"))).alias("user_id"),
        F.timestamp_millis(F.min("ts")).alias("started_at"),
        F.timestamp_millis(F.max("ts")).alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(play, F.lit(1))).alias("plays"),
        F.coalesce(F.sum(F.when(play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
    )


def level_runs(log: DataFrame) -> DataFrame:
    """Maximal runs of one level per user: (user_id, level, valid_from, valid_to, is_current).

    Finding where a user's level changes needs each event's predecessor.  A window partitioned by
    user alone would put a user holding a tenth of the log into one task, so the ordering is
    done within (user, hour) slices instead, and the predecessor of an hour's first event is the
    last event of the user's previous non-empty hour, looked up in a table with one row per
    (user, hour).  Only the run starts, one per level change, reach the final per-user window.
    """
    events = unique_events(
        log.select(user_int().alias("user_id"), "level", "ts", *PLAY_KEY).where(F.col("user_id").isNotNull())
    ).withColumn("slice", F.floor(F.col("ts") / F.lit(3_600_000)))
    order = F.struct("ts", "sessionId", "itemInSession")
    in_slice = Window.partitionBy("user_id", "slice").orderBy("ts", "sessionId", "itemInSession")
    with_prev = events.select(
        "user_id", "slice", "level", "ts", "sessionId", "itemInSession",
        F.lag("level").over(in_slice).alias("prev_level"),
        (F.row_number().over(in_slice) == 1).alias("first_in_slice"),
    )
    slices = events.groupBy("user_id", "slice").agg(F.max_by("level", order).alias("last_level"))
    per_user = Window.partitionBy("user_id").orderBy("slice")
    slice_prev = slices.select(
        "user_id", "slice", F.lag("last_level").over(per_user).alias("carried_level")
    )
    starts = (
        with_prev.join(slice_prev, ["user_id", "slice"], "left")
        .select(
            "user_id", "level", "ts", "sessionId", "itemInSession",
            F.when(F.col("first_in_slice"), F.col("carried_level")).otherwise(F.col("prev_level")).alias("before"),
        )
        .where(F.col("before").isNull() | (F.col("before") != F.col("level")))
    )
    runs = Window.partitionBy("user_id").orderBy("ts", "sessionId", "itemInSession")
    valid_from = ts_millis()
    return starts.select(
        "user_id",
        "level",
        valid_from.alias("valid_from"),
        F.lead(valid_from).over(runs).alias("valid_to"),
        F.lag("level").over(runs).alias("previous_level"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def user_level_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each user's subscription level, one row per uninterrupted run."""
    return level_runs(Tables(spark, tables_dir)("activity_log")).drop("previous_level")


def free_to_paid_upgrades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users with at least one free run directly followed by a paid run: first upgrade time,
    number of upgrades and downgrades, and current level."""
    runs = level_runs(Tables(spark, tables_dir)("activity_log"))
    up = (F.col("previous_level") == "free") & (F.col("level") == "paid")
    down = (F.col("previous_level") == "paid") & (F.col("level") == "free")
    return (
        runs.groupBy("user_id")
        .agg(
            F.min(F.when(up, F.col("valid_from"))).alias("first_upgrade_at"),
            F.count(F.when(up, F.lit(1))).alias("upgrades"),
            F.count(F.when(down, F.lit(1))).alias("downgrades"),
            F.max(F.when(F.col("is_current"), F.col("level"))).alias("current_level"),
        )
        .where(F.col("upgrades") > 0)
    )


def weekly_listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ISO week (Monday date, UTC) with plays: its distinct logged-in listeners, how many of
    them play again in the following week, and that share.

    The log is reduced to distinct (user, week) pairs first, a grouped aggregate that collapses
    a hot user to one row per week, so the self-join on (user, next week) joins small rows
    with no skewed key.
    """
    log = Tables(spark, tables_dir)("activity_log")
    weeks = (
        plays(log)
        .where(F.col("userId") != "")
        .select("userId", F.date_trunc("week", ts_millis()).cast("date").alias("week_start"))
        .distinct()
    )
    following = weeks.select("userId", F.date_sub("week_start", 7).alias("week_start"), F.lit(1).alias("back"))
    joined = weeks.join(following, ["userId", "week_start"], "left")
    return joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("listeners"), F.count("back").alias("retained")
    ).withColumn("retention", F.col("retained") / F.col("listeners"))


def session_gap_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user (integer userId): number of sessions, and the mean and longest gap in seconds
    between the end of one session and the start of the user's next (sessions ordered by start
    time, then session id; overlapping sessions give negative gaps).

    Sessions are first reduced to one span per (user, session).  Each span's predecessor is
    found within (user, start day) slices; the first span of a day takes the latest-starting
    span of the user's previous non-empty day from a table with one row per (user, day).  A
    user holding a large share of all sessions is therefore ordered day by day, never in one
    task, and the per-user summary is a grouped aggregate.
    """
    log = Tables(spark, tables_dir)("activity_log")
    spans = (
        log.select(user_int().alias("user_id"), "sessionId", "ts")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id", "sessionId")
        .agg(F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms"))
        .withColumn("day", F.floor(F.col("start_ms") / F.lit(86_400_000)))
    )
    in_day = Window.partitionBy("user_id", "day").orderBy("start_ms", "sessionId")
    with_prev = spans.select(
        "user_id", "day", "start_ms",
        F.lag("end_ms").over(in_day).alias("prev_end"),
    )
    last_of_day = spans.groupBy("user_id", "day").agg(
        F.max_by("end_ms", F.struct("start_ms", "sessionId")).alias("last_end")
    )
    carried = last_of_day.select(
        "user_id", "day", F.lag("last_end").over(Window.partitionBy("user_id").orderBy("day")).alias("carried_end")
    )
    gaps = with_prev.join(carried, ["user_id", "day"]).select(
        "user_id",
        ((F.col("start_ms") - F.coalesce("prev_end", "carried_end")) / F.lit(1000.0)).alias("gap_seconds"),
    )
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("gap_seconds").alias("mean_gap_seconds"),
        F.max("gap_seconds").alias("longest_gap_seconds"),
    )


def paid_conversion_by_cohort(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per registration month (UTC, first day of the month): users seen, users whose first paid
    event comes at most ``days`` days after their first event of any kind (users paid from the
    start count, with zero days), and that share.

    Users are those with an integer userId; a user keeps one registration, so its earliest value
    is taken.  Users with no registration form the NULL month.  The log is reduced by a grouped
    aggregate to one row per user (partial aggregation first, so the user holding a tenth of the
    log adds one row per task before the shuffle); the cohort count is a second, small aggregate.
    """
    log = Tables(spark, tables_dir)("activity_log")
    users = (
        log.select(user_int().alias("user_id"), "ts", "level", "registration")
        .where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min("ts").alias("first_ts"),
            F.min(F.when(F.col("level") == "paid", F.col("ts"))).alias("first_paid_ts"),
            F.min("registration").alias("registration"),
        )
    )
    window_ms = F.lit(days * 86_400_000)
    converted = F.col("first_paid_ts").isNotNull() & (F.col("first_paid_ts") - F.col("first_ts") <= window_ms)
    month = F.date_trunc("month", F.timestamp_millis(F.col("registration").cast("bigint"))).cast("date")
    return (
        users.groupBy(month.alias("registration_month"))
        .agg(F.count(F.lit(1)).alias("users"), F.count(F.when(converted, F.lit(1))).alias("converted"))
        .withColumn("conversion_rate", F.col("converted") / F.col("users"))
    )


# --- the same results as SQL ---------------------------------------------------------------
# The results above stated as plain SQL over the input tables (DuckDB dialect), used by the tests.
# Repeated deliveries are whole copies, so DISTINCT over the play key and the used columns keeps
# one row per play.

TOP_PLAYED_SONGS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, song, artist FROM activity_log WHERE page = 'NextSong'),
g AS (SELECT song, artist, count(*) AS plays FROM p GROUP BY song, artist),
r AS (SELECT song, artist, plays, CAST(rank() OVER (ORDER BY plays DESC) AS INTEGER) AS rank FROM g)
SELECT song, artist, plays, rank FROM r WHERE rank <= 10
"""

TOP_ARTISTS_BY_LISTENERS_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, artist, userId FROM activity_log WHERE page = 'NextSong'),
g AS (SELECT artist, count(DISTINCT NULLIF(userId, '')) AS listeners, count(*) AS plays FROM p GROUP BY artist),
r AS (SELECT artist, listeners, plays, CAST(rank() OVER (ORDER BY listeners DESC) AS INTEGER) AS rank FROM g)
SELECT artist, listeners, plays, rank FROM r WHERE rank <= 10
"""

PLAYS_BY_HOUR_AND_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT sessionId, itemInSession, ts, level, userId FROM activity_log WHERE page = 'NextSong')
SELECT CAST(hour(epoch_ms(ts)) AS INTEGER) AS hour, level, count(*) AS plays,
       count(DISTINCT NULLIF(userId, '')) AS listeners
FROM p GROUP BY 1, 2
"""

DAILY_ACTIVE_USERS_SQL = """
WITH l AS (SELECT CAST(epoch_ms(ts) AS DATE) AS day, * FROM activity_log WHERE userId <> '')
SELECT day, count(DISTINCT userId) AS active_users,
       count(DISTINCT CASE WHEN level = 'paid' THEN userId END) AS paid_users,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN CAST(sessionId AS VARCHAR) || ':' || CAST(itemInSession AS VARCHAR) END) AS plays
FROM l GROUP BY day
"""

SESSION_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT sessionId, itemInSession, userId, ts, page, length FROM activity_log)
SELECT sessionId AS session_id,
       arg_min(TRY_CAST(userId AS INTEGER), itemInSession) FILTER (WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL) AS user_id,
       epoch_ms(min(ts)) AS started_at, epoch_ms(max(ts)) AS ended_at,
       count(DISTINCT itemInSession) AS events,
       count(DISTINCT itemInSession) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS listen_seconds
FROM e GROUP BY sessionId
"""

LEVEL_RUNS_SQL = """
WITH e AS (SELECT DISTINCT TRY_CAST(userId AS INTEGER) AS user_id, level, ts, sessionId, itemInSession
           FROM activity_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL),
o AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS prev FROM e),
r AS (SELECT user_id, level, ts, sessionId, itemInSession FROM o WHERE prev IS NULL OR prev <> level)
SELECT user_id, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)) AS valid_to,
       lag(level) OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession) AS previous_level
FROM r
"""

USER_LEVEL_HISTORY_SQL = f"""
WITH runs AS ({LEVEL_RUNS_SQL})
SELECT user_id, level, valid_from, valid_to, valid_to IS NULL AS is_current FROM runs
"""

FREE_TO_PAID_UPGRADES_SQL = f"""
WITH runs AS ({LEVEL_RUNS_SQL}),
u AS (SELECT user_id,
             min(valid_from) FILTER (WHERE level = 'paid' AND previous_level = 'free') AS first_upgrade_at,
             count(*) FILTER (WHERE level = 'paid' AND previous_level = 'free') AS upgrades,
             count(*) FILTER (WHERE level = 'free' AND previous_level = 'paid') AS downgrades,
             max(CASE WHEN valid_to IS NULL THEN level END) AS current_level
      FROM runs GROUP BY user_id)
SELECT * FROM u WHERE upgrades > 0
"""

WEEKLY_LISTENER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', epoch_ms(ts)) AS DATE) AS week_start
           FROM activity_log WHERE page = 'NextSong' AND userId <> '')
SELECT a.week_start, count(*) AS listeners, count(b.userId) AS retained, count(b.userId) / count(*) AS retention
FROM w a LEFT JOIN w b ON a.userId = b.userId AND b.week_start = a.week_start + INTERVAL 7 DAY
GROUP BY a.week_start
"""

SESSION_GAP_SUMMARY_SQL = """
WITH s AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, sessionId, min(ts) AS start_ms, max(ts) AS end_ms
           FROM activity_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL GROUP BY 1, 2),
g AS (SELECT user_id, (start_ms - lag(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, sessionId)) / 1000.0 AS gap
      FROM s)
SELECT user_id, count(*) AS sessions, avg(gap) AS mean_gap_seconds, max(gap) AS longest_gap_seconds
FROM g GROUP BY user_id
"""

PAID_CONVERSION_BY_COHORT_SQL = """
WITH u AS (SELECT TRY_CAST(userId AS INTEGER) AS user_id, min(ts) AS first_ts,
                  min(CASE WHEN level = 'paid' THEN ts END) AS first_paid_ts, min(registration) AS registration
           FROM activity_log WHERE TRY_CAST(userId AS INTEGER) IS NOT NULL GROUP BY 1)
SELECT CAST(date_trunc('month', epoch_ms(CAST(trunc(registration) AS BIGINT))) AS DATE) AS registration_month,
       count(*) AS users,  -- 2592000000 ms is 30 days
       count(CASE WHEN first_paid_ts - first_ts <= 2592000000 THEN 1 END) AS converted,
       count(CASE WHEN first_paid_ts - first_ts <= 2592000000 THEN 1 END) / count(*) AS conversion_rate
FROM u GROUP BY 1
"""
