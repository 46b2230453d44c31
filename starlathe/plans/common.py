"""Shared building blocks of the listening jobs: plays, play keys and typed user ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The page value that marks a song play in the activity log.
PLAY_PAGE = "NextSong"

# A play is identified by its session and its position in the session; repeated deliveries of
# one event carry the same pair.
PLAY_KEY = ["sessionId", "itemInSession"]

# Order of a user's events: time, then session, then position in the session.
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]


def is_play() -> Column:
    return F.col("page") == F.lit(PLAY_PAGE)


def plays(log: DataFrame) -> DataFrame:
    """Play events of the activity log (page exactly 'NextSong'); repeated deliveries stay."""
    return log.where(is_play())


def unique_events(log: DataFrame) -> DataFrame:
    """One row per (sessionId, itemInSession): repeated deliveries are identical copies, so any
    one of them stands for the event.  Whole rows are compared, which Spark can do by hashing."""
    return log.distinct()


def user_int(col: str = "userId") -> Column:
    """Text user id as int; '' and any other non-integer text give NULL."""
    return F.col(col).try_cast("int")


def listener() -> Column:
    """The user id of a logged-in event, NULL for logged-out events ('' ids)."""
    return F.nullif(F.col("userId"), F.lit(""))


def ts_millis(col: str = "ts") -> Column:
    """Epoch milliseconds as a UTC timestamp keeping milliseconds."""
    return F.timestamp_millis(F.col(col))
