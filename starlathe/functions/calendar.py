"""Epoch decoding and calendar parts.

Two timestamp precisions (milliseconds kept, or cut to whole seconds), two weekday bases
(Monday = 0 or Sunday = 0) and two week numberings (ISO 8601, and Sunday-start weeks where week 1
holds 1 January) all occur in the star tables; each has its own function so that callers name the
one they mean.  All parts are taken in the session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day 0 of the arrival records' day numbers.
DAY_NUMBER_EPOCH = "1960-01-01"


def epoch_millis(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp, keeping the milliseconds."""
    return F.timestamp_millis(ms)


def epoch_whole_seconds(ms: Column) -> Column:
    """Epoch milliseconds to a timestamp cut to the whole second below (remainder dropped)."""
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(1000)))


def iso_week(ts: Column) -> Column:
    """ISO 8601 week number (weeks start on Monday; week 1 holds the first Thursday)."""
    return F.weekofyear(ts)


def weekday_from_monday(ts: Column) -> Column:
    """Monday = 0 ... Sunday = 6."""
    return F.weekday(ts)


def weekday_from_sunday(ts: Column) -> Column:
    """Sunday = 0 ... Saturday = 6."""
    return F.dayofweek(ts) - 1


def calendar_parts(ts: Column, weekday: str = "monday") -> dict[str, Column]:
    """hour, day of month, ISO week, month, calendar year and weekday of a timestamp.

    ``weekday`` picks the base: ``"monday"`` gives Monday = 0, ``"sunday"`` gives Sunday = 0.
    The year is the calendar year, not the ISO week-year, so 2025-12-31 is year 2025, week 1.
    """
    day_of_week = weekday_from_monday(ts) if weekday == "monday" else weekday_from_sunday(ts)
    return {
        "hour": F.hour(ts),
        "day": F.dayofmonth(ts),
        "week": iso_week(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "weekday": day_of_week,
    }


def date_from_1960(days: Column, zero_is_missing: bool = True) -> Column:
    """Day number counted from 1960-01-01 to a date; NULL stays NULL, and day 0 too by default."""
    n = days.try_cast("int")
    if zero_is_missing:
        n = F.nullif(n, F.lit(0))
    return F.date_add(F.lit(DAY_NUMBER_EPOCH).cast("date"), n)


def sunday_week(d: Column) -> Column:
    """Week of year where weeks start on Sunday and week 1 is the week holding 1 January.

    The week of ``d`` ends on the following Saturday; counting that Saturday's day of year in
    sevens gives the week, and a week that runs into January is week 1 of the new year.
    """
    saturday = F.date_add(d, 7 - F.dayofweek(d))
    return F.floor((F.dayofyear(saturday) - 1) / 7).cast("int") + 1


def date_labels(d: Column) -> dict[str, Column]:
    """Unpadded text labels of a date: month, short English day name, year, day and Sunday week."""
    return {
        "month": F.date_format(d, "M"),
        "dayofweek": F.date_format(d, "E"),
        "year": F.date_format(d, "y"),
        "day": F.date_format(d, "d"),
        "weekofyear": sunday_week(d).cast("string"),
    }
