"""Text expressions: integer parsing, code-list label cleaning and the hashed play key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed from both ends of code-list parts: space, tab and carriage return.
OUTER_WHITESPACE = " \t\r"


def to_int(text: Column) -> Column:
    """Text to int; empty or non-integer text gives NULL instead of failing the job."""
    return text.try_cast("int")


def strip_outer(text: Column) -> Column:
    """Remove spaces, tabs and carriage returns from both ends (plain trim leaves tabs)."""
    return F.btrim(text, F.lit(OUTER_WHITESPACE))


def clean_label(text: Column) -> Column:
    """Drop every single quote, then the outer whitespace (so ``'CITY, ST   '`` gives ``CITY, ST``)."""
    return strip_outer(F.replace(text, F.lit("'"), F.lit("")))


def split_once(text: Column, sep: str) -> tuple[Column, Column]:
    """Split at the first ``sep``; without one, the second part is NULL."""
    parts = F.split(text, F.lit(sep), 2)
    return F.get(parts, 0), F.get(parts, 1)


def hashed_key(session_id: Column, start_time: Column) -> Column:
    """Lower-case hex MD5 of the session id's decimal text followed by 'yyyy-MM-dd HH:mm:ss'."""
    return F.md5(F.concat(session_id.cast("string"), F.date_format(start_time, "yyyy-MM-dd HH:mm:ss")))
