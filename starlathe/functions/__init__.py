"""Column expressions used by the table builders.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own functions, so the
expressions stay inside whole-stage code generation and never call back into Python.
"""

from starlathe.functions.calendar import (
    calendar_parts,
    date_from_1960,
    date_labels,
    epoch_millis,
    epoch_whole_seconds,
    iso_week,
    sunday_week,
    weekday_from_monday,
    weekday_from_sunday,
)
from starlathe.functions.text import clean_label, hashed_key, split_once, strip_outer, to_int

__all__ = [
    "calendar_parts",
    "clean_label",
    "date_from_1960",
    "date_labels",
    "epoch_millis",
    "epoch_whole_seconds",
    "hashed_key",
    "iso_week",
    "split_once",
    "strip_outer",
    "sunday_week",
    "to_int",
    "weekday_from_monday",
    "weekday_from_sunday",
]
