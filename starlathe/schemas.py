"""Declared schemas of the raw inputs and the typed staging tables.

Inputs are always read with these schemas so no job depends on inference, and so that a
column whose stored type drifts fails at the scan instead of silently turning into NULLs.
"""

from __future__ import annotations

from pyspark.sql import types as T


# Spark types by the names the specs below use.
_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "timestamp": T.TimestampType(),
    "date": T.DateType(),
}


def _fields(spec: str) -> T.StructType:
    """Build a StructType from 'name type, name type, ...' (all nullable).  Built without a
    session, so the module imports before any Spark session exists."""
    pairs = (item.split() for item in spec.split(","))
    return T.StructType([T.StructField(name, _TYPES[kind]) for name, kind in pairs])


ACTIVITY_LOG = _fields(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId int, song string, status int, ts bigint, userAgent string, "
    "userId string"
)

EVENT_CSV_COLUMNS = [
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
]
EVENT_CSV_ROWS = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_CSV_COLUMNS])

SONG_RECORDS = _fields(
    "num_songs int, artist_id string, artist_latitude double, artist_longitude double, "
    "artist_location string, artist_name string, song_id string, title string, duration double, "
    "year int"
)

RAW_ARRIVALS = _fields(
    "cicid double, i94yr double, i94mon double, i94cit double, i94res double, i94port string, "
    "arrdate double, i94mode double, i94addr string, depdate double, i94bir double, i94visa double, "
    "count double, dtadfile string, visapost string, occup string, entdepa string, entdepd string, "
    "entdepu string, matflag string, biryear double, dtaddto string, gender string, insnum string, "
    "airline string, admnum double, fltno string, visatype string"
)

DEMOGRAPHICS = _fields(
    "city string, state string, median_age string, male_population string, "
    "female_population string, total_population string, number_of_veterans string, "
    "foreign_born string, average_household_size string, state_code string, race string, "
    "count string"
)

AIRPORT_CODES = _fields(
    "ident string, type string, name string, elevation_ft double, continent string, "
    "iso_country string, iso_region string, municipality string, gps_code string, "
    "iata_code string, local_code string, coordinates string"
)

CODE_LINES = _fields("value string")

INPUTS = {
    "activity_log": ACTIVITY_LOG,
    "event_csv_rows": EVENT_CSV_ROWS,
    "song_records": SONG_RECORDS,
    "raw_arrivals": RAW_ARRIVALS,
    "demographics": DEMOGRAPHICS,
    "airport_codes": AIRPORT_CODES,
    "port_lines": CODE_LINES,
    "country_lines": CODE_LINES,
}

# Typed staging table of the activity log: epoch milliseconds become a timestamp and the text
# user id an int; everything else keeps its source name and type.
STAGED_ACTIVITY_LOG = _fields(
    "artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId int, song string, status int, ts timestamp, userAgent string, "
    "userId int"
)

STAGED_SONG_RECORDS = SONG_RECORDS

SONGPLAYS_HASHED = _fields(
    "songplay_id string, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string"
)

SONGPLAYS_NUMBERED = _fields(
    "songplay_id bigint, start_time timestamp, user_id int, level string, song_id string, "
    "artist_id string, session_id int, location string, user_agent string"
)

USERS = _fields("user_id int, first_name string, last_name string, gender string, level string")
SONGS = _fields("song_id string, title string, artist_id string, year int, duration double")
ARTISTS = _fields("artist_id string, name string, location string, latitude double, longitude double")
HOURLY_PLAYS = _fields("window_start timestamp, plays bigint")
TIME = _fields("start_time timestamp, hour int, day int, week int, month int, year int, weekday int")

ARRIVALS_CLEAN = _fields(
    "admnum bigint, i94res int, i94port string, arrdate int, i94mode int, depdate int, "
    "i94bir int, i94visa int, count int, gender string"
)
