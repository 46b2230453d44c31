"""Builders of the travel-arrivals star: city, airport, port, country, mode, visa and date
dimensions and the enriched arrivals fact.

The code lists and the city table are small, fixed-size inputs; the arrival records are the
large table.  Lookups against the small dimensions are plain left joins: Spark broadcasts a
dimension only when its measured size is under ``spark.sql.autoBroadcastJoinThreshold``, and
otherwise shuffles both sides, with AQE splitting the partitions of the one port that holds an
outsized share of all arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe import schemas
from starlathe.functions.calendar import date_from_1960, date_labels
from starlathe.functions.text import split_once, strip_outer, to_int
from starlathe.operators.checks import require
from starlathe.operators.dedup import one_per_key
from starlathe.session import work_dir
from starlathe.sources.files import code_label_pairs
from starlathe.sources.sinks import write_parquet
from starlathe.sources.tables import Tables

# Race categories of the demographics table and the population column each one fills.
RACE_COLUMNS = {
    "American Indian and Alaska Native": "native_pop",
    "Asian": "asian_pop",
    "Black or African-American": "african_pop",
    "Hispanic or Latino": "latino_pop",
    "White": "white_pop",
}

# Travel modes and visa classes of the arrival records, by their numeric codes.
MODES = [(1, "Air"), (2, "Sea"), (3, "Land"), (9, "Not Reported")]
VISAS = [(1, "Business"), (2, "Pleasure"), (3, "Student")]

CITY_COLUMNS = [
    "city", "state", "state_code", "male_pop", "female_pop", "total_pop", *RACE_COLUMNS.values(),
]

CLEAN_COLUMNS = [
    "admnum", "i94res", "i94port", "arrdate", "i94mode", "depdate", "i94bir", "i94visa", "count", "gender",
]

DATE_COLUMNS = [
    "arrival_month", "arrival_dayofweek", "arrival_year", "arrival_day", "arrival_weekofyear",
]


# --- cities --------------------------------------------------------------------------------------

def city_dimension_from(demographics: DataFrame) -> DataFrame:
    """One row per (city, state): integer populations plus one population column per race.

    City attributes are taken from one row of the city (the smallest, so repeatable); race
    counts are pivoted over the five known categories, so the pivot needs no pass to discover
    its values.  Both sides are grouped on (city, state), and the join reuses that partitioning.
    """
    attrs = one_per_key(
        demographics.select(
            "city", "state", "state_code",
            to_int(F.col("male_population")).alias("male_pop"),
            to_int(F.col("female_population")).alias("female_pop"),
            to_int(F.col("total_population")).alias("total_pop"),
        ),
        ["city", "state"],
    )
    races = (
        demographics.select("city", "state", "race", to_int(F.col("count")).alias("n"))
        .groupBy("city", "state")
        .pivot("race", list(RACE_COLUMNS))
        .agg(F.min("n"))
    )
    races = races.select("city", "state", *(F.col(f"`{r}`").alias(c) for r, c in RACE_COLUMNS.items()))
    return attrs.join(races, ["city", "state"], "left").select(*CITY_COLUMNS)


def city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension, written partitioned by state and read back."""
    cities = city_dimension_from(Tables(spark, tables_dir)("demographics"))
    path = write_parquet(cities, work_dir(spark, "cities"), partition_by=["state"])
    return spark.read.parquet(path).select(*CITY_COLUMNS)


# --- airports, ports, countries, modes, visas ----------------------------------------------------

def airport_dimension_from(airports: DataFrame) -> DataFrame:
    return airports.select("type", "name", "iso_country", "iso_region", "municipality")


def airport_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five descriptive columns of every airport record, written partitioned by type, read back."""
    rows = airport_dimension_from(Tables(spark, tables_dir)("airport_codes"))
    path = write_parquet(rows, work_dir(spark, "airports"), partition_by=["type"])
    return spark.read.parquet(path).select("type", "name", "iso_country", "iso_region", "municipality")


def port_dimension_from(lines: DataFrame) -> DataFrame:
    """``'CODE' = 'CITY, ST'`` lines to (id, portcity, portstate), split at the first comma."""
    pairs = code_label_pairs(lines)
    city, state = split_once(F.col("label"), ",")
    return pairs.select(F.col("code").alias("id"), city.alias("portcity"), strip_outer(state).alias("portstate"))


def port_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port codes with their city and state, parsed from the port code list."""
    return port_dimension_from(Tables(spark, tables_dir)("port_lines"))


def country_dimension_from(lines: DataFrame) -> DataFrame:
    pairs = code_label_pairs(lines, int_codes=True)
    return pairs.select(F.col("code").alias("id"), F.col("label").alias("country"))


def country_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country codes as ints with their labels, invalid-code labels kept."""
    return country_dimension_from(Tables(spark, tables_dir)("country_lines"))


def mode_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(MODES, "mode_id int, mode string")


def visa_dimension(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(VISAS, "visa_id int, visa string")


# --- arrivals ------------------------------------------------------------------------------------

def arrivals_typed(raw: DataFrame) -> DataFrame:
    """The ten columns of the clean arrivals, typed, one row per raw record."""
    def as_int(c: str):
        return F.col(c).try_cast("int").alias(c)

    return raw.select(
        F.col("admnum").try_cast("bigint").alias("admnum"),
        as_int("i94res"),
        "i94port",
        as_int("arrdate"),
        as_int("i94mode"),
        as_int("depdate"),
        as_int("i94bir"),
        as_int("i94visa"),
        as_int("count"),
        "gender",
    )


def arrivals_clean_from(raw: DataFrame) -> DataFrame:
    """Ten typed columns, one row per admission number (NULL numbers form one group); every
    value of a kept row comes from the same raw row."""
    return one_per_key(arrivals_typed(raw), ["admnum"])


def arrivals_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed arrival records, one per admission number."""
    return arrivals_clean_from(Tables(spark, tables_dir)("raw_arrivals"))


def _date_columns(day_number) -> list:
    d = date_from_1960(day_number)
    labels = date_labels(d)
    return [
        d.alias("arrival_date"),
        labels["month"].alias("arrival_month"),
        labels["dayofweek"].alias("arrival_dayofweek"),
        labels["year"].alias("arrival_year"),
        labels["day"].alias("arrival_day"),
        labels["weekofyear"].alias("arrival_weekofyear"),
    ]


def arrival_date_dimension_from(clean: DataFrame) -> DataFrame:
    days = clean.select("arrdate").where(F.col("arrdate").isNotNull() & (F.col("arrdate") != 0)).distinct()
    cols = _date_columns(F.col("arrdate"))
    return days.select(
        F.col("arrdate").alias("arrival_sasdate"),
        cols[0].alias("arrivaldate"),
        *cols[1:],
    )


def arrival_date_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per arrival day number with its date and unpadded calendar labels."""
    return arrival_date_dimension_from(arrivals_clean(spark, tables_dir))


def arrivals_fact_from(clean: DataFrame, ports: DataFrame, cities: DataFrame) -> DataFrame:
    """Clean arrivals left-joined to one port row per code and one city row per (city, state
    code) compared case-insensitively, with the arrival date's labels computed in place."""
    port = one_per_key(ports, ["id"])
    city = one_per_key(
        cities.select(
            F.lower("city").alias("city_key"),
            F.lower("state_code").alias("state_key"),
            *[c for c in CITY_COLUMNS if c not in ("city", "state")],
        ),
        ["city_key", "state_key"],
    )
    # Ports meet cities first, both small, so the arrivals are joined once.
    port_city = port.join(
        city, (F.lower(port["portcity"]) == city["city_key"]) & (F.lower(port["portstate"]) == city["state_key"]), "left"
    )
    with_city = clean.join(port_city, clean["i94port"] == port_city["id"], "left")
    return with_city.select(
        *CLEAN_COLUMNS,
        "portcity",
        "portstate",
        *[c for c in CITY_COLUMNS if c not in ("city", "state")],
        *_date_columns(F.col("arrdate")),
    )


def written_clean_arrivals(spark: SparkSession, raw: DataFrame, path: str) -> DataFrame:
    """Write the clean arrivals once and read them back, so the fact and the count check both
    start from the stored rows instead of deduplicating the raw records twice."""
    write_parquet(arrivals_clean_from(raw), path)
    return spark.read.schema(schemas.ARRIVALS_CLEAN).parquet(path).select(*CLEAN_COLUMNS)


def arrivals_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enriched arrivals fact, written partitioned by arrival year and month, then checked: the
    row count equals the clean arrivals' and some rows found their port city's demographics."""
    t = Tables(spark, tables_dir)
    root = work_dir(spark, "arrivals")
    clean = written_clean_arrivals(spark, t("raw_arrivals"), f"{root}/clean")
    fact = arrivals_fact_from(clean, port_dimension_from(t("port_lines")), city_dimension_from(t("demographics")))
    path = write_parquet(fact, f"{root}/fact", partition_by=["arrival_year", "arrival_month"])
    written = spark.read.schema(fact.schema).parquet(path).select(*fact.columns)
    stats = written.agg(
        F.count(F.lit(1)).alias("rows"), F.count("total_pop").alias("matched")
    ).first()
    require(stats["rows"] == clean.count(), "arrivals fact keeps the clean arrivals' row count")
    require(stats["matched"] > 0, "some arrivals matched a demographics city")
    return written


# --- the same results as SQL ---------------------------------------------------------------
# The parsed code lists stated as plain SQL over the input tables (DuckDB dialect), used by the
# tests.  Outer whitespace is spaces, tabs and carriage returns.

_OUTER = "' ' || chr(9) || chr(13)"

PORT_DIMENSION_SQL = f"""
WITH s AS (SELECT value, strpos(value, '=') AS eq FROM port_lines),
p AS (SELECT replace(trim(substr(value, 1, eq - 1), {_OUTER}), '''', '') AS id,
             trim(replace(substr(value, eq + 1), '''', ''), {_OUTER}) AS label FROM s)
SELECT id,
       CASE WHEN strpos(label, ',') > 0 THEN substr(label, 1, strpos(label, ',') - 1) ELSE label END AS portcity,
       CASE WHEN strpos(label, ',') > 0 THEN trim(substr(label, strpos(label, ',') + 1), {_OUTER}) END AS portstate
FROM p
"""

COUNTRY_DIMENSION_SQL = f"""
WITH s AS (SELECT value, strpos(value, '=') AS eq FROM country_lines)
SELECT TRY_CAST(trim(substr(value, 1, eq - 1), {_OUTER}) AS INTEGER) AS id,
       trim(replace(substr(value, eq + 1), '''', ''), {_OUTER}) AS country
FROM s
"""
