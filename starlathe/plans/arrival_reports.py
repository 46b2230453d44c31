"""Reports over the travel-arrivals inputs: arrivals by port and month, by residence and visa,
per destination state against its population, airports by region, and lengths of stay.

Every count of arrivals is a count of distinct admission numbers.  Spark plans such a grouped
distinct count as two aggregations: the first groups by (report key, admission number), so the
one port holding an outsized share of all arrivals is spread over many tasks by admission
number before the second, small aggregation per report key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.functions.calendar import date_from_1960
from starlathe.plans.arrivals import MODES, PORT_DIMENSION_SQL, VISAS, city_dimension_from, port_dimension_from
from starlathe.sources.storage import stored
from starlathe.sources.tables import Tables


def visa_label(code: Column) -> Column:
    """Visa class name for a numeric visa code; NULL for codes outside the known classes."""
    label = F.lit(None).cast("string")
    for number, name in reversed(VISAS):
        label = F.when(code == number, F.lit(name)).otherwise(label)
    return label


def mode_label(code: Column) -> Column:
    """Travel mode name for a numeric mode code; NULL for codes outside the known modes."""
    label = F.lit(None).cast("string")
    for number, name in reversed(MODES):
        label = F.when(code == number, F.lit(name)).otherwise(label)
    return label


def _admission(raw: DataFrame) -> DataFrame:
    """Arrival records that carry an admission number, with it typed as a whole number."""
    return raw.where(F.col("admnum").isNotNull()).withColumn("admnum", F.col("admnum").cast("bigint"))


def arrivals_by_port_month_from(raw: DataFrame) -> DataFrame:
    dated = (
        _admission(raw.select("admnum", "i94port", "arrdate"))
        .where(F.col("arrdate").isNotNull() & (F.col("arrdate") != 0))
        .select("admnum", "i94port", date_from_1960(F.col("arrdate").cast("int")).alias("d"))
    )
    return dated.groupBy(
        "i94port",
        F.year("d").alias("arrival_year"),
        F.month("d").alias("arrival_month"),
    ).agg(F.count_distinct("admnum").alias("arrivals"))


def arrivals_by_port_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct admission numbers per port of entry and calendar month of arrival."""
    return arrivals_by_port_month_from(Tables(spark, tables_dir)("raw_arrivals"))


def arrivals_by_country_visa_from(raw: DataFrame) -> DataFrame:
    typed = _admission(raw.select("admnum", "i94res", "i94visa")).select(
        "admnum",
        F.col("i94res").cast("int").alias("residence_code"),
        F.col("i94visa").cast("int").alias("visa_code"),
    )
    counts = typed.groupBy("residence_code", "visa_code").agg(F.count_distinct("admnum").alias("arrivals"))
    return counts.select("residence_code", "visa_code", visa_label(F.col("visa_code")).alias("visa"), "arrivals")


def arrivals_by_country_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct admission numbers per country of residence and visa class."""
    return arrivals_by_country_visa_from(Tables(spark, tables_dir)("raw_arrivals"))


def arrivals_by_state_population_from(raw: DataFrame, ports: DataFrame, cities: DataFrame) -> DataFrame:
    """Arrivals per port state, against the summed city population of that state.

    The port list and the city table have fixed, small sizes; the arrivals are joined to the
    ports (inner, so records of unknown ports drop out) and then reduced to one row per state
    before the population is attached, so the second join is between two tiny tables.
    """
    port_states = ports.where(F.col("portstate").isNotNull()).select(
        F.col("id"), F.upper("portstate").alias("state_code")
    )
    linked = _admission(raw.select("admnum", "i94port")).join(
        port_states, F.col("i94port") == F.col("id"), "inner"
    )
    arrivals = linked.groupBy("state_code").agg(F.count_distinct("admnum").alias("arrivals"))
    population = cities.groupBy(F.upper("state_code").alias("state_code")).agg(
        F.sum("total_pop").cast("bigint").alias("population")
    )
    joined = arrivals.join(population, "state_code", "left")
    rate = F.when(
        F.col("population").isNotNull() & (F.col("population") != 0),
        F.col("arrivals") * F.lit(100000.0) / F.col("population"),
    )
    return joined.select("state_code", "arrivals", "population", rate.alias("arrivals_per_100k"))


def arrivals_by_state_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per destination state per 100,000 residents of its cities."""
    t = Tables(spark, tables_dir)
    return arrivals_by_state_population_from(
        t("raw_arrivals"), port_dimension_from(t("port_lines")), city_dimension_from(t("demographics"))
    )


def airports_by_region_from(airports: DataFrame) -> DataFrame:
    return airports.groupBy("iso_country", "iso_region", "type").agg(
        F.count(F.lit(1)).alias("airports"),
        F.count("iata_code").alias("with_iata"),
        F.count("municipality").alias("with_municipality"),
    )


def airports_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airfield counts per country, region and type, with how many carry an IATA code and a
    municipality."""
    return airports_by_region_from(Tables(spark, tables_dir)("airport_codes"))


def stays_by_visa(raw: DataFrame) -> DataFrame:
    """(visa_code, stay) per trip: records with a plausible arrival and departure, one per cicid.

    Records sharing a cicid are whole copies, so the validity filter runs before the
    deduplication (it keeps or drops every copy alike) and the shuffle carries only valid stays.
    """
    return (
        raw.select("cicid", "arrdate", "depdate", "i94visa")
        .where(
            F.col("arrdate").isNotNull()
            & F.col("depdate").isNotNull()
            & (F.col("arrdate") != 0)
            & (F.col("depdate") >= F.col("arrdate"))
        )
        .dropDuplicates(["cicid"])
        .select(
            F.col("i94visa").cast("int").alias("visa_code"),
            (F.col("depdate") - F.col("arrdate")).cast("int").alias("stay"),
        )
    )


def stay_length_by_visa_from(raw: DataFrame) -> DataFrame:
    """Stay statistics per visa class over the trips of :func:`stays_by_visa`."""
    summary = stays_by_visa(raw).groupBy("visa_code").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("stay").alias("avg_stay"),
        F.max("stay").alias("max_stay"),
        F.avg((F.col("stay") == 0).cast("double")).alias("same_day_share"),
    )
    return summary.select(
        "visa_code", visa_label(F.col("visa_code")).alias("visa"), "trips", "avg_stay", "max_stay", "same_day_share"
    )


def stay_length_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay in days per visa class: trips, mean, longest and share of same-day stays."""
    return stay_length_by_visa_from(Tables(spark, tables_dir)("raw_arrivals"))


def arrivals_by_airline_mode_from(raw: DataFrame) -> DataFrame:
    """Distinct admission numbers per (airline, travel mode), with the mode's label and the
    airline's share of all arrivals of that mode.

    Both counts are grouped distinct counts; the per-mode totals have one row per mode and are
    joined back to the per-airline rows.
    """
    typed = _admission(raw.select("admnum", "airline", "i94mode")).select(
        "admnum", "airline", F.col("i94mode").cast("int").alias("mode_code")
    )
    per_airline = typed.groupBy("airline", "mode_code").agg(F.count_distinct("admnum").alias("arrivals"))
    per_mode = typed.groupBy("mode_code").agg(F.count_distinct("admnum").alias("mode_arrivals"))
    joined = per_airline.join(per_mode, per_airline["mode_code"].eqNullSafe(per_mode["mode_code"])).drop(
        per_mode["mode_code"]
    )
    return joined.select(
        "airline",
        "mode_code",
        mode_label(F.col("mode_code")).alias("mode"),
        "arrivals",
        (F.col("arrivals") / F.col("mode_arrivals")).alias("share_of_mode"),
    )


def arrivals_by_airline_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per airline and travel mode, and each airline's share of its mode."""
    return arrivals_by_airline_mode_from(Tables(spark, tables_dir)("raw_arrivals"))


def arrivals_overstay_report_from(raw: DataFrame) -> DataFrame:
    """Per visa type: arrivals (distinct admission numbers) that have a departure day and a
    readable admitted-until date (``dtaddto``, MMddyyyy), how many of them left after that date,
    the share, and the longest overstay in days.

    An admission number that occurs on several records counts as an overstay when any of its
    records departs late.  The records are first reduced to one row per (visa type, admission
    number) with the admission's latest departure past its limit; that grouping spreads a visa
    type holding a large share of arrivals over many tasks, and the per-visa-type totals are a
    second, small aggregate.
    """
    typed = _admission(raw.select("admnum", "visatype", "depdate", "dtaddto")).where(
        F.col("depdate").isNotNull()
    )
    admitted_until = F.try_to_timestamp(F.col("dtaddto"), F.lit("MMddyyyy")).cast("date")
    departed = date_from_1960(F.col("depdate").cast("int"))
    days_over = F.datediff(departed, admitted_until)
    per_admission = (
        typed.select("visatype", "admnum", days_over.alias("days_over"))
        .where(F.col("days_over").isNotNull())
        .groupBy("visatype", "admnum")
        .agg(F.max("days_over").alias("days_over"))
    )
    late = F.col("days_over") > 0
    return (
        per_admission.groupBy("visatype")
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.count(F.when(late, F.lit(1))).alias("overstays"),
            F.max(F.when(late, F.col("days_over"))).alias("max_days_over"),
        )
        .withColumn("overstay_share", F.col("overstays") / F.col("arrivals"))
    )


def arrivals_overstay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per visa type that departed after their admitted-until date, and their share."""
    return arrivals_overstay_report_from(Tables(spark, tables_dir)("raw_arrivals"))


def port_city_coverage_from(ports: DataFrame, cities: DataFrame) -> DataFrame:
    """How many ports find a demographics city when the port's state is compared with the
    cities' two-letter state code, versus with their full state name (both ignoring case).

    Each rule is a left join against the distinct (city, state) keys of that rule, so a port
    gains at most one match flag per rule and both counts come out of one aggregate.
    """
    port_ids = ports.where(F.col("id").isNotNull()).select(
        "id", F.lower("portcity").alias("c"), F.lower("portstate").alias("s")
    )

    def flagged(df: DataFrame, flag: str, state_col: str) -> DataFrame:
        keys = cities.select(F.lower("city").alias("c"), F.lower(state_col).alias("s")).distinct()
        return df.join(keys.withColumn(flag, F.lit(True)), ["c", "s"], "left")

    both = flagged(flagged(port_ids, "by_code", "state_code"), "by_name", "state")
    counts = both.agg(
        F.count_distinct("id").alias("ports"),
        F.count_distinct(F.when(F.col("by_code"), F.col("id"))).alias("by_code"),
        F.count_distinct(F.when(F.col("by_name"), F.col("id"))).alias("by_name"),
    )
    rules = F.array(
        F.struct(F.lit("state_code").alias("rule"), F.col("by_code").alias("ports_matched")),
        F.struct(F.lit("state_name").alias("rule"), F.col("by_name").alias("ports_matched")),
    )
    return counts.select(F.inline(rules), "ports")


def port_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports matched to a demographics city by state code versus by state name."""
    t = Tables(spark, tables_dir)
    return port_city_coverage_from(port_dimension_from(t("port_lines")), city_dimension_from(t("demographics")))


# --- the same results as SQL ---------------------------------------------------------------
# The reports above stated as plain SQL over the input tables (DuckDB dialect), used by the tests.
# Numbers stored as doubles are truncated toward zero before use as integers, as Spark's cast does.

ARRIVALS_BY_PORT_MONTH_SQL = """
WITH a AS (SELECT i94port, CAST(trunc(admnum) AS BIGINT) AS admnum,
                  DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER) AS d
           FROM raw_arrivals WHERE admnum IS NOT NULL AND arrdate IS NOT NULL AND arrdate <> 0)
SELECT i94port, CAST(year(d) AS INTEGER) AS arrival_year, CAST(month(d) AS INTEGER) AS arrival_month,
       count(DISTINCT admnum) AS arrivals
FROM a GROUP BY 1, 2, 3
"""

ARRIVALS_BY_COUNTRY_VISA_SQL = """
WITH a AS (SELECT CAST(trunc(i94res) AS INTEGER) AS residence_code, CAST(trunc(i94visa) AS INTEGER) AS visa_code,
                  admnum FROM raw_arrivals WHERE admnum IS NOT NULL)
SELECT residence_code, visa_code,
       CASE visa_code WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa,
       count(DISTINCT admnum) AS arrivals
FROM a GROUP BY 1, 2
"""

AIRPORTS_BY_REGION_SQL = """
SELECT iso_country, iso_region, type, count(*) AS airports, count(iata_code) AS with_iata,
       count(municipality) AS with_municipality
FROM airport_codes GROUP BY 1, 2, 3
"""

STAY_LENGTH_BY_VISA_SQL = """
WITH r AS (SELECT DISTINCT cicid, arrdate, depdate, i94visa FROM raw_arrivals
           WHERE arrdate IS NOT NULL AND depdate IS NOT NULL AND arrdate <> 0 AND depdate >= arrdate),
s AS (SELECT CAST(trunc(i94visa) AS INTEGER) AS visa_code, CAST(trunc(depdate - arrdate) AS INTEGER) AS stay FROM r)
SELECT visa_code, CASE visa_code WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure' WHEN 3 THEN 'Student' END AS visa,
       count(*) AS trips, avg(stay) AS avg_stay, max(stay) AS max_stay,
       avg(CASE WHEN stay = 0 THEN 1.0 ELSE 0.0 END) AS same_day_share
FROM s GROUP BY visa_code
"""

# City attributes are the same on all of a city's rows, so the distinct attribute rows are the
# city dimension's (city, state, state_code, total_pop).
_CITIES_SQL = """
SELECT DISTINCT city, state, state_code, TRY_CAST(total_population AS INTEGER) AS total_pop FROM demographics
"""

ARRIVALS_BY_STATE_POPULATION_SQL = f"""
WITH ports AS ({PORT_DIMENSION_SQL}), cities AS ({_CITIES_SQL}),
a AS (SELECT DISTINCT upper(p.portstate) AS state_code, r.admnum
      FROM raw_arrivals r JOIN ports p ON p.id = r.i94port
      WHERE r.admnum IS NOT NULL AND p.portstate IS NOT NULL),
n AS (SELECT state_code, count(*) AS arrivals FROM a GROUP BY state_code),
pop AS (SELECT upper(state_code) AS state_code, CAST(sum(total_pop) AS BIGINT) AS population FROM cities GROUP BY 1)
SELECT n.state_code, n.arrivals, pop.population,
       CASE WHEN pop.population IS NULL OR pop.population = 0 THEN NULL
            ELSE CAST(n.arrivals AS DOUBLE) * 100000 / pop.population END AS arrivals_per_100k
FROM n LEFT JOIN pop ON pop.state_code = n.state_code
"""

PORT_CITY_COVERAGE_SQL = f"""
WITH ports AS ({PORT_DIMENSION_SQL}), cities AS ({_CITIES_SQL}),
p AS (SELECT DISTINCT id, lower(portcity) AS c, lower(portstate) AS s FROM ports WHERE id IS NOT NULL)
SELECT 'state_code' AS rule,
       (SELECT count(DISTINCT id) FROM p WHERE EXISTS
           (SELECT 1 FROM cities WHERE lower(city) = p.c AND lower(state_code) = p.s)) AS ports_matched,
       (SELECT count(DISTINCT id) FROM p) AS ports
UNION ALL
SELECT 'state_name',
       (SELECT count(DISTINCT id) FROM p WHERE EXISTS
           (SELECT 1 FROM cities WHERE lower(city) = p.c AND lower(state) = p.s)),
       (SELECT count(DISTINCT id) FROM p)
"""

ARRIVALS_BY_AIRLINE_MODE_SQL = """
WITH a AS (SELECT airline, CAST(trunc(i94mode) AS INTEGER) AS mode_code, admnum FROM raw_arrivals WHERE admnum IS NOT NULL),
per_airline AS (SELECT airline, mode_code, count(DISTINCT admnum) AS arrivals FROM a GROUP BY 1, 2),
per_mode AS (SELECT mode_code, count(DISTINCT admnum) AS mode_arrivals FROM a GROUP BY 1)
SELECT p.airline, p.mode_code,
       CASE p.mode_code WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea' WHEN 3 THEN 'Land' WHEN 9 THEN 'Not Reported' END AS mode,
       p.arrivals, CAST(p.arrivals AS DOUBLE) / m.mode_arrivals AS share_of_mode
FROM per_airline p JOIN per_mode m ON p.mode_code IS NOT DISTINCT FROM m.mode_code
"""

ARRIVALS_OVERSTAY_REPORT_SQL = """
WITH r AS (SELECT visatype, CAST(trunc(admnum) AS BIGINT) AS admnum,
                  (DATE '1960-01-01' + CAST(trunc(depdate) AS INTEGER))
                  - CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) AS days_over
           FROM raw_arrivals WHERE admnum IS NOT NULL AND trunc(depdate) <> 0),
a AS (SELECT visatype, admnum, max(days_over) AS days_over FROM r WHERE days_over IS NOT NULL GROUP BY 1, 2)
SELECT visatype, count(*) AS arrivals, count(CASE WHEN days_over > 0 THEN 1 END) AS overstays,
       max(CASE WHEN days_over > 0 THEN days_over END) AS max_days_over,
       count(CASE WHEN days_over > 0 THEN 1 END) / count(*) AS overstay_share
FROM a GROUP BY visatype
"""


# --- visitors present ----------------------------------------------------------------------------

def visitors_present_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors staying in each destination state on every day from its first arrival to its last
    departure, with the stays that start and end that day.

    Stays are counted by their first and last days and summed up along the days, so a long stay costs
    no more than a short one."""
    arrived, left = F.col("arrdate").cast("int"), F.col("depdate").cast("int")
    stays = (
        Tables(spark, tables_dir)("raw_arrivals").select("cicid", "i94addr", arrived.alias("arrived"), left.alias("left"))
        .dropDuplicates(["cicid"]).where((F.col("arrived") != 0) & (F.col("left") >= F.col("arrived")))
    )
    changes = stays.select("i94addr", F.inline(F.array(
        F.struct(F.col("arrived").alias("day"), F.lit(1).alias("arrivals"), F.lit(0).alias("departures")),
        F.struct(F.col("left").alias("day"), F.lit(0).alias("arrivals"), F.lit(1).alias("departures")),
    )))
    days = stays.groupBy("i94addr").agg(F.sequence(F.min("arrived"), F.max("left")).alias("days"))
    all_days = days.select("i94addr", F.explode("days").alias("day"), F.lit(0).alias("arrivals"), F.lit(0).alias("departures"))
    daily = changes.unionByName(all_days).groupBy("i94addr", "day").agg(F.sum("arrivals").alias("arrivals"), F.sum("departures").alias("departures"))
    so_far = Window.partitionBy("i94addr").orderBy("day")
    present = F.sum(F.col("arrivals") - F.col("departures")).over(so_far) + F.col("departures")
    return daily.select("i94addr", date_from_1960(F.col("day"), zero_is_missing=False).alias("day"), "arrivals", "departures", present.alias("present"))


VISITORS_PRESENT_DAILY_SQL = """
WITH c AS (SELECT DISTINCT cicid, i94addr, CAST(trunc(arrdate) AS INTEGER) AS a, CAST(trunc(depdate) AS INTEGER) AS d FROM raw_arrivals),
s AS (SELECT * FROM c WHERE a <> 0 AND d >= a),
g AS (SELECT i94addr, unnest(range(min(a), max(d) + 1)) AS n FROM s GROUP BY i94addr)
SELECT g.i94addr, DATE '1960-01-01' + CAST(g.n AS INTEGER) AS day, count(*) FILTER (s.a = g.n) AS arrivals,
       count(*) FILTER (s.d = g.n) AS departures, count(s.cicid) AS present
FROM g LEFT JOIN s ON s.i94addr IS NOT DISTINCT FROM g.i94addr AND g.n BETWEEN s.a AND s.d
GROUP BY g.i94addr, g.n
"""


# --- ports alike ---------------------------------------------------------------------------------

def port_visitor_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every port the port whose visitors come from the most similar mix of countries of residence,
    by the cosine of their distinct arrivals from each country.

    Ports only meet in the countries that they share.  The tables that meet have one row for each port
    and country, so they don't grow with the number of arrivals."""
    seen = _admission(Tables(spark, tables_dir)("raw_arrivals")).where("i94port is not null and i94res is not null")
    visitors = seen.select("i94port", "i94res", "admnum").distinct()
    arrivals = visitors.groupBy("i94port").agg(F.count_distinct("admnum").alias("arrivals"))
    profiles = visitors.groupBy("i94port", "i94res").agg(F.count("*").cast("double").alias("n"))
    lengths = profiles.groupBy("i94port").agg(F.sqrt(F.sum(F.col("n") * F.col("n"))).alias("length"))
    shares = stored(profiles.join(lengths, "i94port").select("i94port", "i94res", (F.col("n") / F.col("length")).alias("share")), "port-profiles")
    others = shares.select(F.col("i94port").alias("similar_port"), "i94res", F.col("share").alias("other_share"))
    pairs = shares.join(others, "i94res").where("i94port <> similar_port").groupBy("i94port", "similar_port").agg(
        F.sum(F.col("share") * F.col("other_share")).alias("similarity")
    )
    best = pairs.groupBy("i94port").agg(F.max(F.struct("similarity", "similar_port")).alias("best"))
    return arrivals.join(best, "i94port", "left").select("i94port", "arrivals", "best.similar_port", "best.similarity")
