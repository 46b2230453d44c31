"""Approximate aggregates: distinct listeners per day, play-length and stay quantiles, and the
distinct values of every arrivals column.

All of them are sketches that Spark merges map-side, so each group's state stays a few
kilobytes however many rows it holds, and a hot user, level or visa class never has to sit in
one task.  Distinct counts use Spark's DataSketches HLL sketch (``hll_sketch_agg``): it keeps
small sets as a list of hash coupons, so a group of a few values is counted exactly, and
large sets within about 1% (log2 K = 14).  Spark's older HyperLogLog++ (``approx_count_distinct``)
is dense-only, and two of a handful of user ids sharing one register already puts a small
day's count 12% off.  Quantiles use Greenwald-Khanna summaries with ranks off by at most
group size / QUANTILE_ACCURACY.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.plans.arrival_reports import stays_by_visa
from starlathe.plans.common import PLAY_KEY, listener, plays, ts_millis
from starlathe.session import work_dir
from starlathe.sources.storage import read_or_empty, replace_table
from starlathe.sources.tables import Tables

# log2 of the number of buckets of the distinct-count sketches (standard error about 0.8%).
SKETCH_LG_K = 14
# Stored summaries of listeners, one row for each day of plays.
DAILY_LISTENERS = T.StructType([T.StructField("day", T.DateType()), T.StructField("listeners", T.BinaryType())])
# Accuracy of the quantile summaries: ranks are off by at most group size / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def distinct_estimate(col: Column) -> Column:
    """Estimated number of distinct non-null values of ``col`` in a group, as a double."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K)).cast("double")


def approx_daily_listeners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct logged-in listeners per UTC day of plays."""
    log = Tables(spark, tables_dir)("activity_log")
    return plays(log).groupBy(F.to_date(ts_millis()).alias("day")).agg(
        distinct_estimate(listener()).alias("listeners")
    )


def approx_play_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact plays and approximate median, 90th and 99th percentile of play length per level;
    repeated deliveries of a play count once."""
    log = Tables(spark, tables_dir)("activity_log")
    once = plays(log).where(F.col("length").isNotNull()).select(*PLAY_KEY, "level", "length").dropDuplicates(PLAY_KEY)
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = once.groupBy("level").agg(F.count(F.lit(1)).alias("plays"), q.alias("q"))
    return out.select("level", "plays", *(F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p90", "p99"])))


def approx_column_distinct_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every arrivals column, all in one pass.

    Each row is unpivoted into (column name, value as text) pairs and grouped by column name,
    so every task holds one sketch per column and merges it map-side.  Keeping one wide
    aggregate with a sketch per column instead is many times slower at this accuracy, because
    every task then carries all the sketches in one aggregation buffer.  Text forms of distinct
    values are distinct (for doubles, except -0.0 against 0.0).
    """
    raw = Tables(spark, tables_dir)("raw_arrivals")
    pairs = F.array(
        *(F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in raw.columns)
    )
    return raw.select(F.inline(pairs)).groupBy("column_name").agg(
        distinct_estimate(F.col("value")).alias("distinct_values")
    )


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact trips and approximate median and 95th percentile stay per visa class."""
    stays = stays_by_visa(Tables(spark, tables_dir)("raw_arrivals"))
    q = F.percentile_approx("stay", [0.5, 0.95], QUANTILE_ACCURACY)
    out = stays.groupBy("visa_code").agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
    return out.select(
        "visa_code", "trips", F.col("q")[0].cast("double").alias("median_stay"), F.col("q")[1].cast("double").alias("p95_stay")
    )


def add_daily_listeners(log: DataFrame, root: str) -> None:
    """Add the listeners of these log rows to the stored summary of each day.  Rows may come late or
    again: a summary is a set, so it only takes in listeners it doesn't know."""
    spark = log.sparkSession
    heard = plays(log).where(listener().isNotNull())
    new = heard.groupBy(F.to_date(ts_millis()).alias("day")).agg(F.hll_sketch_agg(listener(), SKETCH_LG_K).alias("listeners"))
    both = read_or_empty(spark, root, "daily_listeners", DAILY_LISTENERS).unionByName(new)
    replace_table(spark, both.groupBy("day").agg(F.hll_union_agg("listeners").alias("listeners")), root, "daily_listeners")


def rolling_listeners(spark: SparkSession, root: str, windows: Sequence[int] = (7, 28)) -> DataFrame:
    """For every day from the first to the last, the estimated distinct listeners of the days up to it,
    from the stored summaries alone.

    Each summary is handed to the days whose windows it lies in: a few kilobytes for each day and
    window day, whatever the length of the log."""
    daily = read_or_empty(spark, root, "daily_listeners", DAILY_LISTENERS)
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    days = F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")  # none without plays
    empty = spark.range(1).select(days, F.lit(None).cast("binary").alias("listeners"), F.lit(0).alias("ago"))
    handed = daily.select("day", "listeners", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1))).alias("ago"))
    handed = handed.withColumn("day", F.date_add("day", F.col("ago"))).where(F.col("day") <= F.lit(last).cast("date"))

    def listeners(days: int) -> Column:
        union = F.hll_union_agg(F.when(F.col("ago") < days, F.col("listeners")))
        return F.coalesce(F.hll_sketch_estimate(union), F.lit(0)).cast("double").alias(f"listeners_{days}d")

    return handed.unionByName(empty).groupBy("day").agg(*map(listeners, windows))


def approx_rolling_listeners(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Estimated distinct listeners of the last 7 and 28 days for every day, within 5 %.  The log is added
    to the daily summaries below ``out_root``, so later calls can pass new log rows only."""
    root = out_root or work_dir(spark, "daily_listeners")
    add_daily_listeners(Tables(spark, tables_dir)("activity_log"), root)
    return rolling_listeners(spark, root)
