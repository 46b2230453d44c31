"""Approximate aggregates against exact counts and ranks; month slices, caller SQL, previews."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from inputs import table_dirs
from starlathe.plans import access, approximate
from starlathe.plans.arrival_reports import stays_by_visa
from starlathe.plans.common import PLAY_KEY, plays, ts_millis
from starlathe.sources.tables import Tables

WHERE = list(table_dirs())


def assert_quantile(values: list[float], q: float, v: float) -> None:
    """v is a value of the group, at most q + 0.01 of it strictly below, at least q - 0.01 at or below."""
    n = len(values)
    assert v in values
    assert sum(x < v for x in values) <= (q + 0.01) * n
    assert sum(x <= v for x in values) >= (q - 0.01) * n


@pytest.mark.parametrize("where", WHERE)
def test_daily_listeners_within_five_percent(spark, where):
    folder = table_dirs()[where]
    log = plays(Tables(spark, folder)("activity_log"))
    exact = {r["day"]: r["n"] for r in log.groupBy(F.to_date(ts_millis()).alias("day")).agg(
        F.count_distinct(F.nullif("userId", F.lit(""))).alias("n")).collect()}
    for r in approximate.approx_daily_listeners(spark, folder).collect():
        assert abs(r["listeners"] - exact[r["day"]]) <= 0.05 * exact[r["day"]]


@pytest.mark.parametrize("where", WHERE)
def test_column_distinct_profile_within_five_percent(spark, where):
    folder = table_dirs()[where]
    raw = Tables(spark, folder)("raw_arrivals")
    exact = raw.agg(*(F.count_distinct(F.col(c)).alias(c) for c in raw.columns)).first().asDict()
    got = {r["column_name"]: r["distinct_values"] for r in approximate.approx_column_distinct_profile(spark, folder).collect()}
    assert set(got) == set(raw.columns)
    for c, n in exact.items():
        assert abs(got[c] - n) <= 0.05 * n


@pytest.mark.parametrize("where", WHERE)
def test_play_length_quantiles_rank_bounds(spark, where):
    folder = table_dirs()[where]
    once = plays(Tables(spark, folder)("activity_log")).where(F.col("length").isNotNull()).dropDuplicates(PLAY_KEY)
    groups = {}
    for r in once.select("level", "length").collect():
        groups.setdefault(r["level"], []).append(r["length"])
    for r in approximate.approx_play_length_quantiles(spark, folder).collect():
        assert r["plays"] == len(groups[r["level"]])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert_quantile(groups[r["level"]], q, r[col])


@pytest.mark.parametrize("where", WHERE)
def test_stay_quantiles_rank_bounds(spark, where):
    folder = table_dirs()[where]
    groups = {}
    for r in stays_by_visa(Tables(spark, folder)("raw_arrivals")).collect():
        groups.setdefault(r["visa_code"], []).append(float(r["stay"]))
    for r in approximate.approx_stay_quantiles(spark, folder).collect():
        assert r["trips"] == len(groups[r["visa_code"]])
        assert_quantile(groups[r["visa_code"]], 0.5, r["median_stay"])
        assert_quantile(groups[r["visa_code"]], 0.95, r["p95_stay"])


def test_month_slices_cover_the_table_and_push_the_filter(spark, small_dir):
    log = Tables(spark, small_dir)("activity_log")
    total = sum(access.log_period_slice(spark, small_dir, y, m).count()
                for y, m in [(2025, 10), (2025, 11), (2025, 12), (2026, 1), (2026, 2)])
    assert total == log.count()
    plan = access.log_period_slice(spark, small_dir, 2025, 12)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(ts" in plan


def test_sql_transform_binds_parameters(spark, small_dir):
    sql = "SELECT count(*) AS n FROM activity_log WHERE page = :page"
    n = access.sql_transform(spark, small_dir, sql, {"page": "NextSong"}).first()["n"]
    assert n == plays(Tables(spark, small_dir)("activity_log")).count()
    # A value that would break a pasted query is only ever compared as text.
    assert access.sql_transform(spark, small_dir, sql, {"page": "x' OR '1'='1"}).first()["n"] == 0


def test_preview_returns_the_newest_rows(spark, small_dir):
    log = Tables(spark, small_dir)("activity_log")
    got = access.table_preview(spark, small_dir).collect()
    assert len(got) == 5
    fifth = sorted((r["ts"] for r in log.select("ts").collect()), reverse=True)[4]
    assert all(r["ts"] >= fifth for r in got)
    assert access.table_preview(spark, small_dir, "port_lines", n=10 ** 6).count() == Tables(spark, small_dir)("port_lines").count()
