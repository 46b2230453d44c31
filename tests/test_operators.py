"""Operators on small rows built here, including NULL keys, ties and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starlathe.operators.checks import DataQualityError, fail_on_failed, missing_value_report, duplicate_keys, check_report
from starlathe.operators.dedup import first_and_last, first_per_key, last_per_key, one_per_key
from starlathe.operators.keys import identity_key
from starlathe.operators.profile import duplicate_row_count, null_counts, numeric_summary
from starlathe.operators.upsert import insert_ignore, upsert_columns, upsert_last_write
from starlathe.plans.arrivals import country_dimension_from, port_dimension_from

ROWS = "k string, v string, o int"


def rows(df, *cols):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("a", "z", 3), (None, "n", 1), (None, "m", 0)], ROWS)
    assert rows(first_per_key(df, ["k"], ["o"]), "k", "v") == sorted([("a", "y"), (None, "m")], key=str)
    assert rows(last_per_key(df, ["k"], ["o"]), "k", "v") == sorted([("a", "z"), (None, "n")], key=str)


def test_one_per_key_keeps_a_whole_row(spark):
    df = spark.createDataFrame([("a", "x", 2), ("a", "y", 1), ("a", "x", 2)], ROWS)
    out = one_per_key(df, ["k"]).collect()
    assert len(out) == 1 and (out[0]["v"], out[0]["o"]) in {("x", 2), ("y", 1)}


def test_first_and_last_columns(spark):
    df = spark.createDataFrame([("u", "Ann", 1, "free"), ("u", "Bea", 3, "paid"), ("u", "Cy", 2, "free")],
                               "k string, name string, o int, level string")
    r = first_and_last(df, ["k"], ["o"], ["name"], ["level"]).first()
    assert (r["name"], r["level"]) == ("Ann", "paid")


def test_insert_ignore_keeps_target_and_first_batch_row(spark):
    target = spark.createDataFrame([("a", "old", 0)], ROWS)
    batch = spark.createDataFrame([("a", "new", 1), ("b", "second", 2), ("b", "first", 1)], ROWS)
    assert rows(insert_ignore(target, batch, ["k"], ["o"]), "k", "v") == [("a", "old"), ("b", "first")]


def test_upsert_columns_and_last_write(spark):
    target = spark.createDataFrame([("a", "old", 0)], ROWS)
    batch = spark.createDataFrame([("a", "new", 5), ("c", "only", 1)], ROWS)
    assert rows(upsert_columns(target, batch, ["k"], ["o"], []), "k", "v", "o") == [("a", "old", 5), ("c", "only", 1)]
    assert rows(upsert_last_write(target, batch, ["k"], []), "k", "v") == [("a", "new"), ("c", "only")]


def test_missing_values_count_blanks_where_asked(spark):
    df = spark.createDataFrame([("", None), ("7", "x"), (None, "y")], "userId string, level string")
    report = {r["column_name"]: (r["missing"], r["passed"]) for r in missing_value_report(df, ["userId", "level"], ["userId"]).collect()}
    assert report == {"userId": (2, False), "level": (1, False)}


def test_checks_report_all_then_fail_once(spark):
    report = check_report(spark, [("a", 0, 1, ">="), ("b", None, 1, ">="), ("c", 5, 5, "=")])
    assert rows(report, "check_name", "passed") == [("a", False), ("b", False), ("c", True)]
    with pytest.raises(DataQualityError, match="a, b"):
        fail_on_failed(report)


def test_duplicate_keys_writes_doubles_as_whole_numbers(spark):
    df = spark.createDataFrame([(12345678901.0,), (12345678901.0,), (5.0,), (None,), (None,)], "admnum double")
    assert rows(duplicate_keys(df, "t", ["admnum"]), "key_value", "rows") == [("12345678901", 2)]


def test_profiles(spark):
    df = spark.createDataFrame([("1", None), ("1", None), ("x", "2.5"), ("", "3")], "a string, b string")
    assert rows(null_counts(df, "t"), "column_name", "null_count") == [("a", 0), ("b", 2)]
    r = duplicate_row_count(df, "t").first()
    assert (r["total_rows"], r["distinct_rows"], r["duplicate_rows"]) == (4, 3, 1)
    s = {r["column_name"]: r for r in numeric_summary(df, ["a", "b"]).collect()}
    assert s["a"]["count"] == 2 and s["a"]["stddev"] == 0.0 and s["b"]["max"] == 3.0


def test_port_and_country_lines_keep_their_quirks(spark):
    # Made-up code-list lines covering the edge shapes of the real lists.
    ports = spark.createDataFrame(
        [("   'ABC'\t=\t'SOME CITY, ST   '",), ("   'CP '\t=\t'FAR AWAY'",), ("   'XYZ'\t=\t'INT''L PORT, ST (BPS)'",),
         ("   'DEF'\t=\t'TWO, COMMAS, ST'",)],
        "value string",
    )
    got = {r["id"]: (r["portcity"], r["portstate"]) for r in port_dimension_from(ports).collect()}
    assert got["ABC"] == ("SOME CITY", "ST")
    assert got["CP "] == ("FAR AWAY", None)
    assert got["XYZ"] == ("INTL PORT", "ST (BPS)")
    assert got["DEF"] == ("TWO", "COMMAS, ST")
    countries = spark.createDataFrame([("  731 =  'NORTHLAND Ferry, and Unlisted (form B-2, no rail)'",)], "value string")
    r = country_dimension_from(countries).first()
    assert r["id"] == 731 and r["country"].startswith("NORTHLAND Ferry, and")


def test_identity_key_numbers_rows_in_bucket_then_order(spark):
    df = spark.createDataFrame([(b, o) for b in (2, 1, 3) for o in (5, 4)] + [(None, 9)], "b int, o int")
    keyed = identity_key(df, "id", F.col("b"), ["o"], seed=100, step=10)
    got = sorted((r["b"] if r["b"] is not None else -1, r["o"], r["id"]) for r in keyed.collect())
    assert got == [(-1, 9, 100), (1, 4, 110), (1, 5, 120), (2, 4, 130), (2, 5, 140), (3, 4, 150), (3, 5, 160)]
