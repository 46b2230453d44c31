"""Stored tables that are repaired, merged and joined in parts: what changes and what stays."""

from __future__ import annotations

import datetime
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starlathe.operators.dedup import last_per_key
from starlathe.plans import charts, music_star, upkeep
from starlathe.sources.buckets import BucketTable
from starlathe.sources.storage import Tally, read_current
from starlathe.sources.tables import Tables


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def files(path: str) -> dict[str, float]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/**/*.parquet", recursive=True)}


def test_backfill_of_all_days_gives_the_whole_fact(spark, small_dir):
    fact = upkeep.play_fact_backfill(spark, small_dir, "2025-01-01", "2026-12-31")
    assert same(fact.drop("day"), music_star.plays_hashed(spark, small_dir))


def test_backfill_leaves_other_days_alone(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starlathe-backfill-")
    fact = upkeep.play_fact_backfill(spark, small_dir, "2025-12-10", "2025-12-12", root)
    chosen = F.col("day").between("2025-12-10", "2025-12-12")
    assert fact.where(~chosen & F.col("song_id").isNotNull()).count() == 0 < fact.where(chosen & F.col("song_id").isNotNull()).count()
    before, rows = files(root), fact.cache()
    rows.count()
    t = Tables(spark, small_dir)
    day = datetime.date(2025, 12, 11)
    log = t("activity_log").where(F.to_date(F.timestamp_millis("ts")) != day)  # the day has lost its plays
    upkeep.rebuild_days(log, t("song_records"), f"{root}/songplays", day, day)
    after = files(root)
    assert {f for f in before if "day=2025-12-11" not in f} == {f for f, at in after.items() if before.get(f) == at and "day=2025-12-11" not in f}
    left = spark.read.schema(upkeep.PLAYS_BY_DAY).parquet(f"{root}/songplays")
    assert same(left, rows.where(F.col("day") != day))


def test_erased_listeners_are_in_no_file(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starlathe-erasure-")
    ids = [42, 7, -1]
    first = upkeep.listener_erasure(spark, small_dir, ids, root).collect()
    assert all(r.rows_before == r.removed + r.remaining for r in first) and all(r.removed for r in first)
    assert [r.removed for r in upkeep.erase_listeners(spark, root, ids).collect()] == [0, 0, 0]
    for name, column in (("staging_events", "userId"), ("users", "user_id"), ("songplays", "user_id")):
        everything = spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{name}")
        assert everything.where(F.col(column).isin(ids)).count() == 0
    nobody = Tables(spark, small_dir)("activity_log").where(F.col("userId").try_cast("int").isNull()).count()
    assert read_current(spark, root, "staging_events").where("userId is null").count() == nobody > 0


def test_a_listener_alone_in_a_bucket_is_removed(spark):
    table = BucketTable(spark, tempfile.mkdtemp(), "t", spark.createDataFrame([], "id int, x int").schema, "id", 4)
    table.write(spark.createDataFrame([(1, 1)], table.schema))
    table.merge(spark.createDataFrame([(1, 2)], table.schema), lambda old, new: new)
    table.remove([1])
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([(1, 3)], table.schema), lambda old, new: old.unionByName(new))
    assert [tuple(r) for r in table.read().collect()] == [(1, 3)]


def test_rows_that_stay_are_not_moved_by_a_removal(spark, monkeypatch):
    table = BucketTable(spark, tempfile.mkdtemp(), "t", spark.createDataFrame([], "id int, x int").schema, "id", 4)
    rows = spark.createDataFrame([(i % 50 if i % 7 else None, i) for i in range(700)] * 2, table.schema)
    table.write(rows)
    moved, gathered = [], BucketTable.gathered
    monkeypatch.setattr(BucketTable, "gathered", lambda self, rows, *more: moved.append(rows.count()) or gathered(self, rows, *more))
    table.remove([1, 2, 99])
    assert moved == [0]
    assert same(table.read(), rows.where("id is null or id not in (1, 2)"))


def test_derived_columns_are_computed_after_the_shuffle(spark):
    table = BucketTable(spark, tempfile.mkdtemp(), "t", spark.createDataFrame([], "key string, id int").schema, "id", 4)
    key = F.md5(F.col("id").cast("string"))
    rows = spark.createDataFrame([(1,), (1,), (2,), (None,)], "id int").select(key.alias("key"), "id")
    plan = table.gathered(rows, {"key": key})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("md5(") == 1 and plan.index("md5(") < plan.index("RebalancePartitions")  # the last step stands first
    table.write(rows, derived={"key": key})
    assert same(table.read(), rows)


def test_erasure_stores_the_whole_play_fact(spark, small_dir):
    root = tempfile.mkdtemp(prefix="starlathe-erasure-")
    upkeep.listener_erasure(spark, small_dir, [-5], root)
    assert same(upkeep.listener_tables(spark, root)["songplays"].read(), music_star.plays_hashed(spark, small_dir))


def test_a_merge_writes_only_the_buckets_of_its_keys(spark):
    root = tempfile.mkdtemp(prefix="starlathe-buckets-")
    table = BucketTable(spark, root, "t", spark.createDataFrame([], "id int, x int").schema, "id", 8)

    def merge(rows):
        table.merge(spark.createDataFrame(rows, table.schema), lambda old, new: last_per_key(old.unionByName(new), ["id"], ["x"]))

    merge([(i, 0) for i in range(100)])
    before = files(root)
    merge([(5, 1), (5, -1)])
    assert len({os.path.dirname(f) for f in files(root).keys() - before.keys()}) == 1
    assert {tuple(r) for r in table.read().collect()} == {(i, int(i == 5)) for i in range(100)}
    assert {tuple(r) for r in read_current(spark, root, "t").collect()} == {(i, int(i == 5)) for i in range(100)}
    merge([])
    assert table.read().count() == 100


def test_stored_plays_meet_their_times_without_a_shuffle(spark, small_dir):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        stored = charts.stored_plays_and_times(Tables(spark, small_dir)("activity_log"), tempfile.mkdtemp())
        joined = stored[0].join(stored[1], "start_time")
        plan = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == stored[0].count() > 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("rows", [0, 17])
def test_rows_are_counted_while_they_are_written(spark, rows):
    tally = Tally(even=F.count_if(F.col("id") % 2 == 0))
    tally.over(spark.range(rows)).write.parquet(f"{tempfile.mkdtemp()}/t")
    assert (tally["rows"], tally["even"]) == (rows, (rows + 1) // 2)
