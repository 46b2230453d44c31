"""Raw file lines against Python's own parsers, and loads whose batches come late or fail midway."""

from __future__ import annotations

import json
import os
import re
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starlathe.operators.checks import DataQualityError, require_keys
from starlathe.plans import arrivals, quality, raw_files
from starlathe.sources.storage import current_version, read_current, replace_table
from starlathe.sources.tables import Tables
from starlathe.streaming import jobs


def objects(small_dir: str, table: str) -> dict[int, dict]:
    """Every line that is one JSON object, by line id."""
    out = {}
    for row in pq.read_table(f"{small_dir}/{table}.parquet").to_pylist():
        try:
            value = json.loads(row["value"].strip(" \t\r\n"))
        except ValueError:
            continue
        if isinstance(value, dict):
            out[row["line_id"]] = value | {"file": row["file"]}
    return out


def whole(value) -> bool:
    return re.fullmatch(r"-?\d+", str(value)) is not None


def test_log_lines(spark, small_dir):
    want = {i: v for i, v in objects(small_dir, "log_file_lines").items() if all(whole(v.get(k)) for k in ("ts", "sessionId", "itemInSession"))}
    rows = {r.line_id: r for r in raw_files.log_file_intake(spark, small_dir).withColumn("ts", F.unix_millis("ts")).collect()}
    assert rows.keys() == want.keys()
    for i, row in rows.items():
        assert row.ts == int(want[i]["ts"]) and row.song == want[i].get("song") and row.file == want[i]["file"]
        user = want[i].get("userId")
        assert row.userId == (int(user) if whole(user) else None)


def test_first_song_of_each_file(spark, small_dir):
    first = {}
    for i, value in sorted(objects(small_dir, "song_file_lines").items()):
        first.setdefault(value["file"], value)
    rows = {r.file: r for r in raw_files.song_file_intake(spark, small_dir).collect()}
    assert {f: (r.song_id, r.title, r.duration) for f, r in rows.items()} == {
        f: (v.get("song_id"), v.get("title"), v.get("duration")) for f, v in first.items()
    }


def test_csv_fields(spark):
    # Made-up lines: quoted commas and quotes, an open quote, and a field too few.
    good = ['"a, ""b"""', "", '""', " x ", *["1"] * 13]
    lines = [(1, "f", "header"), (2, "f", ",".join(good)), (3, "f", ",".join(good[:-1])), (4, "f", '"' + "," * 16), (5, "f", " ")]
    folder = tempfile.mkdtemp(prefix="starlathe-csv-")
    spark.createDataFrame(lines, "line_id long, file string, value string").write.parquet(f"{folder}/event_file_lines.parquet")
    rows = raw_files.event_file_intake(spark, folder, f"{folder}/out").collect()
    assert [tuple(r)[:6] for r in rows] == [(2, "f", 'a, "b"', "", "", " x ")]
    assert sorted(r.line_id for r in read_current(spark, f"{folder}/out", "event_lines_rejected").collect()) == [3, 4]


def test_a_lost_write_does_not_stop_the_next(spark):
    root = tempfile.mkdtemp(prefix="starlathe-lost-")
    replace_table(spark, spark.range(1), root, "t")
    os.makedirs(f"{root}/t/v1/_temporary")
    replace_table(spark, spark.range(5), root, "t")
    assert current_version(spark, root, "t").endswith("v2") and read_current(spark, root, "t").count() == 5


def newer_half_first(small_dir: str) -> tuple[str, object]:
    """A folder with the newer half of the log in place, and a function that adds the older half."""
    folder = tempfile.mkdtemp(prefix="starlathe-late-")
    os.makedirs(f"{folder}/activity_log.parquet")
    table = pq.read_table(f"{small_dir}/activity_log.parquet").sort_by("ts")
    half = table.num_rows // 2
    pq.write_table(table.slice(half), f"{folder}/activity_log.parquet/newer.parquet")
    return folder, lambda: pq.write_table(table.slice(0, half), f"{folder}/activity_log.parquet/older.parquet")


def test_streams_keep_rows_that_come_late(spark, small_dir):
    folder, add_older = newer_half_first(small_dir)
    out = [f"{folder}/out-{i}" for i in range(2)]
    for _ in range(2):
        events = jobs.streaming_log_dedup(spark, folder, out[0])
        hourly = jobs.streaming_hourly_plays(spark, folder, out[1])
        add_older()
    log = Tables(spark, small_dir)("activity_log").dropDuplicates(["sessionId", "itemInSession"])
    assert events.count() == log.count()
    assert hourly.agg(F.sum("plays")).first()[0] == log.where("page = 'NextSong'").count()


@pytest.mark.parametrize("rows", [[(1,), (1,)], [(None,)]])
def test_bad_keys_are_refused(spark, rows):
    with pytest.raises(DataQualityError):
        require_keys(spark.createDataFrame(rows, "id int"), ["id"], "t")


def test_counts_and_types_of_arrivals(spark, small_dir):
    fact = arrivals.arrivals_fact(spark, small_dir)
    assert dict(fact.dtypes)["arrival_year"] == dict(fact.dtypes)["arrival_month"] == "string"
    observed = [r.observed for r in quality.arrivals_count_checks(spark, small_dir).collect()]
    assert observed == [fact.count()] * 3 and observed[0] > 1
