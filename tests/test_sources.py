"""File readers and writers on small files written by the tests, with awkward values."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import types as T

from starlathe.operators.sets import union_all
from starlathe.sources import files

SONG = T.StructType([T.StructField("song_id", T.StringType()), T.StructField("year", T.IntegerType()),
                     T.StructField("duration", T.DoubleType())])


def write_lines(path: str, records) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        for r in records:
            f.write((r if isinstance(r, str) else json.dumps(r)) + "\n")


def test_json_tree_reads_every_depth_and_positions(spark):
    root = tempfile.mkdtemp(prefix="starlathe-json-")
    write_lines(f"{root}/A/B/C/one.json", [{"song_id": "S1", "year": 0, "duration": 1.5}, {"song_id": "S2"}])
    write_lines(f"{root}/A/two.json", ["", {"song_id": "S3", "year": 2001, "duration": None}])
    write_lines(f"{root}/A/notes.txt", ["not json"])
    df = files.json_tree_scan(spark, root, SONG)
    assert sorted(r["song_id"] for r in df.collect()) == ["S1", "S2", "S3"]
    first = files.first_record_per_file(spark, root, SONG)
    assert sorted(r["song_id"] for r in first.collect()) == ["S1", "S3"]
    positioned = {r["song_id"]: r["source_row"] for r in files.json_records_with_position(spark, root, SONG).collect()}
    assert positioned == {"S1": 0, "S2": 1, "S3": 0}


def test_json_loads_by_name_and_by_paths(spark):
    root = tempfile.mkdtemp(prefix="starlathe-jsonload-")
    write_lines(f"{root}/log.json", [{"userId": "39", "ts": 1541106106796, "Odd Key": "x"}, {"userId": "", "ts": None}])
    by_name = files.json_load_by_name(spark, root, T.StructType([T.StructField("userId", T.IntegerType())]))
    assert sorted((r["userId"] for r in by_name.collect()), key=str) == sorted([39, None], key=str)
    schema = T.StructType([T.StructField("user", T.IntegerType()), T.StructField("t", T.TimestampType()),
                           T.StructField("odd", T.StringType())])
    by_paths = files.json_load_by_paths(spark, root, schema, ["$['userId']", "$['ts']", "$['Odd Key']"], ["t"])
    rows = {r["user"]: r for r in by_paths.collect()}
    assert str(rows[39]["t"]) == "2018-11-01 21:01:46.796000" and rows[39]["odd"] == "x"
    assert rows[None]["t"] is None


def test_period_scan_reads_one_slice(spark):
    root = tempfile.mkdtemp(prefix="starlathe-period-")
    write_lines(f"{root}/2018/11/a.json", [{"song_id": "nov"}])
    write_lines(f"{root}/2018/12/a.json", [{"song_id": "dec"}])
    df = files.period_scan(spark, root + "/{year}/{month:02d}", SONG, year=2018, month=11)
    assert [r["song_id"] for r in df.collect()] == ["nov"]


def test_code_list_lines_and_literal_table(spark):
    folder = tempfile.mkdtemp(prefix="starlathe-codes-")
    # Made-up code-list lines in the list's shape.
    with open(f"{folder}/codes.txt", "w") as f:
        f.write("  123 =  'SOME LAND'\n  7 = 'INVALID: OLD NAME '\n  x = 'not a number'\n")
    pairs = files.code_label_pairs(files.code_list_lines(spark, f"{folder}/codes.txt"), int_codes=True)
    assert sorted(map(tuple, pairs.collect()), key=str) == sorted(
        [(123, "SOME LAND"), (7, "INVALID: OLD NAME"), (None, "not a number")], key=str)
    assert files.literal_table(spark, [(1, "Air")], "mode_id int, mode string").count() == 1


def test_union_all_keeps_duplicates(spark):
    a = spark.createDataFrame([(1,)], "x int")
    assert union_all([a, a, a]).count() == 3
