"""Results that plain SQL states badly: chains of song ids, port pairs, places in raw files, rolling
listeners and the load from raw lines, each against plain Python over the same rows."""

from __future__ import annotations

import csv
import datetime
import math
import random
import tempfile
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from inputs import table_dirs
from starlathe.plans import approximate, arrival_reports, catalogue, raw_files
from starlathe.sources.tables import Tables


def write_table(spark, rows: list[tuple], ddl: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="starlathe-rows-")
    spark.createDataFrame(rows, ddl).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_song_ids_are_linked_over_long_chains(spark):
    # Made-up records: a chain of ids that alternately share an artist's id and name, and odd rows.
    chain = [(f"S{99 - i}", " One Song" if i % 3 else "one song", f"A{i // 2}", f"Name {(i + 1) // 2}") for i in range(40)]
    others = [("T1", "one song", None, "x"), ("T2", "other", "A1", "y"), ("T3", "OTHER ", None, "Y"), (None, "one song", "A1", "y"), ("T4", "éa", None, "z"), ("T5", "ea", None, "z")]
    folder = write_table(spark, chain + others + chain[:3], "song_id string, title string, artist_id string, artist_name string", "song_records")
    found = {r.song_id: (r.master_id, r.song_ids) for r in catalogue.song_catalogue_merge(spark, folder).collect()}
    assert found == {s: ("S60", 40) for s, *_ in chain} | {"T1": ("T1", 1), "T2": ("T2", 2), "T3": ("T2", 2), "T4": ("T4", 1), "T5": ("T5", 1)}


def test_similar_ports(spark):
    choice = random.Random(1)
    rows = [(float(choice.randrange(400)), f"P{choice.randrange(9)}", float(choice.randrange(12))) for _ in range(600)]
    rows += rows[:50] + [(1.0, "LONE", 999.0), (None, "P1", 1.0), (3.0, None, 1.0), (4.0, "P2", None)]
    found = {r.i94port: r for r in arrival_reports.port_visitor_similarity(
        spark, write_table(spark, rows, "admnum double, i94port string, i94res double", "raw_arrivals")).collect()}
    profiles = defaultdict(Counter)
    for _, port, code in {r for r in rows if None not in r}:
        profiles[port][code] += 1

    def cosine(a, b):
        return sum(n * profiles[b][c] for c, n in profiles[a].items()) / math.sqrt(math.prod(sum(n * n for n in profiles[p].values()) for p in (a, b)))

    assert found.keys() == profiles.keys() and found["LONE"].similar_port is found["LONE"].similarity is None
    for port, row in found.items():
        assert row.arrivals == len({a for a, p, c in rows if p == port and a is not None and c is not None})
        if port != "LONE":
            assert row.similarity == pytest.approx(max(cosine(port, other) for other in profiles if other != port))
            assert row.similarity == pytest.approx(cosine(port, row.similar_port))


@pytest.mark.parametrize("where", list(table_dirs()))
def test_csv_lines_equal_the_csv_module(spark, where):
    lines = pq.read_table(f"{table_dirs()[where]}/event_file_lines.parquet").to_pylist()
    headers = {}
    for line in lines:
        headers[line["file"]] = min(line["line_id"], headers.get(line["file"], line["line_id"]))
    want = {}
    for line in lines:
        if line["value"].strip() and line["line_id"] != headers[line["file"]]:
            try:
                fields = next(csv.reader([line["value"]], strict=True))
            except csv.Error:
                continue
            if len(fields) == 17:
                want[line["line_id"]] = tuple(fields)
    assert {r.line_id: tuple(r)[2:] for r in raw_files.event_file_intake(spark, table_dirs()[where]).collect()} == want


def test_lines_with_more_than_one_object_are_broken(spark):
    # Made-up lines: brackets and further values after an object.
    good, bad = ['{"a":"1"}', ' {"a":"1"}\t', '{}', '{"a":"]"}'], ['{"a":"1"}]', '{"a":"1"}] x', '{"a":"1"},{"b":"1"}', '{"a":"1"}{}', '[{"a":"1"}]', '{"a":', "7", '{"a":"1"},{"b":"1"}]']
    rows = spark.createDataFrame([(v,) for v in good + bad], "value string")
    assert [r[0] for r in rows.where(raw_files.json_fields(F.col("value")).isNotNull()).collect()] == good


@pytest.mark.parametrize("slice_ids", [3, 10_000])
def test_positions_in_files_of_any_size(spark, slice_ids):
    choice = random.Random(slice_ids)
    ids = choice.sample(range(-50, 5_000), 400)
    rows = [(choice.choice("ab"), i, "x") for i in ids]
    found = raw_files.with_line_position(spark.createDataFrame(rows, "file string, line_id long, other string"), slice_ids)
    assert found.columns == ["file", "line_id", "other", "position"]
    assert {(r.file, r.line_id): r.position for r in found.collect()} == {(f, i): sum(g == f and j < i for g, j, _ in rows) for f, i, _ in rows}


def test_plays_are_found_again_in_their_files(spark, small_dir):
    lines = defaultdict(list)
    for line in sorted(pq.read_table(f"{small_dir}/log_file_lines.parquet").to_pylist(), key=lambda r: r["line_id"]):
        if line["value"].strip():
            lines[line["file"]].append((line["line_id"], line["value"]))
    plays = raw_files.raw_play_positions(spark, small_dir).collect()
    events = raw_files.log_file_intake(spark, small_dir).where("page = 'NextSong'")
    assert {r.line_id: (r.session_id, r.item_in_session, r.start_time) for r in plays} == {r.line_id: (r.sessionId, r.itemInSession, r.ts) for r in events.collect()}
    assert all(lines[r.file][r.songplay_id][0] == r.line_id for r in plays)


def test_rolling_listeners_from_summaries_of_two_deliveries(spark, small_dir):
    log, root = Tables(spark, small_dir)("activity_log"), tempfile.mkdtemp(prefix="starlathe-rolling-")
    assert approximate.rolling_listeners(spark, root).count() == 0
    for part in (F.col("ts") % 2 == 1, F.col("ts") % 3 != 1, F.lit(True)):  # late rows, and rows that come again
        approximate.add_daily_listeners(log.where(part), root)
    heard = defaultdict(set)
    for row in log.where("page = 'NextSong' and userId <> ''").select(F.to_date(F.timestamp_millis("ts")).alias("day"), "userId").collect():
        heard[row.day].add(row.userId)
    days = [min(heard) + datetime.timedelta(n) for n in range((max(heard) - min(heard)).days + 1)]
    found = {r.day: (r.listeners_7d, r.listeners_28d) for r in approximate.rolling_listeners(spark, root).collect()}
    assert sorted(found) == days
    for day in days:
        exact = [len(set().union(*(heard.get(day - datetime.timedelta(n), set()) for n in range(size)))) for size in (7, 28)]
        assert found[day] == pytest.approx(exact, rel=0.05)
