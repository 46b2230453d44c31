"""Builders whose rows may come from any one of several matching records: each output row must
be one of the allowed rows, and keys and row counts must be exact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows
from inputs import duck, table_dirs
from starlathe.plans import arrivals, music_star
from starlathe.sources.tables import Tables

WHERE = list(table_dirs())


def subset(a, b) -> bool:
    return a.exceptAll(b.distinct()).count() == 0 if a.count() else True


@pytest.mark.parametrize("where", WHERE)
def test_songs_and_artists_by_key_take_one_record_each(spark, where):
    folder = table_dirs()[where]
    records = Tables(spark, folder)("song_records")
    songs = music_star.songs_by_key(spark, folder)
    assert songs.count() == records.where(F.col("song_id").isNotNull()).select("song_id").distinct().count()
    assert songs.select("song_id").distinct().count() == songs.count()
    assert subset(songs, music_star.song_rows(records))
    artists = music_star.artists_by_key(spark, folder)
    assert artists.count() == records.where(F.col("artist_id").isNotNull()).select("artist_id").distinct().count()
    assert subset(artists, music_star.artist_rows(records))


@pytest.mark.parametrize("where", WHERE)
def test_plays_first_match_one_row_per_play_with_allowed_ids(spark, where):
    folder = table_dirs()[where]
    got = music_star.plays_first_match(spark, folder).toPandas()
    con = duck(folder)
    plays = con.execute("SELECT count(*) FROM activity_log WHERE page = 'NextSong'").fetchone()[0]
    assert len(got) == plays
    candidates = con.execute(f"""
        WITH l AS (SELECT file_row_number AS pos, *
                   FROM read_parquet('{folder}/activity_log.parquet', file_row_number = true))
        SELECT l.pos, s.song_id, s.artist_id FROM l JOIN song_records s
          ON s.title = l.song AND s.artist_name = l.artist AND round(s.duration, 5) = round(l.length, 5)
        WHERE l.page = 'NextSong' AND s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
    """).df()
    allowed = {}
    for r in candidates.itertuples():
        allowed.setdefault(int(r.pos), set()).add((r.song_id, r.artist_id))
    for r in got.itertuples():
        ids = (r.song_id, r.artist_id)
        if int(r.songplay_id) in allowed:
            assert ids in allowed[int(r.songplay_id)]
        else:
            assert r.song_id is None and r.artist_id is None


@pytest.mark.parametrize("where", WHERE)
def test_matched_facts_equal_their_joins(spark, where):
    folder = table_dirs()[where]
    t = Tables(spark, folder)
    log, records = t("activity_log"), t("song_records")
    distinct_fact = music_star.plays_matched_distinct(spark, folder)
    ids = distinct_fact.select("songplay_id")
    assert ids.distinct().count() == distinct_fact.count() and ids.where(F.col("songplay_id") < 0).count() == 0
    expected = duck(folder).execute("""
        SELECT DISTINCT epoch_ms(l.ts) AS start_time, TRY_CAST(l.userId AS INTEGER) AS user_id, l.level, s.song_id,
               s.artist_id, l.sessionId AS session_id, l.location, l.userAgent AS user_agent
        FROM activity_log l JOIN song_records s ON s.title = l.song AND s.artist_name = l.artist
        WHERE l.page = 'NextSong'
    """).df()
    assert_same_rows(distinct_fact.drop("songplay_id").toPandas(), expected)

    songs = music_star.songs_by_key_from(records, with_artist_name=True)
    fact = music_star.plays_matched(spark, folder)
    assert fact.select("songplay_id").distinct().count() == fact.count()
    plays = log.where(F.col("page") == "NextSong")
    joined = plays.join(songs, (plays["song"] == songs["title"]) & (plays["artist"] == songs["artist_name"]))
    assert fact.count() == joined.count()


@pytest.mark.parametrize("where", WHERE)
def test_arrivals_clean_one_row_per_admission_number(spark, where):
    folder = table_dirs()[where]
    raw = Tables(spark, folder)("raw_arrivals")
    clean = arrivals.arrivals_clean(spark, folder)
    assert clean.count() == raw.select("admnum").distinct().count()
    assert subset(clean, arrivals.arrivals_typed(raw))


@pytest.mark.parametrize("where", WHERE)
def test_city_dimension_values_come_from_the_city_rows(spark, where):
    folder = table_dirs()[where]
    demo = Tables(spark, folder)("demographics").toPandas()
    cities = arrivals.city_dimension(spark, folder).toPandas()
    assert len(cities) == len(demo[["city", "state"]].drop_duplicates())
    for race, col in arrivals.RACE_COLUMNS.items():
        given = demo[demo["race"] == race].groupby(["city", "state"])["count"].apply(
            lambda s: {int(v) for v in s if str(v).lstrip("-").isdigit()})
        for r in cities.itertuples():
            value = getattr(r, col)
            options = given.get((r.city, r.state), set())
            if value is None or value != value:
                assert not options
            else:
                assert int(value) in options


def test_arrival_dates_and_labels(spark):
    clean = spark.createDataFrame([(20545,), (20547,), (0,), (None,), (20545,)], "arrdate int")
    rows = {r["arrival_sasdate"]: r for r in arrivals.arrival_date_dimension_from(clean).collect()}
    assert set(rows) == {20545, 20547}
    first, third = rows[20545], rows[20547]
    assert str(first["arrivaldate"]) == "2016-04-01"
    assert (first["arrival_month"], first["arrival_day"], first["arrival_year"]) == ("4", "1", "2016")
    assert (first["arrival_dayofweek"], first["arrival_weekofyear"]) == ("Fri", "14")
    assert (third["arrival_dayofweek"], third["arrival_weekofyear"]) == ("Sun", "15")


@pytest.mark.parametrize("where", WHERE)
def test_airport_dimension_keeps_every_record(spark, where):
    folder = table_dirs()[where]
    expected = Tables(spark, folder)("airport_codes").select("type", "name", "iso_country", "iso_region", "municipality")
    got = arrivals.airport_dimension(spark, folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
