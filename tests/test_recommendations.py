"""Recommended songs and their measured quality against scores worked out for every listener and song."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from starlathe import schemas
from starlathe.plans import recommendations
from starlathe.plans.recommendations import OWN_ARTISTS, Tastes, candidates, held_out_place, recommended


def learned(rows):
    songs, artists = Counter(r[1:3] for r in rows), Counter(r[2] for r in rows)
    own, of_artist, known = Counter(r[0] for r in rows), Counter((r[0], r[2]) for r in rows), {r[:3] for r in rows}

    def score(user, song):
        taste = of_artist[user, song[1]] / own[user] if own[user] else 0
        return (1 - OWN_ARTISTS) * songs[song] / len(rows) + OWN_ARTISTS * taste * songs[song] / artists[song[1]]

    return songs, known, score


@pytest.fixture(scope="module")
def rows():
    choice = random.Random(8)
    songs = [(f"song {i}", f"artist {i % 7}") for i in range(60)]
    weights = [1 / (1 + i) for i in range(60)]
    out = [(user, *choice.choices(songs, weights)[0], n, user, n) for user in range(25) for n in range(choice.choice([1, 5, 80]))]
    return out + [(99, *song, n, 99, n) for n, song in enumerate(songs[:57])]  # a listener with few songs left


def table(spark, rows):
    return spark.createDataFrame(rows, "user_id int, song string, artist string, ts long, sessionId int, itemInSession int")


def test_best_new_songs(spark, rows):
    songs, known, score = learned(rows)
    found = {}
    for row in sorted(recommended(Tastes(table(spark, rows)), 5).collect()):
        assert (row.user_id, row.song, row.artist) not in known
        found.setdefault(row.user_id, []).append((row.song, row.artist, row.score))
    for user in {r[0] for r in rows}:
        best = sorted((score(user, song) for song in songs if (user, *song) not in known), reverse=True)[:5]
        assert [s for *_, s in found.get(user, [])] == pytest.approx(best) and len({s[:2] for s in found.get(user, [])}) == len(best)


def test_few_songs_are_compared(spark):
    """However many artists a listener knows and however many songs these have."""
    rows = [(user, f"song {n}", f"artist {n % 20}", n, user, n) for user in range(3) for n in range(user * 100, 400)]
    counts = candidates(Tastes(table(spark, rows)), 4).groupBy("user_id").count().collect()
    assert {r["user_id"] for r in counts} == {1, 2} and all(r["count"] <= 4 + 4 + 3 + 2 + 1 for r in counts)


def test_quality_is_that_of_all_scores(spark, rows):
    newest = {r[0]: r for r in sorted(rows, key=lambda r: r[3])}
    songs, known, score = learned([r for r in rows if newest[r[0]] != r])
    places = []
    for user, held in newest.items():
        if held[1:3] in songs and held[:3] not in known:
            new, own = [score(user, song) for song in songs if (user, *song) not in known], score(user, held[1:3])
            places.append(1 - sum(1 if s > own * (1 + 1e-9) else 0.5 if s >= own * (1 - 1e-9) else 0 for s in new) / len(new))
    assert held_out_place(table(spark, rows)) == pytest.approx(sum(places) / len(places), abs=0.01)


def test_no_plays_give_no_songs(spark, tmp_path):
    spark.createDataFrame([], schemas.ACTIVITY_LOG).write.parquet(f"{tmp_path}/activity_log.parquet")
    assert recommendations.song_recommendations(spark, str(tmp_path)).count() == 0
