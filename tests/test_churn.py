"""Churn scores: habits against plain counting, and the quality of the backtest."""

from __future__ import annotations

import math
import random

import pytest

from starlathe import schemas
from starlathe.plans import churn
from starlathe.plans.churn import AHEAD, DAY_MILLIS, HABITS, habits, listener_churn_scores, risks, share_in_order

START = 1_760_000_000_000


def log(spark, plays):
    """An activity log of (userId, days since the start) plays, made up for the test."""
    rows = [{"userId": str(u), "ts": START + int(day * DAY_MILLIS), "page": "NextSong", "sessionId": n, "itemInSession": 0} for n, (u, day) in enumerate(plays)]
    return spark.createDataFrame([tuple(row.get(c) for c in schemas.ACTIVITY_LOG.names) for row in rows], schemas.ACTIVITY_LOG)


@pytest.fixture(scope="module")
def played():
    """Some listeners play often all the time; others play now and then, or stop."""
    choice = random.Random(3)
    out = []
    for user in range(300):
        often, until = choice.choice([0.05, 0.3, 2.0]), choice.choice([90, 90, choice.uniform(1, 90)])
        day = choice.expovariate(often)
        while day < until:
            out.append((user, day))
            day += choice.expovariate(often)
    return out


def test_habits_equal_plain_counts(spark, played):
    activity = log(spark, played)
    found = {(r.user_id, r.ago): r for r in habits(activity.union(activity.limit(500))).collect()}  # repeated rows count once
    newest = max(day for _, day in played)
    expected = {}
    for user in {u for u, _ in played}:
        for ago in (0, AHEAD, 2 * AHEAD):
            days = [math.floor(newest - day) - ago for u, day in played if u == user]
            before = [d for d in days if d >= 0]
            if before:
                month = [d for d in before if d < AHEAD]
                counts = [min(before), len(set(month)), sum(d < 7 for d in month), len(month)]
                expected[user, ago] = (None if not ago else int(not any(-AHEAD <= d < 0 for d in days)), *map(math.log1p, counts))
    assert found.keys() == expected.keys()
    for key, row in found.items():
        assert row.stayed_away == expected[key][0]
        assert [row[h] for h in HABITS] == pytest.approx(expected[key][1:])


def test_risks_tell_who_stays_away(spark, played):
    seen = habits(log(spark, played)).cache()
    scored = risks(seen, AHEAD)
    rows = scored.collect()
    away, back = ([r.risk for r in rows if r.stayed_away == kind] for kind in (1, 0))
    pairs = sum((a > b) + (a == b) / 2 for a in away for b in back) / (len(away) * len(back))
    assert share_in_order(scored) == pytest.approx(pairs) and pairs > 0.7


def test_backtest_knows_nothing_later(spark, played, tmp_path):
    """Plays of the newest 28 days, other than the very last one, leave the backtest as it is."""
    newest = max(played, key=lambda p: p[1])
    cut = [p for p in played if p[1] <= newest[1] - AHEAD] + [newest]
    found = []
    for name, rows in (("all", played), ("cut", cut)):
        log(spark, rows).write.parquet(f"{tmp_path}/{name}/activity_log.parquet")
        result = listener_churn_scores(spark, f"{tmp_path}/{name}").collect()
        assert {r.user_id for r in result} == {u for u, _ in rows} and all(0 <= r.churn_risk <= 1 for r in result)
        found.append({r.user_id: r.backtest_risk for r in result if r.backtest_risk is not None})
    assert found[0] == pytest.approx(found[1], abs=1e-4)


@pytest.mark.parametrize("plays", [[], [(1, 0.0)], [(1, 0.0), (2, 60.0)], [(1, 0.0), (1, 40.0), (1, 70.0)]])
def test_few_plays(spark, tmp_path, plays):
    """Tables too short to learn from, and those in which all listeners did the same, still give every listener a risk."""
    log(spark, plays).write.parquet(f"{tmp_path}/activity_log.parquet")
    found = churn.listener_churn_scores(spark, str(tmp_path)).collect()
    assert {r.user_id for r in found} == {u for u, _ in plays} and all(0 <= r.churn_risk <= 1 for r in found)
