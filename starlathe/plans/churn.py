"""How likely each listener is to stay away for the next four weeks.

A logistic regression learns from how listeners played up to some day whether they came back in the
four weeks after it.  The newest four weeks tell how it ends for everyone who played before, so the
model fitted on them scores the listeners of today.  The same is done once more four weeks earlier,
with nothing that was logged since, and these scores are compared with what listeners then did.

Plays are counted by listener and day first, so a listener with very many plays is a few rows.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlathe.plans.common import PLAY_KEY, plays, ts_millis, user_int
from starlathe.session import use_utc
from starlathe.sources.storage import stored
from starlathe.sources.tables import Tables

AHEAD = 28  # days that a listener may stay away
DAY_MILLIS = 86_400_000
HABITS = ["days_since_play", "days_played", "plays_last_week", "plays"]


def habits(activity: DataFrame) -> DataFrame:
    """``(user_id, ago, last_ts, stayed_away)`` and HABITS for every listener who had played ``ago`` days
    before the newest play of all, which is 0, 28 or 56.

    HABITS look back over 28 days, on a logarithmic scale.  ``stayed_away`` is 1 for listeners without
    a play in the 28 days that followed, and NULL where these are yet to come."""
    rows = plays(activity).select(user_int().alias("user_id"), "ts", *PLAY_KEY).where("user_id is not null and ts is not null")
    newest = rows.agg(F.max("ts")).first()[0] or 0
    day = F.floor((F.lit(newest) - F.col("ts")) / DAY_MILLIS).cast("int").alias("day")
    daily = rows.distinct().groupBy("user_id", day).agg(F.count("*").alias("n"), F.max("ts").alias("ts"))
    since = F.col("day") - F.col("ago")  # below 0: after the day that is looked back from
    seen = daily.select("*", F.explode(F.array(*[F.lit(AHEAD * i) for i in range(3)])).alias("ago")).where(since >= -AHEAD)

    def within(days: int):
        return since.between(0, days - 1)

    counts = [
        F.min(F.when(since >= 0, since)), F.count_if(within(AHEAD)), F.sum(F.when(within(7), F.col("n")).otherwise(0)),
        F.sum(F.when(within(AHEAD), F.col("n")).otherwise(0)),
    ]
    return seen.groupBy("user_id", "ago").agg(
        F.max(F.when(since >= 0, F.col("ts"))).alias("last_ts"), F.when(F.col("ago") > 0, 1 - F.max((since < 0).cast("int"))).alias("stayed_away"),
        *[F.log1p(c).alias(name) for name, c in zip(HABITS, counts)],
    ).where("last_ts is not null")


def risks(seen: DataFrame, ago: int) -> DataFrame:
    """``(user_id, last_ts, stayed_away, risk)`` of the listeners as they were ``ago`` days before the newest play, learned
    from the 28 days before that.  Without any listener to learn from, every risk is a half."""
    known, asked = (seen.where(F.col("ago") == days) for days in (ago + AHEAD, ago))
    columns = ["user_id", "last_ts", "stayed_away"]
    if known.isEmpty():
        return asked.select(*columns, F.lit(0.5).alias("risk"))
    vectors = VectorAssembler(inputCols=HABITS, outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="stayed_away", regParam=0.01).fit(vectors.transform(known))
    return model.transform(vectors.transform(asked)).select(*columns, vector_to_array("probability")[1].alias("risk"))


def share_in_order(scored: DataFrame) -> float | None:
    """In how many of all pairs of a listener who stayed away and one who came back the first has the higher
    risk; equal ones count half.  None if there is no such pair."""
    if scored.agg(F.count_distinct("stayed_away")).first()[0] < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="stayed_away", numBins=0).evaluate(scored)


def listener_churn_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(user_id, last_play, churn_risk, backtest_risk)``: for every listener the chance of no play in the 28
    days after the newest play of all, and the same as of 28 days before it, NULL for those who had
    not played by then.  Plays without a time or a whole-number user id are left out.  How well the latter told who would stay away is printed."""
    seen = stored(habits(Tables(use_utc(spark), tables_dir)("activity_log")), "listening-habits")
    before = stored(risks(seen, AHEAD), "backtest")
    print("pairs of absent and returning listeners in the right order, from 0 to 1:", share_in_order(before))
    now = risks(seen, 0).select("user_id", ts_millis("last_ts").alias("last_play"), F.col("risk").alias("churn_risk"))
    return now.join(before.select("user_id", F.col("risk").alias("backtest_risk")), "user_id", "left")
