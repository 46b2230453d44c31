"""Songs that listeners haven't played yet, ranked by how likely a play is.

A listener's next play is modelled in two steps.  With a fixed chance it is by an artist they know,
chosen as often as they chose that artist before; otherwise by anyone.  The song is then chosen as often
as all listeners choose it.  So a song's score is

    (1 - OWN_ARTISTS) * share of all plays + OWN_ARTISTS * artist's share of own plays * song's share of artist's plays

The best new songs are among the ``k`` most played new songs of all artists and those of each known artist.
Of the known artists only the ``k`` with the best new song can matter, and the one in place ``n`` of
these adds ``k + 1 - n`` songs at most.  So few candidates are made for each listener, however many songs
their artists have.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starlathe.operators.keys import identity_key
from starlathe.plans.common import EVENT_ORDER, PLAY_KEY, plays, user_int
from starlathe.sources.storage import stored
from starlathe.sources.tables import Tables

OWN_ARTISTS = 0.5
SONG = ["song", "artist"]


def named_plays(activity: DataFrame) -> DataFrame:
    """Each play of a listener once, with the song and its place in the order of events."""
    rows = plays(activity).select(user_int().alias("user_id"), *SONG, *EVENT_ORDER)
    return rows.where("user_id is not null and song is not null and artist is not null").dropDuplicates(PLAY_KEY)


def numbered_songs(played: DataFrame) -> DataFrame:
    """``(song, artist, song_number, artist_number)``: numbers that stand for the names.  Songs are numbered in
    the order of their names, and all numbers have 13 digits, so that they also sort as text."""
    songs = stored(played.select(*SONG).distinct(), "song-names")
    numbered = identity_key(songs, "song_number", F.substring("song", 1, 3), SONG, seed=10**12)
    return stored(numbered.withColumn("artist_number", F.min("song_number").over(Window.partitionBy("artist"))), "song-numbers")


class Tastes:
    """What all listeners play and what each one does, as small tables made from ``played``.

    ``songs`` has every song with its place among all songs and among those of its artist, most played first.
    ``artists`` has a row for each artist that a listener knows, with the known songs in their order."""

    def __init__(self, played: DataFrame):
        counted = stored(played.groupBy(*SONG).agg(F.count("*").alias("plays")), "song-plays")
        self.total = counted.agg(F.sum("plays")).first()[0] or 0
        level = F.struct((-F.col("plays")).alias("plays"), F.substring(F.col("song").cast("string"), 1, 8).alias("start"))
        of_artist = Window.partitionBy("artist")
        in_order, one = of_artist.orderBy("place"), F.struct("plays", "song")
        self.songs = stored(identity_key(counted, "place", level, SONG, seed=1).select(
            "*", F.row_number().over(in_order).alias("artist_place"), F.sum("plays").over(of_artist).alias("artist_plays"),
            F.count("*").over(of_artist).alias("artist_songs"), F.first(one).over(in_order).alias("top"), F.lead(one).over(in_order).alias("next"),
        ), "song-shares")
        of_song = ["artist_place", "place", "plays", "next"]
        of_artist = ["artist", "artist_plays", "artist_songs", "top"]
        own = played.select("user_id", *SONG).join(self.songs, SONG).select("user_id", *of_artist, *of_song).repartition("user_id")
        songs = own.groupBy("user_id", *of_artist, *of_song).agg(F.count("*").alias("times"))
        artists = songs.groupBy("user_id", *of_artist).agg(F.sum("times").alias("times"), F.array_sort(F.collect_list(F.struct(*of_song))).alias("known"))
        listener = Window.partitionBy("user_id")
        self.artists = stored(artists.select(
            "user_id", *of_artist, "known", (F.col("times") / F.sum("times").over(listener)).alias("taste"),
            F.sum(F.size("known")).over(listener).alias("own_songs"),
        ), "own-artists")

    def score(self, taste: Column, plays: Column | None = None) -> Column:
        """The score of a song whose artist has this share of the listener's plays."""
        plays = F.col("plays") if plays is None else plays
        return (1 - OWN_ARTISTS) * plays / self.total + OWN_ARTISTS * taste * plays / F.col("artist_plays")


def _first_new(known: Column, songs: Column, n: Column) -> Column:
    """The first ``n`` places from 1 to ``songs`` that are not among the known ones."""
    return F.slice(F.array_except(F.sequence(F.lit(1).cast("long"), songs.cast("long")), known.cast("array<long>")), F.lit(1), n)


def candidates(tastes: Tastes, k: int) -> DataFrame:
    """New songs of every listener with scores, the ``k`` best among them.  A song can come twice, once as if its
    artist were unknown, with a lower score."""
    far = F.col("own_songs") + k
    heard = F.filter("known.place", lambda place: place <= far)
    listeners = tastes.artists.groupBy("user_id", "own_songs").agg(F.flatten(F.collect_list(heard)).alias("heard"))
    popular = listeners.select("user_id", F.explode(_first_new(F.col("heard"), far, F.lit(k))).alias("place"))
    popular = popular.join(tastes.songs, "place").select("user_id", *SONG, tastes.score(F.lit(0.0)).alias("score"))

    # An artist's best new song comes after the known ones that lead the artist's songs without a gap.
    leading = F.filter("known", lambda song, i: song["artist_place"] == i + 1)
    best = F.when(F.size(leading) == 0, F.col("top")).otherwise(F.get(leading, F.size(leading) - 1)["next"])
    artists = tastes.artists.where(F.col("artist_songs") > F.size("known")).withColumn("best", best)
    order = Window.partitionBy("user_id").orderBy(F.desc("best_score"), "best.song", "artist")
    artists = artists.withColumn("best_score", tastes.score(F.col("taste"), F.col("best.plays"))).withColumn("n", F.row_number().over(order)).where(F.col("n") <= k)
    new = _first_new(F.col("known.artist_place"), F.least("artist_songs", F.size("known") + k), k + 1 - F.col("n"))
    familiar = artists.select("user_id", "artist", "taste", F.explode(new).alias("artist_place")).join(tastes.songs, ["artist", "artist_place"])
    familiar = familiar.select("user_id", *SONG, tastes.score(F.col("taste")).alias("score"))

    return popular.unionByName(familiar)


def recommended(tastes: Tastes, k: int) -> DataFrame:
    """The ``k`` best new songs of every listener."""
    both = candidates(tastes, k).repartition("user_id")
    best = both.groupBy("user_id", *SONG).agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), *SONG))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("user_id", "rank", *SONG, "score")


# Songs are counted by their number of plays in steps of a 64th of a doubling, up to 2 ** 63 plays.
STEPS = 64


def _step(number: Column) -> Column:
    return F.floor(STEPS * F.log2(F.greatest(number, F.lit(1.0)))).cast("int")


def held_out_place(played: DataFrame) -> float | None:
    """How far up, from 0 to 1, the scores place each listener's newest play among all songs new to them,
    on average, if they are learned without it.  Above 0.5 is better than chance.

    Songs of artists that the listener doesn't know are counted by steps of plays; ties count half."""
    latest = F.row_number().over(Window.partitionBy("user_id").orderBy(*(F.desc(c) for c in EVENT_ORDER)))
    marked = stored(played.select("user_id", *SONG, (latest == 1).alias("newest")), "newest-plays")
    tastes = Tastes(marked.where("not newest"))
    share = F.struct("artist", "artist_place", "artist_plays", "plays").alias("last")
    newest = marked.where("newest").join(tastes.songs, SONG).select("user_id", share)

    # Every known artist of a listener beside the newest play, which may be by one of them.
    own = newest.join(tastes.artists, "user_id", "left")
    same, listener = F.col("artist") == F.col("last.artist"), Window.partitionBy("user_id")
    taste = F.coalesce(F.max(F.when(same, F.col("taste"))).over(listener), F.lit(0.0))
    old = F.coalesce(F.max(same & F.array_contains("known.artist_place", F.col("last.artist_place"))).over(listener), F.lit(False))
    own = own.withColumns({"last_taste": taste, "old": old}).where("not old")
    held = (1 - OWN_ARTISTS) * F.col("last.plays") / tastes.total + OWN_ARTISTS * F.col("last_taste") * F.col("last.plays") / F.col("last.artist_plays")
    own = own.select("user_id", "artist", "artist_plays", "taste", "own_songs", F.col("known.plays").alias("known"), held.alias("held"))

    def above(score: Column) -> Column:  # 1 for a better song, a half for one as good
        return F.when(score > F.col("held") * (1 + 1e-9), 1.0).when(score >= F.col("held") * (1 - 1e-9), 0.5).otherwise(0.0)

    # How many more new songs are better, as their artists are known, than by their number of plays alone.
    levels = tastes.songs.groupBy("artist", "plays").agg(F.count("*").alias("n")).groupBy("artist").agg(F.collect_list(F.struct("plays", "n")).alias("levels"))
    own_score, by_plays = (lambda plays, t=t: above(tastes.score(t, plays)) for t in (F.col("taste"), F.lit(0.0)))
    of_artist = F.aggregate("levels", F.lit(0.0), lambda n, level: n + level["n"] * (own_score(level["plays"]) - by_plays(level["plays"])))
    of_known = F.aggregate("known", F.lit(0.0), lambda n, plays: n + own_score(plays))
    more = own.join(levels, "artist", "left").select("user_id", "held", "own_songs", (of_artist - of_known).alias("more"))
    held = more.groupBy("user_id").agg(F.max("held").alias("held"), F.max("own_songs").alias("own_songs"), F.sum("more").alias("more")).na.fill(0)

    steps = tastes.songs.groupBy(_step(F.col("plays")).alias("step")).agg(F.count("*").alias("n"))
    every = steps.sparkSession.range(STEPS * 63).select(F.col("id").cast("int").alias("step")).join(steps, "step", "left")
    higher = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    better = every.select("step", (higher + F.coalesce("n", F.lit(0)) / 2).alias("better"))
    as_plays = F.col("held") * tastes.total / (1 - OWN_ARTISTS)  # plays of an unknown artist's song with this score
    placed = held.join(better, _step(as_plays) == F.col("step"))
    better_new = F.greatest(F.col("better") + F.col("more"), F.lit(0.0))
    return placed.agg(F.avg(1 - better_new / (tastes.songs.count() - F.col("own_songs")))).first()[0]


def song_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """``k`` songs for every listener that they haven't played, or all such songs if there are fewer.
    The quality on held-out plays is printed."""
    named = stored(named_plays(Tables(spark, tables_dir)("activity_log")), "named-plays")
    songs = numbered_songs(named)
    numbers = [F.col("song_number").alias("song"), F.col("artist_number").alias("artist")]
    played = stored(named.join(songs, SONG).select("user_id", *numbers, *EVENT_ORDER), "numbered-plays")
    print("average place of newest plays among new songs, from 0 to 1:", held_out_place(played))
    best = recommended(Tastes(played), k).withColumnRenamed("song", "song_number").drop("artist")
    return best.join(songs, "song_number").select("user_id", "rank", *SONG, "score")
