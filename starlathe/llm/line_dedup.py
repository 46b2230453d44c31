"""Line deduplication by winnowing: runs of lines that repeat an earlier place are deleted.

Every line is hashed, and so are all runs of a few lines.  Of each window of such runs the one with
the smallest hash is kept as a fingerprint, so any repetition that fills a window is sure to share a
fingerprint with the place it repeats.  Shorter runs that hold many words are all kept as
fingerprints too, since no window is sure to pick them.  A fingerprint's later places are joined
with its first one, each match is extended line by line both ways, and what it covers is deleted.
Longer repetitions are covered by several matches.

A deleted line always has an equal line at an earlier place, so the first copy of every line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.llm.batches import let, stored

def _words(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit(" "))) + 1


def _key(hashes: Column, at: Column, size: int) -> list[Column]:
    """Two hashes of the run of ``size`` lines from ``at`` on."""
    return [f(F.slice(hashes, at, F.lit(size))).alias(n) for f, n in ((F.xxhash64, "a"), (F.hash, "b"))]


def _fingerprints(hashes: Column, words: Column, lines: int, window: int, long_line: int) -> Column:
    """``(at, size, key)`` of the runs of ``lines`` lines that are the smallest of some window, and of
    each run too short for a window that has ``long_line`` words or more."""

    def starts(size: int) -> Column:
        return F.filter(F.sequence(F.lit(1), F.size(hashes)), lambda i: i + size - 1 <= F.size(hashes))

    def is_long(at: Column, size: int) -> Column:
        return sum(F.get(words, at - 1 + k) for k in range(size)) >= long_line

    def long_runs(size: int) -> Column:
        return F.transform(
            F.filter(starts(size), lambda i: is_long(i, size)),
            lambda i: F.struct(i.alias("at"), F.lit(size).alias("size"), F.struct(*_key(hashes, i, size)).alias("key")),
        )

    each_run = F.transform(starts(lines), lambda i: F.struct(*_key(hashes, i, lines), i.alias("at")))
    smallest = let(each_run, lambda runs: F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(runs) - window + 1, F.lit(1))), lambda i: F.array_min(F.slice(runs, i, F.lit(window)))
    ))
    of_runs = F.transform(
        F.array_distinct(F.filter(smallest, lambda run: run.isNotNull() & ~is_long(run["at"], lines))),
        lambda run: F.struct(run["at"].alias("at"), F.lit(lines).alias("size"), F.struct(run["a"].alias("a"), run["b"].alias("b")).alias("key")),
    )
    return F.concat(of_runs, *map(long_runs, range(1, max(lines + 1, lines + window - 1))))


def _equal_lines(left: Column, right: Column) -> Column:
    """How many lines two arrays have in common from their start."""
    size = F.least(F.size(left), F.size(right))
    same = F.zip_with(F.slice(left, F.lit(1), size), F.slice(right, F.lit(1), size), lambda a, b: a == b)
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, size).cast("int")


def _coded(documents: DataFrame, lines: int, window: int, long_line: int) -> DataFrame:
    """``(doc_id, content, hashes, places)``: for each text a hash of it, one of each line that isn't
    blank, and its fingerprints."""
    filled = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    hashed = (
        documents.where("text is not null and doc_id is not null").select("doc_id", F.xxhash64("text").alias("content"), filled.alias("lines"))
        .where(F.size("lines") > 0)
        .select(
            "doc_id", "content", F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("a"), F.hash(x).alias("b"))).alias("hashes"),
            F.transform("lines", _words).alias("words"),
        )
    )
    places = let(F.col("hashes"), lambda h: let(F.col("words"), lambda w: _fingerprints(h, w, lines, window, long_line)))
    return stored(hashed.select("doc_id", "content", F.col("hashes.a").alias("hashes"), places.alias("places")), "line-hashes")


def _around(at: Column, size: Column, reach: int) -> tuple[Column, Column]:
    """The hashes of the lines before a run, the nearest first, and of those after it."""
    first = F.greatest(at - reach, F.lit(1))
    return F.reverse(F.slice("hashes", first, at - first)), F.slice("hashes", at + size, F.lit(reach))


def repeated_runs(documents: DataFrame, lines: int = 3, window: int = 2, long_line: int = 50) -> DataFrame:
    """``(doc_id, content, runs)``: for each document with repetitions, named by its id and a hash of its
    text, the runs of lines (from 0, end exclusive, blank lines not counted) that repeat an earlier
    place."""
    coded = _coded(documents, lines, window, long_line)
    places = coded.select("doc_id", "content", F.inline("places"))
    place = F.struct("doc_id", "content", "at")
    firsts = places.groupBy("key", "size").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    matches = places.join(firsts, ["key", "size"]).where(place > F.col("first")).drop("key")
    # Only now are the lines around fetched, for the few places that repeat.
    reach = lines + window
    before, after = _around(F.col("at"), F.col("size"), reach)
    matches = matches.join(coded.select("doc_id", "content", "hashes").dropDuplicates(["doc_id", "content"]), ["doc_id", "content"]).select(
        "doc_id", "content", "at", "size", "first", before.alias("before"), after.alias("after")
    )
    sources = coded.select(F.col("doc_id").alias("first_id"), F.col("content").alias("first_content"), "hashes")
    sources = sources.dropDuplicates(["first_id", "first_content"])
    same = (F.col("first.doc_id") == F.col("first_id")) & (F.col("first.content") == F.col("first_content"))
    first_before, first_after = _around(F.col("first.at"), F.col("size"), reach)
    start = F.col("at") - 1 - _equal_lines(F.col("before"), first_before)
    end = F.col("at") - 1 + F.col("size") + _equal_lines(F.col("after"), first_after)
    runs = matches.join(sources, same).select("doc_id", "content", F.struct(start.alias("first"), end.alias("end")).alias("run"))
    return runs.groupBy("doc_id", "content").agg(F.array_sort(F.collect_set("run")).alias("runs"))


def delete_repeats(documents: DataFrame, lines: int = 3, window: int = 2, long_line: int = 50) -> DataFrame:
    """Delete runs of lines that repeat an earlier place, in the same document or one with a smaller
    ``doc_id``; adds ``n_lines`` and ``n_deleted``, the document's lines and how many are deleted.

    Any run of ``lines + window - 1`` lines or more that repeats one place is found, and any shorter
    one of ``long_line`` words or more; no other run below ``lines`` lines is deleted.  Blank
    lines don't count and are never deleted.  A null text stays null and has no lines; a
    document may become empty.  Rows with the same ``doc_id`` and different texts are documents of their
    own; rows with the same id and text are one document and all keep or lose the same lines.  Rows
    without a ``doc_id`` stay as they are.  Other columns stay.  Input columns named like the added
    ones are replaced.
    """
    rows = documents.drop("n_lines", "n_deleted").withColumn("_content", F.xxhash64("text"))
    runs = repeated_runs(documents, lines, window, long_line).withColumnsRenamed({"runs": "_runs", "content": "_content"})
    deleted = F.array_distinct(F.flatten(F.transform("_runs", lambda r: F.sequence(r["first"], r["end"] - 1))))
    changed = F.when(F.col("_runs").isNotNull(), let(F.split("text", "\n"), lambda lines: let(deleted, lambda gone: _without(lines, gone))))
    joined = rows.join(runs, ["doc_id", "_content"], "left").withColumn("_changed", changed)
    text = F.coalesce("_changed.text", "text").alias("text")
    n_lines = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    return joined.select(
        *[text if c == "text" else F.col(c) for c in rows.columns if c != "_content"],
        F.coalesce(n_lines, F.lit(0)).cast("long").alias("n_lines"), F.coalesce("_changed.n", F.lit(0)).cast("long").alias("n_deleted"),
    )


def _without(lines: Column, gone: Column) -> Column:
    """The text without the lines numbered by ``gone``, which does not count blank ones, and how
    many these are."""
    every = F.sequence(F.lit(0), F.size(lines) - 1)
    filled = F.filter(every, lambda i: F.trim(F.get(lines, i)) != "")
    places = let(filled, lambda numbers: F.transform(gone, lambda i: F.get(numbers, i)))
    kept = F.transform(F.array_except(every, places), lambda i: F.get(lines, i))
    return F.struct(F.array_join(kept, "\n").alias("text"), F.size(gone).alias("n"))
