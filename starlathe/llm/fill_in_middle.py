"""Fill-in-middle transformation: a text is cut into prefix, middle and suffix, and the middle moves
to the end, so that a model learns to fill gaps.

Texts are cut between units: a run of the letters A-Z and a-z, or any other single character.  Where
the units end is kept as a learned rank index: straight lines through the boundaries predict the
place of each one within a fixed error, and what a line misses is stored in one byte.  A cut after
any number of units is then a prediction and a correction, which give its exact place.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import small_batches, texts_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ERROR = 127  # the farthest that a line may miss a boundary: a byte holds it

ADDED = T.StructType([
    T.StructField("n_units", T.LongType()), T.StructField("form", T.StringType()), T.StructField("prefix_chars", T.LongType()),
    T.StructField("middle_chars", T.LongType()), T.StructField("output", T.StringType()),
])


def unit_ends(text: str) -> np.ndarray:
    """The places, in code points, before the first unit and after each one."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    if not len(points):
        return np.zeros(1, np.int64)
    letter = (points | 32) - 97 < 26
    return np.concatenate([[0], np.flatnonzero(~(letter[1:] & letter[:-1])) + 1, [len(points)]])


class RankIndex(NamedTuple):
    """Boundaries as lines, each from the rank ``starts`` and place ``places`` on with slope ``slopes``,
    and how far each boundary is from its line."""

    starts: np.ndarray
    places: np.ndarray
    slopes: np.ndarray
    misses: np.ndarray

    def predict(self, ranks: np.ndarray) -> np.ndarray:
        line = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.places[line] + np.rint(self.slopes[line] * (ranks - self.starts[line])).astype(np.int64)

    def find(self, ranks: np.ndarray) -> np.ndarray:
        """The exact places of the boundaries with these ranks."""
        return self.predict(ranks) + self.misses[ranks]


def fit(ends: np.ndarray, error: int = ERROR) -> RankIndex:
    """The rank index of sorted places.  A line joins the ends of its stretch; a stretch with a
    boundary farther than ``error`` from its line is halved until none is left."""
    starts, ranks = np.zeros(1, np.int64), np.arange(len(ends))
    while True:
        last = np.append(starts[1:], len(ends)) - 1
        slopes = (ends[last] - ends[starts]) / np.maximum(last - starts, 1)
        index = RankIndex(starts, ends[starts], slopes, np.empty(0, np.int8))
        misses = ends - index.predict(ranks)
        wrong = np.maximum.reduceat(np.abs(misses), starts) > error
        if not wrong.any():
            return index._replace(misses=misses.astype(np.int8))
        starts = np.sort(np.concatenate([starts, (starts[wrong] + last[wrong] + 1) // 2]))


def arrange(text: str, draws: list[int] | None, plain_percent: int, spm_percent: int) -> tuple:
    """``(n_units, form, prefix_chars, middle_chars, output)`` of a text.

    ``draws`` are four numbers: two for the cuts, one for whether the text stays plain and one for the
    order of the parts."""
    index = fit(unit_ends(text))
    units = len(index.misses) - 1
    if not text or draws is None or draws[2] % 100 >= 100 - plain_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return units, "plain", None, None, text
    start, end = index.find(np.sort(np.array(draws[:2]) % (units + 1))).tolist()
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if draws[3] % 100 < spm_percent:
        return units, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def transform(documents: DataFrame, seed: int = 1, plain_percent: int = 10, spm_percent: int = 20) -> DataFrame:
    """Rearrange every text, reproducibly by ``seed`` and ``doc_id``.

    ``text`` gives way to ``output``; the other columns stay, and ``n_units``, ``form``, ``prefix_chars``
    and ``middle_chars`` are added (input columns of these names are replaced).  The form is ``psm``
    (prefix, suffix, middle), ``spm`` (suffix, prefix, middle; about ``spm_percent`` of the rearranged
    texts) or ``plain``, which leaves the text as it is: about ``plain_percent`` of all texts, empty
    ones, those that contain a marker, and those without a ``doc_id``.  A null text is an empty one.
    Rows with the same ``doc_id`` draw the same numbers.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    draws = F.array(*(F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)))
    rows = documents.drop(*ADDED.fieldNames(), "_draws")
    others = [c for c in rows.columns if c != "text"]
    schema = T.StructType([rows.schema[c] for c in others] + ADDED.fields)
    added = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            rearranged = [
                arrange(text, drawn, plain_percent, spm_percent) for text, drawn in zip(texts_of(batch), batch["_draws"].to_pylist())
            ]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rearranged), added)]
            yield pa.RecordBatch.from_arrays([batch[c] for c in others] + columns, names=schema.names)

    return rows.withColumn("_draws", F.when(F.col("doc_id").isNotNull(), draws)).mapInArrow(run, schema)


def restore(output: Column, form: Column) -> Column:
    """The original text of an ``output`` in the given form."""
    parts = f"(?s)^{{}}(.*?){{}}(.*?){MIDDLE}(.*)$"
    return (
        F.when(form == "psm", F.regexp_replace(output, parts.format(PREFIX, SUFFIX), "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, parts.format(SUFFIX, PREFIX), "$2$3$1"))
        .otherwise(output)
    )
