"""Quality classifier: naive Bayes support vectors over n-gram indicators.

Each distinct n-gram of a text is one indicator, scaled by how much more often good texts hold it
than bad ones (the log ratio of the classes' counts).  A linear model on these scaled indicators is
fitted by dual coordinate descent on the squared hinge loss, and its margin is turned into a
probability by a logistic curve fitted on texts that the model has not seen.

The n-grams are triples of bytes, which hold for any script, and repetitions: up to four words in a
row that each equal the word before.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starlathe.llm.batches import small_batches, texts_of
from starlathe.llm.labelled import fit_logistic, fitted, logistic

BITS = 18
REPEATS = 4


def indicators(text: str) -> np.ndarray:
    """Numbers of the distinct n-grams of a text, below 2 ** BITS + REPEATS."""
    b = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    triples = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761) >> np.uint32(32 - BITS)
    words = text.split()
    same = bytes(map(eq, words, words[1:]))
    repeats = [(1 << BITS) + n for n in range(REPEATS) if b"\1" * (n + 1) in same]
    seen = np.zeros((1 << BITS) + REPEATS, bool) if len(b) > 1 << BITS else None
    if seen is not None:  # a long text has more triples than there are numbers
        seen[triples] = True
        triples = np.flatnonzero(seen)
    return np.concatenate([np.unique(triples), repeats]).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """``ratios`` scale the indicators, ``weights`` are the linear model's, and ``curve`` turns
    margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    constant: float
    curve: np.ndarray

    def margin(self, found: np.ndarray) -> float:
        scaled = self.ratios[found]
        return float(self.weights[found] @ scaled / np.sqrt(scaled @ scaled + 1) + self.constant)

    def scores(self, texts: list[str]) -> np.ndarray:
        margins = np.array([self.margin(indicators(t)) for t in texts])
        return logistic(self.curve[0] * margins + self.curve[1])


def _descend(found: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Dual coordinate descent: one multiplier for each text, each set in turn to its best value."""
    ridge = 1 / (2 * cost)
    weights, constant, multipliers = np.zeros(len(ratios)), 0.0, np.zeros(len(found))
    order = np.random.default_rng(0)
    for _ in range(rounds):
        for i in order.permutation(len(found)):
            row = ratios[found[i]]  # scaled anew each time: all rows at once would fill the driver
            row = row / np.sqrt(row @ row + 1)
            slope = signs[i] * (weights[found[i]] @ row + constant) - 1 + ridge * multipliers[i]
            better = max(0.0, multipliers[i] - slope / (row @ row + 1 + ridge))
            change = (better - multipliers[i]) * signs[i]
            if change:
                weights[found[i]] += change * row
                constant += change
                multipliers[i] = better
    return weights, constant


def fit(examples: list[tuple[str, int]], cost: float = 1.0, rounds: int = 12) -> QualityModel:
    """Fit on (text, label) pairs; every fifth only sets the curve.  Without examples of both
    classes every text gets the share of good examples, or 0.5 without any."""
    labels = np.array([label for _, label in examples], float)
    if len(set(labels)) < 2:
        share = min(max(labels.mean() if len(labels) else 0.5, 1e-6), 1 - 1e-6)
        size = (1 << BITS) + REPEATS
        return QualityModel(np.zeros(size), np.zeros(size), 0.0, np.array([0.0, np.log(share / (1 - share))]))
    found = [indicators(text) for text, _ in examples]
    held = np.arange(len(found)) % 5 == 4
    counts = np.ones((2, (1 << BITS) + REPEATS))
    for f, label in zip(found, labels):
        counts[int(label), f] += 1
    ratios = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    learn = np.flatnonzero(~held)
    weights, constant = _descend([found[i] for i in learn], np.where(labels[learn] == 1, 1, -1), ratios, cost, rounds)
    model = QualityModel(ratios, weights, constant, np.array([1.0, 0.0]))
    seen = held if len(set(labels[held])) == 2 else np.ones(len(found), bool)
    margins = np.array([model.margin(found[i]) for i in np.flatnonzero(seen)])
    return QualityModel(ratios, weights, constant, fit_logistic(margins[:, None], labels[seen]))


def score(
    documents: DataFrame, labels: DataFrame, learn_from: Column | None = None, label: str = "quality",
    sample_size: int = 12_000, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Add column ``score`` to every document: the probability (0 to 1) that its label is 1.

    The model is fitted on at most ``sample_size`` labelled documents for which ``learn_from``, a
    condition on the labels' columns, holds.  Null and empty texts are scored like any other text;
    all other columns stay, and an input column ``score`` is replaced.
    """
    known = labels if learn_from is None else labels.where(learn_from)
    learned = fitted(fit, documents.withColumnRenamed(id_column, "doc_id"), known, label, sample_size, text_column)
    model = documents.sparkSession.sparkContext.broadcast(learned)
    rows = documents.drop("score")
    schema = T.StructType([*rows.schema, T.StructField("score", T.DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, text_column):
            scores = model.value.scores(texts_of(batch, text_column))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=schema.names)

    return rows.mapInArrow(run, schema)


def keep_good(documents: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents whose probability of being good is ``least`` or more, columns unchanged."""
    return score(documents, labels).where(F.col("score") >= least).select(*documents.columns)
