"""Bounded samples of labelled documents, on which classifiers are fitted."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fitted(
    fit: Callable[[list[tuple[str, int]]], Any], documents: DataFrame, labels: DataFrame, label: str, size: int, text_column: str = "text",
    size_bytes: int = 64 << 20,
) -> Any:
    """The model that ``fit`` makes of a sample of documents with their label (0 or 1), given as
    (text, label) in order of the id.

    One task fits the model, so neither texts nor training reach the driver.  The sample is the same on
    every run: the first by a hash of the id, at most ``size`` texts and ``size_bytes`` bytes.  Null labels, null ids and repeated label rows are left out; a null text
    is an empty one.
    """
    known = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    one_each = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    chosen = one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    texts = documents.select("doc_id", F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    sample = texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(F.xxhash64("doc_id"), "doc_id"))
    bounded = sample.withColumn("bytes", so_far).where(F.col("bytes") <= size_bytes).drop("bytes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted(row for batch in batches for row in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "label"))))
        model = fit([(text, kind) for _, text, kind in rows])
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    row = bounded.repartition(1).mapInArrow(run, "model binary").first()
    return pickle.loads(row["model"]) if row else fit([])


def fit_logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = logistic(x @ weights)
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge * len(x) * np.eye(x.shape[1])
        step = np.linalg.solve(curve, x.T @ (labels - chance) - ridge * len(x) * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def logistic(value: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(value, -30, 30)))
