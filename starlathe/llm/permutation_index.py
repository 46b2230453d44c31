"""Approximate nearest neighbours with a permutation index.

A vector is represented by its nearest pivots in order.  Each pivot has an inverted file of the
vectors that name it, with its place in their order.  A query reads the files of its own nearest
pivots and ranks all vectors by the footrule distance, the sum of differences between places;
those that agree best are ranked again by their exact inner product.

To find large inner products, vectors get one more component that makes them all equally long, so
that the nearest pivots are those of the largest inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlathe.llm.vectors import best, clean, matrix, sample, search_blocks


def nearest_pivots(x: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For each row of ``x`` the numbers of its ``places`` nearest pivots, nearest first."""
    return np.argsort(-(x @ pivots.T), axis=1, kind="stable")[:, :places]


def lengthened(x: np.ndarray, longest: float) -> np.ndarray:
    """The vectors with one more component, so that each is ``longest`` long."""
    return np.column_stack([x, np.sqrt((longest**2 - (x * x).sum(1)).clip(0))])


class InvertedFiles:
    """For each pivot, how early every row of a block names it: ``places`` for the first place in the
    row's order, 0 for rows that don't name it.

    One byte for each row takes less room than lists of rows and places, since many rows name a pivot.
    """

    def __init__(self, orders: np.ndarray, pivots: int):
        rows, places = orders.shape
        self.weights = np.arange(places, 0, -1, dtype=np.uint8 if places < 256 else np.uint16)
        self.files = np.zeros((pivots, rows), self.weights.dtype)
        self.files[orders, np.arange(rows)[:, None]] = self.weights

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """The footrule distance of every row to a query's order, up to a constant.  A pivot that
        only one of the two names counts as the place after its last, so each pivot that both name
        brings them nearer by twice its smaller weight."""
        return -2 * np.minimum(self.files[order], self.weights[:len(order), None]).sum(0, dtype=np.int64)


def top_k(
    table: DataFrame, is_query: Column, k: int = 20, pivots: int = 256, places: int = 64, rerank: float = 0.15, least: int = 400,
    id_column: str = "vec_id", vector_column: str = "embedding",
) -> DataFrame:
    """About the ``k`` largest inner products of each query with all other rows: ``(query_id, rank,
    vec_id, score)``, scores exact, ranks from 1, ties to the smaller id.

    ``is_query`` is a condition on column ``id``.  All rows are indexed; of each block, the share
    ``rerank`` that agrees best, and ``least`` rows at least, is ranked by exact score.  Null
    vectors and others that :func:`starlathe.llm.vectors.clean` names take no part, nor do zero
    vectors.  The pivots are a sample of bounded size.
    """
    vectors = clean(table, id_column, vector_column).where(F.exists("vector", lambda x: x != 0))
    chosen = sample(vectors, pivots)
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest = float(np.sqrt(vectors.agg(F.max(square)).first()[0] or 1.0))
    points = lengthened(chosen, longest) if len(chosen) else np.zeros((1, 2))

    def search(queries: pa.Table, rows: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        rows = rows.sort_by("id")  # equal orders are taken by id
        x, ids, q = matrix(rows, "vector"), rows["id"].to_numpy(), matrix(queries, "vector")
        files = InvertedFiles(nearest_pivots(lengthened(x, longest), points, places), len(points))
        count = min(len(ids), max(least, int(rerank * len(ids))) + 1)
        orders = nearest_pivots(np.column_stack([q, np.zeros(len(q))]), points, places)
        for query, vector, order in zip(queries["id"].to_pylist(), q, orders):
            near = np.argpartition(files.footrule(order) * len(ids) + np.arange(len(ids)), count - 1)[:count]
            near = near[ids[near] != query]
            scores = np.einsum("ij,j->i", x[near], vector)
            kept = best(ids[near], scores, k)
            yield query, ids[near][kept], scores[kept]

    return search_blocks(vectors, is_query, k, search)
