"""Exact search for the largest inner products by elimination with a pivot table.

The distances of every vector to a few pivots are computed once.  By the triangle inequality a
query and a vector lie at least as far apart as their distances to any pivot differ, and the
largest such difference bounds their inner product from above.  Vectors near the same pivot form
groups that share one bound.  Queries are compared with the groups in the order of this bound, each
query only with groups whose bound reaches the k-th best score it has found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T

from starlathe.llm.vectors import best, clean, matrix, sample, search_blocks

GROUP_ROWS = 256  # vectors that share a bound
QUERIES = 64  # queries compared at once, which limits the memory for their scores


def with_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add ``distances`` to the pivots to every vector."""
    schema = T.StructType([*vectors.schema, T.StructField("distances", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = matrix(batch, "vector")
                squares = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
                rows = np.sqrt(squares.clip(0))
                offsets = pa.array(np.arange(len(x) + 1) * len(pivots), pa.int32())
                lists = pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], names=schema.names)

    return vectors.mapInArrow(run, schema)


def eliminate(queries: pa.Table, rows: pa.Table, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` largest inner products among ``rows``."""
    x, table, ids = matrix(rows, "vector"), matrix(rows, "distances"), rows["id"].to_numpy()
    squares = np.einsum("ij,ij->i", x, x)
    order = np.lexsort((table.min(1), table.argmin(1)))
    groups = [order[start:start + GROUP_ROWS] for start in range(0, len(order), GROUP_ROWS)]
    nearest, farthest = (np.array([end(table[group], axis=0) for group in groups]) for end in (np.min, np.max))
    longest = np.array([squares[group].max() for group in groups])
    for start in range(0, queries.num_rows, QUERIES):
        some = queries.slice(start, QUERIES)
        names, q, to_pivots = some["id"].to_numpy(), matrix(some, "vector"), matrix(some, "distances")[:, None]
        own = np.einsum("ij,ij->i", q, q)[:, None]
        apart = np.maximum(nearest - to_pivots, to_pivots - farthest).max(2).clip(0)
        size = own + longest
        bounds = (size - apart**2) / 2 + 1e-7 * size  # the margin covers rounding
        scores, top = np.full((len(q), len(x)), -np.inf), np.full((len(q), k), -np.inf)
        for number in np.argsort(-bounds.max(0)):
            group, left = groups[number], np.flatnonzero(bounds[:, number] >= top[:, 0])
            if len(left):
                found = q[left] @ x[group].T
                found[names[left, None] == ids[group]] = -np.inf
                scores[np.ix_(left, group)] = found
                top[left] = np.partition(np.hstack([top[left], found]), -k)[:, -k:]  # the k-th best first
        for i, query in enumerate(names.tolist()):
            near = np.flatnonzero((scores[i] + 1e-9 * (own[i] + squares) >= top[i, 0]) & (ids != query))
            exact = np.einsum("ij,j->i", x[near], q[i])  # equal vectors get equal scores, unlike in a matrix product
            kept = best(ids[near], exact, k)
            yield query, ids[near][kept], exact[kept]


def top_k(table: DataFrame, is_query: Column, k: int = 5, pivots: int = 32, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Each query's ``k`` largest inner products with all other rows: ``(query_id, rank, vec_id,
    score)``, ranks from 1, ties to the smaller id; fewer rows where there are fewer candidates.

    ``is_query`` is a condition on column ``id``.  :func:`starlathe.llm.vectors.clean` says which
    vectors take part.  The pivots are a sample of bounded size.
    """
    vectors = clean(table, id_column, vector_column)
    chosen = sample(vectors, pivots)
    if not len(chosen):
        chosen = np.zeros((1, 1))
    return search_blocks(vectors, is_query, k, lambda queries, rows: eliminate(queries, rows, k), lambda some: with_distances(some, chosen))
