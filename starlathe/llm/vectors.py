"""What the vector searches share: clean vectors, the grid of blocks, and the merge of results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from starlathe.llm.batches import stored

BLOCK_ROWS = 4096  # vectors in a block, and queries that meet it at once


def clean(table: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``(id, vector)`` with one row for each id and only vectors that can be compared.

    Left out are null ids, vectors that are null, empty or hold a null or non-finite component,
    and vectors of another length than most.  An id with several vectors keeps the smallest.
    """
    vector = F.col(vector_column).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).where(usable & (F.size("vector") > 0))
    rows = stored(rows.where("id is not null").groupBy("id").agg(F.min("vector").alias("vector")), "vectors")
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").limit(1).collect()
    return rows.where(F.size("vector") == (lengths[0]["size"] if lengths else 0))


def sample(vectors: DataFrame, size: int) -> np.ndarray:
    """At most ``size`` vectors, the same on every run."""
    rows = vectors.orderBy(F.xxhash64("id"), "id").limit(size).collect()
    return np.array([r.vector for r in rows], float)


def matrix(batch: pa.Table | pa.RecordBatch, column: str) -> np.ndarray:
    """A column of equally long lists as rows of a matrix."""
    values = batch[column].combine_chunks() if isinstance(batch, pa.Table) else batch[column]
    return values.flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def search_blocks(
    vectors: DataFrame, is_query: Column, k: int, search: Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]],
    prepare: Callable[[DataFrame], DataFrame] = lambda vectors: vectors,
) -> DataFrame:
    """Compare a stated set of queries with all rows: ``(query_id, rank, vec_id, score)``.

    Rows and queries are dealt into blocks of about ``BLOCK_ROWS``.  Every block of queries meets
    every block of rows in a task of its own, where ``search(queries, rows)`` gives each query's
    best ids and scores; the best ``k`` of all blocks remain, ties to the smaller id.  ``prepare`` adds
    what ``search`` needs to know of each vector; it is applied to all rows, and to the queries alone.
    """
    counts = vectors.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    row_blocks, query_blocks = (max(1, math.ceil(n / BLOCK_ROWS)) for n in (counts["rows"], counts["queries"]))
    block = F.pmod(F.xxhash64("id"), F.lit(row_blocks)).cast("int")
    query_block = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(query_blocks)).cast("int")
    rows = prepare(vectors).withColumns({"row_block": block, "query_block": F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))})
    queries = prepare(vectors.where(is_query)).withColumns(
        {"query_block": query_block, "row_block": F.explode(F.sequence(F.lit(0), F.lit(row_blocks - 1)))}
    )

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        found = list(search(left, right)) if left.num_rows and right.num_rows else []
        return pa.table({
            "query_id": pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found]), pa.int64()),
            "vec_id": pa.array(np.concatenate([i for _, i, _ in found]) if found else [], pa.int64()),
            "score": pa.array(np.concatenate([s for _, _, s in found]) if found else [], pa.float64()),
        })

    keys = ["row_block", "query_block"]
    near = queries.groupBy(*keys).cogroup(rows.groupBy(*keys)).applyInArrow(meet, "query_id long, vec_id long, score double")
    order = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    return np.lexsort((ids, -scores))[:k]
