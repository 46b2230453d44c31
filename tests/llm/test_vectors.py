"""Exact search against brute force, and the recall of the permutation index."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starlathe.llm import exact_search, permutation_index, vectors


def table(spark, x, extra=()):
    rows = [(i, [float(v) for v in row], 1) for i, row in enumerate(x)]
    return spark.createDataFrame([*rows, *extra], "vec_id long, embedding array<float>, id int").repartition(3)


def brute(x, queries, k):
    scores = x @ x.T
    out = {}
    for q in queries:
        order = [i for i in np.lexsort((np.arange(len(x)), -scores[q])) if i != q][:k]
        out[q] = [(int(i), float(scores[q, i])) for i in order]
    return out


def by_query(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert len(out[r.query_id]) == r.rank
    return out


@pytest.mark.parametrize("block_rows", [4096, 100])
def test_exact_search_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block_rows)
    x = np.random.default_rng(1).integers(-8, 8, (700, 6)).astype(float)
    x[50:300] = x[50]
    bad = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 1), (904, [], 1), (905, [1.0], 1),
           (None, [1.0] * 6, 1), (0, [float(v) for v in x[0]], 2)]
    rows = exact_search.top_k(table(spark, x, bad), F.col("id") % 50 == 0, k=5).collect()
    assert by_query(rows) == brute(x, range(0, 700, 50), 5)


def with_pivots(x, pivots, ids):
    distances = np.linalg.norm(x[:, None] - pivots, axis=2)
    return pa.table({"id": pa.array(ids, pa.int64()), "vector": pa.array(list(x)), "distances": pa.array(list(distances))})


def test_candidates_of_a_query_are_ranked_once(monkeypatch):
    x = np.random.default_rng(3).normal(size=(2000, 16))
    x[100:900] = x[100]
    ids = np.random.default_rng(4).permutation(2000)
    ranked = []
    monkeypatch.setattr(exact_search, "best", lambda ids, scores, k: ranked.append(len(ids)) or vectors.best(ids, scores, k))
    found = list(exact_search.eliminate(with_pivots(x[:150], x[:8], ids[:150]), with_pivots(x, x[:8], ids), 5))
    assert len(ranked) == len(found) == 150
    for i, (query, near, scores) in enumerate(found):
        others = np.flatnonzero(ids != query)
        exact = np.einsum("ij,j->i", x[others], x[i])
        want = vectors.best(ids[others], exact, 5)
        assert query == ids[i] and near.tolist() == ids[others][want].tolist() and scores.tolist() == exact[want].tolist()


def test_groups_out_of_reach_are_not_compared():
    x = np.concatenate([np.random.default_rng(5).normal(size=(256, 4)) + side for side in (50, -50)])
    rows = with_pivots(x, x[[0, 256]], range(512))
    swapped = rows.set_column(1, "vector", pa.array([*x[:256], *(x[:256] + 9)]))  # far by the table, though not by their vectors
    for _, near, _ in exact_search.eliminate(rows.slice(0, 20), swapped, 5):
        assert len(near) == 5 and near.max() < 256


def test_distances_of_queries_are_computed_for_queries_only(spark, monkeypatch):
    counted, with_distances = [], exact_search.with_distances
    monkeypatch.setattr(exact_search, "with_distances", lambda rows, pivots: counted.append(rows.count()) or with_distances(rows, pivots))
    x = np.random.default_rng(6).integers(-8, 8, (200, 6)).astype(float)
    rows = exact_search.top_k(table(spark, x), F.col("id") % 50 == 0, k=5).collect()
    assert counted == [200, 4] and by_query(rows) == brute(x, range(0, 200, 50), 5)


def test_few_and_no_candidates(spark):
    for search in (exact_search.top_k, permutation_index.top_k):
        assert search(table(spark, []), F.col("id") % 50 == 0).count() == 0
        assert search(table(spark, [[1.0, 2.0]]), F.col("id") % 50 == 0).count() == 0
        assert [r.vec_id for r in search(table(spark, [[1.0, 2.0], [0.5, 1.0]]), F.col("id") % 50 == 0).collect()] == [1]


def test_index_recall_and_scores(spark):
    random = np.random.default_rng(2)
    x = np.float32(random.normal(size=(6000, 64)) * random.uniform(0.8, 1.2, (6000, 1))).astype(float)
    x[100:400] = x[100]
    want = brute(x, range(0, 6000, 200), 20)
    found = by_query(permutation_index.top_k(table(spark, x), F.col("id") % 200 == 0, k=20).collect())
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in want[q]}) / 20 for q in want])
    assert recall >= 0.9
    assert [i for i, _ in found[200]] == [100, *range(101, 120)]  # the smallest ids of equal vectors
    assert all(abs(score - x[q] @ x[i]) < 1e-9 for q, near in found.items() for i, score in near)


def test_zero_vectors_are_not_indexed(spark):
    rows = permutation_index.top_k(table(spark, [[1.0, 1.0], [0.0, 0.0], [1.0, 0.0]]), F.col("id") >= 0).collect()
    assert {(r.query_id, r.vec_id) for r in rows} == {(0, 2), (2, 0)}
