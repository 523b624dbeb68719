"""Neighbours found through the learned partition against a comparison of all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foodflow.llm import neighbours
from foodflow.llm.neighbours import nearest_neighbours


def brute(rows, most):
    ids = np.array([i for i, _ in rows])
    x = np.array([v for _, v in rows], dtype=np.float32).astype(np.float64)
    found = {}
    for i, v in zip(ids, x):
        if i % 50 == 0:
            score = (x @ v) / np.linalg.norm(x, axis=1) / np.linalg.norm(v)
            order = [k for k in np.lexsort((ids, -score.round(12))) if ids[k] != i][:most]
            found[int(i)] = [(int(ids[k]), score[k]) for k in order]
    return found


@pytest.mark.parametrize("block,leaf", [(20_000, 200), (150, 200), (150, 20)])
def test_recall_and_exact_scores(spark, monkeypatch, block, leaf):
    """Made-up clusters, and one vector that a third of all rows share."""
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", block)
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", leaf)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(30, 16))
    x = centres[rng.integers(0, 30, 3000)] + rng.normal(size=(3000, 16)) * 0.7
    x[::3] = centres[0]
    rows = [(k, v.astype(np.float32).tolist()) for k, v in enumerate(x)]
    odd = [(50_000, None), (50_050, [0.0] * 16), (50_100, [float("nan")] * 16), (50_150, [None] * 16), (50_200, [1.0]), (None, [1.0] * 16), (50_250, [])]
    frame = spark.createDataFrame([(i, v, 1) for i, v in rows + odd], "vec_id long, embedding array<float>, rank int").repartition(4)
    got = {}
    for r in sorted(nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect(), key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    want = brute(rows, 5)
    assert set(got) == set(want) and all(len(v) == 5 for v in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in want[q]}) / 5 for q in want]) >= 0.9
    score = {(q, i): s for q, found in want.items() for i, s in found}
    assert all(abs(s - score[q, i]) < 1e-12 for q, found in got.items() for i, s in found if (q, i) in score)
    assert got[0] == [(i, got[0][0][1]) for i in (3, 6, 9, 12, 15)]


def test_few_rows(spark):
    frame = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (7, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.query_id, r.rank, r.vec_id) for r in nearest_neighbours(frame, F.col("vec_id") == 0).collect()] == [(0, 1, 7)]
    assert nearest_neighbours(frame.where("false"), F.col("vec_id") == 0).collect() == []


@pytest.mark.parametrize("rows", [4, 30])
def test_small_tables_give_all_candidates(spark, monkeypatch, rows):
    """Leaves with too few vectors don't cost a query any neighbour, even if one leaf is thought to do."""
    monkeypatch.setattr(neighbours, "leaves_to_visit", lambda *args: 1)
    monkeypatch.setattr(neighbours, "LEAF_VECTORS", 1)
    x = np.random.default_rng(2).normal(size=(rows, 8))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") >= 0).groupBy("query_id").count().collect()
    assert [r["count"] for r in found] == [min(rows - 1, 5)] * rows


def test_repeated_rows_take_one_place(spark):
    """Made-up vectors: the nearest one is there eight times, the next one with two vectors."""
    near = [(1, [1.0, 0.01])] * 8 + [(2, [1.0, 0.02]), (2, [1.0, 0.9])] + [(k, [1.0, k / 10]) for k in range(3, 9)]
    frame = spark.createDataFrame([(0, [1.0, 0.0]), *near], "vec_id long, embedding array<double>")
    found = nearest_neighbours(frame, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.rank, r.vec_id) for r in found] == [(k, k) for k in range(1, 6)]
    assert abs(found[1].score - 1 / np.hypot(1, 0.02)) < 1e-12
