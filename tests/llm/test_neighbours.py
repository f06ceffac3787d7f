import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tillroll.llm import neighbours
from tillroll.llm.neighbours import nearest_neighbours

VECTORS = "vec_id long, embedding array<float>, rank int"


def brute(rows, k):
    """The k nearest of each row whose id divides by 20, by comparing all."""
    ids, vectors = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], np.float32).astype(float)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    out = {}
    for i, v in zip(ids, unit):
        if i % 20 == 0:
            score = np.round(unit @ v, 12)
            order = np.lexsort((ids, -score))
            out[int(i)] = [(int(ids[j]), float(score[j])) for j in order if ids[j] != i][:k]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("block", [300, 4096])
def test_recall_against_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK", block)
    r = np.random.default_rng(1)
    rows = [(i, v.tolist(), 0) for i, v in enumerate(r.normal(size=(6000, 64)))]  # no clusters: the hardest case
    got = found(nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0))
    want = brute(rows, 5)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    assert hits / (5 * len(want)) >= 0.9


@pytest.mark.parametrize("noise", [0.01, 0.001])
def test_recall_among_near_copies(spark, noise):
    r = np.random.default_rng(3)
    vectors = r.normal(size=(8000, 64))
    vectors[::4] = vectors[0] + noise * r.normal(size=(2000, 64))  # one dense group, with all the queries
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    got = found(nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0))
    want = brute(rows, 5)
    hits = sum(len({i for i, _ in want[q]} & {i for i, _ in got[q]}) for q in want)
    print(f"recall {noise}: {hits / (5 * len(want))}")
    assert hits / (5 * len(want)) >= 0.9


def test_small_tables_copies_and_ties_are_exact(spark):
    r = np.random.default_rng(2)
    base = r.normal(size=(12, 3))
    rows = [(i, base[i % 12 if i < 30 else 0].tolist(), 0) for i in range(200)]  # 171 copies of one vector
    got, want = found(nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0)), brute(rows, 5)
    assert {q: [i for i, _ in g] for q, g in got.items()} == {q: [i for i, _ in w] for q, w in want.items()}
    assert all(abs(a[1] - b[1]) < 1e-9 for q in want for a, b in zip(got[q], want[q]))


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0], 1), (20, None, 1), (40, [0.0, 0.0], 1), (60, [nan, 1.0], 1), (80, [inf, 1.0], 1), (1, [1.0, None], 1),
            (2, [], 1), (3, [1.0, 1.0], 1), (3, [1.0, 1.0], 1), (4, [1.0, 2.0, 3.0], 1), (None, [1.0, 0.0], 1), (5, [1e30, 1e-30], 1)]
    got = found(nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 20 == 0))
    assert [i for i, _ in got.pop(0)] == [5, 3] and not got
    assert nearest_neighbours(spark.createDataFrame([], VECTORS), F.col("vec_id") % 20 == 0).count() == 0


def test_footrule_leaves_few_cosines(spark, monkeypatch):
    """Most vectors of a file are ruled out by their order of pivots alone."""
    r = np.random.default_rng(4)
    vectors, pivots = r.normal(size=(4000, 32)), neighbours._unit(r.normal(size=(64, 32)))
    ranks, counted = neighbours.pivot_ranks(vectors, pivots), []
    table = pd.DataFrame({"id": range(4000), "vector": [v.tobytes() for v in vectors], "ranks": [x.tobytes() for x in ranks]})
    exact = neighbours.cosine
    monkeypatch.setattr(neighbours, "cosine", lambda a, b: counted.append(len(a)) or exact(a, b))
    found = neighbours._search_file(table[:50], table, 5)
    assert len(found) == 250 and max(counted) < 4000 / 5
