import numpy as np
import pytest

from tillroll.llm.whitening import eigenvectors, fit_whitening, identity_error, whiten

VECTORS = "vec_id long, vector array<{}>, whitened string, n int"


def table(spark, vectors, kind="double"):
    """Rows with columns whose names clash with those the operator adds or uses."""
    rows = [(i, None if v is None else [x if x is None else x.item() for x in map(np.asarray, v)], "x", 7) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, VECTORS.format(kind))


@pytest.mark.parametrize("values", [
    [1, 1, 1, 2, 2 + 1e-9, 5, 5 + 1e-13, 1e-9], [3] * 6, [0] * 5 + [1, 2, 3], [7], np.geomspace(1e-6, 1, 40), np.linspace(1, 2, 200),
])
def test_eigenvectors(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0].astype(np.longdouble)
    matrix = ((turn * np.array(values, np.longdouble)) @ turn.T).astype(float)
    matrix = (matrix + matrix.T) / 2
    found, vectors = eigenvectors(matrix)
    assert np.allclose(found, np.sort(np.array(values, float)), rtol=0, atol=1e-14 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14 * max(values)


@pytest.mark.parametrize("kind", ["long", "double", "float"])
def test_same_as_in_one_piece_despite_a_large_offset(spark, kind):
    r = np.random.default_rng(2)
    data = np.round(r.normal(size=(3000, 12)) @ r.normal(size=(12, 12)) * 500)
    data = data.astype(np.int64) + 10**9 if kind == "long" else data / 64
    df = table(spark, data, kind).repartition(5)
    model = fit_whitening(df, "vector", 6)
    centred = (data - data.mean(axis=0, dtype=np.longdouble)).astype(float)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(data))
    want = centred @ vectors[:, ::-1][:, :6] / np.sqrt(values[::-1][:6])
    done = whiten(df, "vector", model).orderBy("vec_id")
    got = np.array([r.whitened for r in done.collect()])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert model.n == 3000 and np.isclose(model.total_variance, values.sum())
    assert identity_error(done, "whitened") < 1e-9
    if kind == "long":
        assert model.sums == tuple(int(s) for s in data.sum(axis=0))


def test_unusable_vectors_and_constant_columns(spark):
    nan, inf = float("nan"), float("inf")
    good = [[1.0, 5.0, 0.0], [3.0, 5.0, 1.0], [2.0, 5.0, 5.0], [2.0, 5.0, 5.0]]
    df = table(spark, [*good, None, [nan, 1.0, 1.0], [1.0, inf, 1.0], [1.0, None, 1.0], [], [1.0]])
    model = fit_whitening(df, "vector")
    assert model.n == 4 and model.variances[2] == 0
    rows = {r.vec_id: r.whitened for r in whiten(df, "vector", model).collect()}
    assert all(rows[i][2] is None and None not in rows[i][:2] for i in range(4)) and rows[2] == rows[3]
    assert all(rows[i] is None for i in range(4, 10))
    assert identity_error(whiten(df, "vector", model), "whitened") < 1e-12


def test_tables_without_spread_or_rows(spark):
    same = table(spark, [[2.0, 2.0]] * 3)
    model = fit_whitening(same, "vector")
    done = whiten(same, "vector", model)
    assert [r.whitened for r in done.collect()] == [[None, None]] * 3 and identity_error(done, "whitened") is None
    assert fit_whitening(same.limit(0), "vector") is None and fit_whitening(table(spark, [None, []]), "vector") is None
