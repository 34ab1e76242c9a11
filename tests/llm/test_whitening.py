import numpy as np
import pytest

from procurelake.llm import whitening


def _expected(vectors):
    x = np.floor(np.array(vectors, float) * 1024)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    return x, centred, values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("size", [6, 40, 300])
def test_eigenpairs_reach_double_precision(size):
    random = np.random.default_rng(size)
    turns = np.linalg.qr(random.standard_normal((size, size)))[0]
    # Close and equal values, and a long flat tail.
    values = np.concatenate([[9.0, 9.0, 8.999, 5.0], np.linspace(3, 1, size - 4)])
    matrix = turns * values @ turns.T
    found, axes = whitening.largest_eigenpairs(lambda v: matrix @ v, size, 8)
    wanted = min(size, 8)
    assert np.allclose(found, values[:wanted], rtol=1e-12)
    assert np.allclose(axes.T @ axes, np.eye(wanted), atol=1e-12)
    assert np.abs(matrix @ axes - axes * found).max() < 1e-11


def test_matches_direct_computation(spark):
    random = np.random.default_rng(4)
    vectors = (random.standard_normal((300, 12)) * np.arange(1, 13)).tolist()
    rows = [(i, v, "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] * 12, "x"), (902, [float("nan")] * 12, "x"),
           (903, [float("inf")] + [0.0] * 11, "x"), (904, [1.0], "x"), (905, [], "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string")
    found = whitening.whiten(table).toPandas()
    x, centred, values, axes = _expected(vectors)
    assert len(found) == 300 * 8 and set(found["n"]) == {300}
    assert found["identity_error"].iloc[0] < 1e-10
    sums = [int(s) for s in x.sum(axis=0)]
    for k, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        expected = centred @ axes[:, k - 1] / np.sqrt(values[k - 1])
        assert min(np.abs(part["whitened"] - expected).max(), np.abs(part["whitened"] + expected).max()) < 1e-9
        assert np.isclose(part["explained"].iloc[0], values[k - 1] / values.sum(), rtol=1e-10)
        assert part["deviation"].tolist() == [sum((300 * int(e) - s) ** 2 for e, s in zip(row, sums)) for row in x]


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    same = whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (None, [1.0, 2.0])], schema)).collect()
    assert [(r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in same] == [(0, None, None, None)] * 4


def test_sums_beyond_a_long_are_exact():
    values = np.array([[2.0**61, -1.0], [2.0**61, -2.0], [2.0**61, 5.0]])
    sums = whitening._exact_sums(values)
    assert sums == [3 * 2**61, 2]
    assert whitening._deviations(values, 3, sums) == [(3 * -1 - 2) ** 2, (3 * -2 - 2) ** 2, (3 * 5 - 2) ** 2]
    assert whitening._deviations(np.array([[0.0], [2.0**61]]), 2, [2**61]) == [None, None]
