import numpy as np
import pytest

from kasztel.llm.whitening import with_whitened

SCHEMA = "vec_id long, embedding array<float>, n string, vector string, id string"


def vectors(spark, rows):
    """Vectors with extra columns of clashing names."""
    return spark.createDataFrame([(i, v, "n", "v", "i") for i, v in enumerate(rows)], SCHEMA)


@pytest.mark.parametrize("length", [3, 12])
def test_equals_eigenvectors_of_the_covariance(spark, length):
    draw = np.random.default_rng(length)
    good = (draw.normal(size=(300, length)) * np.arange(1, length + 1) + 5).astype(np.float32).tolist()
    good += [good[0]] * 40
    odd = [None, [], [None] + [1.0] * (length - 1), [float("nan")] * length, [float("inf")] + [0.0] * (length - 1), [1.0]]
    found = with_whitened(vectors(spark, good + odd)).toPandas()
    x = np.floor(1024 * np.array(good)).astype(np.int64) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    top = min(8, length)
    expected = (centred @ axes[:, ::-1])[:, :top] / np.sqrt(values[::-1][:top])
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(n)) and list(table.columns) == list(range(1, top + 1))
    signs = np.sign((table.to_numpy() * expected).sum(axis=0))
    np.testing.assert_allclose(table.to_numpy(), expected * signs, atol=1e-9)
    np.testing.assert_allclose(found.explained[:top], values[::-1][:top] / values.sum(), rtol=1e-9)
    exact = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0), strict=True)) for row in x]
    assert found.groupby("vec_id").deviation.first().tolist() == exact
    assert set(found.n) == {n} and found.identity_error.max() < 1e-9


def test_dependent_columns_have_fewer_components(spark):
    rows = [[float(k % 7), 3.0, 2.0 * (k % 7), float(k % 5)] for k in range(70)]
    found = with_whitened(vectors(spark, rows)).toPandas()
    assert set(found.component) == {1, 2} and len(found) == 140
    assert found.identity_error.max() < 1e-6
    assert found.groupby("component").explained.first().sum() == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, rows):
    assert with_whitened(vectors(spark, rows)).collect() == []
