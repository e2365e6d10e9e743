import numpy as np
import pytest
from pyspark.sql import functions as F

from creatorlens.llm import whitening


def expected(vectors, most):
    """Components by the eigenvectors of the covariance of the distinct vectors."""
    once = np.unique(vectors, axis=0)
    middle = once - once.mean(0)
    values, axes = np.linalg.eigh(middle.T @ middle / len(once))
    return values[::-1][:most], (vectors - once.mean(0)) @ axes[:, ::-1][:, :most] / np.sqrt(values[::-1][:most])


@pytest.mark.parametrize("kind", ["bigint", "double"])
def test_components_match_the_covariance(spark, kind):
    """Whole numbers far from zero and repeated rows."""
    vectors = np.random.default_rng(1).normal(size=(300, 6)) * [40, 30, 20, 12, 7, 3]
    vectors = np.floor(np.concatenate([vectors, vectors[:1].repeat(200, 0)])) + 1_000_000
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, component string")
    rows = rows.withColumn("embedding", F.col("embedding").cast(f"array<{kind}>"))
    fitted = whitening.fit(rows, most=4)
    values, whitened = expected(vectors, 4)
    assert fitted.count == 300 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values, rtol=1e-9)
    found = np.zeros((500, 4))
    for i, component, value in whitening.whiten(rows, fitted).collect():
        found[i, component - 1] = value
    assert np.allclose(np.abs(found), np.abs(whitened), atol=1e-7)


def test_directions_without_variance_are_left_out(spark):
    """The third number follows from the others and the fourth never changes."""
    vectors = [[a, b, a + b, 7] for a in range(9) for b in range(5)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<long>")
    fitted = whitening.fit(rows)
    assert len(fitted.axes) == 2 and fitted.identity_error < 1e-9 and fitted.explained.sum() == pytest.approx(1)
    assert whitening.whiten(rows, fitted).count() == 2 * len(vectors)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, None), (2, [1.0, None]), (3, [float("nan"), 1.0]), (4, [1.0, float("inf")]), (None, [3.0, 5.0]), (5, [1.0]), (5, [1.0, 2.0])]
    rows = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = whitening.usable(rows)
    assert sorted(-1 if r.vec_id is None else r.vec_id for r in whole.collect()) == [-1, 0, 5]
    found = {r.vec_id: r.whitened for r in whitening.whiten(whole, whitening.fit(whole)).collect()}
    assert found[0] == found[5] == pytest.approx(-found[None]) and abs(found[0]) == pytest.approx(1)
    for same in (whole.where("vec_id = 0"), whole.limit(0), whitening.usable(rows.limit(0))):
        assert whitening.whiten(same, whitening.fit(same)).count() == 0
