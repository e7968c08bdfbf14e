"""Whitening of small made-up vectors, against NumPy."""

import numpy as np
import pytest

from ohmflow.llm import whitening

SCHEMA = "vec_id long, x array<long>, n string, whitened string"


def made_up_vectors():
    """A third of the rows share one vector."""
    x = np.random.default_rng(3).normal(size=(300, 8)) @ np.diag([9, 7, 5, 4, 3, 2, 2, 1]) * 20
    x[::3] = x[0]
    return np.floor(x).astype(int) + 1_000_000


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitened_vectors_match_numpy(spark, weigh_copies):
    x = made_up_vectors()
    df = spark.createDataFrame([(i, v.tolist(), "a", "b") for i, v in enumerate(x)], SCHEMA)
    rows = {r["vec_id"]: r for r in whitening.whiten(df, components=5, weigh_copies=weigh_copies).collect()}
    fit = x if weigh_copies else np.unique(x, axis=0)
    off = x - fit.mean(0)
    variance, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (off @ axes / np.sqrt(variance))[:, ::-1][:, :5]
    got = np.array([rows[i]["whitened"] for i in range(len(x))])
    assert np.allclose(got * np.sign(got[1] * expected[1]), expected)
    assert np.allclose(rows[0]["explained"], variance[::-1][:5] / variance.sum()) and 0 <= rows[0]["identity_error"] < 1e-9
    sums = [int(s) for s in fit.sum(0)]
    assert all(rows[i]["deviation"] == sum((len(fit) * int(c) - s) ** 2 for c, s in zip(x[i], sums)) for i in range(len(x)))
    assert {r["n"] for r in rows.values()} == {len(fit)}


def test_components_without_variance_are_null(spark):
    df = spark.createDataFrame([(1, [5, 5]), (2, [5, 7]), (2, [5, 7]), (None, [5, 5])], "vec_id long, x array<long>")
    rows = whitening.whiten(df).collect()
    assert len(rows) == 4 and all(abs(abs(r["whitened"][0]) - 1) < 1e-12 and r["whitened"][1] is None for r in rows)
    alone = whitening.whiten(df.limit(1)).first()
    assert (alone["deviation"], alone["whitened"], alone["identity_error"]) == (0, [None, None], None)


def test_incomplete_vectors_are_left_out(spark):
    nan, inf = float("nan"), float("inf")
    df = spark.createDataFrame([(1, None), (2, []), (3, [1.0, None]), (4, [nan, 1.0]), (5, [-inf, 1.0]), (6, [0.0, 0.0])], "vec_id long, v array<double>")
    assert [r["vec_id"] for r in whitening.complete(df, "v").collect()] == [6]


def test_an_empty_table(spark):
    empty = whitening.whiten(spark.createDataFrame([], SCHEMA))
    some = whitening.whiten(spark.createDataFrame([(1, [1, 2], "", "")], SCHEMA))
    assert empty.count() == 0 and empty.dtypes == some.dtypes
