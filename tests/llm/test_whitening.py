"""Whitened vectors against numpy over all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lambdacart.llm import whitening

SCHEMA = "vec_id long, v array<float>, key string, x int"


def rows():
    rng = np.random.default_rng(4)
    base = rng.normal(size=(150, 6)) @ rng.normal(size=(6, 6))
    vectors = [base[i % 150 if i < 200 else 7].tolist() for i in range(300)]
    return [(i, v, "mine", i) for i, v in enumerate(vectors)]


@pytest.mark.parametrize("count_copies", [True, False])
def test_whitening_equals_numpy(spark, count_copies):
    odd = [(900, None, "a", 1), (901, [1.0] * 5 + [None], "a", 1), (902, [float("nan")] * 6, "a", 1),
           (903, [float("-inf")] + [1.0] * 5, "a", 1), (904, [1.0, 2.0], "a", 1), (905, [], "a", 1)]
    table = spark.createDataFrame(rows() + odd, SCHEMA).repartition(4)
    got = whitening.whiten(table, whitening.quantised(F.col("v")), 4, count_copies).collect()
    assert sorted(r.row.vec_id for r in got) == list(range(300)) and {r.row.key for r in got} == {"mine"}
    x = np.floor(1024 * np.array([v for _, v, *_ in rows()], dtype=np.float32).astype(float)).astype(np.int64) + 100_000
    fit = x if count_copies else np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = np.array([r.whitened for r in sorted(got, key=lambda r: r.row.vec_id)])
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-9)
    assert all(r.n == n and r.deviation == int(np.square(n * x[r.row.vec_id] - sums).sum()) for r in got)
    assert np.allclose(got[0].explained, values[::-1][:4] / values.sum()) and got[0].identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert whitening.whiten(empty, whitening.quantised(F.col("v"))).count() == 0
    same = spark.createDataFrame([(i, [1.0, 2.0], None, None) for i in range(5)], SCHEMA)
    got = whitening.whiten(same, whitening.quantised(F.col("v"))).collect()
    assert len(got) == 5 and all(r.whitened == [] and r.deviation == 0 for r in got)


def test_deviations_beyond_a_long():
    x = np.array([[0], [4_000_000_000]])
    assert whitening._deviations(x, 2, x.sum(axis=0)) == [None, None]
    assert whitening._deviations(x // 4, 2, x.sum(axis=0) // 4) == [10 ** 18, 10 ** 18]
