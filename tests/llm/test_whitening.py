"""Whitening against a direct eigendecomposition, with repeated variances, missing rank and unusable vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from shoplens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, whitened string, length int"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "y", 1) for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_components_equal_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 1] + 50).astype(np.float32).tolist()
    vectors += [vectors[0]] * 20 + [None, [], [1.0] * 5 + [None], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    got = whitening.whitened_in_steps(table(spark, vectors), components=4).toPandas()
    x = np.floor(np.array(vectors[:320], dtype=np.float64) * 64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    expected = centred @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = got.pivot(index="vec_id", columns="component", values="whitened").sort_index()
    assert list(found.index) == list(range(320)) and list(found.columns) == [1, 2, 3, 4]
    assert np.abs(found.to_numpy() * np.sign((found.to_numpy() * expected).sum(axis=0)) - expected).max() < 1e-9
    n, sums = len(x), x.astype(int).sum(axis=0)
    exact = {i: sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for i, row in enumerate(x)}
    assert dict(zip(got.vec_id, got.deviation)) == exact and set(got.n) == {n}
    shares = got.drop_duplicates("component").sort_values("component").explained
    assert shares.to_numpy() == pytest.approx(values[:-5:-1] / values.sum(), rel=1e-9)
    assert got.identity_error.max() < 1e-9


def test_repeated_variances_and_missing_rank(spark):
    corners = [[a, b, c, a + b] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]  # two equal variances, rank 3
    blocks = whitening.packed_vectors(table(spark, corners).select("vec_id", "embedding"))
    fitted = whitening.fit_whitening(blocks)
    assert fitted.deviations == pytest.approx([np.sqrt(3), 1, 1])
    assert whitening.identity_error(blocks, fitted) < 1e-12
    rows = whitening.whitened(blocks, fitted).collect()
    assert sorted(r.id for r in rows) == list(range(8)) and all(len(r.whitened) == 3 for r in rows)


def test_without_variance_or_vectors_there_is_nothing(spark):
    same = table(spark, [[1.0, 2.0]] * 3)
    assert whitening.whitened_in_steps(same).count() == 0
    assert whitening.whitened_in_steps(same.filter("vec_id < 0")).count() == 0
    assert whitening.whitened_in_steps(same.withColumn("embedding", F.lit(None).cast("array<float>"))).count() == 0
