"""Whitening against the eigenvectors of the covariance; all vectors are made up."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tillwave.llm import whitening

ROWS = "vec_id long, embedding array<float>, row string"


def _vectors(rows: int, size: int, seed: int = 5) -> np.ndarray:
    random = np.random.default_rng(seed)
    return (random.normal(size=(rows, size)) @ np.diag(np.linspace(2, 0.1, size)) / 3 + 0.2).astype(np.float32)


def test_components_equal_those_of_the_covariance(spark):
    vectors = _vectors(700, 12)
    # A third of the rows are copies of one vector.
    vectors[:230] = vectors[0]
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1e30] * 12, [1.0] * 5]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(vectors)] + [(1000 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, ROWS).repartition(5)
    model = whitening.fit(frame.select("embedding"))
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, :-9:-1] / np.sqrt(values[:-9:-1])
    found = {r["vec_id"]: r for r in whitening.whiten(frame, "embedding", model)
             .select("row.vec_id", "deviation", "whitened").collect()}
    assert found.keys() == set(range(700))
    got = np.array([found[i]["whitened"] for i in range(700)])
    assert np.abs(got * np.sign((got * want).sum(axis=0)) - want).max() < 1e-9
    assert [found[i]["deviation"] for i in range(700)] == ((700 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert model.identity_error < 1e-10 and np.allclose(model.variances / model.total_variance, values[:-9:-1] / values.sum())


def test_dependent_dimensions_have_no_component_of_their_own(spark):
    base = _vectors(300, 3)
    vectors = np.hstack([base, base, np.ones((300, 2), np.float32)])
    frame = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], ROWS)
    model = whitening.fit(frame.select("embedding"))
    assert model.components.shape == (8, 3) and model.identity_error < 1e-6


def test_tables_without_spread_or_rows(spark, scratch):
    frame = spark.createDataFrame([(i, [0.5, 0.25], None) for i in range(9)], ROWS)
    assert len(whitening.fit(frame.select("embedding")).variances) == 0
    assert whitening.fit(frame.select("embedding").limit(0)) is None
    for name, rows in {"equal": frame, "empty": frame.limit(0), "null": frame.withColumn(
            "embedding", F.lit(None).cast("array<float>"))}.items():
        rows.write.parquet(f"{scratch}/{name}/embeddings.parquet")
        assert whitening.whitened_embeddings(spark, f"{scratch}/{name}").isEmpty()


def test_deviations_beyond_fast_sums_stay_exact():
    model = whitening.Whitening(10 ** 6, np.array([10 ** 11, 10 ** 11]), np.eye(2), np.ones(2), 2.0)
    x = np.array([[100_000 + 2500, 100_000], [100_000 + 4000, 100_000]])
    assert whitening._deviations(x, model) == [(2500 * 10 ** 6) ** 2, None]
