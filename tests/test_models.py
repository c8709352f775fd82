"""The stored logistic model and the measure of its ranking, against NumPy and plain Python."""

import math
import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpiforge.operators.stats import apply_logistic, fit_logistic, ranking_quality


@pytest.fixture(scope="module")
def people(spark):
    draw = np.random.default_rng(4)
    x = np.column_stack([draw.normal(5, 2, 500), draw.integers(0, 2, 500), np.full(500, 3.0)])
    y = draw.random(500) < 1 / (1 + np.exp(-(x[:, 0] - 5 - x[:, 1])))
    return spark.createDataFrame([(*map(float, r), bool(t)) for r, t in zip(x, y)],
                                 "size double, flag double, same double, left boolean").cache()


def test_stored_model_scores_rows(spark, people, tmp_path):
    fit_logistic(people, ["size", "flag", "same"], F.col("left")).write.parquet(f"{tmp_path}/model")
    scored = apply_logistic(people, spark.read.parquet(f"{tmp_path}/model")).toPandas()
    x = people.toPandas()[["size", "flag", "same"]].to_numpy()
    z = np.where(x.std(0) > 0, (x - x.mean(0)) / np.where(x.std(0) > 0, x.std(0), 1), 0)
    ones, w, y = np.column_stack([np.ones(len(z)), z]), np.zeros(4), scored.left.to_numpy(float)
    for _ in range(50):  # Newton's method on the same penalised loss
        p = 1 / (1 + np.exp(-ones @ w))
        penalty = np.diag([0.0, 1, 1, 1])
        w -= np.linalg.solve(ones.T @ (ones * (p * (1 - p))[:, None]) + penalty, ones.T @ (p - y) + penalty @ w)
    assert np.allclose(scored.probability, 1 / (1 + np.exp(-ones @ w)), atol=1e-6)
    assert scored.probability.mean() == pytest.approx(y.mean(), abs=1e-7)
    parts = z * w[1:]
    names = ["size", "flag", "same"]
    assert [max(sorted(zip(names, row)), key=lambda c: c[1])[0] for row in parts.tolist()] == scored.top_feature.tolist()


def test_ranking_quality_counts_pairs(spark):
    draw = random.Random(1)
    rows = [(g, draw.randint(0, 8) / 8, int(draw.random() < 0.4)) for g in (1, 1, 1, 2, 5) for _ in range(30)]
    rows += [(3, 0.5, 1), (3, 0.5, 1), (4, 0.1, 0)]
    table = spark.createDataFrame(rows, "g int, p double, y int")
    expected = {}
    for g in {r[0] for r in rows}:
        pairs = [(a > b) + (a == b) / 2 for a, b in product(*([r[1] for r in rows if r[0] == g and r[2] == y] for y in (1, 0)))]
        expected[g] = sum(pairs) / len(pairs) if pairs else None
    for bucket in (None, 7):
        found = {r.g: r.auc for r in ranking_quality(table, "p", "y", "g", rows_per_bucket=bucket).collect()}
        assert found.keys() == expected.keys()
        assert all(found[g] == a if a is None else math.isclose(found[g], a) for g, a in expected.items())
