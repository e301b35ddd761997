"""Importance of features, against shuffling with NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.importance import linear_importance, permutation_importance
from marketlens.operators.models import LinearModel


@pytest.fixture(scope="module")
def table():
    rng = np.random.default_rng(5)
    a = rng.normal(100, 3, 4000)
    table = pd.DataFrame({"key": np.arange(4000), "a": a, "b": a / 3 + rng.normal(size=4000), "unused": rng.normal(size=4000)})
    return table.assign(y=2 * table.a - table.b + rng.normal(size=4000))


MODEL = LinearModel(["a", "b", "unused"], "y", [1.7, -0.5, 0.0], 10.0)


def test_linear_importance_is_the_mean_over_all_shuffles(spark, table):
    found = {r.feature: r.importance for r in linear_importance(MODEL, spark.createDataFrame(table)).collect()}
    before = table.y - 10 - 1.7 * table.a + 0.5 * table.b
    for name, coefficient in (("a", 1.7), ("b", -0.5)):
        x = table[name].to_numpy()
        every = [np.mean((before + coefficient * (x - np.roll(x, s))) ** 2) for s in range(len(x))]
        assert found[name] == pytest.approx(np.mean(every) - np.mean(before ** 2))
    assert found["unused"] == 0


def test_permutation_importance_comes_near_the_mean(spark, table):
    rows = spark.createDataFrame(table).repartition(3)
    exact = {r.feature: r.importance for r in linear_importance(MODEL, rows).collect()}
    found = {r.feature: r.importance for r in permutation_importance(
        MODEL.predict, rows, "key", MODEL.features, "y", times=10).collect()}
    assert found["unused"] == 0
    assert found == pytest.approx(exact, rel=0.05)


def test_few_rows(spark, table):
    df = spark.createDataFrame(table)
    assert [r.importance for r in linear_importance(MODEL, df.limit(0)).collect()] == [None] * 3
    for n, features in ((0, []), (1, MODEL.features)):
        found = permutation_importance(MODEL.predict, df.limit(n), "key", MODEL.features, "y").collect()
        assert sorted((r.feature, r.importance) for r in found) == [(f, 0) for f in sorted(features)]
