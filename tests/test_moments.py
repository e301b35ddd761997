"""Sums of products: regressions from them, updates by changed rows, and filled gaps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators.moments import Moments, column_means, moments
from marketlens.operators.regression_impute import regression_impute
from marketlens.plans import cleaning
from marketlens.session import output_table
from marketlens.sources.tables import IMPUTE_COLUMNS


def least_squares(x, y):
    """Coefficients, then the intercept."""
    return np.linalg.lstsq(np.column_stack([x, np.ones(len(x))]), y, rcond=None)[0]


def chained(values, rounds):
    """Fill NaN by regressing each column with gaps on all others, row by row."""
    gaps, filled = np.isnan(values), np.where(np.isnan(values), np.nanmean(values, axis=0), values)
    for _ in range(rounds):
        for c in np.flatnonzero(gaps.any(axis=0)):
            others = np.delete(filled, c, axis=1)
            found = least_squares(others[~gaps[:, c]], filled[~gaps[:, c], c])
            filled[gaps[:, c], c] = others[gaps[:, c]] @ found[:-1] + found[-1]
    return filled


def test_sums_give_the_regression_and_can_be_changed(spark, tmp_path):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 3)) * [1, 100, 5] + [2000, 0, 7]
    y = x @ [1.5, -0.2, 3] + rng.normal(size=500)
    df = spark.createDataFrame(np.column_stack([np.arange(500), x, y]).tolist(), "k double, a double, b double, c double, y double")
    columns = ["a", "b", "c", "y"]
    shift = column_means(df, columns)
    part = lambda condition: moments(df.repartition(7).where(condition), columns, shift)
    part("k < 300").save(spark, str(tmp_path / "m"))
    current = Moments.load(spark, str(tmp_path / "m")) - part("k < 50") + part("k >= 300")
    model = current.linear_model(["a", "b", "c"], "y")
    np.testing.assert_allclose([*model.coefficients, model.intercept], least_squares(x[50:], y[50:]), rtol=1e-9)
    with pytest.raises(ValueError):
        current + moments(df, columns, shift + 1)


def test_gaps_filled_in_rounds(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(400, 2))
    values = np.column_stack([base, base @ [[1, 2], [3, -1]] + rng.normal(size=(400, 2)) / 3]) * 50 + 1900
    values[rng.random(values.shape) < [0.1, 0, 0.2, 0.15]] = np.nan
    rows = [(i, *[None if np.isnan(v) and i % 2 else float(v) for v in row]) for i, row in enumerate(values)]
    df = spark.createDataFrame(rows, "k long, a double, b double, c double, d double").repartition(5)
    for rounds in (0, 1, 10):
        found = regression_impute(df, "k", ["a", "b", "c", "d"], rounds).orderBy("k").toPandas()
        np.testing.assert_allclose(found[["a", "b", "c", "d"]], chained(values, rounds), rtol=1e-9)
    assert regression_impute(df.limit(0), "k", ["a", "b"]).isEmpty()
    with pytest.raises(ValueError, match="b"):
        regression_impute(df.withColumn("b", F.lit(None)), "k", ["a", "b"])


def test_gaps_of_the_export(spark, sf001):
    filled = cleaning.impute_by_regression(spark, sf001).orderBy("record_id").toPandas()
    raw = cleaning.tables.campaign_raw(spark, sf001)
    masked = cleaning.masked_numeric(raw, ["record_id"], cleaning.Dictionaries.learn(raw)).orderBy("record_id")
    values = masked.toPandas()[IMPUTE_COLUMNS].to_numpy(dtype=float)
    np.testing.assert_allclose(filled[IMPUTE_COLUMNS], chained(values, 10), rtol=1e-6)
    errors = spark.read.parquet(output_table(spark, sf001, "impute_by_regression", "income_errors")).collect()
    assert {r.method for r in errors} == {"regression", "neighbours"}
    assert all(r.mae < r.baseline_mae for r in errors) and len({r.n_hidden for r in errors}) == 1
