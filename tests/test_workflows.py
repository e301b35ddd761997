"""Whole jobs against the same calculation in NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators.models import fit_linear, fit_score_keep_inputs
from marketlens.operators.split import in_train
from marketlens.plans import cleaning, modelling
from marketlens.sources.tables import IMPUTE_COLUMNS, MODEL_FEATURES, MODEL_LABEL


def with_ones(rows):
    return np.column_stack([rows[MODEL_FEATURES].to_numpy(float), np.ones(len(rows))])


def least_squares(rows):
    return np.linalg.lstsq(with_ones(rows), rows[MODEL_LABEL].to_numpy(float), rcond=None)[0]


def principal_scores(scaled, k=3):
    """Scores and variance shares of the first components, each signed by its largest loading."""
    values, vectors = np.linalg.eigh(np.cov(scaled.T))
    vectors = vectors[:, ::-1][:, :k]
    vectors *= np.sign(vectors[np.abs(vectors).round(9).argmax(axis=0), range(k)])
    return scaled @ vectors, (values[::-1] / values.sum())[:k]


@pytest.fixture(scope="module")
def cleaned(spark, sf001):
    """The cleaned export with the side of each split."""
    table = cleaning.clean_campaign_export(spark, sf001)
    sides = {f"train{seed}": in_train("record_id", 0.8, seed) for seed in (80, 50)}
    return table.withColumns(sides).toPandas()


def test_formula_names_every_term(spark):
    df = spark.range(20).selectExpr("double(id) x", "double(id * id % 7) z", "2 * id - 0.5 * (id * id % 7) + 3 y")
    assert fit_linear(df, ["x", "z"], "y").formula(spark).first()[0] == "y = 2.00*x + -0.50*z + 3.00"


def test_scored_rows_keep_their_inputs(spark):
    df = spark.range(40).selectExpr("id", "double(id) x", "double(id % 5) y", "string(id) note")
    scored = fit_score_keep_inputs(df.where("id < 30"), df.where("id >= 30"), ["x"], "y").orderBy("id").toPandas()
    x = np.arange(40.0)
    slope, intercept = np.polyfit(x[:30], x[:30] % 5, 1)
    np.testing.assert_allclose(scored.prediction, slope * x[30:] + intercept)
    assert list(scored.columns) == ["id", "x", "y", "note", "features", "prediction"]
    assert scored.note.tolist() == [str(i) for i in range(30, 40)]


def test_held_out_predictions(spark, sf001, cleaned):
    found = modelling.train_and_predict_education(spark, sf001).toPandas()
    linear = found[found.model == "linear"].set_index("record_id").sort_index()
    test = cleaned[~cleaned.train80].set_index("record_id").sort_index()
    assert linear.index.equals(test.index)
    np.testing.assert_allclose(linear.prediction, with_ones(test) @ least_squares(cleaned[cleaned.train80]), rtol=1e-8)
    forest = found[found.model == "forest"]
    error = lambda prediction: ((forest[MODEL_LABEL] - prediction) ** 2).mean()
    assert error(forest.prediction) < error(cleaned[MODEL_LABEL].mean())


def test_both_errors_of_the_flagship(spark, sf001, cleaned):
    found = {r.run: r for r in modelling.clean_and_score_education(spark, sf001).collect()}
    for seed in (80, 50):
        train, test = cleaned[cleaned[f"train{seed}"]], cleaned[~cleaned[f"train{seed}"]]
        error = test[MODEL_LABEL] - with_ones(test) @ least_squares(train)
        row = found[f"seed{seed}"]
        assert (row.n_train, row.n_test) == (len(train), len(test))
        assert row.rmse == pytest.approx(np.sqrt((error ** 2).mean()), rel=1e-9)
        assert row.rmse_floor == np.floor(row.rmse)


def test_models_on_one_split(spark, sf001, cleaned):
    found = {r.model: r for r in modelling.compare_models_shared_split(spark, sf001).collect()}
    train, test = cleaned[cleaned.train80], cleaned[~cleaned.train80]
    error = test[MODEL_LABEL] - with_ones(test) @ least_squares(train)
    assert found["linear"].mae == pytest.approx(error.abs().mean())
    assert found["linear"].r2 == pytest.approx(1 - (error ** 2).mean() / test[MODEL_LABEL].var(ddof=0))
    assert found["forest"].n_test == len(test) and found["forest"].rmse < test[MODEL_LABEL].std() * 1.1


def test_neighbours_restore_hidden_incomes(spark, sf001):
    rows = cleaning.with_hidden_incomes(spark, sf001).orderBy("record_id").toPandas()
    values, truth = rows[IMPUTE_COLUMNS].to_numpy(float), rows["__true_income"].to_numpy(float)
    income = values[:, IMPUTE_COLUMNS.index("Income")]
    errors = []
    for at in np.flatnonzero(~np.isnan(truth)):
        difference = values - values[at]
        shared = (~np.isnan(difference)).sum(axis=1)
        distance = np.where(np.isnan(income), np.inf, np.nansum(difference ** 2, axis=1) / shared)
        errors.append(income[np.argsort(distance, kind="stable")[:10]].mean() - truth[at])
    row = cleaning.knn_imputation_holdout_error(spark, sf001).first()
    assert row.n_hidden == len(errors) and row.mae < row.baseline_mae
    assert row.mae == pytest.approx(np.abs(errors).mean()) and row.rmse == pytest.approx(np.sqrt(np.square(errors).mean()))
