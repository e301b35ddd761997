"""Education models: how well do household and spending columns predict the education index?

Every model reads the cleaned table, predicts ``Edu`` from ``Kidhome, Teenhome,
Income, Mar_st, MntWines, MntMeatProducts`` in that order, and splits records
by a keyed hash (train when the unit hash of ``'<seed>:<record_id>'`` is below
the weight), so training and test sets never depend on partitioning.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.columns import missing_indicators
from marketlens.operators.metrics import regression_metrics
from marketlens.operators.models import (
    feature_array,
    fit_forest,
    fit_forest_classifier,
    fit_linear,
    fit_score_keep_inputs,
    predict_with,
)
from marketlens.operators.profile import missing_counts, null_profile
from marketlens.operators.split import in_train, split_side
from marketlens.plans.cleaning import (
    CLEANED_COLUMNS,
    Dictionaries,
    clean_export,
    cleaned_campaign,
    masked_numeric,
)
from marketlens.session import output_table
from marketlens.sources import tables
from marketlens.sources.tables import INDICATORS, MODEL_FEATURES, MODEL_LABEL

# The splits the project uses: (training weight, seed).
LINEAR_SPLIT = (0.8, 80)
FOREST_SPLIT = (0.7, 80)
SECOND_LINEAR_SPLIT = (0.8, 50)
PROJECT_SPLITS = [LINEAR_SPLIT, FOREST_SPLIT, SECOND_LINEAR_SPLIT]


def _train(df: DataFrame, split: tuple[float, int], key: str = "record_id") -> DataFrame:
    return df.filter(in_train(key, *split))


def _test(df: DataFrame, split: tuple[float, int], key: str = "record_id") -> DataFrame:
    return df.filter(~in_train(key, *split))


def linear_education_model(cleaned: DataFrame, split=LINEAR_SPLIT, key: str = "record_id"):
    """Least squares of Edu on the six features over the split's training rows."""
    return fit_linear(_train(cleaned, split, key), MODEL_FEATURES, MODEL_LABEL)


def assert_complete(df: DataFrame) -> None:
    """The null check before modelling: raise when any cell is null or NaN."""
    missing = missing_counts(df).collect()
    if missing:
        raise ValueError(f"cleaned table has missing cells: {[tuple(r) for r in missing]}")


# ---------------------------------------------------------------------------
# Query functions
# ---------------------------------------------------------------------------


def train_test_split_query(spark: SparkSession, data_dir: str, weight: float = 0.8,
                           seed: int = 80) -> DataFrame:
    """Each record's side of the keyed split (weight, seed)."""
    raw = tables.campaign_raw(spark, data_dir).select("record_id")
    return raw.withColumn("split", split_side("record_id", weight, seed))


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and test counts for each of the project's splits, in one pass."""
    raw = tables.campaign_raw(spark, data_dir).select("record_id")
    sides = F.array(*[
        F.struct(F.lit(float(w)).alias("weight"), F.lit(int(s)).alias("seed"),
                 split_side("record_id", w, s).alias("split"))
        for w, s in PROJECT_SPLITS
    ])
    return (
        raw.select(F.explode(sides).alias("e")).select("e.*")
        .groupBy("weight", "seed", "split").agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"))
    )


def assemble_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-slot feature list and the label of every cleaned record."""
    cleaned = cleaned_campaign(spark, data_dir)
    known = [F.col(c).isNotNull() & ~F.isnan(c) for c in (*MODEL_FEATURES, MODEL_LABEL)]
    features = F.when(reduce(Column.__and__, known), feature_array(MODEL_FEATURES)).otherwise(
        F.raise_error(F.lit("a model feature or label is missing")))
    return cleaned.select("record_id", features.alias("features"), MODEL_LABEL)


def linear_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted coefficient per feature and the intercept."""
    model = linear_education_model(cleaned_campaign(spark, data_dir))
    return model.coefficient_table(spark)


def linear_formula(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted equation as one line of text naming every term."""
    model = linear_education_model(cleaned_campaign(spark, data_dir))
    return model.formula(spark)


def predict_linear_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every cleaned record scored, with its side of the split."""
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    return cleaned.select(
        "record_id", split_side("record_id", *LINEAR_SPLIT).alias("split"), MODEL_LABEL,
        model.prediction().alias("prediction"),
    )


def residuals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out residuals (label minus prediction) of the linear model."""
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    return _test(cleaned, LINEAR_SPLIT).select(
        "record_id", (F.col(MODEL_LABEL) - model.prediction()).alias("residual")
    )


def regression_metrics_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model accuracy on its training rows and on held-out rows."""
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    scored = cleaned.select(split_side("record_id", *LINEAR_SPLIT).alias("subset"), MODEL_LABEL,
                            model.prediction().alias("prediction"))
    return regression_metrics(scored, MODEL_LABEL, len(MODEL_FEATURES), by=["subset"])


def _forest_test_predictions(cleaned: DataFrame, split=FOREST_SPLIT) -> DataFrame:
    model = fit_forest(_train(cleaned, split), MODEL_FEATURES, MODEL_LABEL, seed=split[1])
    return predict_with(model, _test(cleaned, split).select("record_id", *MODEL_FEATURES,
                                                           MODEL_LABEL), MODEL_FEATURES)


def train_and_predict_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out predictions of the linear model (split 0.8/80) and the forest (0.7/80)."""
    cleaned = cleaned_campaign(spark, data_dir)
    assert_complete(cleaned)
    model = linear_education_model(cleaned)
    linear = _test(cleaned, LINEAR_SPLIT).select(
        F.lit("linear").alias("model"), "record_id", MODEL_LABEL,
        model.prediction().alias("prediction"))
    forest = _forest_test_predictions(cleaned).select(
        F.lit("forest").alias("model"), "record_id", MODEL_LABEL, "prediction")
    return linear.unionByName(forest)


def fit_forest_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded forest fitted on the training rows, reported as per-feature importances."""
    cleaned = cleaned_campaign(spark, data_dir)
    model = fit_forest(_train(cleaned, FOREST_SPLIT), MODEL_FEATURES, MODEL_LABEL,
                       seed=FOREST_SPLIT[1])
    importances = model.featureImportances.toArray()
    rows = [(i + 1, name, float(importances[i]), int(model.getNumTrees))
            for i, name in enumerate(MODEL_FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double, "
                                       "n_trees int")


def predict_forest_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for the held-out records of split (0.7, 80)."""
    cleaned = cleaned_campaign(spark, data_dir)
    return _forest_test_predictions(cleaned).select("record_id", MODEL_LABEL, "prediction")


def forest_education_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education index treated as a class: forest classifier on split (0.8, 50)."""
    return classified_education(cleaned_campaign(spark, data_dir))


def classified_education(cleaned: DataFrame, split=SECOND_LINEAR_SPLIT) -> DataFrame:
    """The class that the forest gives to each held-out record."""
    model = fit_forest_classifier(_train(cleaned, split), MODEL_FEATURES, MODEL_LABEL,
                                  seed=split[1])
    test = _test(cleaned, split).select("record_id", *MODEL_FEATURES, MODEL_LABEL)
    return predict_with(model, test, MODEL_FEATURES).select("record_id", MODEL_LABEL,
                                                            "prediction")


def evaluate_education_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the linear (0.8/80) and forest (0.7/80) models.

    The linear model's formula and its held-out residuals are written as tables.
    """
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    residuals = _test(cleaned, LINEAR_SPLIT).select(
        "record_id", (F.col(MODEL_LABEL) - model.prediction()).alias("residual"))
    for name, table in (("formula", model.formula(spark)), ("residuals", residuals)):
        table.write.mode("overwrite").parquet(
            output_table(spark, data_dir, "evaluate_education_models", name))
    linear = _test(cleaned, LINEAR_SPLIT).select(
        F.lit("linear").alias("model"), MODEL_LABEL, model.prediction().alias("prediction"))
    forest = _forest_test_predictions(cleaned).select(
        F.lit("forest").alias("model"), MODEL_LABEL, "prediction")
    metrics = regression_metrics(linear.unionByName(forest), MODEL_LABEL, len(MODEL_FEATURES),
                                 by=["model"])
    n_train = cleaned.select(
        F.sum(in_train("record_id", *LINEAR_SPLIT).cast("bigint")).alias("linear"),
        F.sum(in_train("record_id", *FOREST_SPLIT).cast("bigint")).alias("forest"),
    ).select(F.explode(F.array(
        F.struct(F.lit("linear").alias("model"), F.col("linear").alias("n_train")),
        F.struct(F.lit("forest").alias("model"), F.col("forest").alias("n_train")),
    )).alias("e")).select("e.*")
    return metrics.join(n_train, "model").select(
        "model", F.col("n_train").cast("bigint"), F.col("n").alias("n_test"), "mae", "mse",
        "rmse", "rmse_floor", "r2", "adjusted_r2")


def shared_split_predictions(cleaned: DataFrame, split=LINEAR_SPLIT) -> DataFrame:
    """Held-out records with their label and the predictions ``linear`` and ``forest``."""
    model = linear_education_model(cleaned, split)
    forest = fit_forest(_train(cleaned, split), MODEL_FEATURES, MODEL_LABEL, seed=split[1])
    test = _test(cleaned, split).select("record_id", *MODEL_FEATURES, MODEL_LABEL)
    return predict_with(forest, test, MODEL_FEATURES, output="forest").select(
        "record_id", MODEL_LABEL, model.prediction().alias("linear"), "forest")


def compare_models_shared_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model and forest on one shared split (0.8, 80), so metrics are comparable."""
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    linear = _test(cleaned, LINEAR_SPLIT).select(
        F.lit("linear").alias("model"), MODEL_LABEL, model.prediction().alias("prediction"))
    forest = _forest_test_predictions(cleaned, LINEAR_SPLIT).select(
        F.lit("forest").alias("model"), MODEL_LABEL, "prediction")
    metrics = regression_metrics(linear.unionByName(forest), MODEL_LABEL, len(MODEL_FEATURES),
                                 by=["model"])
    return metrics.select("model", F.col("n").alias("n_test"), "mae", "mse", "rmse",
                          "rmse_floor", "r2", "adjusted_r2")


def forest_vs_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the forest beat always answering the training mean on held-out rows?"""
    cleaned = cleaned_campaign(spark, data_dir)
    train_mean = _train(cleaned, FOREST_SPLIT).agg(F.avg(MODEL_LABEL)).collect()[0][0]
    scored = _forest_test_predictions(cleaned)
    e_forest = F.col(MODEL_LABEL) - F.col("prediction")
    e_base = F.col(MODEL_LABEL) - F.lit(train_mean)
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        F.sqrt(F.avg(e_base * e_base)).alias("baseline_rmse"),
        F.sqrt(F.avg(e_forest * e_forest)).alias("forest_rmse"),
    ).withColumn("beats", F.col("forest_rmse") < F.col("baseline_rmse"))


def score_holdout_keep_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assembly and least squares fitted together; held-out rows keep every cleaned column."""
    cleaned = cleaned_campaign(spark, data_dir)
    scored = fit_score_keep_inputs(_train(cleaned, LINEAR_SPLIT), _test(cleaned, LINEAR_SPLIT),
                                   MODEL_FEATURES, MODEL_LABEL)
    return scored.select(*CLEANED_COLUMNS, "features", "prediction")


def score_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prospects scored with the linear model; unseen marital labels or null features give null."""
    raw = tables.campaign_raw(spark, data_dir)
    dictionaries = Dictionaries.learn(raw)
    cleaned = cleaned_campaign(spark, data_dir)
    model = linear_education_model(cleaned)
    return prospect_scores(tables.prospects(spark, data_dir), dictionaries, model)


def prospect_scores(prospects: DataFrame, dictionaries: Dictionaries, model) -> DataFrame:
    """Apply the marital-status dictionary and the linear model to prospect rows."""
    from marketlens.operators.categories import apply_dictionary

    indexed = apply_dictionary(prospects, dictionaries.table, {"Marital_Status": "Mar_st"})
    return indexed.select("prospect_id", model.prediction().alias("prediction"))


def clean_and_score_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: raw export to written cleaned table, then two seeded linear fits and their RMSE.

    The cleaned table is written (replacing earlier output), read back with its
    written schema, null-checked, then modelled on splits (0.8, 80) and (0.8, 50).
    """
    raw = tables.campaign_raw(spark, data_dir)
    place = lambda table: output_table(spark, data_dir, "clean_and_score_education", table)
    result = clean_export(raw, place("cleaned"), profile_path=place("raw_null_profile"))
    cleaned = result.cleaned
    profile = null_profile(cleaned).collect()[0].asDict()
    if any(profile.values()):
        raise ValueError(f"reloaded cleaned table holds nulls: {profile}")
    runs = []
    for run, split in (("seed80", LINEAR_SPLIT), ("seed50", SECOND_LINEAR_SPLIT)):
        model = linear_education_model(cleaned, split)
        flagged = cleaned.select(in_train("record_id", *split).alias("__train"), MODEL_LABEL,
                                 model.prediction().alias("prediction"))
        e = F.col(MODEL_LABEL) - F.col("prediction")
        runs.append(flagged.agg(
            F.lit(run).alias("run"),
            F.sum(F.col("__train").cast("bigint")).alias("n_train"),
            F.sum((~F.col("__train")).cast("bigint")).alias("n_test"),
            F.sqrt(F.avg(F.when(~F.col("__train"), e * e))).alias("rmse"),
        ))
    out = runs[0].unionByName(runs[1])
    return out.select("run", "n_train", "n_test", "rmse",
                      F.floor("rmse").cast("double").alias("rmse_floor"))


def missing_cells_after_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and NaN counts per column of the cleaned table; no rows when cleaning is complete."""
    return missing_counts(cleaned_campaign(spark, data_dir))


def describe_cleaned_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position, name and type of each cleaned column, as handed to the modelling jobs."""
    from marketlens.operators.profile import describe_schema

    # Filling the gaps changes neither names nor types, so the table before it will do.
    raw = tables.campaign_raw(spark, data_dir)
    masked = masked_numeric(raw, ["record_id"], Dictionaries.learn(raw))
    return describe_schema(missing_indicators(masked, INDICATORS).select(*CLEANED_COLUMNS))
