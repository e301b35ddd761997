"""Regression and classification models of a label on named feature columns.

Fitting uses Spark ML: least squares aggregates the normal equations on the
executors and solves the small system on the driver; forests grow trees from
distributed split histograms. Scoring a linear model is a plain column
expression (intercept plus coefficients times features), so it stays in
whole-stage code generation and needs no vector column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import fixed_two_decimals

# Forest settings used by every education forest: 20 trees of depth at most 5.
FOREST_TREES = 20
FOREST_DEPTH = 5


def assemble_features(df: DataFrame, cols: list[str], output: str = "features",
                      handle_invalid: str = "error") -> DataFrame:
    """Concatenate columns, in order, into one vector; null or NaN is an error by default."""
    return VectorAssembler(inputCols=cols, outputCol=output,
                           handleInvalid=handle_invalid).transform(df)


def feature_array(cols: list[str]) -> F.Column:
    """The feature columns as a list of doubles, in order."""
    return F.array(*[F.col(c).cast("double") for c in cols])


@dataclass
class LinearModel:
    """A fitted least-squares model: coefficients by feature, and the intercept."""

    features: list[str]
    label: str
    coefficients: list[float]
    intercept: float

    def prediction(self) -> F.Column:
        """``intercept + sum(coefficient * feature)`` as a column expression; null if any feature is."""
        expr = F.lit(self.intercept)
        for name, coef in zip(self.features, self.coefficients):
            expr = expr + F.lit(coef) * F.col(name).cast("double")
        return expr

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        """``(position, term, coefficient)``: features 1..p in order, then the intercept."""
        rows = [(i + 1, n, float(c)) for i, (n, c) in
                enumerate(zip(self.features, self.coefficients))]
        rows.append((len(self.features) + 1, "intercept", float(self.intercept)))
        return spark.createDataFrame(rows, "position int, term string, coefficient double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the coefficients and the label's name, in place of an earlier model."""
        table = self.coefficient_table(spark).withColumn("label", F.lit(self.label))
        table.write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        *terms, last = spark.read.parquet(path).orderBy("position").collect()
        return cls([t.term for t in terms], last.label, [t.coefficient for t in terms],
                   last.coefficient)

    def formula(self, spark: SparkSession) -> DataFrame:
        """One row: ``'<label> = c1*f1 + ... + cp*fp + b'``, numbers to two decimals, halves to even."""
        terms = self.coefficient_table(spark)
        text = F.when(F.col("term") == F.lit("intercept"), fixed_two_decimals(F.col("coefficient")))
        text = text.otherwise(F.concat(fixed_two_decimals(F.col("coefficient")), F.lit("*"),
                                       F.col("term")))
        ordered = F.array_sort(F.collect_list(F.struct(F.col("position"), text.alias("t"))))
        return terms.agg(
            F.concat(F.lit(f"{self.label} = "),
                     F.array_join(F.transform(ordered, lambda s: s["t"]), " + ")).alias("formula")
        )


def fit_linear(train: DataFrame, features: list[str], label: str,
               penalty: float = 0.0) -> LinearModel:
    """Least squares with an intercept; ``penalty`` shrinks the coefficients of scaled features."""
    assembled = assemble_features(train.select(*features, label), features, "__features")
    model = LinearRegression(featuresCol="__features", labelCol=label, regParam=penalty,
                             elasticNetParam=0.0, fitIntercept=True, solver="normal").fit(assembled)
    return LinearModel(list(features), label, [float(c) for c in model.coefficients],
                       float(model.intercept))


def model_pipeline(features: list[str], estimator) -> Pipeline:
    """Feature assembly and an estimator fitted together, as one pipeline."""
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), estimator])


def fit_score_keep_inputs(train: DataFrame, test: DataFrame, features: list[str],
                          label: str) -> DataFrame:
    """Fit assembly plus least squares on ``train``, score ``test`` keeping all its columns.

    Adds ``features`` (a list of doubles) and ``prediction``.
    """
    estimator = LinearRegression(featuresCol="features", labelCol=label, regParam=0.0,
                                 solver="normal")
    fitted: PipelineModel = model_pipeline(features, estimator).fit(train)
    scored = fitted.transform(test)
    return scored.withColumn("features", vector_to_array("features"))


def fit_forest(train: DataFrame, features: list[str], label: str, seed: int):
    """Random-forest regression (variance splits, bootstrap samples), seeded."""
    assembled = assemble_features(train.select(*features, label), features, "__features")
    return RandomForestRegressor(featuresCol="__features", labelCol=label, numTrees=FOREST_TREES,
                                 maxDepth=FOREST_DEPTH, seed=seed).fit(assembled)


def fit_forest_classifier(train: DataFrame, features: list[str], label: str, seed: int):
    """Random-forest classification (Gini splits), seeded; the label holds class indices."""
    # Declared classes spare Spark a guess, which it refuses above 100.
    n_classes = int(train.agg(F.max(label)).first()[0]) + 1
    train = train.withMetadata(label, {"ml_attr": {"type": "nominal", "num_vals": n_classes}})
    assembled = assemble_features(train.select(*features, label), features, "__features")
    return RandomForestClassifier(featuresCol="__features", labelCol=label,
                                  numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH, impurity="gini",
                                  seed=seed).fit(assembled)


def predict_with(model, df: DataFrame, features: list[str],
                 output: str = "prediction") -> DataFrame:
    """Score rows with a fitted Spark ML model on the named features, keeping the input columns."""
    assembled = assemble_features(df, features, "__features")
    model = model.copy().setFeaturesCol("__features").setPredictionCol(output)
    scored = model.transform(assembled)
    extra = [c for c in scored.columns if c not in df.columns and c != output]
    return scored.drop(*extra)
