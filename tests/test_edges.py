"""Values at the edges: missing, late, malformed or more numerous than usual."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.operators.knn import knn_impute
from marketlens.operators.models import fit_forest, fit_forest_classifier, fit_linear, predict_with
from marketlens.plans.cleaning import Dictionaries, cleaned_campaign
from marketlens.session import output_table
from marketlens.sources import tables
from marketlens.sources.delimited import read_delimited, write_delimited
from marketlens.streaming import jobs


def test_nan_is_filled_and_a_column_without_values_is_an_error(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 1.0, float("nan")), (3, 9.0, 7.0)],
                               "k long, a double, b double")
    filled = {r.k: r.b for r in knn_impute(df, "k", ["a", "b"], k=1).collect()}
    assert filled == {1: 5.0, 2: 5.0, 3: 7.0}
    with pytest.raises(ValueError, match="b"):
        knn_impute(df.withColumn("b", F.lit(None).cast("double")), "k", ["a", "b"], k=1)


def test_delimited_text_keeps_every_character(spark, tmp_path):
    texts = ["", None, ' "q" ', "a\tb", "a\nb", "\\", '"', " x ", "n/a", "?"]
    df = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    write_delimited(df, str(tmp_path / "out"))
    read = read_delimited(spark, str(tmp_path / "out"), schema=df.schema)
    assert {r.k: r.t for r in read.collect()} == dict(enumerate(texts))


def test_models_on_many_classes_and_a_known_line(spark):
    df = spark.range(1010).select(F.col("id").cast("double").alias("x"), (F.col("id") % 101)
                                  .cast("double").alias("label"), (F.col("id") * 2.0 + 3).alias("y"))
    classifier = fit_forest_classifier(df, ["x"], "label", seed=1)
    assert classifier.numClasses == 101
    line = fit_linear(df, ["x"], "y")
    assert line.coefficients == pytest.approx([2.0]) and line.intercept == pytest.approx(3.0)
    assert line.formula(spark).first()[0].startswith("y = ")
    scored = predict_with(fit_forest(df, ["x"], "y", seed=1), df, ["x"])
    error, spread = scored.agg(F.avg((F.col("y") - F.col("prediction")) ** 2),
                               F.var_pop("y")).first()
    low, high = scored.agg(F.min("prediction"), F.max("prediction")).first()
    assert error < 0.05 * spread and 3 <= low <= high <= 2021


def test_changes_are_never_too_late(spark, sf001, tmp_path):
    """The newer half of the feed arrives first, then the older half with copies of all changes."""
    changes = tables.campaign_updates(spark, sf001)
    middle = dt.datetime(2025, 2, 14)
    cleaned = cleaned_campaign(spark, sf001)
    dictionaries = Dictionaries.learn(tables.campaign_raw(spark, sf001))
    paths = jobs.StreamPaths(str(tmp_path / "out"), str(tmp_path / "progress"))
    for part in (changes.where(F.col("received_at") >= middle), changes):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "landing"))
        stream = jobs.file_stream(spark, str(tmp_path / "landing"), changes.schema)
        jobs.clean_updates_stream(stream, dictionaries, cleaned, paths).awaitTermination()
    ids = [r[0] for r in spark.read.parquet(paths.table("cleaned")).select("change_id").collect()]
    upserts = changes.where(F.lower(F.trim("op")) == "upsert").select("change_id").distinct()
    assert sorted(ids) == sorted(r[0] for r in upserts.collect())


def test_output_places_differ_by_data_folder_only(spark):
    place = output_table(spark, "/data/a", "job", "table")
    assert place == output_table(spark, "/data/a/", "job", "table")
    assert place != output_table(spark, "/other/a", "job", "table")
