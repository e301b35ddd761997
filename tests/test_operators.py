"""Small hand-checked cases for the operators with non-obvious semantics."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import fixed_two_decimals, unit_hash
from marketlens.operators.categories import build_dictionary, index_categories, one_hot_array
from marketlens.operators.columns import mask_ranges
from marketlens.operators.knn import TileSizes, knn_impute, nearest_donors


def test_mask_ranges_keeps_values_outside_and_nulls(spark):
    df = spark.createDataFrame([(-1,), (0,), (10000,), (10001,), (None,)], "v int")
    out = [r.v for r in mask_ranges(df, {"v": (0, 10000)}).collect()]
    assert out == [-1, None, None, 10001, None]


def test_index_and_one_hot_break_ties_by_label(spark):
    df = spark.createDataFrame([(x,) for x in "bacbadb"], "x string")
    indexed, dictionary = index_categories(df, {"x": "ix"})
    mapping = {r.x: r.ix for r in indexed.select("x", "ix").distinct().collect()}
    assert mapping == {"b": 0, "a": 1, "c": 2, "d": 3}
    hot = indexed.withColumn("v", one_hot_array("ix", 4)).select("x", "v").distinct().collect()
    assert {r.x: r.v for r in hot} == {
        "b": [1.0, 0.0, 0.0], "a": [0.0, 1.0, 0.0], "c": [0.0, 0.0, 1.0], "d": [0.0, 0.0, 0.0]}


def test_labels_compare_exactly(spark):
    # Made-up labels: case and surrounding spaces make different labels.
    df = spark.createDataFrame([("Master",), ("master ",), ("Master",)], "x string")
    d = {r.label: r.label_index for r in build_dictionary(df, ["x"]).collect()}
    assert d == {"Master": 0, "master ": 1}


def test_null_label_is_an_error(spark):
    df = spark.createDataFrame([("a",), (None,)], "x string")
    with pytest.raises(ValueError):
        build_dictionary(df, ["x"])


def test_keyed_split_hash_values(spark):
    df = spark.range(0, 1000).withColumnRenamed("id", "key")
    h = [round(r.h * 4294967296) for r in
         df.filter(F.col("key") < 5).orderBy("key").select(unit_hash(80, "key").alias("h")).collect()]
    assert h == [2408532768, 3600332905, 3586027301, 3253220460, 3649399252]
    assert df.filter(unit_hash(80, "key") < 0.8).count() == 788


GOLDEN = [(1, 1.0, 10.0, 100.0), (2, 2.0, None, 110.0), (3, 3.0, 30.0, None),
          (4, 4.0, 40.0, 130.0), (5, 9.0, 90.0, 200.0), (6, None, None, None)]


@pytest.mark.parametrize("k,b2,c3", [(1, 30.0, 110.0), (2, 20.0, 120.0), (10, 42.5, 135.0)])
def test_knn_impute_golden(spark, k, b2, c3):
    df = spark.createDataFrame(GOLDEN, "key bigint, a double, b double, c double")
    out = {r.key: r for r in knn_impute(df, "key", ["a", "b", "c"], k=k).collect()}
    assert out[2].b == b2 and out[3].c == c3
    assert (out[6].a, out[6].b, out[6].c) == (3.8, 42.5, 135.0)
    assert out[1].a == 1.0 and out[4].c == 130.0


def brute_force_impute(rows, k, p):
    """Plain-Python partial-distance KNN imputation, for comparison."""
    keys = [r[0] for r in rows]
    vals = np.array([[np.nan if v is None else v for v in r[1:]] for r in rows], dtype=float)
    n, m = vals.shape
    out = vals.copy()
    means = np.nanmean(vals, axis=0)
    for i in range(n):
        for t in range(m):
            if not np.isnan(vals[i, t]):
                continue
            cands = []
            for j in range(n):
                if np.isnan(vals[j, t]):
                    continue
                s, c = 0.0, 0
                for col in range(m):
                    if not np.isnan(vals[i, col]) and not np.isnan(vals[j, col]):
                        d = vals[i, col] - vals[j, col]
                        s += d * d
                        c += 1
                if c:
                    cands.append((math.sqrt(p / c * s), keys[j], vals[j, t]))
            cands.sort()
            out[i, t] = np.mean([v for _, _, v in cands[:k]]) if cands else means[t]
    return {keys[i]: out[i] for i in range(n)}


def test_knn_matches_brute_force_and_ignores_tiling(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(300):
        vals = [float(v) for v in rng.integers(0, 6, size=4)]
        for j in range(4):
            if rng.random() < 0.12:
                vals[j] = None
        rows.append((i * 3 + 1, *vals))
    rows.append((10_000, None, None, None, None))  # nothing present: column means
    rows.append((10_001, *rows[5][1:]))  # a repeated record: ties broken by key
    df = spark.createDataFrame(rows, "key bigint, a double, b double, c double, d double")
    expected = brute_force_impute(rows, 5, 4)
    for tiles in (TileSizes(), TileSizes(37, 53), TileSizes(37, 53, one_step_donors=0)):
        got = {r.key: [r.a, r.b, r.c, r.d] for r in
               knn_impute(df, "key", ["a", "b", "c", "d"], k=5, tiles=tiles).collect()}
        for key, vals in expected.items():
            np.testing.assert_allclose(got[key], vals, rtol=1e-12, err_msg=str(key))


def test_nearest_donors_ranks_ties_by_key(spark):
    # Donors 20 and 10 are at the same distance from receiver 1.
    df = spark.createDataFrame([(1, 0.0, None), (20, 1.0, 5.0), (10, -1.0, 7.0), (30, 3.0, 1.0)],
                               "key bigint, x double, y double")
    got = nearest_donors(df.filter("y is null"), df, "key", ["x", "y"], ["y"], k=2).orderBy("rank")
    assert [(r.d_key, r.rank, r.distance) for r in got.collect()] == [
        (10, 1, math.sqrt(2.0)), (20, 2, math.sqrt(2.0))]


def test_formula_text(spark):
    df = spark.createDataFrame([(0.125,), (-0.004,), (2.5,), (-1.005,)], "v double")
    got = [r.t for r in df.select(fixed_two_decimals(F.col("v")).alias("t")).collect()]
    assert got == ["0.12", "0.00", "2.50", "-1.00"]
