"""Learned ranges, and intervals of metrics from resamples."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from marketlens.operators.learned_ranges import count_outside, learned_ranges, merge_sketches, sketch_columns
from marketlens.sources import tables


def test_ranges_learned_in_parts(spark):
    values = np.random.default_rng(3).lognormal(size=60_000)
    df = spark.createDataFrame(pd.DataFrame({"a": values, "k": np.arange(60_000)})).selectExpr(
        "k", "if(k % 50 = 0, double('nan'), a) a", "cast(null as int) b").cache()
    halves = [sketch_columns(df.where(c), ["a", "b"]) for c in ("k < 20000", "k >= 20000")]
    ranges = learned_ranges(merge_sketches(*halves))
    found = {r.column_name: r for r in count_outside(df.where("k < 30000"), ranges).collect()}
    present = values[np.arange(60_000) % 50 > 0]
    a = found["a"]
    for bound, share in ((a.lower, 0.001), (a.upper, 0.999)):
        assert bound in present
        assert (present < bound).mean() <= share + 0.0005 and (present <= bound).mean() >= share - 0.0005
    first = values[:30_000][np.arange(30_000) % 50 > 0]
    assert (a.n_changes, a.n_outside) == (len(first), ((first < a.lower) | (first > a.upper)).sum())
    assert tuple(found["b"]) == ("b", None, None, 0, 0)
