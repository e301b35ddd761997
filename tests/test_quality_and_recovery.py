"""Model choice, scores for each label, recovered export lines and the updated cleaned table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.functions.expressions import written_date
from marketlens.operators.running_totals import running_totals
from marketlens.sources import tables


def test_running_totals_over_many_parts(spark):
    df = spark.range(5000).select((F.col("id") % 7 == 0).cast("string").alias("g"), "id")
    rows = running_totals(df.repartition(5), "g", [F.desc("id")], {"total": "id"}).toPandas()
    rows = rows.sort_values("id", ascending=False)
    assert len(rows) == 5000 and (rows.groupby("g").id.cumsum() == rows.total).all()


def test_written_dates(spark):
    texts = {" 04-09-2012\t": "2012-09-04", "04/09/2012": "2012-09-04", "2012-09-04": "2012-09-04",
             "04-09/2012": None, "31-02-2012": None, "4-9-2012": None, "2012-09-04\n1": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    found = {r.t: r.d for r in df.select("t", written_date(F.col("t")).cast("string").alias("d")).collect()}
    assert found == texts


def ridge(x, y, penalty):
    """Coefficients and intercept by the normal equations, features and label scaled."""
    sx, sy = x.std(axis=0), y.std()
    xc, yc = x - x.mean(axis=0), y - y.mean()
    b = np.linalg.solve(xc.T @ xc / len(x) + np.diag(penalty / sy * sx ** 2), xc.T @ yc / len(x))
    return b, y.mean() - x.mean(axis=0) @ b
