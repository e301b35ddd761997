"""Sums of products of columns, which are all that least squares needs to know of a table.

They are a small matrix whatever the number of rows, come from one pass, and can be added
and subtracted. A model can therefore be brought up to date from the rows that have changed.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.expressions import nan_to_null
from marketlens.operators.models import LinearModel


@dataclass(frozen=True)
class Moments:
    """``sums[i, j]``: the sum of the products of columns i and j, of which column 0 is always 1.

    Columns are taken minus ``shift``, a value near their mean, which keeps the sums exact enough.
    """

    columns: list[str]
    shift: np.ndarray
    sums: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        return self._with(self.sums + self._comparable(other))

    def __sub__(self, other: Moments) -> Moments:
        return self._with(self.sums - self._comparable(other))

    def _with(self, sums: np.ndarray) -> Moments:
        return Moments(self.columns, self.shift, sums)

    def _comparable(self, other: Moments) -> np.ndarray:
        if self.columns != other.columns or not np.array_equal(self.shift, other.shift):
            raise ValueError("these sums are of other columns")
        return other.sums

    def regression(self, label: int, features: list[int]) -> tuple[np.ndarray, float]:
        """Coefficients and intercept of least squares on shifted columns, given by their positions.

        Where several fits are equally good, that with the smallest scaled coefficients is taken.
        """
        n = self.sums[0, 0]
        mean = self.sums[0] / n
        covariance = self.sums / n - np.outer(mean, mean)
        spread = np.sqrt(np.maximum(np.diag(covariance), 0))
        spread[spread <= 1e-12 * (1 + np.abs(mean))] = np.inf  # a constant column explains nothing
        scaled = covariance / np.outer(spread, spread)
        found = np.linalg.lstsq(scaled[np.ix_(features, features)],
                                covariance[features, label] / spread[features], rcond=1e-12)[0]
        coefficients = found / spread[features]
        return coefficients, float(mean[label] - coefficients @ mean[features])

    def linear_model(self, features: list[str], label: str) -> LinearModel:
        """Least squares of ``label`` on ``features`` over the rows that the sums are of."""
        at = {name: i + 1 for i, name in enumerate(self.columns)}
        coefficients, intercept = self.regression(at[label], [at[f] for f in features])
        shift = dict(zip(self.columns, self.shift, strict=True))
        intercept += shift[label] - sum(c * shift[f] for c, f in zip(coefficients, features, strict=True))
        return LinearModel(list(features), label, [float(c) for c in coefficients], float(intercept))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the sums as one row, in place of earlier ones."""
        text = json.dumps({"columns": self.columns, "shift": self.shift.tolist(), "sums": self.sums.tolist()})
        spark.createDataFrame([(text,)], "moments string").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        saved = json.loads(spark.read.parquet(path).first()["moments"])
        return cls(saved["columns"], np.array(saved["shift"]), np.array(saved["sums"]))


def column_means(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """The mean of the present values of each column; NaN where there are none."""
    means = rows.agg(*[F.avg(nan_to_null(F.col(c).cast("double"))) for c in columns]).first()
    return np.array([np.nan if m is None else m for m in means])


def moments_by(rows: DataFrame, columns: list[str], shift: np.ndarray, group: Column) -> dict[str, Moments]:
    """The moments of each group of rows, in one pass; a missing value adds nothing to its sums.

    ``group`` is a text with few different values: each one costs every task a small matrix.
    """
    size = len(columns) + 1

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            groups = np.array(batch.column(0).to_pylist(), object)
            values = np.column_stack([np.ones(len(groups)), *(
                c.to_numpy(zero_copy_only=False).astype(float) - s
                for c, s in zip(batch.columns[1:], shift, strict=True))])
            values = np.nan_to_num(values)
            for name in set(groups):
                own = values[groups == name]
                found[name] = found.get(name, 0.0) + own.T @ own
        for name, sums in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * size * size), pa.array(np.arange(size * size, dtype=np.int32)),
                 pa.array(sums.ravel())], ["name", "place", "total"])

    typed = rows.select(group.alias("name"), *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    totals = (typed.mapInArrow(add, "name string, place int, total double")
              .groupBy("name", "place").agg(F.sum("total").alias("total")).collect())
    sums: dict[str, np.ndarray] = {}
    for row in totals:
        sums.setdefault(row["name"], np.zeros(size * size))[row["place"]] = row["total"]
    return {name: Moments(list(columns), shift, s.reshape(size, size)) for name, s in sums.items()}


def moments(rows: DataFrame, columns: list[str], shift: np.ndarray) -> Moments:
    """The moments of all rows."""
    nothing = Moments(list(columns), shift, np.zeros((len(columns) + 1,) * 2))
    return moments_by(rows, columns, shift, F.lit("all")).get("all", nothing)
