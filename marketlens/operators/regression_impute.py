"""Gaps filled by regressing each column on all others, in rounds (chained equations).

A filling is a linear function of the values that a row has, and stays one in every round.
All rounds can therefore be computed from the sums of products of each pattern of gaps. The
table is read once for these sums and once to fill its gaps, however many rounds there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import nan_to_null
from marketlens.operators.moments import Moments, column_means, moments_by


def _fillings(patterns: dict[str, Moments], rounds: int) -> dict[str, np.ndarray]:
    """For each pattern, the matrix that turns a row (1, then its values or 0) into the filled row.

    A pattern has a 1 for each missing column. Values are minus their means, so 0 is the mean.
    """
    size = len(next(iter(patterns))) + 1
    missing = {p: np.array([False, *(c == "1" for c in p)]) for p in patterns}
    fill = {p: np.diag((~missing[p]).astype(float)) for p in patterns}
    with_gaps = np.flatnonzero(np.any(list(missing.values()), axis=0))
    first = next(iter(patterns.values()))
    for _ in range(rounds):
        for column in with_gaps:
            known = sum(fill[p] @ m.sums @ fill[p].T for p, m in patterns.items() if not missing[p][column])
            others = [i for i in range(1, size) if i != column]
            equation = np.zeros(size)
            equation[others], equation[0] = Moments(first.columns, first.shift, known).regression(column, others)
            for p in patterns:
                if missing[p][column]:
                    fill[p][column] = equation @ fill[p]
    return fill


def regression_impute(df: DataFrame, key: str, columns: list[str], rounds: int = 10) -> DataFrame:
    """``key`` and ``columns`` as doubles, without gaps.

    Every gap starts as its column's mean. In each round, each column with gaps is regressed on all
    others with their current fillings, over the rows that have it, and its gaps take the predictions.
    Present values are unchanged, NaN counts as null, and predictions are neither rounded nor clipped.
    Keys may repeat or be null. A column without any value is an error; an empty table gives an empty
    result. What the driver holds grows with the number of different patterns of gaps, not with the rows.
    """
    typed = df.select(key, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    pattern = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    means = column_means(typed, columns)
    empty = [c for c, mean in zip(columns, means, strict=True) if np.isnan(mean)]
    if empty and not typed.isEmpty():
        raise ValueError(f"no row has a value for {', '.join(empty)}")
    patterns = moments_by(typed, columns, means, pattern)
    fill = _fillings(patterns, rounds) if patterns else {}

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns[1:]])
            gaps = np.isnan(values)
            known = np.column_stack([np.ones(len(values)), np.where(gaps, 0.0, values - means)])
            rows = np.flatnonzero(gaps.any(axis=1))
            different, which = np.unique(gaps[rows], axis=0, return_inverse=True)
            for n, own in enumerate(different):
                at = rows[which.ravel() == n]
                filled = known[at] @ fill["".join("01"[int(gap)] for gap in own)].T
                values[np.ix_(at, own)] = (filled[:, 1:] + means)[:, own]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, values.T)], batch.schema.names)

    return typed.mapInArrow(apply, typed.schema)
