"""Sums over many random resamples of a table, in one pass over its rows.

In a resample drawn with replacement, a row occurs about as often as a Poisson variable
with mean one says, independently of all others. Each task can therefore weigh its own
rows for all resamples at once, and only the sums travel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_AT_ONCE = 1000


def resampled_sums(rows: DataFrame, resamples: int, seed: int = 1) -> DataFrame:
    """``resample``, ``n`` (its rows) and the sum of each column of ``rows`` in it.

    All columns are numbers without nulls. The table itself is resample 0. An empty table gives
    an empty result.
    """
    names = rows.columns

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        total = np.zeros((resamples + 1, len(names) + 1))
        for batch in batches:
            values = np.column_stack([np.ones(batch.num_rows), *(c.to_numpy().astype(float) for c in batch.columns)])
            total[0] += values.sum(axis=0)
            for at in range(0, len(values), _ROWS_AT_ONCE):
                part = values[at:at + _ROWS_AT_ONCE]
                total[1:] += rng.poisson(1.0, (resamples, len(part))) @ part
        if total[0, 0]:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(resamples + 1, dtype=np.int32)), *map(pa.array, total.T.copy())],
                ["resample", "n", *names])

    sums = rows.mapInArrow(draw, "resample int, n double, " + ", ".join(f"`{c}` double" for c in names))
    return sums.groupBy("resample").agg(*[F.sum(c).alias(c) for c in ("n", *names)])
