"""How much a model's accuracy rests on each feature.

The importance of a feature is the rise in mean squared error when its values are dealt out
anew among the rows while all else stays. A feature that a model does not use has importance 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.models import LinearModel


def linear_importance(model: LinearModel, rows: DataFrame) -> DataFrame:
    """``feature`` and ``importance``, averaged over all ways to deal out the values.

    With coefficient c, exchanging x for x' changes an error e to e + c (x - x'). The mean over
    all pairs of rows follows from the variance of x and its covariance with e, so one pass does.
    Without rows, importance is null.
    """
    error = F.col(model.label) - model.prediction()

    def rise(feature: str, coefficient: float) -> Column:
        return 2 * coefficient * (F.covar_pop(error, feature) + coefficient * F.var_pop(feature))

    rises = [F.struct(F.lit(name).alias("feature"), rise(name, c).alias("importance"))
             for name, c in zip(model.features, model.coefficients, strict=True)]
    return rows.agg(F.array(*rises).alias("rises")).select(F.inline("rises"))


def permutation_importance(predict: Callable[[DataFrame], DataFrame], rows: DataFrame, key: str,
                           features: list[str], label: str, times: int = 5, seed: int = 1) -> DataFrame:
    """``feature`` and ``importance`` for any model, averaged over ``times`` random exchanges.

    ``predict`` adds the column ``prediction`` to rows with the features. The rows are shuffled
    once by a hash of their key; each task then passes the values of one feature on among the
    rows of a batch, so that every value is used once and no task holds more than a batch.
    Without rows, the result is empty.
    """
    squared = (F.col(label) - F.col("prediction")) ** 2
    typed = rows.select(key, *[F.col(c).cast("double").alias(c) for c in (*features, label)])
    place = F.xxhash64(F.lit(seed), key)
    shuffled = (predict(typed).select(place.alias("place"), *features, label, squared.alias("before"))
                .repartition("place").sortWithinPartitions("place").drop("place"))

    def exchange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng([seed, TaskContext.get().partitionId()])
        for batch in batches:
            n = batch.num_rows
            for shift in rng.integers(1, max(n, 2), times) if n else ():
                giver = pa.array((np.arange(n) + shift) % n)
                for at, name in enumerate(features):
                    dealt = batch.set_column(at, name, batch.column(at).take(giver))
                    yield dealt.append_column("feature", pa.array([name] * n))

    schema = ", ".join(f"`{c}` double" for c in (*features, label, "before")) + ", feature string"
    return (predict(shuffled.mapInArrow(exchange, schema)).groupBy("feature")
            .agg(F.avg(squared - F.col("before")).alias("importance")))
