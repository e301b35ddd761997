"""Keyed train/test splits that do not depend on partitioning or column order.

``DataFrame.randomSplit`` samples each partition after a local sort, so its sets
change with the partitioning. Here membership is a pure function of the seed and
the record key, a per-row projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.functions.expressions import unit_hash


def split_side(key: str, weight: float = 0.8, seed: int = 80) -> F.Column:
    """``'train'`` when the key's unit hash is below ``weight``, else ``'test'``."""
    return F.when(unit_hash(seed, key) < F.lit(weight), F.lit("train")).otherwise(F.lit("test"))


def in_train(key: str, weight: float = 0.8, seed: int = 80) -> F.Column:
    """True for rows in the training set of split (weight, seed)."""
    return unit_hash(seed, key) < F.lit(weight)
