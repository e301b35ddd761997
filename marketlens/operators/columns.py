"""Column-level transforms: range masks and indicators of missing values.

Both are projections: they never change the row count and fuse into one
whole-stage-generated step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import null_if_in_range


def mask_ranges(df: DataFrame, ranges: dict[str, tuple[float, float]]) -> DataFrame:
    """Make values inside a closed range null; values outside and nulls are kept."""
    return df.withColumns({c: null_if_in_range(F.col(c), lo, hi) for c, (lo, hi) in ranges.items()})


def missing_indicators(df: DataFrame, indicators: dict[str, str]) -> DataFrame:
    """Add a 0/1 double column per indicator name marking nulls in its bound column."""
    return df.withColumns(
        {name: F.col(col).isNull().cast("double") for name, col in indicators.items()}
    )
