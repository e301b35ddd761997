"""Column expressions used across the library."""

from marketlens.functions.expressions import (
    fixed_two_decimals,
    fold_label,
    in_closed_range,
    nan_to_null,
    normalized_op,
    null_if_in_range,
    quote_name,
    unit_hash,
)

__all__ = [
    "fixed_two_decimals",
    "fold_label",
    "in_closed_range",
    "nan_to_null",
    "normalized_op",
    "null_if_in_range",
    "quote_name",
    "unit_hash",
]
