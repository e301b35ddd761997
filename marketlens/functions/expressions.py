"""Column expressions shared by the operators.

Everything here builds a ``pyspark.sql.Column`` so it stays inside Catalyst and
whole-stage code generation; nothing runs in Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped when folding a label: ASCII white space and the no-break space.
FOLD_WHITESPACE = " \t\n\r\f\v "

TWO_TO_THE_32 = 4294967296.0


def unit_hash(seed: int | str, key: str | Column) -> Column:
    """A repeatable number in [0, 1) for a key.

    The first eight hex digits of md5 of the text ``'<seed>:<key>'`` read as an
    unsigned integer and divided by 2^32. It depends on the key alone, so a split
    built on it does not change with partitioning, column order or file layout.
    """
    k = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:"), k.cast("string"))
    first8 = F.substring(F.md5(text), 1, 8)
    return F.conv(first8, 16, 10).cast("bigint") / F.lit(TWO_TO_THE_32)


def in_closed_range(c: Column, lo: float, hi: float) -> Column:
    """True when ``lo <= c <= hi``; null stays null."""
    return (c >= F.lit(lo)) & (c <= F.lit(hi))


def null_if_in_range(c: Column, lo: float, hi: float) -> Column:
    """The value, or null when it lies inside the closed range [lo, hi]."""
    return F.when(in_closed_range(c, lo, hi), F.lit(None)).otherwise(c)


def nan_to_null(c: Column) -> Column:
    """Normalise floating-point NaN to SQL null (the one spelling of missing)."""
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def fold_label(c: Column) -> Column:
    """Label with surrounding white space (no-break space included) removed, lower-cased."""
    return F.lower(F.trim(c, F.lit(FOLD_WHITESPACE)))


def written_date(c: Column) -> Column:
    """The date that a text states as dd-MM-yyyy, dd/MM/yyyy or yyyy-MM-dd; null for any other text."""
    text = F.trim(c, F.lit(FOLD_WHITESPACE))
    iso = F.regexp_replace(text, r"^([0-9]{2})([-/])([0-9]{2})\2([0-9]{4})\z", "$4-$3-$1")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def normalized_op(c: Column) -> Column:
    """Change-feed operation trimmed of spaces and lower-cased."""
    return F.lower(F.trim(c))


def fixed_two_decimals(c: Column) -> Column:
    """Text of a number rounded half-to-even to two places, with exactly two decimals.

    A value that rounds to zero is written ``0.00`` (never ``-0.00``).
    """
    r = F.bround(c, 2)
    r = F.when(r == F.lit(0.0), F.lit(0.0)).otherwise(r)
    return F.format_string("%.2f", r)


def quote_name(name: str) -> str:
    """Backtick-quote a column name for use in SQL text."""
    return "`" + name.replace("`", "``") + "`"
