"""Document fingerprints by one-permutation MinHash, as plain column expressions.

Each shingle is hashed once. The upper bits of its hash choose a bin, and a bin
keeps its smallest hash. An empty bin borrows from a bin that a fixed random walk
of its own finds (optimal densification). The fingerprint stores the low-order bits
of every bin, and `likeness` corrects for bits that agree by chance.
"""

from __future__ import annotations

import random
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BIN_BITS = 7
BINS = 1 << BIN_BITS
#: Low-order bits that a fingerprint stores for each bin.
STORED_BITS = 8
_REST = (1 << 64 - BIN_BITS) - 1
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for each row."""
    return F.transform(F.array(value), body)[0]


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _shingle_hashes(text: Column, length: int) -> Column:
    """The hash of each run of ``length`` words; of fewer words, one hash of all of them."""
    words = F.split(F.trim(F.coalesce(text, F.lit("")), F.lit(_WHITE_SPACE)), "[ \t-\r]+")
    return _let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(hashes) - length, F.lit(0))),
            # Places after the last word are null, which the hash leaves out.
            lambda start: F.xxhash64(*(F.get(hashes, start + i) for i in range(length)))))


def _bin_of(value: Column) -> Column:
    return F.shiftrightunsigned(value, 64 - BIN_BITS)


def _is_empty(value: Column) -> Column:
    return value.bitwiseAND(F.lit(_REST)) == F.lit(_REST)


def _smallest_in_bins(hashes: Column) -> Column:
    """The smallest hash of each bin; an empty bin holds the largest number that belongs to it."""
    empty = F.array(*(F.lit(_signed(b << 64 - BIN_BITS | _REST)) for b in range(BINS)))
    return _let(
        F.sort_array(F.concat(hashes, empty)),
        lambda ordered: F.filter(ordered, lambda value, i: (i == 0) | (
            _bin_of(F.get(ordered, i - 1)) != _bin_of(value))))


def _densified(bins: Column) -> Column:
    """Empty bins take the value of the first full bin on their walk over all bins."""
    rng = random.Random(BINS)
    first = F.array(*(F.lit(rng.randrange(BINS)) for _ in range(BINS)))
    step = F.array(*(F.lit(rng.randrange(1, BINS, 2)) for _ in range(BINS)))

    def visit(state: Column, turn: Column, original: Column) -> Column:
        filled = F.transform(state["bins"], lambda value, i: F.when(_is_empty(value), F.get(
            original, (F.get(first, i) + turn * F.get(step, i)).bitwiseAND(F.lit(BINS - 1))))
            .otherwise(value))
        return F.when(state["open"], _let(filled, checked)).otherwise(state)

    def checked(values: Column) -> Column:
        return F.struct(values.alias("bins"), F.exists(values, _is_empty).alias("open"))

    return _let(bins, lambda original: F.aggregate(
        F.sequence(F.lit(0), F.lit(BINS - 1)), checked(original),
        lambda state, turn: visit(state, turn, original), lambda state: state["bins"]))


def fingerprint(text: Column, length: int = 5) -> Column:
    """The fingerprint of a text as hexadecimal digits, two for each bin.

    Words are split at ASCII white space. A text of fewer than ``length`` words has
    one shingle, and so has an empty or null text.
    """
    low_bits = F.transform(
        _densified(_smallest_in_bins(_shingle_hashes(text, length))),
        lambda value: F.lpad(F.hex(value.bitwiseAND(F.lit((1 << STORED_BITS) - 1))), 2, "0"))
    return F.lower(F.array_join(low_bits, ""))


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of shingles that two texts have in common, from 0 to 1."""
    chance = 2.0 ** -STORED_BITS

    def equal_bins(pair: Column) -> Column:
        stored = lambda side, i: F.substring(side, i, F.lit(1))
        return F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS)), lambda i: stored(
            pair["a"], i) == stored(pair["b"], i)))

    share = _let(F.struct(F.unhex(a).alias("a"), F.unhex(b).alias("b")), equal_bins) / BINS
    return F.when(a == b, 1.0).otherwise(F.greatest((share - chance) / (1 - chance), F.lit(0.0)))


def with_fingerprints(docs: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """The table with a fingerprint of ``text`` in the column ``name``, replacing one of that name.

    Rows are independent of each other: equal texts have equal fingerprints, null
    and empty texts share one, and an empty table gives an empty result.
    """
    return docs.withColumn(name, fingerprint(F.col(text)))
