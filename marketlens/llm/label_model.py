"""What many imperfect voters tell together about a hidden class.

Each voter either speaks up for the class or stays silent. A generative model estimates
from the votes how often each voter speaks up inside and outside the class, and how far
voters repeat each other, by expectation-maximisation. Every round is one pass over the
votes, in which each task returns a few numbers for each voter.

Votes alone cannot tell a voter that nobody else confirms, such as a word of a rare
language, from one that is wrong. Cases whose class is known therefore count in every
round, with twice the total weight of all votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most passes over the votes, and the change of all rates below which they end.
ROUNDS, SETTLED = 30, 1e-4
_CERTAIN = 0.99
#: Total weight of the cases whose class is known, against that of all votes.
_KNOWN_WEIGHT = 2


@dataclass(frozen=True)
class LabelModel:
    """Share of the class, and for each voter its rates and the sum of its correlations.

    One voter's silence tells nothing, because it may not know the language, say. Only the silence
    of all is evidence.
    """

    prior: float
    silent_inside: float
    silent_outside: float
    rate_inside: np.ndarray
    rate_outside: np.ndarray
    correlation: np.ndarray  # with all voters, itself included, beyond what the class explains

    def log_odds(self, length: np.ndarray, voter: np.ndarray, row: np.ndarray) -> np.ndarray:
        """The log odds of the class for each row, of which the voters ``voter`` speak up in ``row``.

        Of voters that repeat each other, each one counts for its part only.
        """
        spoken = np.log((1 - self.silent_inside) / (1 - self.silent_outside))
        weight = (np.log(self.rate_inside / self.rate_outside) - spoken) / self.correlation
        silent = np.log(self.silent_inside / self.silent_outside)
        return (np.log(self.prior / (1 - self.prior)) + np.where(length == 0, silent, spoken)
                + np.bincount(row, weight[voter], len(length)))

    def posterior(self, votes: str) -> Column:
        """The probability of the class, from the column with the numbers of those who speak up."""

        @F.pandas_udf("double")
        def probability(own: pd.Series) -> pd.Series:
            length = own.map(len).to_numpy(np.int64)
            voter = np.concatenate([*own, []]).astype(np.int64)
            return pd.Series(_probability(self.log_odds(length, voter, np.repeat(np.arange(len(own)), length))))

        return probability(votes)


def _probability(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _sums(votes: DataFrame, n_voters: int, model: LabelModel | None) -> np.ndarray:
    """One pass: rows, those inside, both of silent rows; each voter's calls inside, outside, with others."""
    if model:
        inside, outside = model.rate_inside, model.rate_outside
        spread = np.sqrt(model.prior * inside * (1 - inside) + (1 - model.prior) * outside * (1 - outside))
        expected = (outside / spread).sum(), (inside / spread).sum()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(4 + 3 * n_voters)
        for batch in batches:
            own = batch.column(0)
            length, n = np.diff(own.offsets.to_numpy()), batch.column(1).to_numpy().astype(float)
            voter, row = own.flatten().to_numpy(), np.repeat(np.arange(len(length)), length)
            per_row = lambda values: np.bincount(row, values[voter], len(length))
            count = lambda values: np.bincount(voter, values[row], n_voters)
            if model:
                share = _probability(model.log_odds(length, voter, row))
                # How much more is said than the row's class explains, in standard deviations.
                surplus = per_row(1 / spread) - np.where(share > 0.5, expected[1], expected[0])
                together = count(n * surplus) / spread
            else:  # two voters are believed at first
                share, together = np.clip(length / 2, 1 - _CERTAIN, _CERTAIN), np.zeros(n_voters)
            silent = n * (length == 0)
            total += np.concatenate([[n.sum(), n @ share, silent.sum(), silent @ share], count(n * share), count(n * (1 - share)), together])
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    return np.sum([r.sums for r in votes.mapInArrow(add, "sums array<double>").collect()], axis=0)


@dataclass(frozen=True)
class KnownCases:
    """How many cases are inside and outside the class, and in how many of them each voter speaks up."""

    inside: float
    outside: float
    calls_inside: np.ndarray
    calls_outside: np.ndarray


def fit_label_model(votes: DataFrame, n_voters: int, known: KnownCases | None = None) -> LabelModel:
    """The model of ``votes``: the numbers of the voters that speak up (array of int), and n rows alike.

    ``votes`` is a stored table with a row at least. A voter never speaks against the class: one that
    is heard less inside it counts for nothing.
    """
    model = None
    for _ in range(ROUNDS):
        total, inside, silent, silent_inside, *rest = _sums(votes, n_voters, model)
        rate = lambda heard, of: np.clip((heard + 1e-3) / (of + 2e-3), 1e-7, 1 - 1e-5)
        silence = rate(silent_inside, inside), rate(silent - silent_inside, total - inside)
        outside, calls = total - inside, np.array(rest).reshape(3, n_voters)
        correlation = np.maximum(calls[2] / total, 1.0)
        if known:
            # The first round knows nothing yet of the other cases.
            weight, trust = _KNOWN_WEIGHT * total / (known.inside + known.outside), float(model is not None)
            inside, outside = (trust * a + weight * b for a, b in
                               ((inside, known.inside), (outside, known.outside)))
            calls = trust * calls[:2] + weight * np.array([known.calls_inside, known.calls_outside])
        rate_inside = rate(calls[0], inside)
        new = LabelModel(float(np.clip(inside / (inside + outside), 1e-6, 1 - 1e-6)), *silence, rate_inside,
                         np.minimum(rate(calls[1], outside), rate_inside), correlation)
        settled = model is not None and max(
            np.abs(new.rate_inside - model.rate_inside).max(initial=0),
            np.abs(1 / new.correlation - 1 / model.correlation).max(initial=0)) < SETTLED
        model = new
        if settled:
            break
    return model
