"""Donors in blocks of similar rows, and the blocks that a receiver has to search.

A small sample of the donors gives the cuts: the fullest block is halved at the median
of its widest column until there are enough blocks; rows without that column form a block
of their own. The smallest and largest value of each column in each block are then taken over
all donors, so the choice of blocks below is exact whatever the sample holds:

- the ``k``-th nearest donor within the sample bounds the distance of the ``k``-th nearest overall, and
  so does that within any block already searched, which is far closer where there are many donors;
- the gap between a receiver and a block's value ranges bounds its distance to every donor there.

A receiver needs only the blocks whose gap is within its bound.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.expressions import nan_to_null

# Donors that the driver sees, on average; they steer the cuts and bound the distances. The second: for each block.
SAMPLE_ROWS = 4096
SAMPLE_ROWS_PER_BLOCK = 8
# Most halvings, so that block ranges stay small enough to send to every task.
MOST_CUTS = 2048
# Rows compared with the sample and with all blocks at once.
_CHUNK_ROWS = 128


def pair_distances(receivers: np.ndarray, donors: np.ndarray, ri, di, p: float) -> np.ndarray:
    """Distances of the pairs ``(ri[i], di[i])``; infinite where no column is present in both.

    Squared differences are added in column order, so equal pairs get equal distances everywhere.
    """
    total, shared = np.zeros(len(ri)), np.zeros(len(ri))
    for j in range(receivers.shape[1]):
        difference = receivers[ri, j] - donors[di, j]
        both = ~np.isnan(difference)
        total += np.where(both, difference * difference, 0.0)
        shared += both
    with np.errstate(divide="ignore", invalid="ignore"):
        return np.where(shared > 0, np.sqrt((p / shared) * total), np.inf)


def least_distances(rows: np.ndarray, low: np.ndarray, high: np.ndarray, has: np.ndarray, p: float) -> np.ndarray:
    """For each row and block, a distance that the row has at least to every donor of the block.

    ``low`` and ``high`` are the blocks' smallest and largest values, infinite for columns that a
    donor lacks; ``has`` tells which columns some donor has.
    """
    present = ~np.isnan(rows)
    gap = np.zeros((len(rows), len(low)))
    for j in range(rows.shape[1]):
        x = rows[:, j][:, None]
        beyond = np.maximum(np.maximum(low[:, j] - x, x - high[:, j]), 0.0)
        gap += np.where(present[:, j][:, None], beyond, 0.0) ** 2
    # No pair shares more columns than the receiver has.
    gap = np.sqrt(gap * (p / np.maximum(present.sum(axis=1), 1))[:, None])
    gap[present.astype(float) @ has.T.astype(float) == 0] = np.inf
    return gap


def as_matrix(columns: pd.DataFrame) -> np.ndarray:
    """The columns as doubles, NaN for missing values."""
    return columns.to_numpy(dtype=np.float64, na_value=np.nan)


class Cuts:
    """A tree of cuts; each leaf is a block. A leaf's branches lead back to itself."""

    def __init__(self, sample: np.ndarray, blocks: int, weights: np.ndarray):
        self.column, self.value, self.branch, self.depth = [0], [0.0], [[0, 0, 0]], 0
        leaves = [(0, 0, np.arange(len(sample)))]
        for _ in range(min(blocks - 1, MOST_CUTS)):
            leaves.sort(key=lambda leaf: len(leaf[2]))
            node, depth, rows = leaves.pop()
            cut = self._best_cut(sample[rows], weights)
            if cut is None:
                break
            self.column[node], self.value[node] = cut
            values = sample[rows, cut[0]]
            for way, members in enumerate((values < cut[1], values >= cut[1], np.isnan(values))):
                leaf = len(self.column)
                self.column.append(0)
                self.value.append(0.0)
                self.branch.append([leaf] * 3)
                self.branch[node][way] = leaf
                leaves.append((leaf, depth + 1, rows[members]))
            self.depth = max(self.depth, depth + 1)
        self.column, self.value, self.branch = map(np.array, (self.column, self.value, self.branch))

    @staticmethod
    def _best_cut(rows: np.ndarray, weights: np.ndarray) -> tuple[int, float] | None:
        """The widest column, with a value that has rows on both sides; None for equal rows."""
        present = ~np.isnan(rows)
        count = np.maximum(present.sum(axis=0), 1)
        mean = np.where(present, rows, 0.0).sum(axis=0) / count
        spread = np.sqrt((np.where(present, rows - mean, 0.0) ** 2).sum(axis=0) / count) * weights
        for column in np.argsort(-spread, kind="stable"):
            values = np.unique(rows[present[:, column], column])
            if len(values) > 1:
                middle = np.median(rows[present[:, column], column])
                return int(column), float(values[max(1, np.searchsorted(values, middle))])
        return None

    def block_of(self, rows: np.ndarray) -> np.ndarray:
        node = np.zeros(len(rows), dtype=np.int64)
        for _ in range(self.depth):
            value = rows[np.arange(len(rows)), self.column[node]]
            way = np.where(np.isnan(value), 2, value >= self.value[node])
            node = self.branch[node, way.astype(np.int64)]
        return node


@dataclass
class DonorBlocks:
    """What a search needs to know of its donors; its size does not grow with them."""

    features: list[str]
    targets: list[str]
    n_rows: int
    means: dict[str, float | None]  # of the targets
    cuts: Cuts
    sample: np.ndarray
    sample_lends: np.ndarray  # sampled row x target: has a value
    rows: np.ndarray  # by block
    low: np.ndarray  # block x feature; infinite where a donor of the block lacks the column
    high: np.ndarray
    has: np.ndarray  # block x feature: some donor has the column
    lends: np.ndarray  # block x target: donors with a value

    def block(self, prefix: str = "") -> Column:
        """The block of a donor, from its feature columns."""
        cuts = self.cuts

        @F.pandas_udf("int")
        def block_of(values: pd.DataFrame) -> pd.Series:
            return pd.Series(cuts.block_of(as_matrix(values)))

        return block_of(F.struct(*[F.col(prefix + c).alias(f"f{i}")
                                   for i, c in enumerate(self.features)]))

    def to_search(self, targets: list[str], k: int, p: float, most_blocks: int | None = None,
                  prefix: str = "", bounds: list[Column] | None = None) -> Column:
        """The blocks that can hold one of a receiver's ``k`` nearest donors for a target it lacks.

        ``most_blocks`` keeps the nearest ones only, though never fewer than hold ``k`` donors.
        ``bounds`` are distances that the ``k``-th nearest donor for each target cannot exceed, where known.
        """
        features, known = len(self.features), bounds or [F.lit(None).cast("double")] * len(targets)

        @F.pandas_udf("array<int>")
        def blocks(values: pd.DataFrame) -> pd.Series:
            rows = as_matrix(values)
            found = []
            for start in range(0, len(rows), _CHUNK_ROWS):
                part = rows[start:start + _CHUNK_ROWS]
                own, lacks, bound = np.split(part, [features, features + len(targets)], axis=1)
                found += self._search(own, np.isnan(lacks), targets, k, p, most_blocks,
                                      np.where(np.isnan(bound), np.inf, bound))
            return pd.Series(found, dtype=object)

        columns = [*[F.col(prefix + c) for c in (*self.features, *targets)], *known]
        return blocks(F.struct(*[c.alias(f"f{i}") for i, c in enumerate(columns)]))

    def _search(self, rows, lacks, targets, k, p, most_blocks, bounds) -> list[np.ndarray]:
        filled = np.flatnonzero(self.rows)  # most nodes of the tree hold no donor of their own
        gap = least_distances(rows, self.low[filled], self.high[filled], self.has[filled], p)
        chosen = np.zeros(gap.shape, dtype=bool)
        for t, target in enumerate(targets):
            need = np.flatnonzero(lacks[:, t])
            if not need.size:
                continue
            at = self.targets.index(target)
            lends = self.lends[filled, at]
            near = np.where(lends > 0, gap[need], np.inf)
            if most_blocks is None:
                bound = bounds[need, t]
                unknown = np.flatnonzero(np.isinf(bound))
                if unknown.size:
                    bound[unknown] = self._bound(
                        rows[need[unknown]], np.flatnonzero(self.sample_lends[:, at]), k, p)
                chosen[need] |= np.isfinite(near) & (near <= bound[:, None] * (1 + 1e-9))
            else:
                order = np.argsort(near, axis=1, kind="stable")
                before = np.cumsum(lends[order], axis=1) - lends[order]
                keep = (np.arange(order.shape[1]) < most_blocks) | (before < k)
                kept = np.zeros(near.shape, dtype=bool)
                np.put_along_axis(kept, order, keep, axis=1)
                chosen[need] |= kept & np.isfinite(near)
        return [filled[row] for row in chosen]

    def _bound(self, rows, lenders, k, p) -> np.ndarray:
        """The distance of the ``k``-th of some near sampled donors, hence never too small."""
        if len(lenders) < k:
            return np.full(len(rows), np.inf)
        donors = self.sample[lenders]
        x, y = np.nan_to_num(rows), np.nan_to_num(donors)
        in_x, in_y = (~np.isnan(rows)).astype(float), (~np.isnan(donors)).astype(float)
        squares = (x * x) @ in_y.T + in_x @ (y * y).T - 2 * (x @ y.T)
        shared = in_x @ in_y.T
        rough = np.where(shared > 0, squares / np.maximum(shared, 1), np.inf)
        best = np.argpartition(rough, k - 1, axis=1)[:, :k]
        exact = pair_distances(rows, donors, np.repeat(np.arange(len(rows)), k), best.ravel(), p)
        return exact.reshape(len(rows), k).max(axis=1)


def donor_blocks(donors: DataFrame, features: list[str], targets: list[str], block_rows: int,
                 weights: dict[str, float] | None = None) -> DonorBlocks:
    """Divide donors, a stored table, into blocks of about ``block_rows`` similar rows.

    Blocks are smaller where there would be fewer than a few for each core. ``weights`` hold the
    share of receivers that have a column: cuts by a column that they lack do not help them.
    """
    columns = list(dict.fromkeys([*features, *targets]))
    typed = donors.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    n_rows, *means = typed.agg(F.count(F.lit(1)), *[F.avg(c) for c in targets]).first()
    cores = donors.sparkSession.sparkContext.defaultParallelism
    wanted = max(math.ceil(n_rows / block_rows), min(4 * cores, n_rows // 500))
    sample_rows = max(SAMPLE_ROWS, SAMPLE_ROWS_PER_BLOCK * min(wanted, MOST_CUTS))
    sample = typed.sample(min(1.0, sample_rows / max(n_rows, 1)), seed=11).toPandas()
    share = np.array([(weights or {}).get(c, 1.0) for c in features])
    # Receivers without the column of a cut search both sides, and so again at each cut below.
    cuts = Cuts(as_matrix(sample[features]), wanted, share ** 4)
    n_blocks, p = len(cuts.column), len(features)
    blocks = DonorBlocks(
        list(features), list(targets), n_rows, dict(zip(targets, means)), cuts,
        as_matrix(sample[features]), ~np.isnan(as_matrix(sample[targets])),
        np.zeros(n_blocks, dtype=np.int64), np.full((n_blocks, p), -np.inf),
        np.full((n_blocks, p), np.inf), np.zeros((n_blocks, p), dtype=bool),
        np.zeros((n_blocks, len(targets)), dtype=np.int64))
    summary = typed.groupBy(blocks.block().alias("block")).agg(
        F.count(F.lit(1)).alias("n"), F.array(*[F.count(c) for c in features]).alias("present"),
        F.array(*[F.min(c) for c in features]).alias("low"),
        F.array(*[F.max(c) for c in features]).alias("high"),
        F.array(*[F.count(c) for c in targets]).alias("lends"))
    for row in summary.collect():
        b, present = row.block, np.array(row.present)
        blocks.rows[b], blocks.has[b], blocks.lends[b] = row.n, present > 0, row.lends
        full = present == row.n
        blocks.low[b, full] = np.array(row.low, dtype=float)[full]
        blocks.high[b, full] = np.array(row.high, dtype=float)[full]
    return blocks
