"""Exact k-nearest-neighbour donors and imputation with partial distances.

Distance between a receiver ``x`` and a donor ``y`` over ``p`` columns, ``C`` being
the columns present in both rows::

    d(x, y) = sqrt(p / |C| * sum over j in C of (x_j - y_j)^2)

undefined when ``C`` is empty. Donors are chosen per target column: a donor must
have the target present and may lack other columns. Squared terms are added in
column order and donors rank by ``(distance, donor key)``, so ties go to the
smaller key and the result does not depend on partitioning.

Plan. Donors lie in blocks of similar rows, and a receiver goes only to the blocks that
can hold one of its nearest (:mod:`marketlens.operators.donor_blocks`). A block with many
donors or many receivers is dealt into tiles of bounded size by a hash of the unique key,
so hot values (a shared customer number, say) do not concentrate work. A donor is copied
once for each ``TileSizes.receivers`` receivers of its own block. Inside a tile NumPy compares a
receiver with the groups of similar donors that can hold one of its nearest, a few thousand rows
however many donors there are, and keeps the ``k`` best per receiver and target; a Spark window
then takes the best ``k`` over the tiles. No pair is ever a row before that.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.functions.expressions import nan_to_null
from marketlens.operators.donor_blocks import (
    Cuts,
    DonorBlocks,
    as_matrix,
    donor_blocks,
    least_distances,
    pair_distances,
)
from marketlens.session import cut_lineage

# Distances held at once while a tile is searched.
_CHUNK_CELLS = 1 << 20
# Donors of a tile that are compared with a receiver together.
_GROUP_DONORS = 1024
# Of so many donors one steers the cuts between groups.
_DONORS_PER_SAMPLED = 8
# Most shuffle partitions; each then works through several tiles, one after the other.
_MOST_PARTITIONS = 10_000


@dataclass(frozen=True)
class TileSizes:
    """Most receivers and donors, on average, that one task compares at once."""

    receivers: int = 16384
    donors: int = 65536
    #: Donors in the blocks of a receiver, on average, up to which one search is less work than reading all donors twice.
    one_step_donors: int = 300_000


def _nearest_in_tile(x: np.ndarray, y: np.ndarray, k: int, p: float, known: np.ndarray | None = None):
    """Receiver, donor and distance of the ``k`` best donors of each receiver; ties to the first.

    Where a distance is ``known`` that a receiver's ``k``-th nearest cannot exceed, farther donors are left out.

    Matrix products give all squared distances up to rounding; those that rounding could bring
    among the ``k`` smallest are computed exactly.
    """
    known = np.full(len(x), np.inf) if known is None else known
    x_zero, y_zero = np.nan_to_num(x), np.nan_to_num(y)
    in_x, in_y = (~np.isnan(x)).astype(float), (~np.isnan(y)).astype(float)
    y_squares = y_zero * y_zero
    largest = y_squares.sum(axis=1).max()
    step = max(1, _CHUNK_CELLS // len(y))
    for start in range(0, len(x), step):
        part = slice(start, start + step)
        x_squares = x_zero[part] ** 2
        shared = in_x[part] @ in_y.T
        rough = x_squares @ in_y.T + in_x[part] @ y_squares.T - 2 * (x_zero[part] @ y_zero.T)
        with np.errstate(divide="ignore", invalid="ignore"):
            rough = np.where(shared > 0, rough * (p / shared), np.inf)
        rounding = 1e-12 * p * (x_squares.sum(axis=1) + largest)
        last = np.partition(rough, k - 1, axis=1)[:, k - 1] if len(y) > k else np.inf
        last = np.minimum(last, known[part] ** 2)
        ri, di = np.nonzero((rough <= (last + rounding)[:, None]) & (shared > 0))
        distance = pair_distances(x[part], y, ri, di, p)
        order = np.lexsort((di, distance, ri))
        ri, di, distance = ri[order], di[order], distance[order]
        best = (np.arange(len(ri)) - np.searchsorted(ri, ri) < k) & (distance <= known[part][ri])
        yield ri[best] + start, di[best], distance[best]


def _nearest_by_groups(x: np.ndarray, y: np.ndarray, k: int, p: float, known: np.ndarray | None = None):
    """As `_nearest_in_tile`, without comparing each receiver with each donor.

    The donors are cut into groups of similar rows. The nearest group bounds a receiver's distances,
    and of the others only those are compared that can hold anything as near.
    """
    if len(y) < 4 * _GROUP_DONORS:
        yield from _nearest_in_tile(x, y, k, p, known)
        return
    cuts = Cuts(y[::_DONORS_PER_SAMPLED], len(y) // _GROUP_DONORS, (~np.isnan(x)).mean(axis=0))
    group = cuts.block_of(y)
    order = np.argsort(group, kind="stable")
    first = np.flatnonzero(np.diff(group[order], prepend=-1))
    members = np.split(order, first[1:])
    ordered = y[order]
    present = ~np.isnan(ordered)
    low, high = np.minimum.reduceat(ordered, first), np.maximum.reduceat(ordered, first)  # NaN if any is
    gaps = least_distances(x, np.where(np.isnan(low), -np.inf, low), np.where(np.isnan(high), np.inf, high),
                           np.logical_or.reduceat(present, first), p)
    nearest = gaps.argmin(axis=1)
    bound = np.full(len(x), np.inf) if known is None else known.copy()
    found = []
    for is_first in (True, False):
        reached = np.isfinite(gaps) & (gaps <= bound[:, None] * (1 + 1e-9))
        for g, donors in enumerate(members):
            own = np.flatnonzero(reached[:, g] & ((nearest == g) == is_first))
            for ri, di, distance in _nearest_in_tile(x[own], y[donors], k, p, bound[own]) if len(own) else ():
                found.append((own[ri], donors[di], distance))
                if is_first:
                    last = np.flatnonzero(np.arange(len(ri)) - np.searchsorted(ri, ri) == k - 1)
                    bound[own[ri[last]]] = distance[last]
    if not found:
        return
    ri, di, distance = map(np.concatenate, zip(*found, strict=True))
    order = np.lexsort((di, distance, ri))
    order = order[np.arange(len(ri)) - np.searchsorted(ri[order], ri[order]) < k]
    yield ri[order], di[order], distance[order]


def _tile_search(r_key: list[str], d_key: list[str], features: list[str], targets: list[str],
                 k: int, p: float, names: list[str]):
    """The function that compares one tile's receivers with its donors."""

    def search(receivers: pd.DataFrame, donors: pd.DataFrame) -> pd.DataFrame:
        if receivers.empty or donors.empty:
            return pd.DataFrame({name: [] for name in names})
        donors = donors.sort_values(d_key, kind="stable")
        x, y = (as_matrix(side[[f"{s}v_{c}" for c in features]])
                for side, s in ((receivers, "r"), (donors, "d")))
        found = [pd.DataFrame({name: [] for name in names})]
        for position, target in enumerate(targets):
            need = np.flatnonzero(receivers[f"rv_{target}"].isna())
            lend = np.flatnonzero(donors[f"dv_{target}"].notna())
            if not need.size or not lend.size:
                continue
            known = as_matrix(receivers[[f"bound_{position}"]])[need, 0]
            known = np.where(np.isnan(known), np.inf, known)
            for ri, di, distance in _nearest_by_groups(x[need], y[lend], k, p, known):
                r, d = receivers.iloc[need[ri]], donors.iloc[lend[di]]
                found.append(pd.DataFrame(
                    {c: r[c].to_numpy() for c in r_key} | {"target_pos": np.int32(position)}
                    | {c: d[c].to_numpy() for c in d_key}
                    | {"distance": distance, "donor_value": d[f"dv_{target}"].to_numpy()}))
        found = [part for part in found if len(part)] or found
        return pd.concat(found, ignore_index=True)[names]

    return search


def _as_list(key: list[str] | str) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def deal_tiles(receivers: DataFrame, donors: DataFrame, r_key: list[str], d_key: list[str],
               blocks: DonorBlocks, tiles: TileSizes) -> tuple[DataFrame, DataFrame, int]:
    """Both sides with a tile number, a row for each tile that it takes part in, and the tile count.

    ``receivers`` carry the ``blocks`` they search, ``donors`` their ``block``.
    """
    searched = receivers.select(F.explode("blocks").alias("block")).groupBy("block").count()
    table, n_tiles = [], 0
    # One row for each block, whose number is bounded.
    for row in sorted(searched.collect()):
        r_slices = -(-row["count"] // tiles.receivers)
        d_slices = -(-int(blocks.rows[row.block]) // tiles.donors)
        table.append((row.block, n_tiles, r_slices, d_slices))
        n_tiles += r_slices * d_slices
    spark = receivers.sparkSession
    plan = F.broadcast(spark.createDataFrame(
        table, "block int, first int, r_slices int, d_slices int"))
    r_slice = F.pmod(F.xxhash64(*r_key), "r_slices").cast("int")
    d_slice = F.pmod(F.xxhash64(*d_key), "d_slices").cast("int")
    r_tiles = F.transform(F.sequence(F.lit(0), F.col("d_slices") - 1),
                          lambda d: F.col("first") + r_slice * F.col("d_slices") + d)
    d_tiles = F.transform(F.sequence(F.lit(0), F.col("r_slices") - 1),
                          lambda r: F.col("first") + r * F.col("d_slices") + d_slice)
    dealt = (receivers.withColumn("block", F.explode("blocks")).drop("blocks").join(plan, "block")
             .withColumn("r_tile", F.explode(r_tiles)),
             donors.join(plan, "block").withColumn("d_tile", F.explode(d_tiles)))
    return *(side.drop("block", "first", "r_slices", "d_slices") for side in dealt), n_tiles


def nearest_donors(receivers: DataFrame, donors: DataFrame, key: list[str] | str,
                   features: list[str], targets: list[str] | None = None, k: int = 10,
                   p: int | None = None, donor_key: list[str] | str | None = None,
                   tiles: TileSizes = TileSizes(), blocks: DonorBlocks | None = None,
                   most_blocks: int | None = None) -> DataFrame:
    """The ``k`` nearest donors of every receiver, for each target it lacks.

    ``receivers`` carry the ``key`` columns and ``donors`` the ``donor_key``
    columns (the same names by default), both with the distance ``features`` and
    the ``targets`` (by default the features), numeric and nullable. A receiver
    needs donors for each target that is null in it; a donor qualifies for a
    target it has, at a defined distance. ``p`` is the column count in the
    distance weight, by default the number of features.

    Returns one row per receiver, target and chosen donor: ``r_<key>``,
    ``target``, ``d_<donor_key>``, ``rank`` from 1, ``distance``, ``donor_value``.
    Fewer than ``k`` rows when fewer donors qualify.

    ``blocks`` describe the donors where a job has them already. ``most_blocks`` makes the
    search approximate: a receiver goes to that many blocks, those nearest to it, so that the
    work per receiver stays the same however many donors there are. Distances stay exact.
    """
    r_key = _as_list(key)
    d_key = r_key if donor_key is None else _as_list(donor_key)
    targets = list(features) if targets is None else list(targets)
    p = float(len(features) if p is None else p)
    value_cols = list(dict.fromkeys([*features, *targets]))
    if blocks is None:
        present = receivers.agg(*[F.avg(F.col(c).isNotNull().cast("int")) for c in features]).first()
        blocks = donor_blocks(donors, features, targets, tiles.donors,
                              {c: share or 0.0 for c, share in zip(features, present)})

    # Keys and values get names of their own side, so that a table can be compared with itself.
    def side(rows: DataFrame, keys: list[str], s: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{s}_{c}") for c in keys],
                           *[nan_to_null(F.col(c).cast("double")).alias(f"{s}v_{c}")
                             for c in value_cols])

    r_names, d_names = [f"r_{c}" for c in r_key], [f"d_{c}" for c in d_key]
    # Distances that the k-th nearest donor for each target cannot exceed, where known.
    bounds = [f"bound_{i}" for i in range(len(targets))]
    rows = side(receivers, r_key, "r")
    lenders = side(donors, d_key, "d").withColumn("block", blocks.block("dv_"))

    def compared(placed: DataFrame) -> DataFrame:
        """The best donors of each receiver in each tile of the ``blocks`` that it searches."""
        rec, don, n_tiles = deal_tiles(placed, lenders, r_names, d_names, blocks, tiles)
        partitions = min(max(n_tiles, 1), _MOST_PARTITIONS)
        schema = T.StructType([*[T.StructField(c, placed.schema[c].dataType) for c in r_names],
                               T.StructField("target_pos", T.IntegerType()),
                               *[T.StructField(c, don.schema[c].dataType) for c in d_names],
                               T.StructField("distance", T.DoubleType()),
                               T.StructField("donor_value", T.DoubleType())])
        search = _tile_search(r_names, d_names, list(features), targets, k, p, schema.names)
        return (rec.repartition(partitions, "r_tile").groupBy("r_tile")
                .cogroup(don.repartition(partitions, "d_tile").groupBy("d_tile"))
                .applyInPandas(search, schema))

    def place(most: int | None) -> DataFrame:
        return cut_lineage(rows.withColumn("blocks", blocks.to_search(targets, k, p, most, "rv_")), "receivers")

    placed, two_steps = place(most_blocks), False
    if most_blocks is None and blocks.n_rows > tiles.one_step_donors:
        n_blocks = placed.agg(F.avg(F.size("blocks"))).first()[0] or 0.0
        two_steps = n_blocks * blocks.n_rows / np.count_nonzero(blocks.rows) > tiles.one_step_donors
    if two_steps:
        placed = place(1)
    per_tile = compared(placed.withColumns({c: F.lit(None).cast("double") for c in bounds}))
    if two_steps:
        # What the nearest block holds tells which of the others can hold anything nearer.
        per_tile = cut_lineage(per_tile, "nearest_blocks")
        kth = F.get(F.array_sort(F.collect_list("distance")), F.lit(k - 1))
        found = per_tile.groupBy(*r_names).pivot("target_pos", list(range(len(targets)))).agg(kth)
        found = found.select(*[F.col(c).alias(f"__{c}") for c in r_names],
                             *[F.col(str(i)).alias(c) for i, c in enumerate(bounds)])
        same = reduce(Column.__and__, [F.col(c) == F.col(f"__{c}") for c in r_names])
        others = F.array_except(blocks.to_search(targets, k, p, None, "rv_", [F.col(c) for c in bounds]), "blocks")
        rest = placed.join(found, same, "left").withColumn("blocks", others).where(F.size("blocks") > 0)
        per_tile = per_tile.union(compared(cut_lineage(rest.select(*placed.columns, *bounds), "receivers")))
    target = F.element_at(F.array(*[F.lit(t) for t in targets]), F.col("target_pos") + 1)
    best_first = Window.partitionBy(*r_names, "target").orderBy("distance", *d_names)
    return (per_tile.withColumn("target", target)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select(*r_names, "target", *d_names, "rank", "distance", "donor_value"))


def recall(approximate: DataFrame, exact: DataFrame, key: str) -> float:
    """Share of the exact nearest donors that an approximate search found."""
    cols = [f"r_{key}", "target", f"d_{key}"]
    found = exact.select(*cols).join(approximate.select(*cols), cols, "left_semi").count()
    return found / max(exact.count(), 1)


def _any_null(cols: list[str]) -> F.Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def knn_impute(df: DataFrame, key: list[str] | str, features: list[str],
               targets: list[str] | None = None, k: int = 10, p: int | None = None,
               donors: DataFrame | None = None, donor_key: list[str] | str | None = None,
               tiles: TileSizes = TileSizes(), blocks: DonorBlocks | None = None) -> DataFrame:
    """Fill each null target cell with the mean of its ``k`` nearest donors' values.

    ``df`` holds the rows to fill: the ``key`` columns (unique, non-null), the
    distance ``features`` and the ``targets`` (by default the features). Donors
    are ``donors`` (keyed by ``donor_key``, by default ``key``) when given, else
    the rows of ``df`` itself; a donor lends a target it has, and distances use
    unfilled values, so one filled cell never feeds another. A cell with no donor
    at a defined distance takes the mean of the target over the donors. Value
    columns come back as double in the input order; present values are unchanged
    and the row count never changes. NaN counts as null. A target that no donor has
    is an error when a row lacks it.

    A job that fills many batches from the same stored donors passes their
    ``blocks``, so that they are neither copied nor divided again.
    """
    key_cols = _as_list(key)
    d_key = key_cols if donor_key is None else _as_list(donor_key)
    targets = list(features) if targets is None else list(targets)
    value_cols = list(dict.fromkeys(list(features) + list(targets)))
    other_cols = [c for c in df.columns if c not in key_cols and c not in value_cols]
    typed = df.select(*key_cols, *other_cols,
                      *[nan_to_null(F.col(c).cast("double")).alias(c) for c in value_cols])
    typed = cut_lineage(typed)
    needs = _any_null(targets)
    receivers = typed.filter(needs)
    complete = typed.filter(~needs)
    n_receivers, *present = receivers.agg(
        F.count(F.lit(1)), *[F.count(c) for c in value_cols]).first()
    if n_receivers == 0:
        return typed.select(*df.columns)
    present = dict(zip(value_cols, present))

    donor_rows = typed if donors is None else donors
    donor_rows = donor_rows.select(
        *d_key, *[nan_to_null(F.col(c).cast("double")).alias(c) for c in value_cols])
    if blocks is None:
        if donors is not None:
            donor_rows = cut_lineage(donor_rows)
        blocks = donor_blocks(donor_rows, features, targets, tiles.donors,
                              {c: present[c] / n_receivers for c in features})
    means = blocks.means
    for target in targets:
        if means[target] is None and present[target] < n_receivers:
            raise ValueError(f"no donor has a value for {target}")

    chosen = nearest_donors(receivers, donor_rows, key_cols, features, targets, k=k, p=p,
                            donor_key=d_key, tiles=tiles, blocks=blocks)
    r_keys = [f"r_{c}" for c in key_cols]
    fills = chosen.groupBy(*r_keys).pivot("target", targets).agg(F.avg("donor_value"))
    fills = fills.select(*[F.col(f"r_{c}").alias(c) for c in key_cols],
                         *[F.col(t).alias(f"__fill_{t}") for t in targets])
    filled = receivers.join(fills, on=key_cols, how="left")
    filled = filled.withColumns({
        t: F.coalesce(F.col(t), F.col(f"__fill_{t}"), F.lit(means[t]).cast("double"))
        for t in targets
    }).select(*typed.columns)
    return complete.unionByName(filled).select(*df.columns)
