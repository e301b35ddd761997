"""Hard negatives for training embedding models.

An anchor's positives are the rows of its own label that score highest with it. Its
hard negatives are rows of other labels that score nearly as high as a positive.

Anchors form spanning trees with short edges. By the Cauchy-Schwarz inequality, the
scores of two neighbours in the tree with one candidate differ by no more than the
length of their edge times the candidate's norm. A parent's scores thus bound those of
its children, and a child is scored only with candidates whose bounds reach into the
window that it searches.

The anchors are a table in the shared folder. Each task reads it block by block and
compares it with the candidates of its own partition, so no candidate is shuffled and no
task holds all anchors. What a task sends on is at most the wanted number of rows for
each anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.shared_files import filesystem_of
from marketlens.session import fresh_workspace

#: Anchors in one tree, and candidates compared with it at a time.
BLOCK_ANCHORS, BLOCK_CANDIDATES = 512, 4096
#: Components of candidates that a task holds while it reads the anchors once.
HELD_COMPONENTS = 1 << 23
#: An anchor that must be scored with more than this share of a block is scored with all of it.
_DENSE = 0.2


class Rows(NamedTuple):
    """Some rows: their keys, labels and vectors, and the norms of these."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


def _rows(batch: pa.RecordBatch, scale: int) -> Rows:
    """The rows of a batch of id, label and vector; shorter vectors are filled up with zeros."""
    vectors = batch.column("vector")
    lengths = np.diff(vectors.offsets.to_numpy())
    matrix = np.zeros((len(lengths), lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    norms = np.sqrt((matrix * matrix).sum(axis=1))
    if norms.max(initial=0) ** 2 >= 1 << 53:
        raise ValueError("scores of such large components would not be exact")
    return Rows(batch.column("id").to_numpy(), batch.column("label").to_numpy(), matrix, norms)


def _joined(parts: list[Rows]) -> Rows:
    """All rows by ascending key, so that the first of equal scores has the smallest one."""
    width = max(p.vectors.shape[1] for p in parts)
    vectors = np.concatenate([np.pad(p.vectors, ((0, 0), (0, width - p.vectors.shape[1]))) for p in parts])
    ids, labels, norms = (np.concatenate(c) for c in zip(*((p.ids, p.labels, p.norms) for p in parts),
                                                        strict=True))
    order = np.argsort(ids, kind="stable")
    # Whole numbers below 2 ** 24 are exact in single precision, which is faster.
    kind = np.float32 if norms.max(initial=0) ** 2 < 1 << 24 else np.float64
    return Rows(ids[order], labels[order], vectors[order].astype(kind), norms[order])


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parent, length of the edge to it, and depth of each row in the shortest spanning tree.

    The tree hangs on the zero vector: the first row is its child, with parent -1.
    """
    n, squares = len(vectors), (vectors * vectors).sum(axis=1)
    parent, depth = np.full(n, -1), np.zeros(n, np.int64)
    nearest, done = np.full(n, np.inf), np.zeros(n, bool)
    nearest[0] = squares[0]
    for _ in range(n):
        node = int(np.argmin(np.where(done, np.inf, nearest)))
        done[node] = True
        depth[node] = depth[parent[node]] + 1 if parent[node] >= 0 else 0
        distance = squares + squares[node] - 2 * (vectors @ vectors[node])
        nearer = ~done & (distance < nearest)
        nearest[nearer], parent[nearer] = distance[nearer], node
    return parent, np.sqrt(np.maximum(nearest, 0)), depth


class AnchorTree:
    """A block of anchors and the scores of candidates with them, found along their tree."""

    def __init__(self, anchors: Rows):
        self.anchors = anchors
        self.parent, self.edge, self.depth = spanning_tree(anchors.vectors)
        # A little more than the edge, for what rounding adds along the tree.
        self.reach = self.edge * (1 + 1e-9) + anchors.norms * 1e-12

    def scores(self, candidates: Rows, wanted: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Anchors with their scores for each depth of the tree; minus infinity where unwanted.

        ``wanted(members, low, high)`` tells from the bounds which scores may matter.
        """
        width = min(self.anchors.vectors.shape[1], candidates.vectors.shape[1])
        theirs = candidates.vectors[:, :width]
        ours = self.anchors.vectors[:, :width]
        if self.anchors.norms.max() * candidates.norms.max() < 1 << 24:
            ours = ours.astype(theirs.dtype)
        row_of = np.zeros(len(self.parent), np.int64)  # an anchor's row among those of its depth
        low = high = np.zeros((1, len(candidates.ids)))  # every score with the zero vector
        for depth in range(self.depth.max() + 1):
            members = np.flatnonzero(self.depth == depth)
            above = row_of[self.parent[members]] if depth else np.zeros(1, np.int64)
            row_of[members] = np.arange(len(members))
            reach = self.reach[members][:, None] * candidates.norms
            low, high = low[above] - reach, high[above] + reach
            is_open = wanted(members, low, high)
            dense = is_open.mean(axis=1) > _DENSE
            exact = np.full(low.shape, -np.inf)
            low[dense] = high[dense] = exact[dense] = ours[members[dense]] @ theirs.T
            exact[dense] = np.where(is_open[dense], exact[dense], -np.inf)
            for row in np.flatnonzero(~dense & is_open.any(axis=1)):
                at = np.flatnonzero(is_open[row])
                low[row, at] = high[row, at] = exact[row, at] = theirs[at] @ ours[members[row]]
            yield members, exact


def _first(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each group; ties go to the smaller key."""
    order = np.lexsort((ids, -score, group))
    ordered = group[order]
    return order[np.arange(len(order)) - np.searchsorted(ordered, ordered) < k]


def _positives(tree: AnchorTree, candidates: Rows, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, score and key of the ``k`` best rows of each anchor's label."""
    anchors = tree.anchors

    def wanted(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        own = ((anchors.labels[members][:, None] == candidates.labels)
               & (anchors.ids[members][:, None] != candidates.ids))
        if low.shape[1] <= k:
            return own
        # k rows score at least this much, so those that cannot reach it are out.
        sure = np.partition(np.where(own, low, -np.inf), -k, axis=1)[:, -k]
        return own & (high >= sure[:, None])

    for members, scores in tree.scores(candidates, wanted):
        row, at = np.nonzero(scores > -np.inf)
        best = _first(row, scores[row, at], at, k)
        row, at = row[best], at[best]
        yield members[row], scores[row, at].astype(np.int64), candidates.ids[at]


def _negatives(tree: AnchorTree, windows: np.ndarray, candidates: Rows, k: int, least: int,
               most: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Anchor, place of the positive, score and key of the ``k`` best rows in each window.

    ``windows`` has the positives' scores for each anchor, NaN where there are fewer. Scores are
    compared as whole numbers, in percent.
    """
    anchors = tree.anchors
    lowest, highest = (np.where(windows * least <= windows * most, windows * share / 100, np.nan)
                       for share in (least, most))
    empty = np.isnan(lowest).all(axis=1)
    lowest = np.where(empty, np.inf, np.fmin.reduce(lowest, axis=1))
    highest = np.where(empty, -np.inf, np.fmax.reduce(highest, axis=1))

    def wanted(members: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return ((anchors.labels[members][:, None] != candidates.labels)
                & (high >= lowest[members][:, None] - 1) & (low <= highest[members][:, None] + 1))

    for members, scores in tree.scores(candidates, wanted):
        row, at = np.nonzero((scores >= lowest[members][:, None] - 1)
                             & (scores <= highest[members][:, None] + 1))
        score = scores[row, at].astype(np.int64)
        for place in range(windows.shape[1]):
            positive = windows[members[row], place]
            known = ~np.isnan(positive)
            positive = np.where(known, positive, 0).astype(np.int64)
            inside = np.flatnonzero(known & (least * positive <= 100 * score) & (100 * score <= most * positive))
            best = inside[_first(row[inside], score[inside], at[inside], k)]
            yield (members[row[best]], np.full(len(best), place), score[best], candidates.ids[at[best]])


def _compared(anchors: str, scale: int, search: Callable, names: list[str]) -> Callable:
    """The function that compares a partition's candidates with the table of anchors.

    ``search(batch of anchors, tree, candidates)`` yields arrays: the anchor, others, score and key.
    """

    def blocks() -> Iterator[pa.RecordBatch]:
        system, inner = filesystem_of(anchors)
        yield from pyarrow.dataset.dataset(inner, filesystem=system, format="parquet").to_batches(
            batch_size=BLOCK_ANCHORS)

    def with_all_anchors(held: list[Rows], k: int) -> Iterator[pa.RecordBatch]:
        everything = _joined(held)
        parts = [Rows(*(c[at:at + BLOCK_CANDIDATES] for c in everything))
                 for at in range(0, len(everything.ids), BLOCK_CANDIDATES)]
        for batch in blocks():
            if not batch.num_rows:
                continue
            tree = AnchorTree(_rows(batch, scale))
            found = [f for part in parts for f in search(batch, tree, part)]
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            group = columns[0] if len(columns) == 3 else columns[0] * k + columns[1]
            best = _first(group, columns[-2], columns[-1], k)
            columns[0] = tree.anchors.ids[columns[0]]
            yield pa.RecordBatch.from_arrays([pa.array(c[best]) for c in columns], names)

    def compare(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(_rows(batch, scale))
                size += held[-1].vectors.size
            if size >= HELD_COMPONENTS:
                yield from with_all_anchors(held, k)
                held, size = [], 0
        if held:
            yield from with_all_anchors(held, k)

    return compare


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id",
                        vector: str = "embedding", label: str = "label", scale: int = 256,
                        n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80,
                        most_percent: int = 100) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score nearly as high.

    A component x counts as the whole number ``floor(scale * x)``, and a score is the inner
    product, so results are exact. Ties go to the smaller key. The first ``n_positives`` other
    rows of an anchor's label are its positives; their negatives score from ``least_percent`` to
    ``most_percent`` of the positive's score. Columns: anchor_id, positive_id, rank (from 1),
    negative_id, positive_score and negative_score.

    Keys and labels are whole numbers. Rows without a key, label or vector take no part, nor do
    vectors with a null, NaN or infinite component; missing components at the end count as zero.
    Repeated rows are candidates each, but no positives of an anchor with the same key. Of anchors
    with the same key, the one with the smallest label and vector counts. Other columns are left
    out. An empty table, or one without anchors, gives an empty result. Components too large for
    exact scores (norms from 2 ** 26.5) are an error.
    """
    spark = vectors.sparkSession
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull()
                           & finite).select(F.col(key).cast("long").alias("id"),
                                            F.col(label).cast("long").alias("label"),
                                            F.col(vector).alias("vector"), is_anchor.alias("is_anchor"))
    rows = usable.drop("is_anchor")
    place = fresh_workspace(spark, "anchors")

    # Vectors with the same signs lie on the same side of many planes, so neighbours share a tree.
    signs = F.transform(F.slice("vector", 1, 16), lambda x: x > 0)
    (usable.where("is_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
     .select("id", "row.*").withColumn("signs", signs)
     .repartitionByRange("signs", "id").sortWithinPartitions("signs", "id").drop("signs")
     .write.parquet(f"{place}/all"))

    def positives_of(batch: pa.RecordBatch, tree: AnchorTree, part: Rows) -> Iterator:
        return _positives(tree, part, n_positives)

    compare = _compared(f"{place}/all", scale, positives_of, ["anchor_id", "score", "id"])
    best_first = [F.desc("score"), F.asc("id")]
    positives = (rows.mapInArrow(lambda batches: compare(batches, n_positives), "anchor_id long, score long, id long")
                 .withColumn("place", F.row_number().over(Window.partitionBy("anchor_id").orderBy(*best_first)))
                 .where(F.col("place") <= n_positives).groupBy("anchor_id")
                 .agg(F.array_sort(F.collect_list(F.struct("place", "id", "score"))).alias("positives")))
    anchors = spark.read.parquet(f"{place}/all")
    anchors.join(positives, anchors["id"] == positives["anchor_id"]).select(
        anchors["*"], F.col("positives.id").alias("positive_ids"),
        F.col("positives.score").alias("positive_scores")).write.parquet(f"{place}/with_positives")

    def negatives_of(batch: pa.RecordBatch, tree: AnchorTree, part: Rows) -> Iterator:
        windows = np.full((batch.num_rows, n_positives), np.nan)
        scores = batch.column("positive_scores")
        n_scores = np.diff(scores.offsets.to_numpy())
        windows[np.arange(n_positives) < n_scores[:, None]] = scores.flatten().to_numpy()
        return _negatives(tree, windows, part, n_negatives, least_percent, most_percent)

    search = _compared(f"{place}/with_positives", scale, negatives_of,
                       ["anchor_id", "place", "negative_score", "negative_id"])
    window = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    negatives = (rows.mapInArrow(lambda batches: search(batches, n_negatives),
                                 "anchor_id long, place long, negative_score long, negative_id long")
                 .withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= n_negatives))
    chosen = spark.read.parquet(f"{place}/with_positives").select(
        F.col("id").alias("anchor_id"), "positive_ids", "positive_scores")
    at = F.col("place").cast("int")
    return negatives.join(chosen, "anchor_id").select(
        "anchor_id", F.get("positive_ids", at).alias("positive_id"), "rank", "negative_id",
        F.get("positive_scores", at).alias("positive_score"), "negative_score")
