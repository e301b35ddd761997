"""The blocks of donors that receivers search: few, enough, and without needless copies."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from marketlens.operators import knn
from marketlens.operators.donor_blocks import donor_blocks
from marketlens.operators.knn import TileSizes, deal_tiles, nearest_donors, recall

FEATURES = ["a", "b", "c"]


def points(spark, rows: int, seed: int):
    """Random rows, a tenth of them at one value of ``a``, and ``c`` missing in each fifth row."""
    values = [F.rand(seed + i) * scale for i, scale in enumerate((1000, 300, 10))]
    return spark.createDataFrame(
        spark.range(rows).select(
            "id", F.when(F.col("id") % 10 == 0, 0.0).otherwise(values[0]).alias("a"),
            values[1].alias("b"), F.when(F.col("id") % 5 > 0, values[2]).alias("c")).collect(),
        "id long, a double, b double, c double")


def test_a_donor_goes_only_where_it_can_be_needed(spark):
    donors = points(spark, 20_000, 1)
    blocks = donor_blocks(donors, FEATURES, ["c"], 500)
    assert blocks.rows.sum() == 20_000 and (blocks.rows > 0).sum() >= 40
    placed = donors.withColumn("block", blocks.block())
    for n_receivers in (200, 2000):
        receivers = (points(spark, 5 * n_receivers, 9).where("c is null")
                     .withColumn("blocks", blocks.to_search(["c"], 5, 3.0)))
        searched = [blocks.rows[r.blocks].sum() for r in receivers.select("blocks").collect()]
        assert np.mean(searched) < 0.2 * 20_000
        _, dealt, _ = deal_tiles(receivers, placed, ["id"], ["id"], blocks, TileSizes())
        assert dealt.count() <= 20_000
    _, dealt, _ = deal_tiles(receivers, placed, ["id"], ["id"], blocks, TileSizes(receivers=100))
    assert dealt.count() <= 2000 / 100 * 20_000


def test_approximate_search_finds_most_donors_and_leaves_nobody_without(spark):
    table = points(spark, 10_000, 3)
    receivers = table.where("c is null")
    tiles = TileSizes(donors=200)
    exact = nearest_donors(receivers, table, "id", FEATURES, ["c"], k=5, tiles=tiles)
    near = nearest_donors(receivers, table, "id", FEATURES, ["c"], k=5, tiles=tiles, most_blocks=2)
    assert recall(near, exact, "id") > 0.8
    assert near.groupBy("r_id").count().where("count = 5").count() == receivers.count()


def test_groups_of_a_tile_hold_the_same_donors():
    rng = np.random.default_rng(6)
    y = np.round(rng.normal(size=(9000, 4)) * [300, 30, 3, 1])  # with ties
    y[rng.random(y.shape) < 0.05] = np.nan
    y[:2000] = y[0]  # a very common row
    x = np.concatenate([y[rng.permutation(9000)[:500]], [[np.nan] * 4, [1e6] * 4, [np.nan, 0, np.nan, np.nan]]])
    x[:250, 0] = np.nan
    whole, grouped = ([np.concatenate(c) for c in zip(*search(x, y, 10, 4.0))]
                      for search in (knn._nearest_in_tile, knn._nearest_by_groups))
    for expected, found in zip(whole, grouped, strict=True):
        np.testing.assert_array_equal(found, expected)


def test_a_known_bound_spares_the_comparison_with_the_sample(spark, monkeypatch):
    donors = points(spark, 5000, 1)
    blocks = donor_blocks(donors, FEATURES, ["c"], 500)
    rows, lacks = np.array([[500.0, 150.0, np.nan]] * 2), np.ones((2, 1), dtype=bool)
    compared = []
    monkeypatch.setattr(blocks, "_bound", lambda own, *_: compared.append(len(own)) or np.full(len(own), 1e9))
    near, far = blocks._search(rows, lacks, ["c"], 5, 3.0, None, np.array([[20.0], [np.inf]]))
    assert compared == [1] and 0 < len(near) < len(far)
    assert set(near) <= set(far) and (blocks.rows[far] > 0).all()


def test_a_second_search_keeps_only_donors_as_near_as_those_found(spark, monkeypatch):
    table = points(spark, 6000, 5)
    receivers = table.where("c is null and id < 1500")
    once = nearest_donors(receivers, table, "id", FEATURES, ["c"], k=5, tiles=TileSizes(donors=200))
    known, searched = [], knn._tile_search

    def search_and_note(*args):
        search = searched(*args)
        known.append(lambda rows: search(rows, given))
        return search

    given = table.where("c is not null").select(
        F.col("id").alias("d_id"), *[F.col(c).alias(f"dv_{c}") for c in FEATURES]).toPandas()
    monkeypatch.setattr(knn, "_tile_search", search_and_note)
    twice = nearest_donors(receivers, table, "id", FEATURES, ["c"], k=5, tiles=TileSizes(donors=200, one_step_donors=0))
    assert sorted(once.collect()) == sorted(twice.collect())
    rows = receivers.select(F.col("id").alias("r_id"), *[F.col(c).alias(f"rv_{c}") for c in FEATURES]).toPandas()
    assert len(known[1](rows.assign(bound_0=np.nan))) == 5 * 300
    assert len(known[1](rows.assign(bound_0=1e-6))) == 0


def test_donors_are_searched_once_where_the_sample_leaves_few_blocks(spark, monkeypatch):
    table = points(spark, 6000, 5)
    receivers = table.where("c is null and id < 1500")
    searches, searched = [], knn._tile_search
    monkeypatch.setattr(knn, "_tile_search", lambda *args: searches.append(1) or searched(*args))
    found = []
    for one_step_donors, expected in ((3000, 1), (0, 2)):
        searches.clear()
        tiles = TileSizes(donors=200, one_step_donors=one_step_donors)
        found.append(sorted(nearest_donors(receivers, table, "id", FEATURES, ["c"], k=5, tiles=tiles).collect()))
        assert len(searches) == expected
    assert found[0] == found[1] and len(found[0]) == 5 * 300
