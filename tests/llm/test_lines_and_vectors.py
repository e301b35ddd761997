"""Repeated lines and hard negatives against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm.cuckoo_filter import GOOD_SIZE, CuckooFilter
from marketlens.llm.hard_negatives import mine_hard_negatives, spanning_tree
from marketlens.llm.repeated_lines import LineIndex, drop_repeated_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def without_repeats(docs, min_chars):
    """Text, number of lines and of dropped lines for each document (key, text)."""
    keys = lambda text: [line.strip(" \t\n\x0b\x0c\r").translate(LOWER) for line in (text or "").split("\n")]
    first = {}
    for doc, text in docs:
        for key in keys(text):
            first[key] = min(first.get(key, doc), doc)
    found = {}
    for doc, text in docs:
        lines = (text or "").split("\n")
        kept = [line for line, key in zip(lines, keys(text), strict=True) if len(key) < min_chars or first[key] == doc]
        found[doc] = ("\n".join(kept) if text is not None else None, len(lines), len(lines) - len(kept))
    return found


@pytest.fixture(scope="module")
def texts():
    """Made-up documents of lines that differ in case and white space, one of them in every third text."""
    rng = random.Random(3)
    lines = [rng.choice(["", " ", "\t", "é", "İ"]) + "".join(rng.choices("aAbB ", k=rng.randrange(8))) + "\r"
             for _ in range(60)]
    docs = [(i, "\n".join(rng.choices(lines, k=rng.randrange(9)) + ["All rights reserved"] * (i % 3 == 0)))
            for i in range(150)]
    return [*docs, (150, None), (151, ""), (152, "\n\n"), (153, "x" * 200_000 + "\nall rights reserved ")]


def as_dict(rows):
    return {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in rows.collect()}


def test_repeated_lines(spark, texts):
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in texts], "doc_id long, text string, line string, n_lines string")
    assert as_dict(drop_repeated_lines(docs.repartition(5), 4)) == without_repeats(texts, 4)
    assert drop_repeated_lines(docs.limit(0)).isEmpty()


def test_lines_of_documents_without_a_key_come_last(spark):
    docs = spark.createDataFrame([(None, "a common line\n1"), (5, "a common line\n2"), (None, "a common line\n1")],
                                 "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.text) for r in drop_repeated_lines(docs).collect()) == [
        (0, "1"), (0, "1"), (5, "a common line\n2")]


def test_an_index_takes_documents_and_gives_them_back(spark, texts, tmp_path):
    frame = lambda rows: spark.createDataFrame(rows, "doc_id long, text string")
    late, early = texts[:80], texts[80:]
    index = LineIndex.create(frame(early), str(tmp_path / "1"), 4)
    more = index.insert(frame(late), str(tmp_path / "2"))
    assert as_dict(more.without_repeats(frame(texts))) == without_repeats(texts, 4)
    gone = {i for i, _ in texts if i % 4 == 0}
    left = [(i, t) for i, t in texts if i not in gone]
    less = more.delete(frame([(i, "") for i in gone]), str(tmp_path / "3"))
    assert as_dict(less.without_repeats(frame(left))) == without_repeats(left, 4)
    fresh = LineIndex.create(frame(left), str(tmp_path / "4"), 4)
    table = lambda i: {(bytes(r.line), r.n, r.first_doc) for r in i.counts.collect()}
    assert table(less) == table(fresh)
    # What nobody holds any more has left the filter.
    used = lambda i: sum(np.count_nonzero(np.frombuffer(r["filter"], np.uint16)) for r in i.filters.collect())
    assert used(less) == used(fresh) == less.counts.count()


def test_a_filter_misses_no_member_and_forgets():
    hashes = np.random.default_rng(1).integers(-1 << 63, (1 << 63) - 1, GOOD_SIZE)
    members = CuckooFilter()
    members.add(hashes[:1000])
    members.add(np.repeat(hashes[1000:1003], 3))
    members.add(hashes[1003:])
    assert members.contains(hashes).all() and not members.contains(hashes + 12345).sum() > 100
    members = CuckooFilter(members.prints.tobytes())
    members.remove(np.concatenate([hashes[:1000], np.repeat(hashes[1000:1003], 3)]))
    assert members.contains(hashes[1003:]).all() and not members.contains(hashes[:1003]).sum() > 5
    members.remove(hashes[1003:])
    assert not members.prints.any()


def hard_negatives(rows, least=80):
    """anchor, positive, rank, negative and both scores, by comparing every row with every anchor."""
    found = []
    for anchor, label, vector in rows:
        if anchor % 10:
            continue
        score = lambda row: int(np.dot(row[2], vector))
        ordered = sorted(rows, key=lambda row: (-score(row), row[0]))
        for positive in [r for r in ordered if r[1] == label and r[0] != anchor][:5]:
            limit = score(positive)
            near = [r for r in ordered if r[1] != label and least * limit <= 100 * score(r) <= 100 * limit][:5]
            found += [(anchor, positive[0], n + 1, r[0], limit, score(r)) for n, r in enumerate(near)]
    return sorted(found)


@pytest.mark.parametrize("size", [1, 300])
def test_hard_negatives(spark, size):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(5, 12)) * size
    vectors = [(centres[i % 5] + rng.normal(size=12) * size * (i % 4) / 8).tolist() for i in range(400)]
    vectors[50:90] = [vectors[50]] * 40  # one very common vector
    rows = [(i, int(rng.integers(3)), v) for i, v in enumerate(vectors)]
    whole = [(i, label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows]
    odd = [(1000, None, vectors[0]), (1010, 1, None), (1020, 1, [float("nan")] * 12), (1030, 1, [float("inf")] * 12),
           (1040, 1, [None] * 12), (None, 1, vectors[0])]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, label int, embedding array<double>, id int")
    found = mine_hard_negatives(table.repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == hard_negatives(whole)
    assert mine_hard_negatives(table.limit(0), F.lit(True)).isEmpty()
    assert mine_hard_negatives(table, F.lit(False)).isEmpty()


def test_a_spanning_tree_is_the_shortest():
    vectors = np.array([[0.0, 1], [0, 9], [0, 2], [0, 8], [5, 8]])
    parent, edge, depth = spanning_tree(vectors)
    assert parent[0] == -1 and edge[0] == 1 and edge[1:].sum() == 1 + 6 + 1 + 5
    assert (depth[1:] == depth[parent[1:]] + 1).all()
