"""Exact and near copies, repeated passages and fingerprints against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.exact_copies import mark_copies
from marketlens.llm.fingerprints import fingerprint, likeness, with_fingerprints
from marketlens.llm.repeated_passages import ALONE, OPEN, REPEATED, _judge_runs, remove_repeated
from marketlens.llm.simhash import near_duplicates, near_links


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with a shared passage, copies, near copies, one very common text and nulls."""
    rng = random.Random(2)
    words = lambda n: [rng.choice("alpha Beta gämma delta epsilon".split()) + str(rng.randrange(99))
                       for _ in range(n)]
    passage, some = " ".join(words(60)), [words(rng.randrange(1, 400)) for _ in range(60)]
    found = [" ".join(w) for w in some]
    found += [" ".join(w[:len(w) // 2]) + "\n" + passage + " " + " ".join(w) for w in some[:15]]
    found += [" \t".join(some[3]), " ".join(some[3]).upper(), " ".join([*some[4], "more"])]
    return [*found, *["the same"] * 40, "", None, " \n", "é" * 500, "é" * 500]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").repartition(3)


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    rows = {r.doc_id: r for r in mark_copies(docs).collect()}
    for content, group in groups.items():
        for _, i in group:
            assert (rows[i].keep_id, rows[i].group_size) == (min(group)[1], len(group))
            assert rows[i].text_sha256 == hashlib.sha256(content.encode()).hexdigest()
    assert mark_copies(docs.limit(0)).isEmpty()


def test_repeated_passages(docs, texts):
    data, size = [(t or "").encode() for t in texts], 40
    starts = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    rows = {r.doc_id: r for r in remove_repeated(docs, size).collect()}
    for i, d in enumerate(data):
        covered = set()
        for at in range(len(d) - size + 1):
            if starts[d[at:at + size]] > 1:
                covered.update(range(at, at + size))
        assert bytes(rows[i].kept) == bytes(b for at, b in enumerate(d) if at not in covered)
        assert sum(s.stop - s.start for s in rows[i].removed) == len(covered)
    for row in remove_repeated(docs, size + 1, whole_characters=True).collect():
        row.kept.decode()
    assert remove_repeated(docs.limit(0)).isEmpty()


def test_passages_are_cut_where_they_were_found_when_files_are_split_anew(spark, tmp_path):
    rng = random.Random(5)
    passage = "".join(rng.choices("abcdefgh ", k=300))
    own = ["".join(rng.choices("ijklmnop ", k=20 * i)) + chr(ord("A") + i // 3) for i in range(60)]
    rows = [(i, text + passage * (i % 3 == 0)) for i, text in enumerate(own)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(12).write.parquet(str(tmp_path / "docs"))
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    try:
        spark.conf.set(cost, "1")
        left = remove_repeated(spark.read.parquet(str(tmp_path / "docs")), from_files=True)
        spark.conf.set(cost, "1g")
        kept = {r.doc_id: r.kept.decode() for r in left.collect()}
    finally:
        spark.conf.set(cost, before)
    assert kept == dict(enumerate(own))


def test_runs_of_one_bucket_are_judged_as_they_come():
    rng, read = random.Random(6), 0
    rows = sorted([(1, rng.randrange(600)) for _ in range(900)] + [(b, rng.randrange(2)) for b in range(2, 300) for _ in "abc"]
                  + [(300, 0)])
    table = pa.table({"slot": [r[0] for r in rows], "content": [r[1] for r in rows],
                      "state": np.full(len(rows), ALONE, np.int8),
                      **{name: np.arange(len(rows)) for name in ("row", "start", "stop")}})

    def batches():
        nonlocal read
        for batch in table.to_batches(max_chunksize=7):
            read += 1
            yield batch

    found = {REPEATED: [], OPEN: []}
    for n, judged in enumerate(_judge_runs(batches())):
        assert read <= n + 1
        for kind, row in zip(judged["kind"].to_pylist(), judged["row"].to_pylist(), strict=True):
            found[kind].append(rows[row] if kind == OPEN else row)
    sizes, contents = Counter(rows), Counter(bucket for bucket, _ in set(rows))
    assert sorted(found[REPEATED]) == [i for i, r in enumerate(rows) if sizes[r] > 1]
    assert sorted(found[OPEN]) == sorted(r for r in set(rows) if contents[r[0]] > 1)


def test_near_copies(docs, texts):
    prints = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in runs]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(texts)))
    for _ in range(len(texts)):
        new = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
        if new == group:
            break
        group = new
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert [rows[i].fingerprint for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i].component_id for i in range(len(texts))] == group
    assert near_duplicates(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_between_close_numbers(spark, distance):
    rng = random.Random(4)
    numbers = {rng.getrandbits(63) for _ in range(20)}
    numbers |= {n ^ 1 << rng.randrange(63) ^ 1 << rng.randrange(63) for n in numbers for _ in range(20)}
    found = near_links(spark.createDataFrame([(n,) for n in numbers], "fingerprint long"), distance)
    wanted = {(a, b) for a in numbers for b in numbers if a < b and (a ^ b).bit_count() <= distance}
    rows = [(r.a, r.b) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == wanted


def test_components_of_a_chain(spark):
    links = [(i, i + 1) for i in range(200)] + [(500, 501), (501, 501), (500, None)]
    rows = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    sizes = Counter(r.component for r in rows)
    assert sorted(sizes.values()) == [2, 201]


def test_fingerprints_estimate_the_share_of_common_shingles(spark, docs):
    rng = random.Random(3)
    rows = []
    for n in (1, 4, 5, 30, 200, 900) * 4:
        a = [str(rng.random()) for _ in range(n)]
        cut = rng.randint(0, n)
        b = a[:cut] + [str(rng.random()) for _ in range(n - cut)]
        runs = [{tuple(w[i:i + 5]) for i in range(max(1, n - 4))} for w in (a, b)]
        rows.append((" ".join(a), "\n".join(b), len(runs[0] & runs[1]) / len(runs[0] | runs[1])))
    compared = spark.createDataFrame(rows, "a string, b string, truth double").select(
        F.abs(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))) - F.col("truth")).alias("error"))
    errors = [r.error for r in compared.collect()]
    assert max(errors) < 0.17 and sum(errors) / len(errors) < 0.04
    marked = with_fingerprints(docs)
    assert marked.groupBy(F.coalesce("text", F.lit(""))).agg(
        F.count_distinct("fingerprint").alias("n")).where("n > 1").isEmpty()
