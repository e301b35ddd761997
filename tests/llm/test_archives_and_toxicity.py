"""Archives read back whole, toxicity scores on judgements held out, and the pipeline."""

import base64
import hashlib
import random
from collections import Counter

import numpy as np

import corpus_pipeline
from marketlens.llm import tables
from marketlens.llm.label_model import KnownCases, fit_label_model
from marketlens.llm.toxicity import choose_voters, document_toxicity, fit_toxicity
from marketlens.llm.warc import read_records, write_archives


def test_archives(spark, tmp_path):
    # Made-up pages: equal payloads, missing parts, a URL with a line break.
    rows = [(1, "http://a/", "<p>é</p>"), (2, "http://b/\nx", "<p>é</p>"), (3, None, None), (4, "c", ""),
            (-9, "d", "other\r\n\r\n"), (None, "e", "<p>é</p>"), (7, "f", "x" * 300_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, path string")
    index = write_archives(pages.repartition(3), str(tmp_path))
    assert index.count() == len(rows)
    found = {r.page_id: r for r in read_records(index).collect()}
    for page, _, html in rows:
        data = (html or "").encode()
        assert found[page].payload_bytes == len(data)
        assert found[page].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[page].payload in (None, data)
    assert {k: r.refers_to for k, r in found.items()} == {
        1: None, 2: 1, 3: None, 4: 3, -9: None, None: 1, 7: None}
    assert [r.page_id for r in read_records(index.where("page_id = 7")).collect()] == [7]


def test_toxicity_on_held_out_judgements(spark, sf01):
    scores = document_toxicity(spark, sf01)
    judged = scores.where("held_out").join(tables.labels(spark, sf01), "doc_id").toPandas()
    toxic, clean = judged[judged.toxic == 1], judged[judged.toxic == 0]
    assert clean.predicted.mean() < 0.03 and toxic.predicted.mean() > 0.5
    assert toxic.score.mean() > 10 * clean.score.mean()


def test_toxicity_without_judgements(spark):
    docs = spark.createDataFrame([(1, "You moron"), (2, None), (3, "a fine day")] * 9, "doc_id long, text string")
    judged = spark.createDataFrame([], "text string, toxic int")
    scores = lambda rows: rows.select("doc_id", fit_toxicity(rows, judged).score("text").alias("score"))
    found = {r.doc_id: r.score for r in scores(docs).collect()}
    assert found[1] > 0.3 and found[2] == found[3] < 0.3
    assert scores(docs.limit(0)).isEmpty()


def test_voters_are_features_that_chance_does_not_explain(spark):
    # Made-up judgements: one word family, one pattern and one rare word in toxic texts only.
    rows = [(f"grumblings g{i} BAD BAD BAD w{i}" if i % 2 else f"grumbler {'once' * (i == 2)} d*mn w{i}", 1) for i in range(20)]
    rows += [(f"a fine day w{i}", 0) for i in range(60)] + [("grum", None), (None, 0)]
    voters, known = choose_voters(spark.createDataFrame(rows, "text string, toxic int"))
    assert {"grumbl*", "<masked word>", "idiot"} <= set(voters)
    assert not {"grumbler", "grumb*", "once", "fine"} & set(voters)
    assert (known.inside, known.outside, known.calls_inside[voters.index("grumbl*")]) == (20, 61, 20)


def test_label_model_finds_how_reliable_voters_are(spark, tmp_path):
    # Made-up votes: voters 0 to 3 with given rates, and 4 and 5, which repeat 3.
    rng = np.random.default_rng(8)
    truth = rng.random(30_000) < 0.2
    inside, outside = np.array([0.7, 0.5, 0.4, 0.4]), np.array([0.01, 0.05, 0.2, 0.02])
    spoken = rng.random((len(truth), 4)) < np.where(truth[:, None], inside, outside)
    spoken = np.column_stack([spoken, spoken[:, 3], spoken[:, 3]])
    votes = Counter(tuple(map(int, np.flatnonzero(row))) for row in spoken)
    spark.createDataFrame([(list(v), n) for v, n in votes.items()], "votes array<int>, n long").write.parquet(
        str(tmp_path / "votes"))
    few = slice(0, 1500)
    calls = [spoken[few][truth[few] == side].sum(axis=0) for side in (True, False)]
    known = KnownCases(truth[few].sum(), (~truth[few]).sum(), *map(np.array, calls))
    model = fit_label_model(spark.read.parquet(str(tmp_path / "votes")), 6, known)
    assert abs(model.prior - 0.2) < 0.05
    # The share of calls that are right: 0.95, 0.71, 0.33 and 0.83.
    right = lambda prior, inside, outside: prior * inside / (prior * inside + (1 - prior) * outside)
    found = right(model.prior, model.rate_inside, model.rate_outside)[:4]
    assert np.abs(found - right(0.2, inside, outside)).max() < 0.1
    assert model.correlation[3:].min() > 2 and model.correlation[:3].max() < 1.5


def test_pipeline_on_documents_with_gaps(spark, sf01, tmp_path):
    folder = sf01.replace("sf0.01", "sf0.001")
    docs = tables.documents(spark, folder)
    docs.unionByName(spark.createDataFrame([(None, None, None, None, None)], docs.schema)).write.parquet(
        str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.dtypes == docs.dtypes, name
        assert kept.where("doc_id is null").count() == 1, name
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100


def test_pipeline_judges_rows_without_or_with_repeated_ids(spark, sf01, tmp_path):
    # Made-up texts; the insults stand for a toxic one.
    rng = random.Random(7)
    wording = lambda: " ".join("".join(rng.choices("bcdfglmnrt", k=6)) for _ in range(150))
    same, no_id, clean, near = (wording() for _ in range(4))
    toxic = "You pathetic idiot, you stupid moron, worthless disgusting scum, trash, loser, clown. " + wording()
    rows = [(-1, same), (-1, same), (-1, same), (None, no_id), (None, no_id), (-2, clean), (-2, toxic),
            (None, toxic + " indeed"), (None, near), (None, near.upper())]
    folder = sf01.replace("sf0.01", "sf0.001")
    docs = tables.documents(spark, folder)
    added = spark.createDataFrame([(i, t, "en", "made up", len(t)) for i, t in rows], docs.schema)
    docs.unionByName(added).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
    left = Counter(r.text.lower() for r in docs.where("source = 'made up'").collect())
    assert left == Counter([same, no_id, clean, near])
