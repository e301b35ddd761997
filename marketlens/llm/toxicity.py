"""Toxicity scores by weak supervision.

Voters are words, beginnings of words and patterns that judged texts tie to toxicity. A
generative label model estimates from the votes on all texts how accurate each voter is
and how far voters repeat each other. Its posterior labels train a linear classifier on
the same features, which gives the scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm import tables
from marketlens.llm.label_model import KnownCases, fit_label_model
from marketlens.session import cut_lineage

#: Insults that are always voters.
INSULTS = ("idiot", "moron", "stupid", "pathetic", "disgusting", "worthless", "loser", "scum",
           "trash", "clown")
#: Lengths of the word beginnings that may become voters; they are written with a star.
BEGINNINGS = (4, 5, 6)
#: Patterns that may become voters.
PATTERNS = {name: re.compile(pattern) for name, pattern in {
    "<insulted reader>": rf"\b[Yy]ou(?:'re| are)?(?: \w+){{0,2}} (?:{'|'.join(INSULTS)})",
    "<threat>": r"\b(?:[Kk]ill|[Hh]urt|[Hh]ang) you(?:rself)?\b",
    "<order to leave>": r"\b(?:[Ss]hut up|[Gg]et lost|[Gg]o to hell|[Dd]rop dead)\b",
    "<masked word>": r"\b[A-Za-z]+\*+[A-Za-z]+\b",
    "<shouting>": r"\b[A-Z]{4,} [A-Z]{2,} [A-Z]{2,}[ !]+!",
}.items()}
#: Judged texts that voters are chosen by: of more, a random sample of about this size.
MAX_JUDGED = 20_000

_WORD = re.compile(r"[^\W\d_]+")


def features_of(text: str) -> set[str]:
    """All words of a text, the beginnings of the longer ones, and the patterns that it contains."""
    words = set(_WORD.findall(text.lower()))
    found = {name for name, pattern in PATTERNS.items() if pattern.search(text)}
    return found | words.union(f"{w[:n]}*" for n in BEGINNINGS for w in words if len(w) > n)


def choose_voters(judged: DataFrame) -> tuple[list[str], KnownCases | None]:
    """Features that stand in toxic texts at least nine in ten times, and the fixed insults.

    ``judged`` has text and toxic (0 or 1); null judgements are left out. A feature
    counts once for each text. The more features there are, the more texts each one needs: by
    Chernoff's bound, less than one of all features would be chosen by chance. Of a word and its
    beginnings, only the best one is chosen, as they would always vote together. Returns the
    voters, and what the judged texts tell of them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found.update((feature, toxic) for feature in features_of(text))
        if found:
            keys = list(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys]), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([found[k] for k in keys], pa.int64())], ["feature", "toxic", "n"])

    rows = judged.where("toxic is not null").select(F.coalesce("text", F.lit("")).alias("text"),
                                                    F.col("toxic").cast("int"))
    n_texts, n_toxic = rows.agg(F.count("*"), F.sum("toxic")).first()
    if not n_toxic or n_toxic == n_texts:
        return list(INSULTS), None
    share = n_toxic / n_texts
    counts = cut_lineage(rows.mapInArrow(count, "feature string, toxic int, n long").groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("toxic")).alias("bad")), "features")
    own = F.col("bad") / F.col("n")
    surprise = F.col("n") * (own * F.log(own / share) + F.when(own < 1, (1 - own) * F.log(
        (1 - own) / (1 - share))).otherwise(0))
    best = counts.where(F.col("feature").isin(*INSULTS) | (F.col("bad") >= 0.9 * F.col("n"))
                        & (surprise > math.log(counts.count()))).collect()
    best.sort(key=lambda r: (r["bad"] / r["n"], r["bad"], len(r["feature"].rstrip("*")), r["feature"]), reverse=True)
    heard = {r["feature"]: (r["bad"], r["n"] - r["bad"]) for r in best} | {
        insult: (0, 0) for insult in INSULTS if insult not in {r["feature"] for r in best}}
    voters: list[str] = []
    for feature in heard:
        stem = feature.rstrip("*")
        if not any(stem.startswith(v.rstrip("*")) or v.startswith(stem) for v in voters):
            voters.append(feature)
    calls = np.array([heard[v] for v in voters], float).T
    return voters, KnownCases(n_toxic, n_texts - n_toxic, *calls)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: what each feature adds to the log odds of toxicity."""

    weights: dict[str, float]
    intercept: float

    def present(self, text: str) -> list[str]:
        """The features of a text that the model knows."""
        known = self.weights.keys()
        words = set(_WORD.findall(text.lower()))
        found = [name for name, pattern in PATTERNS.items() if name in known and pattern.search(text)]
        found += words & known
        for n in BEGINNINGS:
            found += {w[:n] + "*" for w in words if len(w) > n} & known
        return found

    def score(self, text: str) -> Column:
        """The probability from 0 to 1 that the text in a column is toxic; null counts as empty."""

        @F.pandas_udf("double")
        def scored(texts: pd.Series) -> pd.Series:
            odds = (self.intercept + math.fsum(map(self.weights.__getitem__, self.present(t))) for t in texts)
            return pd.Series([1 / (1 + math.exp(-max(-30.0, min(30.0, x)))) for x in odds], dtype=float)

        return scored(F.coalesce(text, F.lit("")))


def fit_toxicity(docs: DataFrame, judged: DataFrame, text: str = "text") -> ToxicityModel:
    """Learn from the votes on all texts of ``docs``; ``judged`` (text, toxic) only chooses the voters.

    Without any judgements, the fixed insults alone are voters. An empty table gives a model
    that takes every text for clean.
    """
    voters, known_cases = choose_voters(judged)
    number = {name: i for i, name in enumerate(voters)}
    known = ToxicityModel(dict.fromkeys(voters, 0.0), 0.0)

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = [sorted(number[f] for f in known.present(t)) for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(votes, pa.list_(pa.int32()))], ["votes"])

    texts = docs.select(F.coalesce(text, F.lit("")).alias("text"))
    # Most texts have no votes at all, so equal votes are one row.
    votes = cut_lineage(texts.mapInArrow(vote, "votes array<int>").groupBy("votes").agg(
        F.count("*").alias("n")), "votes")
    if votes.isEmpty():
        return ToxicityModel({}, -30.0)
    posterior = fit_label_model(votes, len(voters), known_cases).posterior("votes")

    vectors = CountVectorizerModel.from_vocabulary([str(i) for i in range(len(voters))], "names", "features")
    both = (votes.select(F.col("votes").cast("array<string>").alias("names"), "n", posterior.alias("posterior"))
            .withColumn("label", F.explode(F.array(F.lit(0.0), F.lit(1.0))))
            .withColumn("weight", F.col("n") * F.abs(1 - F.col("label") - F.col("posterior"))))
    model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50, standardization=False).fit(
        vectors.transform(both).select("features", "label", "weight"))
    weights = dict(zip(voters, map(float, model.coefficients), strict=True))
    return ToxicityModel({name: weight for name, weight in weights.items() if weight}, float(model.intercept))


def held_out(key: str = "doc_id") -> Column:
    """Whether a document's judgement is kept for measuring: a quarter, by a checksum of its id."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2


def judged_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """text and toxic of documents with judgements that are not held out, MAX_JUDGED or so at most.

    The sample is drawn before the texts are read, so it is small enough to go to every task.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    share = MAX_JUDGED / max(1, known.count())
    sample = known.sample(share, seed=1) if share < 1 else known
    return docs.join(F.broadcast(sample), "doc_id").select("text", "toxic")


def document_toxicity(spark, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity scores of all documents; a quarter of the labels is held out to measure them."""
    docs = tables.documents(spark, folder)
    model = fit_toxicity(docs, judged_texts(docs, tables.labels(spark, folder)))
    return docs.select("doc_id", held_out().alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int"))
