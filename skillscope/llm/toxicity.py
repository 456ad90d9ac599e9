"""Toxicity scores from weak supervision.

Many weak voters judge a sample of texts: the given label, words mined from labelled
documents, and patterns of heated writing. A generative model estimates how often each votes
so on toxic and on clean text and which voters repeat one another, which gives every sample
text a probability of being toxic. A linear classifier learns from these and scores the whole
corpus.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

WORDS = re.compile(r"[^\W\d_]+")
STEM_LENGTHS = (4, 5, 6, 7)

PATTERNS = tuple(map(re.compile, (
    r"!!",  # exclamation
    r"\b[A-Z]{4,}\b",  # shouting
    r"([^\W\d_])\1\1\1",  # drawn-out letters
    r"\b\w[*#@$%]{2,}\w?\b",  # masked words
    r"(?i)\b(?:shut up|go away|hate you)\b",
)))

# Labelled documents the model is fitted on, stems it may know, and how many of these vote.
SAMPLE_DOCUMENTS = 8_000
LEXICON = 1_000
VOTERS = 200
# Evidence (likelihood ratio statistic) from which a stem enters the lexicon.
EVIDENCE = 30.0
# Correlation, beyond what the label explains, from which voters count as repeating each other.
DEPENDENT = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    bias: float
    weights: dict[str, float]

    def score(self, text: str | None) -> float:
        known = stems(text or "") & self.weights.keys()
        return float(1 / (1 + np.exp(-np.clip(self.bias + sum(map(self.weights.get, known)), -500, 500))))


def stems(text: str) -> set[str]:
    """The first letters of all words of a text."""
    words = set(WORDS.findall(text.lower()))
    return {w[:n] for n in STEM_LENGTHS for w in words if len(w) >= n}


def mined_lexicon(sample: DataFrame) -> list[str]:
    """Stems that toxic documents use far more often than clean ones, strongest first."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (toxic if label else clean).update(stems(text or ""))
        names = list(toxic)  # a stem that toxic documents never use is no candidate anywhere
        yield pa.record_batch({"stem": pa.array(names, pa.string()), "in_toxic": pa.array([toxic[s] for s in names], pa.int64()),
                               "in_clean": pa.array([0] * len(names), pa.int64())})
        names = list(clean)
        yield pa.record_batch({"stem": pa.array(names, pa.string()), "in_toxic": pa.array([0] * len(names), pa.int64()),
                               "in_clean": pa.array([clean[s] for s in names], pa.int64())})

    total = sample.agg(F.sum("toxic").alias("toxic"), F.count("*").alias("all")).first()
    if not total["toxic"] or total["toxic"] == total["all"]:
        return []
    share = total["toxic"] / total["all"]
    t, n = F.col("in_toxic"), F.col("in_toxic") + F.col("in_clean")
    term = lambda seen, expected: F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)
    evidence = 2 * (term(t, n * share) + term(n - t, n * (1 - share)))
    found = (sample.mapInArrow(counts, "stem string, in_toxic long, in_clean long").groupBy("stem")
             .agg(F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean"))
             .withColumn("evidence", evidence).where((t > n * share) & (F.col("evidence") >= EVIDENCE))
             .orderBy(F.desc("evidence"), "stem").limit(LEXICON))
    return [r.stem for r in found.select("stem").collect()]


def agreed_labels(votes: np.ndarray, start: np.ndarray | None = None, rounds: int = 30) -> np.ndarray:
    """Each row's probability of being toxic, from the votes (rows x voters) alone.

    A vote is 1 for toxic, -1 for clean and 0 for none, which counts for neither. Expectation
    maximisation finds how often each voter votes so on toxic and on clean rows. Votes that go
    along with others' beyond what the label explains count only in part.
    """
    cast = np.hstack([votes > 0, votes < 0]).astype(float)
    for_toxic, for_clean = (votes > 0).sum(1), (votes < 0).sum(1)
    chance = np.clip((for_toxic + 0.1) / (for_toxic + for_clean + 0.2), 0.05, 0.95) if start is None else start
    for _ in range(rounds):
        on_toxic = (chance @ cast + 0.5) / (chance.sum() + 1)
        on_clean = ((1 - chance) @ cast + 0.5) / ((1 - chance).sum() + 1)
        rest = cast - np.outer(chance, on_toxic) - np.outer(1 - chance, on_clean)
        spread = np.sqrt((rest**2).mean(0)) + 1e-9
        together = (rest.T @ rest) / len(votes) / np.outer(spread, spread)
        together[together < DEPENDENT] = 0
        np.fill_diagonal(together, 1)
        part = 1 / together.sum(0)
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        odds = np.log(prior / (1 - prior)) + cast @ (part * np.log(on_toxic / on_clean))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fitted_weights(features: np.ndarray, chance: np.ndarray, rounds: int = 400, decay: float = 1e-4) -> tuple[float, np.ndarray]:
    """Logistic regression on probabilities."""
    importance = np.ones(len(features))
    importance /= importance.sum()
    x = np.column_stack([np.ones(len(features)), features])
    weights, speed = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    for _ in range(rounds):
        error = importance * (1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))) - chance)
        slope = x.T @ error + decay * np.r_[0, weights[1:]]
        speed += slope**2
        weights -= 0.5 * slope / np.sqrt(speed + 1e-12)
    return float(weights[0]), weights[1:]


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the texts of ``docs`` that ``labels`` (doc_id, toxic 0 or 1) covers.

    At most ``SAMPLE_DOCUMENTS`` labelled documents are used, chosen by a hash of their id.
    Rows with a null id or label are left out. Without toxic and clean examples every text
    scores the share of toxic labels.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(SAMPLE_DOCUMENTS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")
    lexicon = mined_lexicon(sample)
    if not lexicon:
        share = sample.agg(F.avg("toxic")).first()[0] or 0.0
        return ToxicityModel(float(np.log((share + 1e-6) / (1 - share + 1e-6))), {})
    place = {s: i for i, s in enumerate(lexicon)}

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            yield pa.record_batch({
                "toxic": batch["toxic"],
                "known": pa.array([sorted(map(place.get, stems(t) & place.keys())) for t in texts], pa.list_(pa.int32())),
                "patterns": pa.array([[i for i, p in enumerate(PATTERNS) if p.search(t)] for t in texts], pa.list_(pa.int32()))})

    rows = sample.mapInArrow(seen, "toxic int, known array<int>, patterns array<int>").collect()
    toxic = np.array([r.toxic for r in rows]) > 0
    features, patterns = np.zeros((len(rows), len(lexicon))), np.zeros((len(rows), len(PATTERNS)))
    for i, r in enumerate(rows):
        features[i, r.known] = 1
        patterns[i, r.patterns] = 1
    votes = np.column_stack([np.where(toxic, 1, -1), features[:, :VOTERS], patterns, -1 * (features.sum(1) == 0)])
    bias, weights = fitted_weights(features, agreed_labels(votes, start=np.where(toxic, 0.9, 0.1)))
    return ToxicityModel(bias, dict(zip(lexicon, weights.tolist())))


def score(text: Column, model: ToxicityModel) -> Column:
    """How likely a whole text is toxic, 0 to 1. Null and empty texts get the score of a text without known words."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return scores(text)
