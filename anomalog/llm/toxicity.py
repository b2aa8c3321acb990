"""Toxicity by weak supervision: many voters, a model of how far to trust them, and a linear classifier.

Cues are words and word beginnings that toxic training texts use far more
often than others. Each cue is a voter for "toxic"; patterns of writing vote
too, and texts without any cue get votes for "clean". A generative model
estimates, without looking at labels again, how accurate each voter is and
which voters say the same thing twice. Its posterior labels train a logistic
regression, which scores every text.

At most SAMPLE labelled texts are used for fitting. Scoring reads all texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled texts to fit on at most, which bounds what reaches Spark's driver.
SAMPLE = 20_000
#: A cue occurs in so many toxic training texts at least, and such a share of its texts is toxic.
SUPPORT, TRUST = 6, 0.9
#: Lengths of word beginnings that can be cues; each is written with a star.
STEMS = (4, 5, 6)

WORD = re.compile(r"[^\W\d_]+")


def forms(text: str) -> set[str]:
    """Distinct lower-case words of a text, and their beginnings."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({word[:size] + "*" for word in words if len(word) > size} for size in STEMS))


def patterns(text: str) -> dict[str, bool]:
    """Ways of writing that may go with insults."""
    upper = sum(map(str.isupper, text))
    return {
        "=shouting": len(text) > 20 and 2 * upper > len(text),
        "=exclaiming": 100 * text.count("!") > len(text),
        "=addressing": re.search(r"\byou (?:are|re|'re) (?:a|an|such)\b", text, re.IGNORECASE) is not None,
    }


def find_cues(sample: DataFrame) -> dict[str, float]:
    """All cues of (text, toxic) rows, each with the share of its texts that are toxic."""

    @F.arrow_udf("array<string>")
    def all_forms(texts: pa.Array) -> pa.Array:
        return pa.array([list(forms(text.as_py() or "")) for text in texts], pa.list_(pa.string()))

    counts = (sample.select("toxic", F.explode(all_forms("text")).alias("cue"))
              .groupBy("cue").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")))
    trust = (F.col("toxic") + 0.5) / (F.col("texts") + 1)
    best = counts.where(F.col("toxic") >= SUPPORT).withColumn("trust", trust).where(F.col("trust") >= TRUST)
    return {row.cue: row.trust for row in best.orderBy(F.col("toxic").desc(), "cue").collect()}


@dataclass
class Scorer:
    """Weights of cues and patterns; a text's score is the logistic function of their sum."""

    weights: dict[str, float] = field(default_factory=dict)
    bias: float = -3.0

    def present(self, text: str) -> list[str]:
        found = [cue for cue in self.weights.keys() & forms(text)]
        return found + [name for name, is_so in patterns(text).items() if is_so]

    def score(self, text: str | None) -> float:
        total = self.bias + sum(self.weights.get(cue, 0.0) for cue in self.present(text or ""))
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30))))


def logit(share: np.ndarray | float) -> np.ndarray | float:
    return np.log(share / (1 - share))


def estimate_labels(votes: np.ndarray, trust: np.ndarray, share: float, rounds: int = 30) -> np.ndarray:
    """Posterior probability of "toxic" for each row of votes (1 toxic, -1 clean, 0 none).

    Expectation maximisation, from a first `trust` in each voter: how often its
    votes are right. After each round, voters that still agree more than this
    explains are taken as correlated, and share their weight among them.
    """
    cast = np.abs(votes)
    ever, signs = cast.sum(axis=0), np.sign(votes.sum(axis=0))
    chance = np.where(signs > 0, share, 1 - share)
    influence, accuracy = np.ones(votes.shape[1]), trust
    for _ in range(rounds):
        odds = (logit(accuracy) - logit(chance)) * influence
        posterior = 1 / (1 + np.exp(-np.clip(logit(share) + votes @ odds, -30, 30)))
        right = np.where(votes > 0, posterior[:, None], 1 - posterior[:, None]) * cast
        accuracy = np.clip((right.sum(axis=0) + 4 * trust) / (ever + 4), 0.01, 0.999)
        rest = cast - ever / len(votes) - (posterior - posterior.mean())[:, None] * (rest_slope(cast, posterior))
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        correlation = (rest.T @ rest) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 0)
        influence = 1 / (1 + np.where(correlation > 0.5, correlation, 0).sum(axis=1))
    return posterior


def rest_slope(cast: np.ndarray, posterior: np.ndarray) -> np.ndarray:
    """How much each voter's turnout follows the posterior label."""
    centred = posterior - posterior.mean()
    return centred @ cast / max(float(centred @ centred), 1e-9)


def fit_linear(features: np.ndarray, target: np.ndarray, rounds: int = 25, penalty: float = 0.1) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton's steps; the bias is not penalised."""
    data = np.column_stack([features, np.ones(len(features))])
    weights, held = np.zeros(data.shape[1]), np.full(data.shape[1], penalty)
    held[-1] = 1e-6
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-np.clip(data @ weights, -30, 30)))
        slope = data.T @ (guess - target) + held * weights
        curve = (data * np.maximum(guess * (1 - guess), 1e-4)[:, None]).T @ data + np.diag(held)
        change = np.linalg.solve(curve, slope)
        weights -= change * min(1.0, 4 / max(np.abs(change).max(), 1e-9))
    return weights[:-1], float(weights[-1])


def fit(documents: DataFrame, labels: DataFrame) -> Scorer:
    """Fit on labelled documents: (doc_id, text) and (doc_id, toxic).

    Without any toxic example the scorer finds every text clean.
    """
    chosen = (labels.where("toxic is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    sample = documents.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").persist()
    try:
        cues = find_cues(sample)
        if not cues:
            return Scorer()
        known = Scorer(dict.fromkeys(cues, 0.0))

        @F.arrow_udf("array<string>")
        def present(texts: pa.Array) -> pa.Array:
            return pa.array([known.present(text.as_py() or "") for text in texts], pa.list_(pa.string()))

        rows = sample.select("toxic", present("text").alias("found")).collect()
    finally:
        sample.unpersist()
    names = [*cues, *patterns("")]
    place = {name: n for n, name in enumerate(names)}
    features = np.zeros((len(rows), len(names)))
    for n, row in enumerate(rows):
        features[n, [place[name] for name in row.found]] = 1
    quiet = features[:, :len(cues)].sum(axis=1) == 0
    plain = quiet & (features[:, len(cues):].sum(axis=1) == 0)
    votes = np.column_stack([features, -quiet.astype(float), -plain.astype(float)])
    share = float(np.clip(np.mean([row.toxic for row in rows]), 0.001, 0.999))
    trust = np.array([*cues.values(), *[share] * (len(names) - len(cues)), 0.98, 0.98])
    weights, bias = fit_linear(features, estimate_labels(votes, np.clip(trust, 0.01, 0.99), share))
    return Scorer(dict(zip(names, weights.tolist())), bias)


def score(scorer: Scorer, text: Column | str) -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts score as texts without any cue."""

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.score(one.as_py()) for one in texts], pa.float64())

    return scores(text)
