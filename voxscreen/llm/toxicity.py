"""Toxicity scores learned from confirmed toxic texts and unlabelled ones.

No text has to be confirmed harmless.  A linear model over hashed words is
fitted with numpy on a bounded sample by a non-negative positive-unlabelled
risk: the unlabelled texts' loss as negatives, less the share the class prior
puts down to hidden positives, never below zero.  Executors score whole texts
with the fitted weights.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
STEMS = (3, 4, 5, 7)
BITS = 18
#: Most texts of each kind that a fit reads, taken in the order of a hash of
#: their ids; about 6 KB of feature numbers each reach the driver.
MAX_POSITIVE = 5_000
MAX_UNLABELLED = 10_000
#: Standard errors by which a telling feature is more frequent among positives.
SIGNIFICANT = 5.0


def word_features(word: str) -> list[int]:
    """The feature numbers of a word and of its beginnings, which inflected forms share."""
    parts = [word, *(f"{word[:n]}^{n}" for n in STEMS if len(word) >= n)]
    return [zlib.crc32(p.encode()) & ((1 << BITS) - 1) for p in parts]


def text_features(text: str | None) -> np.ndarray:
    """Feature numbers of the distinct words of a text; none for a null text."""
    return np.sort(np.array([f for w in set(WORD.findall((text or "").lower())) for f in word_features(w)], np.int32))


@dataclass
class ToxicityModel:
    """Weights of the features and a constant; a text's score is the logistic
    function of their sum over its distinct words."""

    weights: np.ndarray
    constant: float

    def score(self, text: Column) -> Column:
        """The score in [0, 1] of a text column; null and empty texts get that
        of a text without words."""
        sent = SparkSession.active().sparkContext.broadcast(self.weights)
        constant = self.constant

        class Weights(dict):
            """Weight of each word, looked up once per task; cleared when large."""

            def __missing__(self, word: str) -> float:
                if len(self) > 200_000:
                    self.clear()
                self[word] = value = float(sent.value[word_features(word)].sum())
                return value

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            weight = Weights().__getitem__
            for texts in parts:
                sums = [constant + sum(map(weight, sorted(set(WORD.findall((t or "").lower()))))) for t in texts]
                yield pd.Series(_logistic(np.array(sums, float)))

        return scored(text)


def fit_toxicity(docs: DataFrame, positives: DataFrame, unlabelled: DataFrame, prior: float,
                 id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Fit on the texts of `docs` with the ids in `positives` (confirmed toxic)
    and `unlabelled` (any mixture); each has the id column only.

    `prior` is the share of toxic texts among the unlabelled.  Repeated ids
    count each time; other columns of `docs` are not read, whatever their names.  Without
    positives or unlabelled texts the model gives every text the prior.
    """
    def sample(ids: DataFrame, most: int, kind: int) -> DataFrame:
        ids = ids.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("picked"))
        return ids.orderBy(F.xxhash64("picked"), "picked").limit(most).withColumn("kind", F.lit(kind))

    picked = F.broadcast(sample(positives, MAX_POSITIVE, 1).union(sample(unlabelled, MAX_UNLABELLED, 0)))
    read = F.udf(lambda text: text_features(text).tobytes(), "binary")
    texts = docs.select(docs[id_col].alias("picked"), docs[text_col].alias("text"))
    rows = texts.join(picked, "picked").select("picked", "kind", read("text").alias("features")).collect()
    rows.sort(key=lambda r: (r["picked"], r["kind"], bytes(r["features"])))
    sides = [[np.frombuffer(r["features"], np.int32) for r in rows if r["kind"] == kind] for kind in (1, 0)]
    return fit_weights(*sides, prior)


def telling_features(positive: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which features are more frequent among the positive texts than chance
    explains (by over SIGNIFICANT standard errors)."""
    counts = np.zeros((2, 1 << BITS), np.int64)
    for count, side in zip(counts, (positive, unlabelled)):
        for features in side:
            count[features] += 1
    n, m = len(positive), len(unlabelled)
    pooled = (counts[0] + counts[1] + 1) / (n + m + 2)
    error = np.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return (counts[0] / n - counts[1] / m > SIGNIFICANT * error) & (counts[0] >= 3)


def fit_weights(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float,
                steps: int = 200, rate: float = 0.5, shrink: float = 1e-4) -> ToxicityModel:
    """Minimise the non-negative risk by adaptive gradient steps.

    With l the logistic loss, the risk is prior * P[l(+)] + max(0, U[l(-)] - prior * P[l(-)]),
    P and U being means over the positive and the unlabelled texts.  When the
    second term is below zero, the step goes the other way, which
    undoes the overfitting that made it negative.
    """
    prior = min(max(prior, 1e-3), 0.5)
    weights, constant = np.zeros(1 << BITS), float(np.log(prior / (1 - prior)))
    if not positive or not unlabelled:
        return ToxicityModel(weights, constant)
    telling = np.flatnonzero(telling_features(positive, unlabelled))
    place = np.full(len(weights), -1, np.int64)
    place[telling] = np.arange(len(telling))
    p, u = (_Rows([place[f][place[f] >= 0] for f in side]) for side in (positive, unlabelled))
    own, squares = np.zeros(len(telling) + 1), np.full(len(telling) + 1, 1e-4)
    own[-1] = constant
    for _ in range(steps):
        at_p, at_u = p.sums(own) + own[-1], u.sums(own) + own[-1]
        as_negative = np.logaddexp(0, at_u).mean() - prior * np.logaddexp(0, at_p).mean()
        if as_negative >= 0:
            of_p, of_u = np.full(len(positive), -prior / len(positive)), _logistic(at_u) / len(unlabelled)
        else:
            of_p, of_u = prior * _logistic(at_p) / len(positive), -_logistic(at_u) / len(unlabelled)
        step = p.spread(of_p, len(own)) + u.spread(of_u, len(own)) + shrink * own
        step[-1] = of_p.sum() + of_u.sum()
        squares += step**2
        own -= rate * step / np.sqrt(squares)
    weights[telling] = own[:-1]
    return ToxicityModel(weights, float(own[-1]))


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


class _Rows:
    """Texts as runs of feature numbers in one array."""

    def __init__(self, texts: list[np.ndarray]):
        self.size = len(texts)
        self.owner = np.repeat(np.arange(self.size), [len(t) for t in texts])
        self.features = np.concatenate(texts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.owner, weights[self.features], self.size)

    def spread(self, values: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(self.features, values[self.owner], size)
