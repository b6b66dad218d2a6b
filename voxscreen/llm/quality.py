"""Text quality by a generalised additive model with pairwise interactions.

Each feature of a text is cut into bins.  Cyclic boosting visits the features
in turn and adds a shallow tree over one feature's bins to that feature's
lookup table; then the pairs of features that explain most of what is left get
tables of their own in the same way.  A score is the logistic function of a
few table entries, so it can be read and explained entry by entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FEATURES = ("bytes", "lines", "words", "word_length", "capital_share", "digit_share", "mark_share", "symbol_share",
            "bar_share", "exclamation_share", "distinct_share", "next_repeat_share", "line_repeat_share",
            "marked_word_share", "short_word_share")
#: Most labelled texts a fit reads, taken in the order of a hash of their ids;
#: their features, 15 numbers each, reach the driver.
MAX_LABELLED = 50_000
PAIR_BINS = 8

_KIND = np.zeros(256, np.int64)  # byte classes: 1 capital, 2 digit, 3 sentence mark, 4 other symbol, 5 bar, 6 exclamation mark
_KIND[[*range(65, 91)]], _KIND[[*range(48, 58)]], _KIND[[*b".,;:?'\"()-"]] = 1, 2, 3
_KIND[[*b"#$%&*+/<=>@[\\]^_`{}~"]], _KIND[ord("|")], _KIND[ord("!")] = 4, 5, 6


def quality_features(text: str | None) -> list[float]:
    """The FEATURES of a whole text; a null text counts as an empty one."""
    text = text or ""
    data = text.encode("utf-8", "replace")
    kinds = np.bincount(_KIND[np.frombuffer(data, np.uint8)], minlength=7)[1:] / max(1, len(data))
    words, lines = text.split(), [x for x in text.split("\n") if x]
    n = max(1, len(words))
    return [len(data), len(lines), len(words), sum(map(len, words)) / n, *kinds.tolist(),
            len(set(words)) / n ** 0.75, sum(map(str.__eq__, words, words[1:])) / n,
            1 - len(set(lines)) / max(1, len(lines)),
            sum(not w[-1].isalnum() and w[-1] not in ".,;:?" for w in words) / n,
            sum(len(w) < 3 for w in words) / n]


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; `pairs` holds (feature, feature, table)."""

    constant: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    coarse: list[np.ndarray]
    pairs: list[tuple[int, int, np.ndarray]]

    def margins(self, x: np.ndarray) -> np.ndarray:
        """Sums of table entries for rows of feature values."""
        total = np.full(len(x), self.constant)
        for k, (edges, table) in enumerate(zip(self.edges, self.tables)):
            total += table[np.searchsorted(edges, x[:, k], "right")]
        for a, b, table in self.pairs:
            total += table[np.searchsorted(self.coarse[a], x[:, a], "right"), np.searchsorted(self.coarse[b], x[:, b], "right")]
        return total

    def score(self, text: Column) -> Column:
        """The score in [0, 1] of a text column, higher for better texts; null
        and empty texts are scored alike."""
        # plain arrays, which executors can read without this package
        sent = SparkSession.active().sparkContext.broadcast(astuple(self))

        @F.pandas_udf("double")
        def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = AdditiveModel(*sent.value)
            for texts in parts:
                x = np.array([quality_features(t) for t in texts], float).reshape(-1, len(FEATURES))
                yield pd.Series(1 / (1 + np.exp(-np.clip(model.margins(x), -500, 500))))

        return scored(text)


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality",
                text_col: str = "text") -> AdditiveModel:
    """Fit on the texts of `docs` that `labels` marks 1 (good) or 0.

    Rows without an id or a label are left out; repeated rows count each time,
    and of several texts or labels with one id all pairs do.  Other columns are
    not read, whatever their names.  Without any row, or with one
    kind of label only, every text gets the (smoothed) share of good ones.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
    known = known.select(F.col(id_col).alias("picked"), F.col(label_col).cast("int").alias("label"))
    known = F.broadcast(known.orderBy(F.xxhash64("picked"), "picked", "label").limit(MAX_LABELLED))
    read = F.udf(quality_features, "array<double>")
    texts = docs.select(docs[id_col].alias("picked"), docs[text_col].alias("text"))
    rows = texts.join(known, "picked").select("picked", "label", read("text").alias("x")).collect()
    rows.sort(key=lambda r: (r["picked"], r["label"], r["x"]))
    return fit_tables(np.array([r["x"] for r in rows], float).reshape(-1, len(FEATURES)), np.array([r["label"] for r in rows], float))


def fit_tables(x: np.ndarray, y: np.ndarray, bins: int = 64, cycles: int = 150, pairs: int = 8, rate: float = 0.1) -> AdditiveModel:
    """Cyclic boosting of one tree of up to four leaves a feature and cycle,
    then of one tree a pair and cycle for the `pairs` most useful pairs."""
    share = (y.sum() + 1) / (len(y) + 2)
    width = x.shape[1]
    if len(y) == 0 or y.min() == y.max():
        return AdditiveModel(float(np.log(share / (1 - share))), [np.zeros(0)] * width, [np.zeros(1)] * width, [np.zeros(0)] * width, [])
    edges = [np.unique(np.quantile(v, np.linspace(0, 1, bins + 1)[1:-1])) for v in x.T]
    coarse = [np.unique(np.quantile(v, np.linspace(0, 1, PAIR_BINS + 1)[1:-1])) for v in x.T]
    spot = [np.searchsorted(e, v, "right") for e, v in zip(edges, x.T)]
    rough = [np.searchsorted(e, v, "right") for e, v in zip(coarse, x.T)]
    model = AdditiveModel(float(np.log(share / (1 - share))), edges, [np.zeros(len(e) + 1) for e in edges], coarse, [])
    margin = np.full(len(y), model.constant)
    for _ in range(cycles):
        for k in range(width):
            step = rate * _tree(spot[k], len(edges[k]) + 1, *_slopes(margin, y), leaves=4)
            model.tables[k] += step
            margin += step[spot[k]]
    cells = {(a, b): rough[a] * PAIR_BINS + rough[b] for a in range(width) for b in range(a)}
    gains = {pair: _gain(cell, *_slopes(margin, y)) for pair, cell in cells.items()}
    chosen = sorted(gains, key=gains.get, reverse=True)[:pairs]
    tables = {pair: np.zeros(PAIR_BINS**2) for pair in chosen}
    for _ in range(cycles // 3):
        for pair in chosen:
            step = rate * _pair_tree(cells[pair], *_slopes(margin, y))
            tables[pair] += step
            margin += step[cells[pair]]
    model.pairs = [(a, b, t.reshape(PAIR_BINS, PAIR_BINS)) for (a, b), t in tables.items()]
    return model


def _slopes(margin: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
    return y - p, p * (1 - p) + 1e-9


def _worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g**2 / (h + 1)


def _tree(spot: np.ndarray, size: int, slope: np.ndarray, bend: np.ndarray, leaves: int) -> np.ndarray:
    """Values of a tree that cuts the bins into up to `leaves` runs, best cut first."""
    g, h = (np.concatenate([[0], np.cumsum(np.bincount(spot, v, size))]) for v in (slope, bend))
    ends = [0, size]
    while len(ends) <= leaves:
        best = (1e-6, None)
        for a, b in zip(ends, ends[1:]):
            if b - a > 1:
                cut = np.arange(a + 1, b)
                gain = (_worth(g[cut] - g[a], h[cut] - h[a]) + _worth(g[b] - g[cut], h[b] - h[cut]) - _worth(g[b] - g[a], h[b] - h[a]))
                best = max(best, (float(gain.max()), int(cut[gain.argmax()])), key=lambda x: x[0])
        if best[1] is None:
            break
        ends = sorted([*ends, best[1]])
    out = np.zeros(size)
    for a, b in zip(ends, ends[1:]):
        out[a:b] = (g[b] - g[a]) / (h[b] - h[a] + 1)
    return out


def _gain(cell: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> float:
    return float(_worth(np.bincount(cell, slope, PAIR_BINS**2), np.bincount(cell, bend, PAIR_BINS**2)).sum())


def _pair_tree(cell: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """Values of a tree that cuts both features once, at the best crossing."""
    g, h = (np.bincount(cell, v, PAIR_BINS**2).reshape(PAIR_BINS, PAIR_BINS) for v in (slope, bend))
    best, out = -1.0, np.zeros((PAIR_BINS, PAIR_BINS))
    for i in range(1, PAIR_BINS):
        for j in range(1, PAIR_BINS):
            parts = [(slice(a, b), slice(c, d)) for a, b in ((0, i), (i, PAIR_BINS)) for c, d in ((0, j), (j, PAIR_BINS))]
            gain = sum(_worth(g[p].sum(), h[p].sum()) for p in parts)
            if gain > best:
                best, kept = gain, parts
    for p in kept:
        out[p] = g[p].sum() / (h[p].sum() + 1)
    return out.ravel()
