"""Text quality scores from a generalised additive model with pairwise interactions.

A text is described by a few shares and rates over its whole length. The model is
a sum of lookup tables: one per feature and one for each of the most useful
feature pairs. They are learned by cyclic boosting: round after round, each
feature in turn gets a shallow tree fitted to what the others leave unexplained,
added to its table at a small rate. A score is then a sum of table entries, one
vectorised lookup per table.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table

FEATURES = (
    "words", "distinct_words", "repeated_neighbours", "top_word", "mean_word_bytes", "upper_case",
    "digits", "marks", "marks_in_row", "lone_marks", "line_breaks",
)
#: Labelled documents used for fitting, at most: the ones with the smallest hashes.
TRAINING_ROWS = 20_000
THRESHOLD = 0.3
_BINS, _PAIR_BINS = 32, 8
_MARK = np.isin(np.arange(256), np.frombuffer(b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~", np.uint8))


def features(text: str | None) -> list[float]:
    """The values of :data:`FEATURES` for one whole text; all 0 for a null or empty one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, raw = len(words), np.frombuffer(data, np.uint8)
    count = np.bincount(raw, minlength=256)
    mark = _MARK[raw]
    counts = Counter(words)
    return [
        np.log1p(n), len(counts) / n, sum(map(eq, words, words[1:])) / n, max(counts.values()) / n, (len(raw) - n) / n,
        count[65:91].sum() / len(raw), count[48:58].sum() / len(raw), count[_MARK].sum() / len(raw),
        np.count_nonzero(mark[1:] & mark[:-1]) / n, sum(c for w, c in counts.items() if len(w) == 1 and _MARK[w[0]]) / n,
        count[10] / n,
    ]


@dataclass
class AdditiveModel:
    """Bin edges per feature and the lookup tables of single features and of pairs."""

    start: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]]
    pair_edges: list[np.ndarray]
    pair_tables: list[np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of feature values."""
        total = np.full(len(x), self.start)
        for i, (edges, table) in enumerate(zip(self.edges, self.tables, strict=True)):
            total += table[np.searchsorted(edges, x[:, i])]
        coarse = [np.searchsorted(edges, x[:, i]) for i, edges in enumerate(self.pair_edges)]
        for (i, j), table in zip(self.pairs, self.pair_tables, strict=True):
            total += table[coarse[i], coarse[j]]
        return _sigmoid(total)


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 200, pair_rounds: int = 60, pairs: int = 5, rate: float = 0.15) -> AdditiveModel:
    """Boost the tables of single features first, then those of the pairs that explain most of the rest."""
    width = x.shape[1]
    share = np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99)
    start = float(np.log(share / (1 - share)))
    quantiles = lambda bins: [np.unique(np.quantile(x[:, i], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for i in range(width)]
    edges, coarse_edges = quantiles(_BINS), quantiles(_PAIR_BINS)
    bins = [np.searchsorted(e, x[:, i]) for i, e in enumerate(edges)]
    coarse = [np.searchsorted(e, x[:, i]) for i, e in enumerate(coarse_edges)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    total = np.full(len(x), start)
    for _ in range(rounds):
        for b, table in zip(bins, tables, strict=True):
            step = rate * _tree(*_sums(b, len(table), total, y), depth=2)
            table += step
            total += step[b]
    shape = lambda i, j: (len(coarse_edges[i]) + 1, len(coarse_edges[j]) + 1)
    cell = {(i, j): coarse[i] * shape(i, j)[1] + coarse[j] for i, j in combinations(range(width), 2)}

    def gain(pair: tuple[int, int]) -> float:
        g, h = _sums(cell[pair], int(np.prod(shape(*pair))), total, y)
        return float((g * g / (h + 1)).sum())

    chosen = sorted(cell, key=gain, reverse=True)[:pairs]
    pair_tables = [np.zeros(shape(i, j)) for i, j in chosen]
    for _ in range(pair_rounds):
        for pair, table in zip(chosen, pair_tables, strict=True):
            g, h = (v.reshape(table.shape) for v in _sums(cell[pair], table.size, total, y))
            step = rate * _pair_tree(g, h)
            table += step
            total += step.ravel()[cell[pair]]
    return AdditiveModel(start, edges, tables, chosen, coarse_edges, pair_tables)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _sums(bins: np.ndarray, n: int, total: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    p = _sigmoid(total)
    return np.bincount(bins, y - p, n), np.bincount(bins, p * (1 - p), n)


def _best_cut(g: np.ndarray, h: np.ndarray) -> tuple[float, int]:
    """Gain and place of the best split of ordered bins."""
    a, b = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    worth = a * a / (b + 1) + (g.sum() - a) ** 2 / (h.sum() - b + 1)
    at = int(np.argmax(worth))
    return float(worth[at]) - g.sum() ** 2 / (h.sum() + 1), at + 1


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A tree of at most ``depth`` levels over ordered bins, as one value per bin."""
    if depth and len(g) > 1:
        worth, at = _best_cut(g, h)
        if worth > 1e-6:
            return np.concatenate((_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)))
    return np.full(len(g), g.sum() / (h.sum() + 1))


def _pair_tree(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    """One cut along the first feature, and one along the second on either side."""
    at = _best_cut(g.sum(axis=1), h.sum(axis=1))[1] if len(g) > 1 else len(g)
    side = lambda a, b: np.broadcast_to(_tree(g[a:b].sum(axis=0), h[a:b].sum(axis=0), 1), g[a:b].shape)
    return np.concatenate((side(0, at), side(at, len(g))))


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Fit on labelled documents, ``training_rows`` at most.

    ``labels`` has ``doc_id`` and a 0/1 column; rows with a null in either are left out.
    Without any labelled document the model gives every text 0.5.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("y"))
    # The hash order makes the choice repeatable; the bound keeps the broadcast small.
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id", "y").limit(training_rows)
    values = F.pandas_udf(lambda s: pd.Series([features(t) for t in s]), "array<double>")
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "y", values("text").alias("x")).collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.y, r.x))
    return fit(np.array([r.x for r in rows]).reshape(-1, len(FEATURES)), np.array([r.y for r in rows], float))


def scorer(model: AdditiveModel) -> Callable[[Column | str], Column]:
    """A column function from text to its score."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array([features(t) for t in texts]).reshape(-1, len(FEATURES))))

    return F.pandas_udf(score, "double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """One document in five, by a checksum of its id, is never learned from."""
    return F.crc32(F.col(doc_id).cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` of every row of ``docs``.

    Only labels of documents that are not held out are learned. A null text is scored
    like an empty one, and repeated rows each get their score. A null id is not held out.
    """
    model = train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), scorer(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model does not reject, unchanged."""
    model = train(docs, labels.where(~held_out()))
    return docs.where(scorer(model)("text") >= THRESHOLD)
