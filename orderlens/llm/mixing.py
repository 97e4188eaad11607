"""Document rates that bring a corpus to target shares of domains.

A classifier learned from a labelled table gives each text a probability for each
domain, so that mixed and unlabelled texts count in part for several. The rates
are nonnegative numbers, one per document, whose expected tokens per domain meet
the targets. They solve a least-squares problem by projected gradient steps: each
step needs only the domain totals under the present rates, a distributed sum.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored

#: Labelled documents used for fitting, at most: the ones with the smallest hashes.
TRAINING_ROWS = 4_000
LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
_PAIRS = 512


#: Copies that a document gets on average, at most.
HIGHEST_RATE = 20.0


def _bytes(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)


def _pair_shares(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs in a whole text."""
    raw = _bytes(text)
    if len(raw) < 2:
        return np.zeros(_PAIRS, np.float32)
    pair = (raw[1:].astype(np.uint16) * 37 + raw[:-1].astype(np.uint16) * 101) % _PAIRS
    return np.sqrt(np.bincount(pair, minlength=_PAIRS) / len(pair)).astype(np.float32)


def token_count(text: str | None) -> int:
    """Runs between white space, plus one per character from U+3000 to U+DFFF: those scripts have few or no blanks."""
    raw = _bytes(text)
    return len((text or "").split()) + int(np.count_nonzero((raw >= 0xE3) & (raw <= 0xED)))


def train(docs: DataFrame, labelled: DataFrame, domains: list[str], training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a softmax classifier from text to domain.

    ``labelled`` has ``doc_id`` and ``domain``; rows with another domain or a null are left out.
    """
    known = labelled.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).select("doc_id", "domain")
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id", "domain").limit(training_rows)  # the bound keeps the broadcast small
    values = F.pandas_udf(lambda s: pd.Series([_pair_shares(t).tobytes() for t in s]), "binary")
    rows = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("doc_id", "domain", values("text").alias("x")).collect()
    rows = sorted(rows, key=lambda r: (r.doc_id, r.domain, r.x))
    x = np.array([np.frombuffer(r.x, np.float32) for r in rows], np.float64).reshape(-1, _PAIRS)
    y = np.array([[r.domain == d for d in domains] for r in rows], float).reshape(-1, len(domains))
    weights = np.zeros((_PAIRS + 1, len(domains)))
    x = np.column_stack((x, np.ones(len(x))))
    for _ in range(400 if len(x) else 0):
        weights += 4 * (x.T @ (y - _softmax(x @ weights)) / len(x) - 1e-5 * weights)
    return weights


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class Mix:
    """What turns a text into its rate: the classifier, and the steps that solved for the targets."""

    def __init__(self, domains: list[str], weights: np.ndarray, least: float, most: float):
        self.domains, self.weights, self.least, self.most = domains, weights, least, most
        self.steps: list[np.ndarray] = []

    def posteriors(self, texts: list[str | None]) -> np.ndarray:
        x = np.array([_pair_shares(t) for t in texts], np.float64).reshape(-1, _PAIRS)
        return _softmax(x @ self.weights[:-1] + self.weights[-1])

    def rates(self, p: np.ndarray) -> np.ndarray:
        """Rates after the steps so far, computed anew from the gradient of each step."""
        rate = np.ones(len(p))
        for step in self.steps:
            rate = np.clip(rate - p @ step, self.least, self.most)
        return rate


def mixing_rates(
    docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float = 1.0, most: float = HIGHEST_RATE, steps: int = 60, tolerance: float = 1e-3,
) -> DataFrame:
    """Rates for all documents: ``(doc_id, n_tokens, posteriors, rate, copies)``.

    ``targets`` are the wanted shares of tokens by domain (scaled to sum to 1).
    ``posteriors`` has a document's probabilities in sorted order of the domains.
    ``rate`` is at least ``least``: with 1 no document is dropped, and domains that are short
    of their share repeat; with 0 the corpus keeps its size and domains in excess shrink. It is at
    most ``most``; a domain too scarce for that stays below its target, see :func:`expected_shares`.
    ``copies`` is the rate rounded up or down by a hash of the id, so that its mean is the rate.

    Tokens are counted by :func:`token_count`. A null or empty text has no tokens and keeps its start
    rate of 1. Equal texts that share an id get the same copies. An empty table gives no rows.
    """
    mix, rows = _fit(docs, labelled, targets, least, most, steps, tolerance)
    rate = F.pandas_udf(lambda p: pd.Series(mix.rates(np.array(p.tolist()).reshape(-1, len(mix.domains)))), "double")
    rows = rows.withColumn("rate", F.when(F.col("n_tokens") > 0, rate("posteriors")).otherwise(1.0))
    return rows.withColumn("copies", _copies(F.col("rate"), F.col("doc_id")))


def expected_shares(rates: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per domain the share of tokens that :func:`mixing_rates` reaches, and its target: ``(domain, share, target)``."""
    domains, total = sorted(targets), sum(targets.values())
    tokens = [F.sum(F.col("n_tokens") * F.col("rate") * F.col("posteriors")[i]).alias(f"t{i}") for i in range(len(domains))]
    sums = rates.agg(*tokens, F.sum(F.col("n_tokens") * F.col("rate")).alias("all"))
    cells = [F.struct(F.lit(d).alias("domain"), (F.col(f"t{i}") / F.col("all")).alias("share"), F.lit(targets[d] / total).alias("target")) for i, d in enumerate(domains)]
    return sums.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def repeat_documents(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], most: float = HIGHEST_RATE) -> DataFrame:
    """The corpus in the target mix: every row of ``docs`` as often as its text is due, once at least.

    Columns stay as they are. Null and empty texts and rows with a null id stay once.
    """
    mix, _ = _fit(docs, labelled, targets, 1.0, most, 60, 1e-3)
    rate = F.pandas_udf(lambda s: pd.Series(mix.rates(mix.posteriors(s.tolist()))), "double")
    known = F.col("doc_id").isNotNull() & (F.length("text") > 0)
    copies = F.when(known, _copies(rate("text"), F.col("doc_id"))).otherwise(1)
    # The array is exploded beside the row, so no name can clash with a column of the documents.
    return docs.select(F.struct("*").alias("row"), F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def _copies(rate: Column, id_: Column) -> Column:
    chance = F.pmod(F.xxhash64(id_, F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return F.floor(rate + chance).cast("int")


def _fit(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], least: float, most: float, steps: int, tolerance: float) -> tuple[Mix, DataFrame]:
    """The solved mix, and each document's tokens and posteriors."""
    domains = sorted(targets)
    share = np.array([targets[d] for d in domains], float)
    if not len(share) or (share <= 0).any():
        raise ValueError("targets must be positive")
    if not 0 <= least <= 1 <= most:
        raise ValueError("least must be from 0 to 1, and most at least 1")
    mix = Mix(domains, train(docs, labelled, domains), least, most)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts = pa.array([token_count(t) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], counts, pa.array(list(mix.posteriors(texts)), pa.list_(pa.float64()))], ["doc_id", "n_tokens", "posteriors"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(describe, "doc_id long, n_tokens long, posteriors array<double>")
    rows = stored(rows, "posteriors")
    _solve(rows, share / share.sum(), mix, steps, tolerance)
    return mix, rows


def _solve(rows: DataFrame, share: np.ndarray, mix: Mix, steps: int, tolerance: float) -> None:
    """Steps of projected gradient descent on the squared distance of domain totals from their targets."""
    k = len(share)

    def sums() -> np.ndarray:
        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((k, k + 1))
            for batch in batches:
                p = np.array(batch["posteriors"].to_pylist()).reshape(-1, k)
                n = batch["n_tokens"].to_numpy().astype(float)
                total[:, 0] += (n * mix.rates(p)) @ p
                total[:, 1:] += (p * n[:, None]).T @ p
            yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["i", "v"])

        found = rows.mapInArrow(task, "i int, v double").groupBy("i").agg(F.sum("v").alias("v")).collect()
        return np.array([v for _, v in sorted(map(tuple, found))] or [0.0] * (k * (k + 1))).reshape(k, k + 1)

    now = sums()
    tokens, spread = now[:, 0], now[:, 1:]
    if not tokens.sum():
        return
    want = share * (np.max(tokens / share) if mix.least >= 1 else tokens.sum())
    # Distances are measured in the metric of how far domains overlap in the same documents. A full
    # gradient step then meets the targets at once unless rates run into their bound, and never overshoots.
    metric = np.linalg.pinv(spread, hermitian=True)
    for _ in range(steps):
        off = tokens - want
        if np.abs(off).max() <= tolerance * want.sum():
            break
        mix.steps.append(metric @ off)
        before, tokens = tokens, sums()[:, 0]
        # The bounds can keep a target out of reach; the steps then end where they change nothing.
        if np.abs(tokens - before).max() <= 0.01 * tolerance * want.sum():
            break


def language_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring all documents to the language shares of :data:`LANGUAGE_TARGETS`."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    return mixing_rates(docs, language_labels(docs, labels), LANGUAGE_TARGETS)


def language_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Languages of the documents that have been reviewed."""
    return docs.select("doc_id", F.col("lang").alias("domain")).join(labels.select("doc_id").distinct(), "doc_id", "left_semi")
