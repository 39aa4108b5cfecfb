"""Toxicity by a classifier chain.

The categories are predicted one after the other. Each has a linear model over
the presence of word beginnings (byte n-grams from a blank on), which also gets the probabilities of the
categories before it. In training those probabilities come from models that
haven't seen the row (out-of-fold), so a later model learns how far it can
trust them.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.ngrams import bounded_sample, codes, excerpt, pieces
from mrrkit.llm.tables import corpus_table

NGRAMS = (5, 6, 7, 9)
BITS = 20
FOLDS = 3


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values. Sorting is several times faster here than the
    hash table of ``np.unique``."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values


def presence(texts: Iterable[str | None], kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text number, feature) pairs; only features with ``kept`` >= 0,
    renumbered by it, where it is given."""
    pairs = []
    for data, starts, numbers in pieces(texts):
        blank = data == 32
        words = np.flatnonzero(blank[:-8] & ~blank[1:-7])
        for j, n in enumerate(NGRAMS):
            code = codes(data, n, BITS, words)
            at = words
            if kept is not None:
                in_use = kept[j][code] >= 0
                at, code = words[in_use], code[in_use]
            feature = kept[j][code].astype(np.int64) if kept is not None else code + np.int64(j << BITS)
            text = numbers[np.maximum(0, np.searchsorted(starts, at, "right") - 1)]
            pairs.append(distinct((text.astype(np.int64) << 32) | feature))
    both = distinct(np.concatenate(pairs)) if pairs else np.empty(0, np.int64)
    return both >> 32, both & 0xFFFFFFFF


def common_features(texts: list[str | None], least: int = 3) -> np.ndarray:
    """Numbers the features that occur in at least so many texts; the rest is -1."""
    seen = np.zeros(len(NGRAMS) << BITS, np.int32)
    for s in range(0, len(texts), 200):
        seen += np.bincount(presence(texts[s:s + 200])[1], minlength=len(seen)).astype(np.int32)
    kept = np.full(len(seen), -1, np.int32)
    common = np.flatnonzero(seen >= least)
    kept[common] = np.arange(len(common))
    return kept


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class LinearModel:
    weights: np.ndarray
    bias: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        return sigmoid(x @ self.weights + self.bias)


def fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, decay: float = 2e-5, steps: int = 300) -> LinearModel:
    """Logistic regression by accelerated gradient descent."""
    weight = (weight / weight.sum()).astype(np.float32)
    mean = float(np.clip(weight @ y, 1e-4, 1 - 1e-4))
    w, b = np.zeros(x.shape[1], np.float32), float(np.log(mean / (1 - mean)))
    ahead_w, ahead_b = w, b
    # The curvature of the loss is at most a quarter of the rows' mean square norm.
    u = np.ones(x.shape[1], np.float32)
    for _ in range(8):
        u = x.T @ (weight * (x @ u))
        norm = float(np.linalg.norm(u)) or 1.0
        u /= norm
    rate = 1 / (0.25 * (norm + 1) * 1.2 + decay)
    for t in range(steps):
        error = weight * (sigmoid(x @ ahead_w + ahead_b) - y).astype(np.float32)
        new_w = ahead_w - rate * (x.T @ error + decay * ahead_w)
        new_b = ahead_b - rate * float(error.sum())
        pace = t / (t + 3)
        ahead_w, ahead_b = new_w + pace * (new_w - w), new_b + pace * (new_b - b)
        w, b = new_w, new_b
    return LinearModel(w, b)


@dataclass
class ClassifierChain:
    """Models in the order of ``categories`` over the n-grams ``in_use``."""

    categories: tuple[str, ...]
    in_use: np.ndarray
    models: list[LinearModel]

    @cached_property
    def kept(self) -> np.ndarray:
        """The place of each possible n-gram among those in use, or -1."""
        kept = np.full(len(NGRAMS) << BITS, -1, np.int32)
        kept[self.in_use] = np.arange(len(self.in_use))
        return kept.reshape(len(NGRAMS), -1)

    def predict(self, texts: Iterable[str | None], n: int) -> np.ndarray:
        """Probability of each category, one row per text."""
        width = len(self.in_use)
        out = np.zeros((n, len(self.categories)))
        text, feature = presence(texts, self.kept)
        for j, model in enumerate(self.models):
            seen = np.bincount(text, model.weights[feature], n) if width else np.zeros(n)
            out[:, j] = sigmoid(seen + out[:, :j] @ model.weights[width:] + model.bias)
        return out


def _choose(text, feature, n: int, y, most: int) -> np.ndarray:
    """Those of n features whose presence tells most about any category."""
    total = np.bincount(feature, minlength=n)
    rows, score = len(y), np.zeros(n)
    for j in range(y.shape[1]):
        share = y[:, j].mean()
        if 0 < share < 1:
            hits = np.bincount(feature, y[text, j], n)
            score = np.maximum(score, np.abs(hits - total * share) / np.sqrt(total * share * (1 - share) * (1 - total / (rows + 1)) + 1))
    score[total < 3] = 0
    best = np.argsort(-score, kind="stable")[:most]
    return best[score[best] > 2]


def fit_chain(texts: list[str | None], labels: np.ndarray, weight: np.ndarray, categories: tuple[str, ...],
              features: int = 2000) -> ClassifierChain:
    """Fit the chain. ``labels`` has a column of 0 and 1 per category. Equal
    texts share a fold."""
    y = labels.astype(np.float32)
    fold = np.array([zlib.crc32((t or "").encode("utf-8", "replace")) % FOLDS for t in texts])
    common = common_features(texts)
    n = int(common.max()) + 1
    text, feature = (a.astype(np.int32) for a in presence(texts, common.reshape(len(NGRAMS), -1)))

    def matrix(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Presence of the features that are chosen on ``rows``, for all rows, and
        the features."""
        of = rows[text]
        renumbered = np.cumsum(rows) - 1
        best = _choose(renumbered[text[of]], feature[of], n, y[rows], features)
        place = np.full(n, -1, np.int32)
        place[best] = np.arange(len(best))
        x = np.zeros((len(texts), len(best)), np.float32)
        hit = place[feature] >= 0
        x[text[hit], place[feature[hit]]] = 1
        return x, best

    unseen = np.zeros_like(y)
    for f in range(FOLDS):
        rows = fold != f
        if rows.all() or not rows.any():
            continue
        x, _ = matrix(rows)
        # Within the fold's own training rows, earlier categories enter by label.
        for j in range(y.shape[1]):
            model = fit_linear(np.hstack([x[rows], y[rows, :j]]), y[rows, j], weight[rows])
            unseen[~rows, j] = model.predict(np.hstack([x[~rows], unseen[~rows, :j]]))
    x, best = matrix(np.ones(len(texts), bool))
    models = [fit_linear(np.hstack([x, unseen[:, :j]]), y[:, j], weight) for j in range(y.shape[1])]
    return ClassifierChain(categories, np.flatnonzero(common >= 0)[best], models)


def train_toxicity(documents: DataFrame, labels: DataFrame, categories: tuple[str, ...] = ("quality", "toxic"),
                   most: int = 2000, most_chars: int = 100_000) -> ClassifierChain | None:
    """A chain over the label columns ``categories``, fitted on at most about
    ``most`` documents of each combination of labels and the middle
    ``most_chars`` characters of each. Rows with a NULL label or text are left out.
    None without labels."""
    known = labels.select("doc_id", *categories).dropna().dropDuplicates(["doc_id"])
    sample = bounded_sample(known, F.concat_ws(",", *categories), F.col("doc_id"), most).drop("stratum")
    # The sample's size is bounded, so it can be broadcast to the documents.
    sample = (documents.filter(F.col("text").isNotNull()).select("doc_id", excerpt(F.col("text"), most_chars).alias("text"))
              .join(F.broadcast(sample), "doc_id"))

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=["doc_id", "text", "weight", *categories])])
        if len(rows):
            rows = rows.sort_values("doc_id", kind="stable")
            chain = fit_chain(rows["text"].tolist(), rows[list(categories)].to_numpy(float) > 0, rows["weight"].to_numpy(float), categories)
            yield pd.DataFrame({"chain": [pickle.dumps(chain)]})

    # One task fits the chain.
    fitted = sample.repartition(1).mapInPandas(fit, "chain binary").collect()
    return pickle.loads(bytes(fitted[0]["chain"])) if fitted else None


def toxicity_of(spark: SparkSession, chain: ClassifierChain, text: Column) -> Column:
    """A struct with the probability of each category. NULL and empty texts
    hold nothing toxic and get 0."""
    shared = spark.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"{c} double" for c in chain.categories))
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.where(texts.notna(), None).tolist()
        out = shared.value.predict(texts, len(texts))
        out[[not t for t in texts]] = 0
        return pd.DataFrame(out, columns=shared.value.categories)

    return predict(text)


def toxic_documents(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Category probabilities of every document, and whether it is toxic:
    doc_id, quality, toxic, is_toxic."""
    documents = corpus_table(spark, source_dir, "documents")
    chain = train_toxicity(documents, corpus_table(spark, source_dir, "labels"))
    if chain is None:
        return documents.select("doc_id", F.lit(0.0).alias("quality"), F.lit(0.0).alias("toxic"), F.lit(False).alias("is_toxic"))
    scored = documents.select("doc_id", toxicity_of(spark, chain, F.col("text")).alias("p"))
    return scored.select("doc_id", "p.quality", "p.toxic", (F.col("p.toxic") >= threshold).alias("is_toxic"))


def without_toxic(spark: SparkSession, documents: DataFrame, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """The documents whose toxicity stays under the threshold, with all their
    columns. The chain learns from the corpus' own labelled documents."""
    chain = train_toxicity(corpus_table(spark, source_dir, "documents"), corpus_table(spark, source_dir, "labels"))
    if chain is None:
        return documents
    return documents.filter(toxicity_of(spark, chain, F.col("text"))["toxic"] < threshold)
