"""Text quality by supervised subword embeddings.

Every word, pair of neighbouring words and character n-gram is hashed to a
bucket with a learned vector. A document is the mean of its buckets' vectors,
and a softmax over a linear layer gives the probability of each class. Vectors
and layer are learned together by stochastic gradient descent.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.ngrams import bounded_sample, codes, excerpt, pieces
from mrrkit.llm.tables import corpus_table

BITS = 17
PIECE = 1 << 20  # bytes of text that are hashed at once
CHARACTERS = (3, 5)
# An odd multiplier has an inverse modulo 2**64, so that the hash of any word can
# be read off the running sum of its text.
FACTOR = 0x9E3779B97F4A7C15
INVERSE = pow(FACTOR, -1, 1 << 64)
END = 0  # the bucket that every text has once, the only one of an empty text
REPEATED = 1  # the bucket of all pairs of equal words


@cache
def powers(base: int, n: int = PIECE + 64) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out)


def word_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(starts, hashes) of all runs of non-blank bytes in a piece of text."""
    inside = np.r_[False, data > 32, False]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = (powers(x, max(PIECE + 64, 1 << len(data).bit_length())) for x in (FACTOR, INVERSE))
    total = np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)])]
    return starts, (total[ends] - total[starts]) * down[starts]


def bucket(h: np.ndarray) -> np.ndarray:
    return ((h ^ (h >> np.uint64(29))) * np.uint64(FACTOR) >> np.uint64(64 - BITS)).astype(np.int64)


def features(texts: Iterable[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(text numbers, buckets) of all occurrences, repeats included, in parts.
    Letter case and punctuation count."""
    seen = -1
    for data, starts, numbers in pieces(texts, lambda t: t.encode("utf-8", "replace"), PIECE):
        body = data[:-8]
        new = numbers[numbers > seen]
        seen = numbers[-1]
        yield new, np.full(len(new), END)
        at, words = word_hashes(body)
        owner = numbers[np.maximum(0, np.searchsorted(starts, at, "right") - 1)]
        yield owner, bucket(words)
        pair = owner[1:] == owner[:-1]
        both = np.where(words[1:] == words[:-1], REPEATED, bucket(words[:-1] * np.uint64(3) + words[1:]))
        yield owner[1:][pair], both[pair]
        inside = np.flatnonzero(body > 32)
        owner = numbers[np.maximum(0, np.searchsorted(starts, inside, "right") - 1)]
        for n in CHARACTERS:
            yield owner, codes(data, n, BITS, inside).astype(np.int64)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


@dataclass
class SubwordClassifier:
    vectors: np.ndarray  # bucket, dimension
    layer: np.ndarray  # dimension, class
    bias: np.ndarray  # class

    @cached_property
    def shares(self) -> np.ndarray:
        """What each bucket adds to each class: the layer is linear, so it may be
        applied before the mean is taken."""
        return np.ascontiguousarray((self.vectors @ self.layer).T)

def class_chances(texts: list[str | None], shares: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Probability of each class, one row per text, from a classifier's
    ``shares`` and ``bias``."""
    n = len(texts)
    total, size = np.zeros((n, len(bias))), np.zeros(n)
    for text, found in features(texts):
        size += np.bincount(text, minlength=n)
        for c, share in enumerate(shares):
            total[:, c] += np.bincount(text, share[found], n)
    return softmax(total / np.maximum(size, 1)[:, None] + bias)


def fit_quality(texts: list[str | None], labels: np.ndarray, weight: np.ndarray, dimensions: int = 16, epochs: int = 5,
                rate: float = 2.0, seed: int = 11) -> SubwordClassifier:
    """Fit the vectors and the layer. ``labels`` are class numbers; ``weight`` is
    how many documents each text stands for, which sets how likely the classes
    are before a text is read."""
    rng = np.random.default_rng(seed)
    rows: list[tuple[np.ndarray, np.ndarray]] = []
    for text in texts:
        found, n = np.unique(np.concatenate([f for _, f in features([text])]), return_counts=True)
        rows.append((found, (n / n.sum()).astype(np.float32)))
    classes = int(labels.max()) + 1
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (1 << BITS, dimensions)).astype(np.float32)
    layer, bias = np.zeros((dimensions, classes), np.float32), np.zeros(classes, np.float32)
    balance = len(labels) / (classes * np.maximum(np.bincount(labels, minlength=classes), 1))
    steps, done = epochs * len(rows), 0
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            found, share = rows[i]
            pace = rate * (1 - done / steps)
            done += 1
            known = vectors[found]
            mean = share @ known
            error = softmax(mean @ layer + bias)
            error[labels[i]] -= 1
            error *= np.float32(balance[labels[i]])
            back = layer @ error
            layer -= np.float32(pace * 0.1) * np.outer(mean, error)
            bias -= np.float32(pace * 0.01) * error
            vectors[found] = known - np.float32(pace) * share[:, None] * back
    common = np.bincount(labels, weight, classes)
    return SubwordClassifier(vectors, layer, bias + np.log(np.maximum(common, 1e-9) / common.sum() * classes).astype(np.float32))


def train_quality(documents: DataFrame, labels: DataFrame, most: int = 2000, most_chars: int = 100_000) -> SubwordClassifier | None:
    """A classifier of ``labels.quality`` (0 or 1), fitted in one task on at most
    about ``most`` documents of each class and ``most_chars`` characters of each.
    Rows without a label don't count; of several rows with one id, one does. None
    without labelled documents."""
    known = labels.select("doc_id", F.col("quality").cast("int").alias("quality")).dropna().dropDuplicates(["doc_id"])
    sample = bounded_sample(known, F.col("quality"), F.col("doc_id"), most).drop("stratum")
    # The sample's size is bounded, so it can be broadcast to the documents.
    sample = documents.select("doc_id", excerpt(F.col("text"), most_chars).alias("text")).join(F.broadcast(sample), "doc_id")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=["doc_id", "text", "quality", "weight"])])
        if len(rows):
            rows = rows.sort_values(["doc_id", "text"], kind="stable")
            texts = rows["text"].where(rows["text"].notna(), None).tolist()
            model = fit_quality(texts, rows["quality"].to_numpy(int), rows["weight"].to_numpy(float))
            yield pd.DataFrame({"model": [pickle.dumps(model)]})

    fitted = sample.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(bytes(fitted[0]["model"])) if fitted else None


def quality_of(spark: SparkSession, model: SubwordClassifier | None, text: Column) -> Column:
    """Probability that a text is of good quality (label 1), from the text alone.
    NULL counts as empty; an empty text gets what empty texts were labelled.
    Without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)
    shared = spark.sparkContext.broadcast((model.shares, model.bias))

    @F.pandas_udf("double")
    def predict(texts: pd.Series) -> pd.Series:
        shares, bias = shared.value
        chance = class_chances(texts.where(texts.notna(), None).tolist(), shares, bias)
        return pd.Series(chance[:, 1] if chance.shape[1] > 1 else np.zeros(len(texts)))

    return predict(text)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from: crc32 of the id, modulo 5, is 0."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, source_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality of every document: doc_id, held_out, score, predicted (1 from
    ``threshold`` on)."""
    documents, labels = (corpus_table(spark, source_dir, name) for name in ("documents", "labels"))
    model = train_quality(documents, labels.filter(~held_out(F.col("doc_id"))))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                              quality_of(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
