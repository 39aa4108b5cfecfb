"""Language identification by error-correcting output codes.

Every language has a codeword. One binary n-gram classifier per bit says how far
a text leans to the languages with that bit set; loss-weighted decoding picks
the language whose codeword the bits contradict least, where bits that were often
wrong in training count less. So a few wrong bits don't change the answer. A runner-up that is nearly as close marks the text as
ambiguous.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.ngrams import bounded_sample, codes, excerpt, pieces
from mrrkit.llm.tables import corpus_table

BITS = 18
NGRAMS = (2, 3, 4)
LETTER = regex.compile(r"\p{L}")
UNDETERMINED = "und"


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 per language. Up to six languages get every way to
    split them in two; more get the random code with the largest least distance
    among some tries."""
    if n <= 6:
        splits = range(1, 2 ** max(1, n - 1))
        return np.array([[1 if (s << 1 | 1) >> i & 1 else -1 for s in (x - 1 for x in splits)] for i in range(n)])
    rng, best, most = np.random.default_rng(seed), None, -1
    for _ in range(200):
        code = rng.choice([-1, 1], (n, 16 + 4 * int(np.ceil(np.log2(n)))))
        apart = (code.shape[1] - code @ code.T) // 2 + np.eye(n, dtype=int) * code.shape[1]
        if apart.min() > most and (np.abs(code.sum(axis=0)) < n).all():
            best, most = code, apart.min()
    return best


def counts(texts: Iterable[str | None]) -> np.ndarray:
    """How often each hashed n-gram occurs in the texts."""
    total = np.zeros((len(NGRAMS), 1 << BITS))
    for data, _, _ in pieces(texts):
        for j, n in enumerate(NGRAMS):
            total[j] += np.bincount(codes(data, n, BITS), minlength=1 << BITS)
    return total


@dataclass
class LanguageCode:
    languages: list[str]
    code: np.ndarray
    weights: np.ndarray  # n-gram size, n-gram, bit
    trust: np.ndarray  # of each bit, 1 on average

    def lean(self, texts: list[str | None]) -> np.ndarray:
        """Mean evidence per n-gram for each bit, one row per text."""
        total, size = np.zeros((len(texts), self.code.shape[1])), np.zeros(len(texts))
        for data, starts, numbers in pieces(texts):
            m = len(data) - 8
            at = np.minimum(starts, max(0, m - 1))
            for j, n in enumerate(NGRAMS):
                code = codes(data, n, BITS)
                for b in range(self.code.shape[1]):
                    np.add.at(total[:, b], numbers, np.add.reduceat(self.weights[j, b][code], at))
            np.add.at(size, numbers, np.diff(np.append(at, m)))
        return total / np.maximum(size, 1)[:, None]

    def decode(self, lean: np.ndarray, sharpness: float = 8.0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(language number, share of the closeness of all codewords, lead over
        the second) of each text."""
        loss = np.logaddexp(0, -sharpness * lean[:, None, :] * self.code[None]) @ self.trust
        near = np.exp(loss.min(axis=1, keepdims=True) - loss)
        near /= near.sum(axis=1, keepdims=True)
        best = near.argmax(axis=1)
        ranked = np.sort(near, axis=1)
        return best, ranked[:, -1], ranked[:, -1] - (ranked[:, -2] if near.shape[1] > 1 else 0)


def fit_languages(texts: list[str], languages: list[str]) -> LanguageCode:
    names = sorted(set(languages))
    each = np.stack([counts(t for t, x in zip(texts, languages) if x == name) for name in names])
    each /= np.maximum(each.sum(axis=2, keepdims=True), 1)
    code = codewords(len(names))
    # Log ratio of an n-gram's mean frequency on either side of a bit.
    rare = 1e-6
    weights = np.stack([np.log((each[code[:, b] > 0].mean(axis=0) + rare) / ((each[code[:, b] < 0].mean(axis=0) if (code[:, b] < 0).any() else 0) + rare))
                        for b in range(code.shape[1])], axis=1)
    model = LanguageCode(names, code, weights.astype(np.float32), np.ones(code.shape[1]))
    right = np.zeros(code.shape[1])
    for s in range(0, len(texts), 500):
        wanted = code[np.searchsorted(names, languages[s:s + 500])]
        right += (model.lean(texts[s:s + 500]) * wanted > 0).sum(axis=0)
    # Log odds of a right bit, as for a vote of independent judges; one right and
    # one wrong answer are added, and a bit worse than chance has no say.
    odds = np.maximum(0, np.log((right + 1) / (len(texts) - right + 1)))
    if odds.any():
        model.trust = odds / odds.mean()
    return model


def train_languages(known: DataFrame, most: int = 2000, most_chars: int = 100_000) -> LanguageCode | None:
    """A code over the values of ``lang``, fitted on at most about ``most``
    documents of each and the middle ``most_chars`` characters of each. None
    without documents."""
    known = known.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = bounded_sample(known.select("doc_id", excerpt(F.col("text"), most_chars).alias("text"), "lang"), F.col("lang"), F.col("doc_id"), most)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame(columns=["text", "lang"])])
        if len(rows):
            yield pd.DataFrame({"model": [pickle.dumps(fit_languages(rows["text"].tolist(), rows["lang"].tolist()))]})

    # One task fits the code.
    fitted = sample.select("text", "lang").repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(bytes(fitted[0]["model"])) if fitted else None


def identify(spark: SparkSession, model: LanguageCode | None, documents: DataFrame, ambiguous_below: float = 0.2) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) of every document from its text
    alone. Texts that are NULL or hold no letter are ``und`` with score 0, as is
    everything when no language was learned."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        texts = texts.where(texts.notna(), None).tolist()
        model = shared.value
        known = np.array([bool(model and t and LETTER.search(t)) for t in texts], bool)
        if not known.any():
            return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": 0.0, "ambiguous": True})
        best, score, lead = model.decode(model.lean(texts))
        return pd.DataFrame({"lang_pred": np.where(known, np.array(model.languages, object)[best], UNDETERMINED),
                             "score": np.where(known, np.clip(score, 0, 1), 0.0), "ambiguous": ~known | (lead < ambiguous_below)})

    return documents.select("doc_id", predict("text").alias("p")).select("doc_id", "p.*")


def held_out(doc_id):
    """Documents that are never learned from: crc32 of the id, modulo 3, is 1."""
    return F.coalesce(F.crc32(F.encode(doc_id.cast("string"), "UTF-8")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, source_dir: str, most: int = 2000) -> DataFrame:
    """Language of every document: doc_id, held_out, lang_pred, score, ambiguous.

    Learned from at most about ``most`` documents of each language that aren't
    held out."""
    documents = corpus_table(spark, source_dir, "documents")
    model = train_languages(documents.filter(~held_out(F.col("doc_id"))), most)
    return identify(spark, model, documents).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "ambiguous")
