"""The quality classifier on held-out texts. All texts are made up."""

import random

import numpy as np
from pyspark.sql import functions as F

from mrrkit.llm import quality


def text_of(rng, good):
    words = [rng.choice("abcdefgh") * rng.randrange(1, 4) + rng.choice(["ing", "ed", "s"]) for _ in range(rng.randrange(5, 80))]
    return " ".join(w if good else w + rng.choice(["!!", "$$"]) if len(words) % 2 else w + " " + w for w in words)


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(1)
    rows = [(i, text_of(rng, i % 4 > 0), "x") for i in range(800)] + [(900, None, "x"), (901, "", "x"), (902, "¡" * 200_000, None), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string").repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(400)] + [(900, 0), (902, 0), (5, None), (None, 1)], "doc_id long, quality int")
    model = quality.train_quality(docs, labels)
    got = {r["doc_id"]: r["p"] for r in docs.select("doc_id", quality.quality_of(spark, model, F.col("text")).alias("p")).collect()}
    assert len(got) == len(rows) and all(0 <= p <= 1 for p in got.values())
    right = [(got[i] >= 0.3) == (i % 4 > 0) for i in range(400, 800)]
    assert np.mean(right) > 0.97 and got[900] == got[901]
    assert quality.train_quality(docs, labels.limit(0)) is None and quality.train_quality(docs.limit(0), labels) is None


def test_word_hashes_do_not_depend_on_the_place():
    data = np.frombuffer(b"  one two one\nthree  one", np.uint8)
    starts, h = quality.word_hashes(data)
    assert starts.tolist() == [2, 6, 10, 14, 21] and h[0] == h[2] == h[4] and len(set(h.tolist())) == 3
