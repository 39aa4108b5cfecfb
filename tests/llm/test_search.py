"""Ranked search against scoring every document in full. All texts are made up."""

import math
import random
import re

import numpy as np
import pytest

from mrrkit.llm import search

WORDS = ["the", "The", "of", "naïve", "x1", "42"] + [f"w{i}" for i in range(60)]


def plain_ranking(docs, items, k):
    """Every item against every document, in Python's own integers."""
    def terms(text):
        folded = (text or "").translate({c: c + 32 for c in range(65, 91)})
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)

    held = [(i, terms(t)) for i, t in docs]
    held = [(i, t) for i, t in held if t]
    n, length = len(held), sum(len(t) for _, t in held)
    out = set()
    for item, text in items:
        scores = []
        asked = terms(text)
        weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * sum(t in d for _, d in held) + 1))) for t in asked}
        for doc, words in held:
            m = 100 - 75 + 75 * len(words) * n // length
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 8 * m)) for t in asked)
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(scores)[:k])}
    return out


def texts(seed, n, longest):
    rng = random.Random(seed)
    return [" ".join(rng.choices(WORDS, [60, 9, 50, 5, 3, 2] + [1 + i % 7 for i in range(60)], k=rng.randrange(longest))) for _ in range(n)]


@pytest.mark.parametrize("run, most", [(2048, 4_000_000), (8, 4_000_000), (8, 2000)])
def test_ranking_equals_scoring_everything(spark, monkeypatch, run, most):
    # Small runs and blocks make the search skip documents and merge results.
    monkeypatch.setattr(search, "RUN", run)
    monkeypatch.setattr(search, "MOST_POSTINGS", most)
    docs = list(enumerate(texts(1, 400, 90)))
    docs += [(500 + i, docs[7][1]) for i in range(15)] + [(600, None), (601, ""), (602, "?! --"), (603, "the " * 5000 + "w1")]
    items = list(enumerate(texts(2, 12, 25))) + [(50, None), (51, "nothingknown"), (52, "w3"), (53, docs[7][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    queries = search.parse_queries([(i, (t or "").encode()) for i, t in items])
    counted = search.term_counts(df, queries).collect()
    assert len(counted) == sum(bool(search.terms((t or "").encode())) for _, t in docs)
    got = search.ranked_search(df, spark.createDataFrame(items + items[:1], "item_id long, text string"), k=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert {tuple(r) for r in got.collect()} == plain_ranking(docs, items, 5)


def test_blocks_skip_and_still_find_the_best():
    rng = np.random.default_rng(5)
    search_run, search.RUN = search.RUN, 16
    try:
        size, n_terms = 1000, 12
        pairs = [(d, t) for t in range(n_terms) for d in rng.choice(size, [3, 20, 300, 900][t % 4], replace=False)]
        doc, term = np.array(pairs).T
        impact = rng.integers(1, 50, len(doc))
        block = search.Block(size, doc, term, impact, n_terms)
        for _ in range(50):
            asked = np.unique(rng.integers(0, n_terms, 5))
            repeats = rng.integers(1, 4, len(asked))
            full = np.zeros(size, int)
            for t, n in zip(asked, repeats):
                np.add.at(full, doc[term == t], impact[term == t] * n)
            best = sorted((-s, d) for d, s in enumerate(full) if s)[:7]
            docs, scores = block.best(asked, repeats, 7)
            assert sorted(zip((-scores).tolist(), docs.tolist())) == best
    finally:
        search.RUN = search_run


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "a")], "item_id long, text string")
    assert {r["doc_id"] for r in search.ranked_search(docs, items).collect()} == {1, None}
    assert search.ranked_search(docs.limit(0), items).count() == 0 == search.ranked_search(docs, items.limit(0)).count()
