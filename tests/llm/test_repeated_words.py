"""Texts that repeat one word, and tables whose columns are named like the helpers'.
All texts are made up."""

import time

import pytest

from mrrkit.llm import decontaminate, mixing, simhash


@pytest.fixture(scope="module")
def clashing(spark):
    rows = [(1, " ".join(f"w{i}" for i in range(30))), (2, " ".join(f"w{i}" for i in range(30))), (3, "a b c " * 20), (None, None)]
    extra = ["source", "component_id", "kept_hash", "Kept_Hash_", "first_id", "copies", "hit_id", "hit_hash", "n_hit", "rows", "text_hash", "fingerprint", "seed"]
    return spark.createDataFrame([(*r, *["x"] * len(extra)) for r in rows], ", ".join(["doc_id long", "text string", *[f"{c} string" for c in extra]]))


def test_equal_words_take_linear_time(spark):
    docs = spark.createDataFrame([(1, "la " * 100_000), (2, "la " * 9), (3, "x " + "la " * 10 + "y " + "la " * 12)], "doc_id long, text string")
    items = spark.createDataFrame([(7, "la " * 300), (8, "la " * 200 + "end"), (9, "no no no no no no no no no no no")], "item_id long, text string")
    start = time.monotonic()
    got = {r["doc_id"]: r for r in decontaminate.contamination(docs, items).collect()}
    assert time.monotonic() - start < 60
    assert [(r["n_words"], r["n_hit"], sorted(r["items"])) for r in (got[1], got[2], got[3])] == [(100_000, 100_000, [7, 8]), (9, 0, []), (24, 22, [7, 8])]
    assert [tuple(s) for s in got[3]["spans"]] == [(1, 11), (12, 24)]


def test_columns_named_like_helpers_stay(spark, clashing):
    items = spark.createDataFrame([(1, "a b c a b c a b c a")], "item_id long, text string")
    for left, ids in ((simhash.without_near_duplicates(spark, clashing), {1, 3, None}), (decontaminate.without_contamination(spark, clashing, items), {1, 2, None}),
                      (mixing.mixed_documents(clashing), None)):
        found = {r["doc_id"] for r in left.collect()}
        assert left.columns == clashing.columns and (ids is None or found == ids)
