"""Similar names against comparing all pairs. All names are made up."""

import random

import pytest
from pyspark.sql import functions as F

from mrrkit.operators.name_matching import crm_link_suggestions, plain_name, similar_names


def pieces(name):
    return {name[i:i + 3] for i in range(max(1, len(name) - 2))}


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8, 1.0])
def test_no_pair_is_missed(spark, least):
    rng = random.Random(7)
    parts = ["acme", "labs", "north", "wind", "größe", "inc", "o", "studio", "data", "x1", "group", "ab", "😀z"]
    names = sorted({" ".join(rng.choices(parts, k=rng.randrange(1, 5))) for _ in range(300)})
    left, right = names[::2], names[1::2] + names[:20]
    want = {(a, b) for a in left for b in right if len(pieces(a) & pieces(b)) >= least * len(pieces(a) | pieces(b)) - 1e-12}
    frames = (spark.createDataFrame([(n,) for n in x] + [("",)], "name string") for x in (left, right))
    got = similar_names(*frames, least).collect()
    assert len(got) == len(want) and {(r["left_name"], r["right_name"]) for r in got} == want
    assert all(r["similarity"] == pytest.approx(len(pieces(r[0]) & pieces(r[1])) / len(pieces(r[0]) | pieces(r[1]))) for r in got)


def test_punctuation_and_blanks_never_matter(spark):
    names = [" ACME -- Labs,Inc. ", "acme labs inc", "Acme\tLabs (Inc)", "!?", None, "Éa_b"]
    got = [r[0] for r in spark.createDataFrame([(n,) for n in names], "n string").select(plain_name(F.col("n"))).collect()]
    assert got == ["acme labs inc"] * 3 + ["", None, "éa b"]


def test_suggestions(spark):
    unlinked = spark.createDataFrame([("c1", 10.0), ("c1", 5.0), ("c2", 1.0), ("c3", 1.0), (None, 9.0)], "customer_id string, total_mrr double")
    customers = spark.createDataFrame([("c1", "Acme Labs!"), ("c2", None), ("c3", "?"), ("c4", "Acme Labs")], "customer_id string, customer_name string")
    accounts = spark.createDataFrame(
        [(f"a{i}", "ACME labs", False) for i in (5, 4, 3)] + [("a1", "Acme Lab", False), ("a2", "acme labs", True), ("a0", "Other", False), ("a9", None, False)],
        "account_id string, account_name string, is_deleted boolean")
    got = sorted(map(tuple, crm_link_suggestions(unlinked, customers, accounts).collect()))
    assert got == [("c1", "Acme Labs!", 15.0, i + 1, f"a{3 + i}", "ACME labs", 1.0) for i in range(3)]
    alone = crm_link_suggestions(unlinked, customers, accounts.filter("account_id = 'a1'")).collect()
    assert [(r["account_id"], r["similarity"]) for r in alone] == [("a1", pytest.approx(6 / 7))]


def test_names_that_are_all_alike_stay_few(spark):
    """A word in every name makes all pairs alike; only the best of each name leave their block."""
    rng = random.Random(3)
    names = sorted({"".join(rng.choices("abcd", k=3)) + " technologies" for _ in range(60)})
    left = spark.createDataFrame([(n,) for n in names], "name string")
    ids = {n: f"a{i:02}" for i, n in enumerate(rng.sample(names, len(names)))}
    right = spark.createDataFrame(list(ids.items()), "name string, first string")
    assert similar_names(left, right).count() == len(names) ** 2
    got = similar_names(left, right, most=2, block=20)
    blocks = -(-len(names) // 20)
    assert got.count() <= 2 * blocks * len(names)
    best = {}
    for a, b, s in sorted(map(tuple, got.collect()), key=lambda r: (r[0], -r[2], ids[r[1]])):
        best.setdefault(a, []).append(b)
    share = lambda a, b: len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))
    assert {a: b[:2] for a, b in best.items()} == {a: sorted(names, key=lambda b: (-share(a, b), ids[b]))[:2] for a in names}
