"""Conversation prefixes against counting every beginning. All turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from mrrkit.llm.conversation_trie import conversation_trie
from mrrkit.llm.radix_tree import Direct, Indexed, Node, Sorted

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_trie(conversations):
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = set()
    for node, convs in members.items():
        under = [u for u in members if u[:len(node)] == node]
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), sum(len(u) == len(node) + 1 for u in under),
                  sum(not any(v[:len(u)] == u and len(v) > len(u) for v in under) for u in under),
                  sum((len(members[u]) - 1) * len(u[-1][1]) for u in under if u), hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("mean_block", [10_000, 4, 1])
def test_nodes_equal_counting_all_beginnings(spark, mean_block):
    rng = random.Random(mean_block)
    turns = [("user", "hi"), ("user", ""), ("", ""), ("assistant", "hi"), ("user", "größer 😀"), ("us", "erhi")]
    made = {c: tuple(rng.choice(turns[:2 + c % 5]) for _ in range(rng.randrange(7))) for c in range(1, 150)}
    made[70_000], made[1000], made[1001] = made[1], tuple(turns) * 12, tuple(turns) * 12 + (turns[0],)
    rows = [(c, d or None, role or None, text or None, "x") for c, t in made.items() for d, (role, text) in enumerate(t)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows + [(None, 1, "user", "hi", "x")], "conv_id long, turn int, role string, text string, depth string")
    ids = spark.createDataFrame([(c,) for c in [*made, 5, None]], "conv_id long")
    got = conversation_trie(df, ids, mean_block)
    assert got.columns == COLUMNS
    found = [tuple(r) for r in got.collect()]
    assert len(found) == len(set(found)) and set(found) == plain_trie(made)


def test_no_turns(spark):
    df = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert conversation_trie(df).count() == 0
    only = conversation_trie(df, spark.createDataFrame([(7,), (3,)], "conv_id long")).collect()
    assert [tuple(r) for r in only] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,7").hexdigest())]


def test_tree_layouts_grow_and_keep_all_keys():
    rng = random.Random(3)
    keys = {bytes(rng.choices(range(200), k=rng.randrange(1, 4))) for _ in range(3000)}
    keys |= {b"", b"abcdef", b"abcxyz", b"abc"} | {bytes([255, b]) for b in range(30)}
    root = Node()
    for k in rng.sample(sorted(keys), len(keys)):
        root.insert(k, k)
    nodes = list(root.bottom_up())
    assert {n.value for n, _, _ in nodes} - {None} == keys and all(end == len(n.value) for n, _, end in nodes if n.value is not None)
    assert {type(n.children) for n, _, _ in nodes} >= {Sorted, Indexed, Direct}
    assert len(nodes) < 1.3 * len(keys)
