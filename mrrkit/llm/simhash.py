"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits are found with a Gray-order hierarchical index:
fingerprints are sorted by Gray rank, so neighbours share most bits; what a run
of them shares is factored into an upper node as a masked bit pattern. A search
adds up differences from the top down and drops a whole run once they exceed the
limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table, new_shared_folder, stored, unused_names
from mrrkit.operators.graph import connected_components

FANOUT = 8
PAIRS_AT_ONCE = 250_000


def fingerprint(text: bytes, shingle: int = 3, seed: int = 42) -> int:
    """64-bit SimHash of a UTF-8 text's word shingles, repeats included. Only
    A-Z are lower-cased; ASCII white space separates words."""
    words = text.lower().split()
    if not words:
        return 0
    joined = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), seed) for s in joined], "<u8")
    # Eight bit counts are added per 64-bit word, in groups too small to overflow.
    lanes = np.unpackbits(hashes.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
    sums = np.add.reduceat(lanes, np.arange(0, len(lanes), 255), axis=0)
    counts = sums.view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint as a signed long) of every document. NULL
    and wordless texts have fingerprint 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py() or b"", shingle) for t in batch.column("text")), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(prints.view(np.int64))],
                                             names=["doc_id", "text_hash", "fingerprint"])

    narrow = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), F.encode("text", "UTF-8").alias("text"))
    kind = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"doc_id {kind}, text_hash long, fingerprint long")


def _nodes(prints: np.ndarray, group: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Levels of the index over sorted fingerprints, from the leaves up: first
    child, own mask, pattern, last entry. The top level has one node a group."""
    n = len(prints)
    first = np.searchsorted(group, group)
    levels, both, some = [], prints, prints
    starts, place, last = np.arange(n), np.arange(n) - first, np.arange(n)
    owner = group
    while True:
        levels.append([starts, ~(both ^ some), both, last])
        if len(owner) == len(np.unique(owner)):
            break
        place = place // FANOUT
        starts = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] != place[:-1])])
        both, some = np.bitwise_and.reduceat(both, starts), np.bitwise_or.reduceat(some, starts)
        last = last[np.r_[starts[1:], len(owner)] - 1]
        owner, place = owner[starts], place[starts]
    return levels


def _search(prints: np.ndarray, group: np.ndarray, levels, asks: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j), i < j, of one group within ``most`` bits, for the queries i."""
    _, top = np.unique(group, return_inverse=True)
    query, node = asks, top[asks]
    spent = np.zeros(len(asks), np.uint8)
    above = np.zeros(len(asks), np.uint64)  # bits that upper nodes have compared
    for depth in range(len(levels) - 1, -1, -1):
        starts, mask, pattern, last = levels[depth]
        spent = spent + np.bitwise_count((prints[query] ^ pattern[node]) & mask[node] & ~above)
        keep = (spent <= most) & (last[node] > query)
        query, node, spent = query[keep], node[keep], spent[keep]
        if not depth:
            return query, node
        above = mask[node]
        ends = np.r_[starts[1:], len(levels[depth - 1][0])]
        n = ends[node] - starts[node]
        child = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(starts[node], n)
        query, spent, above, node = np.repeat(query, n), np.repeat(spent, n), np.repeat(above, n), child
    return query, node


def spanning_links(prints: np.ndarray, group: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is within ``most`` bits inside each group, at most
    one per fingerprint instead of all pairs. Sorted by group and Gray rank."""
    label = np.arange(len(prints))
    size = np.bincount(group)[group]
    levels = _nodes(prints, group)
    part = np.cumsum(size) // PAIRS_AT_ONCE
    for s in np.unique(part):
        i, j = _search(prints, group, levels, np.flatnonzero(part == s), most)
        while True:
            a, b = label[i], label[j]
            apart = a != b
            if not apart.any():
                break
            i, j = i[apart], j[apart]
            np.minimum.at(label, np.maximum(a, b)[apart], np.minimum(a, b)[apart])
            while (label[label] != label).any():
                label = label[label]
    linked = np.flatnonzero(label != np.arange(len(label)))
    return prints[linked], prints[label[linked]]


def _bits(value: Column, start: int, n: int) -> Column:
    return F.shiftrightunsigned(value, start).bitwiseAND(F.lit((1 << n) - 1))


def _shared_keys(value: Column, most: int) -> Column:
    """Keys of which two fingerprints within ``most`` bits share one: they agree
    on one of n > ``most`` blocks, and on one of n blocks of the remaining bits.
    Up to three bits, that makes sixteen keys of 28 bits."""
    n = max(4, most + 1)
    keys = []
    for b in range(n):
        start, end = 64 * b // n, 64 * (b + 1) // n
        left = 64 - (end - start)
        block = _bits(value, start, end - start)
        low = _bits(value, 0, start) if b else F.lit(0)
        high = F.shiftrightunsigned(value, end) if b < n - 1 else F.lit(0)
        rest = low.bitwiseOR(F.shiftleft(high.cast("long"), start))
        for s in range(n):
            first, last = left * s // n, left * (s + 1) // n
            keys.append(F.lit((n * b + s) << 28).cast("long") + F.shiftleft(block, last - first) + _bits(rest, first, last - first))
    return F.array(*keys)


def near_pairs(prints: DataFrame, most: int = 3) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect everything within
    ``most`` bits. Only fingerprints that share a key meet, in the key's own
    index; the more bits may differ, the shorter and more numerous are the keys."""
    rank = F.col("fingerprint")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    keyed = (prints.select("fingerprint", F.explode(_shared_keys(F.col("fingerprint"), most)).alias("key"))
             .repartition("key").sortWithinPartitions("key", rank).select("key", "fingerprint"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(keys, values):
            _, group, n = np.unique(keys, return_inverse=True, return_counts=True)
            more = n[group] > 1
            if more.any():
                a, b = spanning_links(values[more].view(np.uint64), np.unique(group[more], return_inverse=True)[1], most)
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

        # A key's rows may continue in the next batch: the last key waits for it.
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            keys, values = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            cut = np.searchsorted(keys, keys[-1]) if len(keys) else 0
            if cut or (held and len(keys) and held[-1][0][-1] != keys[0]):
                held.append((keys[:cut], values[:cut]))
                yield from links(*(np.concatenate(x) for x in zip(*held)))
                held = []
            if len(keys):
                held.append((keys[cut:], values[cut:]))
        if held:
            yield from links(*(np.concatenate(x) for x in zip(*held)))

    return keyed.mapInArrow(link, "a long, b long")


def near_duplicate_groups(spark: SparkSession, documents: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint, component, component_id) of every document.

    Documents are linked when their fingerprints differ in at most ``most``
    bits. ``component`` is the smallest fingerprint that links lead to, and tells
    groups apart; ``component_id`` is their smallest doc_id, which groups share
    if ids are missing or repeated. Equal
    fingerprints are compared once, however many documents share them. A NULL
    doc_id never names a group that has another."""
    folder = new_shared_folder(spark, "simhash")
    prints = stored(with_fingerprints(documents, shingle), folder)
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(near_pairs(distinct, most))
    named = (distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
             .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    smallest = named.groupBy(F.col("component").alias("c")).agg(F.min("first_id").alias("component_id"))
    labels = (named.join(smallest, F.col("component") == F.col("c"))
              .select(F.col("fingerprint").alias("f"), "component", "component_id"))
    return (prints.join(labels, F.col("fingerprint") == F.col("f"))
            .select("doc_id", "text_hash", "fingerprint", "component", "component_id"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate group of every document: doc_id, fingerprint (hex),
    component_id."""
    groups = near_duplicate_groups(spark, corpus_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, most: int = 3) -> DataFrame:
    """One document of each near-duplicate group, with all its columns: the one
    with the smallest doc_id, and of several texts under that id, or without any
    id, the one with the smallest hash."""
    groups = near_duplicate_groups(spark, documents, shingle, most)
    first_id, kept_hash, copies = unused_names(documents, "first_id", "kept_hash", "copies")
    kept = stored(groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
                  .groupBy("component", F.col("component_id").alias(first_id))
                  .agg(F.min("text_hash").alias(kept_hash), F.count(F.lit(1)).alias(copies)).drop("component"),
                  new_shared_folder(spark, "simhash-kept"))
    chosen = documents.join(kept, F.col("doc_id").eqNullSafe(F.col(first_id)) & (F.xxhash64("text") == F.col(kept_hash)), "left_semi")
    # Repeated rows of one text and id are rare; only then is a second pass needed.
    return chosen.dropDuplicates(["doc_id", "text"]) if kept.filter(F.col(copies) > 1).limit(1).count() else chosen
