"""Shards by a consistent-hash ring with virtual nodes and bounded loads.

Documents and virtual nodes of the shards lie on a ring. A document belongs to
the next virtual node clockwise; once that shard is full, documents continue
clockwise to the next shard with room.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterable

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from mrrkit.llm.tables import corpus_table

# The ring's arcs. Counts per arc, never documents, reach the driver.
ARC_BITS = 16
ARCS = 1 << ARC_BITS


def virtual_nodes(shards: int, copies: int) -> list[tuple[int, int]]:
    """(arc, shard) of every virtual node, in ring order."""
    return sorted((xxhash.xxh64_intdigest(f"shard {s} node {c}".encode()) % ARCS, s)
                  for s in range(shards) for c in range(copies))


def capacities(total: int, shards: int, slack: float) -> list[int]:
    """Most documents per shard. Without slack they add up to the total exactly,
    so that shards end at most one document apart."""
    if slack:
        return [-int(-total * (1 + slack) // shards)] * shards
    return [total // shards + (s < total % shards) for s in range(shards)]


def place_arcs(counts: Iterable[tuple[int, int]], shards: int, copies: int = 64, slack: float = 0.0
               ) -> list[tuple[int, int, int, int, int]]:
    """Walk the ring once and fill the shards: (arc, from, to, shard, slot).

    The documents ranked ``from`` to ``to`` within the arc go to ``shard``, the
    first of them at ``slot``."""
    counts = sorted(counts)
    room = capacities(sum(n for _, n in counts), shards, slack)
    filled, nodes = [0] * shards, virtual_nodes(shards, copies)
    arcs, out = [a for a, _ in nodes], []
    for arc, n in counts:
        at, done = bisect.bisect_left(arcs, arc), 0
        while done < n:
            shard = nodes[at % len(nodes)][1]
            take = min(n - done, room[shard] - filled[shard])
            if take > 0:
                out.append((arc, done, done + take, shard, filled[shard]))
                filled[shard] += take
                done += take
            at += 1
            if filled[shard] == room[shard] and done < n:
                nodes = [x for x in nodes if filled[x[1]] < room[x[1]]]
                arcs = [a for a, _ in nodes]
                at = bisect.bisect_left(arcs, arc)
    return out


def ring_shards(documents: DataFrame, shards: int, slack: float = 0.0, copies: int = 64) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document row.

    ``size`` is the text's UTF-8 bytes plus 8; NULL texts have none. A
    document's place on the ring depends on its id, and on its text where many
    rows share an id. Slots count from 0 without gaps in each shard. With
    ``slack`` a shard may hold that share more than the mean, and a new shard
    moves fewer documents.
    """
    spark = documents.sparkSession
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    rows = documents.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"), F.crc32(data).alias("text_crc32"))
    rows = rows.withColumn("place", F.xxhash64("doc_id", "text_crc32"))
    rows = rows.withColumn("arc", F.shiftrightunsigned("place", 64 - ARC_BITS).cast("int"))
    counts = rows.groupBy("arc").count().collect()
    parts = place_arcs([(r["arc"], r["count"]) for r in counts], shards, copies, slack)
    placed = spark.createDataFrame(parts, "part_arc int, first long, past long, shard int, first_slot long")
    order = Window.partitionBy("arc").orderBy("place", "doc_id", "text_crc32", "size")
    ranked = rows.withColumn("rank", F.row_number().over(order).cast("long") - 1)
    # At most one part per arc and one more per shard that fills up inside it.
    return (ranked.join(F.broadcast(placed), (F.col("arc") == F.col("part_arc")) & (F.col("rank") >= F.col("first"))
                        & (F.col("rank") < F.col("past")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("rank") - F.col("first")).alias("slot")))


def document_shards(spark: SparkSession, source_dir: str, shards: int = 24) -> DataFrame:
    """Shards of all documents, at most one document apart in size."""
    placed = ring_shards(corpus_table(spark, source_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
