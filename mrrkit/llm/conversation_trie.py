"""The trie of conversation prefixes: which conversations begin alike, and how
much text a cache of shared beginnings saves.

A turn is known by a 16-byte id, big-endian, and a conversation by the ids of its
turns in a row. Sorted conversations are cut into blocks, and each block is one
adaptive radix tree; only byte depths at the end of a turn are nodes of the trie.
Nodes that lie in several blocks are put together afterwards.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.llm.radix_tree import Node
from mrrkit.llm.tables import new_shared_folder, stored

WIDTH = 16  # bytes of a turn id; the last four hold the text's length
MEAN_BLOCK = 10_000  # different conversations in a tree
PART_SCHEMA = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
               "n_leaves long, saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, path) of every conversation: its turn ids in order of ``turn``.
    ``conversations`` adds those without any turn."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.md5(F.encode(F.concat(F.length(role), F.lit(":"), role, text), "UTF-8"))
    turn_id = F.concat(F.substring(digest, 1, 2 * WIDTH - 8), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    rows = turns.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"),
                                                      F.struct(F.col("turn"), turn_id.alias("id")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.filter("conv_id IS NOT NULL")
                                .select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    return rows.groupBy("conv_id").agg(
        F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("t")), lambda t: t["id"]), "")).alias("path"))


def distinct_paths(paths: DataFrame) -> DataFrame:
    """(path, n, first_id, ends_sha256): how many conversations are equal, the
    smallest id, and the SHA-256 of all their ids in order, with commas.

    Ids are first joined in parts by their upper bits, so that a path that very
    many conversations share arrives in few rows, and then hashed as they come."""
    parts = (paths.groupBy("path", F.shiftright("conv_id", 16).alias("part"))
             .agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
             .select("path", "part", F.col("ids")[0].alias("first_id"), F.size("ids").alias("n"), F.array_join("ids", ",").alias("ids")))

    def ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, digest, n, first, out = None, None, 0, 0, []

        def flushed(rows):
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.string()))],
                                              names=["path", "n", "first_id", "ends_sha256"])

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("path", "first_id", "n", "ids"))):
                if row[0] == path:
                    digest.update(b",")
                else:
                    if digest:
                        out.append((path, n, first, digest.hexdigest()))
                    path, digest, n, first = row[0], hashlib.sha256(), 0, row[1]
                digest.update(row[3].encode())
                n += row[2]
            if len(out) > 10_000:
                yield flushed(out)
                out = []
        if digest:
            yield flushed([*out, (path, n, first, digest.hexdigest())])

    return (parts.repartition("path").sortWithinPartitions("path", "part")
            .mapInArrow(ends, "path binary, n long, first_id long, ends_sha256 string"))


def ids_along(path: bytes | None) -> dict[int, bytes]:
    """A digest of each beginning of a path that ends with a turn, by depth."""
    running, found = hashlib.md5(), {}
    if path is not None:
        found[0] = running.digest()
        for d in range(1, len(path) // WIDTH + 1):
            running.update(path[WIDTH * (d - 1):WIDTH * d])
            found[d] = running.copy().digest()
    return found


def block_nodes(rows: pd.DataFrame, low: bytes | None, high: bytes | None) -> list[tuple]:
    """The trie's nodes of one block (as in PART_SCHEMA), whose smallest path is
    ``low`` and where ``high`` is the smallest of the next block.

    A node that begins ``low`` or ``high`` may lie in more blocks, and gets an id.
    One that begins ``high`` goes on in the next block: it is counted there."""
    tree = Node()
    for path, n, first, ends in zip(rows["path"], rows["n"], rows["first_id"], rows["ends_sha256"]):
        tree.insert(bytes(path), (bytes(path), n, first, ends))
    low_ids, high_ids = ids_along(low), ids_along(high)
    out: list[list] = []
    parents: list[int] = []
    # Of each tree node: some path through it, members, smallest id, leaves, saved
    # characters, trie nodes just below, and how many of those are counted here.
    sums: dict[int, tuple] = {}
    for node, start, end in tree.bottom_up():
        path, n, first, leaves, saved, below, kids, ends = None, 0, None, 0, 0, [], 0, NO_ENDS
        if node.value:
            path, n, first, ends = node.value
        for child in node.children or ():
            p, m, f, le, sa, be, ki = sums.pop(id(child))
            path, n, leaves, saved, kids = p, n + m, leaves + le, saved + sa, kids + ki
            first = f if first is None else min(first, f)
            # The longer list takes in the shorter one.
            if len(below) < len(be):
                below, be = be, below
            below.extend(be)
        if path is None:
            continue  # the root of an empty tree
        for depth in range(end // WIDTH, start // WIDTH, -1):
            at = WIDTH * depth
            beginning = path[:at] if depth in low_ids or depth in high_ids else b""
            goes_on = depth in high_ids and high.startswith(beginning)
            shared = high_ids[depth] if goes_on else low_ids[depth] if depth in low_ids and low.startswith(beginning) else None
            length = int.from_bytes(path[at - 4:at], "big") if depth else 0
            leaves += not kids and not goes_on and not below
            saved += (n - (not goes_on)) * length
            row = len(out)
            for child in below:
                parents[child] = row
            out.append([shared, None, depth, first, None, n, kids, leaves, saved, ends if at == end and node.value else NO_ENDS])
            parents.append(-1)
            below, kids = [row], int(not goes_on)
        sums[id(node)] = path, n, first, leaves, saved, below, kids
    for row, parent in zip(out, parents):
        if parent >= 0:
            row[1], row[4] = out[parent][0], out[parent][3]
    return [tuple(r) for r in out]


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, mean_block: int = MEAN_BLOCK) -> DataFrame:
    """One row per distinct beginning of conversations, from the empty one on.

    ``turns`` has conv_id, turn, role, text; ``conversations`` may name more
    conv_ids, without turns. Turns are ordered by ``turn`` (NULL first, equal ones
    by an id of their content); a NULL role or text is empty; turns without a
    conv_id are left out. A node's members are the conversations that begin with
    it. Columns: conv_id (smallest member), depth in turns, parent_conv_id,
    n_convs, n_children, n_leaves and saved_tokens (over the node and all below it:
    characters of the last turn, times members but one), ends_sha256 (of the ids of
    members that end there). Without conversations there are no nodes.

    ``mean_block`` is the mean number of different conversations in one tree; a
    path for each block is collected."""
    spark = turns.sparkSession
    folder = new_shared_folder(spark, "conversation-trie")
    paths = stored(distinct_paths(turn_paths(turns, conversations)), f"{folder}/paths")
    # Paths chosen by their hash cut the order into blocks of bounded size.
    cuts = sorted(bytes(r["path"]) for r in paths.filter(F.pmod(F.xxhash64("path"), F.lit(mean_block)) == 0).select("path").collect())
    shared = spark.sparkContext.broadcast(cuts)

    @F.pandas_udf("int")
    def block(path: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(shared.value, bytes(p)) for p in path])

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        cuts, b = shared.value, key[0]
        nodes = block_nodes(rows, cuts[b - 1] if b else None, cuts[b] if b < len(cuts) else None)
        return pd.DataFrame(nodes, columns=[c.split()[0] for c in PART_SCHEMA.split(", ")]).astype({"parent_conv_id": "Int64"})

    parts = stored(paths.groupBy(block("path").alias("block")).applyInPandas(build, PART_SCHEMA), f"{folder}/parts")
    numbers = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["conv_id", "depth", "parent_conv_id", *numbers, "ends_sha256"]
    ends = F.coalesce(F.max(F.when(F.col("ends_sha256") != NO_ENDS, F.col("ends_sha256"))), F.lit(NO_ENDS))
    joined = parts.filter("node IS NOT NULL").groupBy("node").agg(
        F.first("parent", ignorenulls=True).alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        F.lit(None).cast("long").alias("parent_conv_id"), *[F.sum(c).alias(c) for c in numbers], ends.alias("ends_sha256"))
    whole = parts.filter("node IS NULL")
    above = joined.select(F.col("node").alias("p_node"), F.col("conv_id").alias("p_conv_id"))
    under_joined = (whole.filter("parent IS NOT NULL").unionByName(joined)
                    .join(above, F.col("parent") == F.col("p_node"), "left").withColumn("parent_conv_id", F.col("p_conv_id")))
    return whole.filter("parent IS NULL").select(columns).unionByName(under_joined.select(columns))
