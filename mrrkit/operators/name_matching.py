"""Finding names that are nearly alike."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.session import cut_lineage

PIECE = 3
# A piece is frequent if more than one name in so many has it.
FREQUENT = 64
RESULT = pa.schema([("left_name", pa.string()), ("right_name", pa.string()), ("similarity", pa.float64())])


def plain_name(name: Column) -> Column:
    """Lower case, with one blank for each run of anything but letters and digits."""
    return F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))


class Pieces:
    """The distinct pieces of many names: runs of three characters, or the whole of
    a shorter name. Each piece is one number made of its characters."""

    def __init__(self, names: list[str]):
        # Two filling characters behind each name make a short one a piece of its own.
        chars = np.frombuffer("".join(f"{n}\0\0" for n in names).encode("utf-32-le"), np.uint32).astype(np.int64)
        runs = chars[:-2] << 42 | chars[1:-1] << 21 | chars[2:]
        lengths = np.array([len(n) for n in names])
        counts = np.maximum(lengths - PIECE + 1, 1)
        starts = np.cumsum(lengths + 2) - lengths - 2
        place = np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        self.known, piece = np.unique(runs[place], return_inverse=True)
        self.name, self.piece = np.divmod(np.unique(np.repeat(np.arange(len(names)), counts) * len(self.known) + piece), len(self.known))
        self.sizes = np.bincount(self.name, minlength=len(names))


def alike(left: list[str], right: list[str], least: float, most: int | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each name on the left that has any: its position, the positions of names
    on the right that are alike enough, and their similarity. At most ``most`` of
    them, the most similar first, then those that come first on the right."""
    a, b = Pieces(left), Pieces(right)
    spread = np.bincount(b.piece)
    holders = np.split(b.name[np.argsort(b.piece, kind="stable")], np.cumsum(spread)[:-1])
    # Adding a whole row is quicker than adding at the places of a frequent piece.
    kind = np.min_scalar_type(a.sizes.max())
    rows = {}
    for p in np.flatnonzero(spread * FREQUENT > len(right)).tolist():
        rows[p] = np.zeros(len(right), np.uint8)
        rows[p][holders[p]] = 1

    at = np.minimum(np.searchsorted(b.known, a.known), len(b.known) - 1)
    there = (b.known[at] == a.known)[a.piece]
    piece = at[a.piece[there]].tolist()
    ends = np.searchsorted(a.name[there], np.arange(len(left) + 1)).tolist()
    shared = np.zeros(len(right), kind)
    for i, size in enumerate(a.sizes.tolist()):
        # The allowance keeps a product like 0.3 * 10 from being rounded up past its value.
        needed = math.ceil(size * least - 1e-9)
        if ends[i + 1] - ends[i] < needed:
            continue
        shared[:] = 0
        for p in piece[ends[i]:ends[i + 1]]:
            if p in rows:
                shared += rows[p]
            else:
                shared[holders[p]] += 1
        who = np.flatnonzero(shared >= needed)
        both = shared[who].astype(int)
        similarity = both / (size + b.sizes[who] - both)
        enough = similarity >= least
        who, similarity = who[enough], similarity[enough]
        if most is not None and len(who) > 1:
            best = np.argsort(-similarity, kind="stable")[:most]
            who, similarity = who[best], similarity[best]
        if len(who):
            yield i, who, similarity


def similar_names(left: DataFrame, right: DataFrame, least: float = 0.5, most: int | None = None, block: int = 32768) -> DataFrame:
    """Pairs of plain names whose share of common pieces is at least ``least``:
    (left_name, right_name, similarity). Both inputs have a column ``name``. With
    ``most``, pairs may be missing that are not among the so many most similar of
    the left name; of equal ones those count whose ``first``, a string column on
    the right, is smallest.

    Every name meets every other, as most pieces are in many names. Names are dealt
    into blocks of about ``block``; each pair of blocks is compared in a task of its
    own, which bounds its memory, and only pairs that are alike leave it."""
    if not 0 < least <= 1:
        raise ValueError("least must be above 0 and at most 1")
    first = F.min("first") if "first" in right.columns else F.lit(None).cast("string")
    left = left.filter(F.length("name") > 0).groupBy("name").agg(F.lit(None).cast("string").alias("first"))
    right = right.filter(F.length("name") > 0).groupBy("name").agg(first.alias("first"))
    n_left, n_right = (-(-df.count() // block) or 1 for df in (left, right))

    def dealt(names: DataFrame, asks: bool, own: str, n: int, other: str, n_other: int) -> DataFrame:
        return names.select(F.lit(asks).alias("asks"), "name", "first", F.pmod(F.xxhash64("name"), F.lit(n)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def compare(table: pa.Table) -> pa.Table:
        asking = table.filter(table["asks"])["name"].to_pylist()
        offered = table.filter(pc.invert(table["asks"]))
        offered = offered.take(pc.sort_indices(offered, [("first", "ascending"), ("name", "ascending")], null_placement="at_start"))["name"]
        found = list(alike(asking, offered.to_pylist(), least, most)) if asking and len(offered) else []
        if not found:
            return pa.table({"left_name": [], "right_name": [], "similarity": []}, RESULT)
        at, who, similarity = zip(*found)
        return pa.table({"left_name": pa.array(asking, pa.string()).take(np.repeat(at, [len(w) for w in who])),
                         "right_name": offered.take(np.concatenate(who)), "similarity": np.concatenate(similarity)}, RESULT)

    pair = (F.col("l") * n_right + F.col("r")).cast("int")
    return (dealt(left, True, "l", n_left, "r", n_right).unionByName(dealt(right, False, "r", n_right, "l", n_left))
            .select("asks", "name", "first", pair.alias("pair")).repartitionById(n_left * n_right, "pair")
            .groupBy("pair").applyInArrow(compare, "left_name string, right_name string, similarity double"))


def crm_link_suggestions(unlinked: DataFrame, customers: DataFrame, accounts: DataFrame, least: float = 0.5, most: int = 3) -> DataFrame:
    """The ``most`` CRM accounts with the most similar names for every paying
    customer without an account. ``unlinked`` has customer_id and total_mrr per
    subscription. Ties go to the smaller account_id."""
    owed = unlinked.groupBy("customer_id").agg(F.sum("total_mrr").alias("unlinked_mrr"))
    asking = (customers.filter(F.col("customer_name").isNotNull()).select("customer_id", "customer_name")
              .join(owed, "customer_id").withColumn("left_name", plain_name(F.col("customer_name"))))
    # These rows are read several times; the revenue behind them is computed once.
    asking = cut_lineage(asking)
    offered = (accounts.filter(~F.col("is_deleted") & F.col("account_name").isNotNull())
               .select("account_id", "account_name", plain_name(F.col("account_name")).alias("right_name")))
    pairs = similar_names(asking.select(F.col("left_name").alias("name")),
                          offered.select(F.col("right_name").alias("name"), F.coalesce("account_id", F.lit("")).alias("first")), least, most)
    # Names repeat: of accounts with one name only the first few can be suggested,
    # and customers with one name get the same suggestions.
    first = Window.partitionBy("right_name").orderBy("account_id")
    offered = offered.withColumn("place", F.row_number().over(first)).filter(F.col("place") <= most).drop("place")
    best = Window.partitionBy("left_name").orderBy(F.desc("similarity"), "account_id")
    chosen = (pairs.join(offered, "right_name").withColumn("position", F.row_number().over(best)).filter(F.col("position") <= most))
    return asking.join(chosen, "left_name").select("customer_id", "customer_name", "unlinked_mrr", "position", "account_id",
                                                   "account_name", "similarity")
