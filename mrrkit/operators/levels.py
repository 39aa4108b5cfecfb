"""Lasting changes of a monthly series: the cheapest cut into constant levels."""

from __future__ import annotations

from bisect import insort

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_sequence, month_start

SCALE = 1_000_000  # values are compared as whole millionths


def cheapest_levels(values: list[int]) -> list[tuple[int, int]]:
    """(first place, level) of each level of a series.

    A level is the lower median of its values. The cut is the one with the least
    sum of distances from the levels, plus the largest value once per shift; of
    equal ones, that with the fewest levels, then with the earliest shifts. A level
    never needs to begin amid equal values, so runs of them are steps of the search."""
    starts = [i for i, v in enumerate(values) if not i or v != values[i - 1]]
    lengths = [b - a for a, b in zip(starts, [*starts[1:], len(values)])]
    price, n = max(values), len(starts)
    # best[i]: cost, levels and later shifts of the cheapest cut of what begins at
    # run i. Working from the end makes a plain comparison prefer early shifts.
    best: list[tuple[int, int, tuple[int, ...]]] = [(0, 0, ())] * (n + 1)
    level: dict[tuple[int, int], int] = {}
    for i in range(n - 1, -1, -1):
        ordered: list[tuple[int, int]] = []
        found = None
        for j in range(i, n):
            insort(ordered, (values[starts[j]], lengths[j]))
            half, seen = (starts[j] + lengths[j] - starts[i] + 1) // 2, 0
            for median, length in ordered:
                seen += length
                if seen >= half:
                    break
            level[i, j + 1] = median
            cost = sum(abs(v - median) * length for v, length in ordered)
            after, levels, shifts = best[j + 1]
            last = j + 1 == n
            cut = (cost + after + (0 if last else price), levels + 1, () if last else (j + 1, *shifts))
            found = cut if found is None else min(found, cut)
        best[i] = found
    edges = [0, *best[0][2], n] if n else []
    return [(starts[i], level[i, j]) for i, j in zip(edges, edges[1:])]


def mrr_level_shifts(account_mrr: DataFrame, as_of) -> DataFrame:
    """When each account's total MRR changed lastingly: one row per level with its
    first month, number of months, MRR and change from the level before.

    An account's series has one value a month, from its first month through that of
    ``as_of``, 0 where it has no row; so what meets in one row stays short."""
    through = month_start(F.lit(as_of).cast("date"))
    value = F.round(F.round("total_mrr", 6) * SCALE).cast("long")
    months = (account_mrr.filter(F.col("account_id").isNotNull() & (F.col("month") <= through))
              .groupBy("account_id").agg(F.map_from_entries(F.collect_list(F.struct("month", value.alias("v")))).alias("known"),
                                         F.min("month").alias("first")))
    series = months.select("account_id", "first", F.transform(month_sequence(F.col("first"), through),
                                                              lambda m: F.coalesce(F.try_element_at("known", m), F.lit(0))).alias("series"))

    @F.pandas_udf("array<struct<start:int,level:long>>")
    def levels(series: pd.Series) -> pd.Series:
        return series.map(lambda s: [{"start": a, "level": v} for a, v in cheapest_levels(s.tolist())])

    ordered = Window.partitionBy("account_id").orderBy("start")
    found = series.select("account_id", "first", F.size("series").alias("size"), F.inline(levels("series")))
    mrr = F.col("level") / SCALE
    return found.select("account_id", F.add_months("first", F.col("start")).alias("level_start"),
                        (F.coalesce(F.lead("start").over(ordered), F.col("size")) - F.col("start")).alias("months"), mrr.alias("mrr"),
                        ((F.col("level") - F.lag("level").over(ordered)) / SCALE).alias("change"))
