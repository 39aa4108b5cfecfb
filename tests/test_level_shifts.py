"""Levels of monthly series against trying every cut. All accounts are made up."""

import itertools
import random

import pytest

from mrrkit.operators.levels import cheapest_levels, mrr_level_shifts
from world import D


def all_cuts(values):
    """The best of all ways to cut the series."""
    def of(cut):
        parts = [values[a:b] for a, b in zip((0, *cut), (*cut, len(values)))]
        medians = [sorted(p)[(len(p) - 1) // 2] for p in parts]
        cost = sum(abs(v - m) for p, m in zip(parts, medians) for v in p) + max(values) * len(cut)
        return cost, len(cut), cut, medians

    cuts = (c for k in range(len(values)) for c in itertools.combinations(range(1, len(values)), k))
    _, _, cut, medians = min(map(of, cuts))
    return list(zip((0, *cut), medians))


@pytest.mark.parametrize("seed", range(60))
def test_the_cut_is_the_cheapest_of_all(seed):
    rng = random.Random(seed)
    values = [rng.choice([0, 1, 2, 3, 10][:2 + seed % 4]) for _ in range(rng.randrange(1, 11))]
    assert cheapest_levels(values) == all_cuts(values)


def test_levels_per_account(spark):
    spike = [("a", D(2023, m, 1), 300.0 if m == 7 else 100.0) for m in range(1, 13)]
    rows = spike + [("b", D(2022, 12, 1), 5.5), ("b", D(2023, 1, 1), 5.5), ("b", D(2023, 2, 1), 5.5)] + [(None, D(2023, 1, 1), 7.0), ("c", D(2024, 1, 1), 1.0)]
    got = mrr_level_shifts(spark.createDataFrame(rows, "account_id string, month date, total_mrr double"), "2023-12-31").collect()
    assert {tuple(r) for r in got} == {("a", D(2023, 1, 1), 12, 100.0, None), ("b", D(2022, 12, 1), 3, 5.5, None), ("b", D(2023, 3, 1), 10, 0.0, -5.5)}
