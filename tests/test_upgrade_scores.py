"""Upgrade scores: who is scored, against monthly MRR, and what the model learns from
made-up months."""

import datetime as dt
import random

import pytest

from mrrkit.operators import upgrades
from mrrkit.plans import revenue

AS_OF = dt.date(2024, 12, 31)
MONTHS = "account_id string, month date, self_serve_mrr double, label double, " + ", ".join(f"{f} double" for f in upgrades.FEATURES)


def test_scored_accounts_pay_self_serve_and_never_had_a_contract(spark, sf001):
    rows = revenue.account_monthly_mrr(spark, sf001, AS_OF).collect()
    contracted = {r["account_id"] for r in rows if r["contracted_mrr"] > 0 and r["month"] <= AS_OF}
    want = {r["account_id"]: r["self_serve_mrr"] for r in rows if r["month"] == AS_OF.replace(day=1) and r["self_serve_mrr"] > 0
            and r["account_id"] is not None and r["account_id"] not in contracted}
    scored = revenue.contract_upgrade_scores(spark, sf001, AS_OF)
    got = scored.collect()
    assert {r["account_id"]: r["self_serve_mrr"] for r in got} == pytest.approx(want) and len(got) == len(want) > 0
    assert all(0 <= r["upgrade_probability"] <= 1 for r in got)
    assert "holdout_auc" in scored.schema["upgrade_probability"].metadata


def made_up_months(label):
    rng = random.Random(3)
    out = []
    for k in range(36):
        for a in range(30):
            growth = rng.random()
            out.append((f"a{a}", dt.date(2022 + k // 12, k % 12 + 1, 1), 10.0, label(growth), 1.0, float(k), 3.0, growth, 0.0, 1.0))
    return out


def test_growing_accounts_score_higher(spark):
    rows = made_up_months(lambda growth: float(growth > 0.7))
    scored = upgrades.contract_upgrade_scores(spark.createDataFrame(rows, MONTHS), AS_OF)
    score = {r["account_id"]: r["upgrade_probability"] for r in scored.collect()}
    growth = {r[0]: r[7] for r in rows if r[1] == dt.date(2024, 12, 1)}
    # Scores are rounded, so some are equal.
    assert [score[a] for a in sorted(growth, key=growth.get)] == sorted(score.values()) and len(set(score.values())) > 10
    assert scored.schema["upgrade_probability"].metadata["holdout_auc"] > 0.99


def test_without_upgrades_or_months_to_learn_from(spark):
    rows = spark.createDataFrame(made_up_months(lambda growth: 0.0), MONTHS)
    assert {r["upgrade_probability"] for r in upgrades.contract_upgrade_scores(rows, AS_OF).collect()} == {1 / (30 * 30 + 2)}
    only_now = rows.filter("month = '2024-12-01'")
    assert {r["upgrade_probability"] for r in upgrades.contract_upgrade_scores(only_now, AS_OF).collect()} == {0.5}
    assert upgrades.contract_upgrade_scores(rows.limit(0), AS_OF).count() == 0
