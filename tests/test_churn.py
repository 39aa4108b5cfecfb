"""Churn scores: the scored set is exactly the subscriptions active at as_of,
a feature matches a direct Python count, and the model beats chance on the
held-out recent snapshots."""

import datetime as dt
from collections import defaultdict

import pytest

from mrrkit.plans import billing
from mrrkit.sources.tables import Sources

AS_OF = dt.date(2024, 12, 31)
SCORE_AT = dt.date(2025, 1, 1)


def active_external(src, as_of):
    latest = {}
    for r in src["subscription_history"].collect():
        if r["is_current"] is True and r["livemode"] is True and r["status"] not in (None, "incomplete_expired"):
            if r["subscription_id"] not in latest or r["valid_from"] > latest[r["subscription_id"]]["valid_from"]:
                latest[r["subscription_id"]] = r
    external = {c["customer_id"] for c in src["billing_customers"].collect()
                if not (c["email"] or "").lower().endswith("@internal.example")}

    def is_active(r):
        end = r["ended_at"] or (r["canceled_at"] if r["status"] == "canceled" else None)
        return (r["created"].date() <= as_of and r["customer_id"] in external
                and (end.date() > as_of if end else r["status"] != "canceled"))

    return {s for s, r in latest.items() if is_active(r)}


@pytest.mark.parametrize("as_of", [dt.date(2024, 6, 30), dt.date(2024, 11, 15)])
def test_any_date_scores_the_active_subscriptions(spark, sf001, as_of):
    scored = {r["subscription_id"] for r in billing.churn_risk_scores(spark, sf001, as_of).collect()}
    assert scored == active_external(Sources(spark, sf001), as_of)


def test_churn_scores(spark, sf001):
    scored = {r["subscription_id"]: r for r in billing.churn_risk_scores(spark, sf001, AS_OF).collect()}
    src = Sources(spark, sf001)
    assert set(scored) == active_external(src, AS_OF)

    unpaid = defaultdict(int)
    lo = dt.date(2024, 1, 1)
    for r in src["invoices"].collect():
        if r["subscription_id"] and r["status"] in ("open", "uncollectible") and lo <= r["created_at"].date() < SCORE_AT:
            unpaid[r["subscription_id"]] += 1
    assert all(row["unpaid_invoices_12m"] == unpaid[s] for s, row in scored.items())

    assert all(0.0 < row["churn_probability"] < 1.0 for row in scored.values())
    assert next(iter(scored.values()))["holdout_auc"] > 0.55
