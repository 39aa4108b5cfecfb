"""Worked cases of contracted periods (one span per billing subscription)."""

import datetime as dt
import random
from collections import Counter

from world import D, contract_world, ts

from mrrkit.operators.periods import contract_subscriptions, shortest_contract_terms, subscription_terms
from mrrkit.plans import builders


def periods(w):
    return {r["subscription_id"]: (r["first_contracted_date"], r["last_contracted_date"])
            for r in builders.periods_of(w.sources()).collect()}


def test_twelve_month_term_and_start_date_fallback(spark):
    w = contract_world(spark, [
        {"contract_id": "c1", "subscription_id": "s1", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c2", "subscription_id": "s2", "start_date": D(2024, 1, 1), "contract_term": 12.0},
    ])
    assert periods(w) == {"s1": (D(2024, 1, 1), D(2024, 12, 31)), "s2": (D(2024, 1, 1), D(2024, 12, 31))}


def test_cut_at_churn_even_before_start_and_unknown_end_stays_null(spark):
    w = contract_world(spark, [
        {"contract_id": "c1", "subscription_id": "s1", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c2", "subscription_id": "s2", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c3", "subscription_id": "s3", "contract_effective_date": D(2024, 1, 1), "contract_term": None},
    ], versions=[{"subscription_id": "s1", "ended_at": ts(2024, 6, 10)},
                 {"subscription_id": "s2", "ended_at": ts(2023, 11, 30)},
                 {"subscription_id": "s3", "ended_at": ts(2024, 6, 10)}])
    assert periods(w) == {"s1": (D(2024, 1, 1), D(2024, 6, 10)), "s2": (D(2024, 1, 1), D(2023, 11, 30)),
                          "s3": (D(2024, 1, 1), None)}


def test_same_start_keeps_shortest_and_gaps_are_covered(spark):
    w = contract_world(spark, [
        {"contract_id": "c1", "subscription_id": "s1", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c2", "subscription_id": "s1", "contract_effective_date": D(2024, 1, 1), "contract_term": 6.0},
        {"contract_id": "c3", "subscription_id": "s2", "contract_effective_date": D(2022, 1, 1), "contract_term": 12.0},
        {"contract_id": "c4", "subscription_id": "s2", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
    ])
    assert periods(w) == {"s1": (D(2024, 1, 1), D(2024, 6, 30)), "s2": (D(2022, 1, 1), D(2024, 12, 31))}


def test_contract_without_subscription_covers_all_linked_subscriptions(spark):
    w = contract_world(spark, [
        {"contract_id": "c1", "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
    ], links=[("acc_1", "s1"), ("acc_1", "s2"), ("acc_1", "s2"), ("acc_1", None)])
    assert periods(w) == {"s1": (D(2024, 1, 1), D(2024, 12, 31)), "s2": (D(2024, 1, 1), D(2024, 12, 31))}


def test_deleted_missing_or_unflagged_records_exclude(spark):
    contracts = [{"contract_id": c, "subscription_id": c.replace("c", "s"), "contract_effective_date": D(2024, 1, 1),
                  "contract_term": 12.0} for c in ("c1", "c2", "c3", "c4")]
    w = contract_world(spark, contracts, records=[
        {"contract_id": "c1", "is_deleted": True}, {"contract_id": "c2", "is_deleted": None},
        {"contract_id": "c4", "is_deleted": False}])
    assert periods(w) == {"s4": (D(2024, 1, 1), D(2024, 12, 31))}


def test_status_is_case_sensitive_and_account_must_exist(spark):
    w = contract_world(spark, [
        {"contract_id": "c1", "subscription_id": "s1", "status": "Activated",
         "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c2", "subscription_id": "s2", "account_id": "acc_unknown",
         "contract_effective_date": D(2024, 1, 1), "contract_term": 12.0},
        {"contract_id": "c3", "subscription_id": "s3", "status": "expired",
         "contract_effective_date": D(2024, 1, 31), "contract_term": 1.0},
        {"contract_id": "c4", "subscription_id": "s4",
         "contract_effective_date": D(2024, 1, 1), "contract_term": 12.5},
    ])
    assert periods(w) == {"s3": (D(2024, 1, 31), D(2024, 2, 28)), "s4": (D(2024, 1, 1), D(2025, 1, 31))}


def test_islands_merge_overlapping_and_touching_terms(spark):
    from mrrkit.operators.periods import contracted_islands

    w = contract_world(spark, [
        {"contract_id": "c1", "subscription_id": "s1", "contract_effective_date": D(2024, 1, 1), "contract_term": 3.0},
        {"contract_id": "c2", "subscription_id": "s1", "contract_effective_date": D(2024, 4, 1), "contract_term": 3.0},
        {"contract_id": "c3", "subscription_id": "s1", "contract_effective_date": D(2024, 9, 1), "contract_term": 1.0},
        {"contract_id": "c4", "subscription_id": "s1", "contract_effective_date": D(2024, 8, 15), "contract_term": 1.0},
        {"contract_id": "c5", "subscription_id": "s2", "contract_effective_date": D(2024, 1, 1), "contract_term": None},
    ])
    got = sorted((r["subscription_id"], r["island_start"], r["island_end"])
                 for r in contracted_islands(builders.capped_terms_of(w.sources())).collect())
    assert got == [("s1", D(2024, 1, 1), D(2024, 6, 30)), ("s1", D(2024, 8, 15), D(2024, 9, 30))]


def test_islands_cover_exactly_the_days_of_their_terms(spark):
    """Made-up terms of all lengths, with repeats, NULLs and ends before the start, against sets of days."""
    from mrrkit.operators.periods import contracted_islands

    rng = random.Random(5)
    day = lambda n: D(2022, 10, 1) + dt.timedelta(days=n)
    rows = []
    for _ in range(300):
        start, length = rng.randrange(900), rng.choice([-2, 0, 1, 9, 29, 30, 120, 364])
        rows.append((rng.choice([None, *[f"s{i}" for i in range(25)]]), rng.choice([day(start)] * 9 + [None]), None,
                     rng.choice([day(start + length)] * 9 + [None])))
    rows += rows[:40]
    days = {}
    for s, start, _, end in rows:
        if start and end:
            days.setdefault(s, set()).update(start + dt.timedelta(days=n) for n in range((end - start).days + 1))
    one = dt.timedelta(days=1)
    expected = Counter((s, a, min(b for b in found if b >= a and b + one not in found))
                       for s, found in days.items() for a in found if a - one not in found)
    terms = spark.createDataFrame(rows, "subscription_id string, effective_date date, end_date date, capped_end date")
    assert Counter(map(tuple, contracted_islands(terms).collect())) == expected


def test_terms_of_large_accounts_are_not_paired_with_their_subscriptions(spark):
    """Made-up contracts, some naming a subscription and some covering whole accounts, against all pairs."""
    rng = random.Random(3)
    contracts = [{"contract_id": f"c{i}", "account_id": rng.choice(["acc_1", "acc_1", "acc_2"]),
                  "subscription_id": rng.choice([None, None, f"s{rng.randrange(70)}"]),
                  "contract_effective_date": rng.choice([None, *[D(2024, m, 1) for m in range(1, 13)]]),
                  "contract_term": rng.choice([None, 1.0, 6.0, 12.0, 30.0])} for i in range(150)]
    links = [("acc_1" if i % 5 else "acc_2", f"s{i}") for i in range(60)] + [("acc_2", "s1"), ("acc_2", "s2"), ("acc_3", "s3")]
    versions = [{"subscription_id": f"s{i % 40}", "ended_at": rng.choice([None, ts(2024, 5, 5), ts(2025, 3, 3)])} for i in range(50)]
    w = contract_world(spark, contracts, accounts=("acc_1", "acc_2", "acc_3"), links=links, versions=versions)
    src = w.sources()
    crm = [src[t] for t in ("crm_accounts", "contracts", "contract_records", "crm_subscription_links")]

    ends = {}
    for r in contract_subscriptions(*crm).collect():
        ends.setdefault((r["subscription_id"], r["effective_date"]), []).append(r["end_date"])
    terms = {k: min((e for e in v if e), default=None) for k, v in ends.items()}
    capped = []
    for (s, start), end in terms.items():
        for v in [v for v in versions if v["subscription_id"] == s] or [{"ended_at": None}]:
            capped.append((s, start, end, end and min(end, v["ended_at"].date() if v["ended_at"] else end)))
    assert Counter(map(tuple, shortest_contract_terms(*crm).collect())) == Counter((*k, e) for k, e in terms.items())
    assert Counter(map(tuple, builders.capped_terms_of(src).collect())) == Counter(capped)
    spans = {s: (min((x[1] for x in capped if x[0] == s and x[1]), default=None),
                 max((x[3] for x in capped if x[0] == s and x[3]), default=None)) for s, *_ in capped}
    assert periods(w) == spans

    subscriptions, accounts = subscription_terms(*crm)
    own = {r["subscription_id"]: r["own"] for r in subscriptions.collect()}
    named = {c["subscription_id"] for c in contracts} - {None}
    assert {s for s, terms in own.items() if terms} == named | {"s1", "s2", "s3"}
    assert accounts.count() == 2
