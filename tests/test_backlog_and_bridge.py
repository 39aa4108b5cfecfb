"""Contract backlog, the bridge between months of MRR, and billing against
contracts: plain versions and laws. All ids and amounts are made up."""

import datetime as dt
import random
from collections import defaultdict

import pytest
from world import D

from mrrkit.operators.backlog import contract_backlog
from mrrkit.operators.bridge import contract_billing_reconciliation, mrr_price_volume_bridge
from mrrkit.plans import crm, revenue

LINES = "total_price double, close_date date, effective_date date, end_date date"
ROWS = "subscription_id string, product_name string, month_of date, mrr double, quantity long, gross_mrr double"
CONTRACTED = "account_id string, month_of string, mrr double"
BILLED = "account_id string, month_of date, mrr double"


def month(day, later=0):
    n = day.year * 12 + day.month - 1 + later
    return D(n // 12, n % 12 + 1, 1)


def test_backlog_equals_counting_days(spark):
    rng = random.Random(3)
    rows = [(100.0, None, None, D(2024, 1, 1)), (None, None, D(2020, 1, 1), D(2030, 1, 1)), (5.0, None, D(2024, 2, 1), D(2024, 1, 1))]
    for _ in range(40):
        starts = D(2022, 1, 1) + dt.timedelta(rng.randrange(300))
        closed = rng.choice([None, starts + dt.timedelta(rng.randrange(-500, 60))])
        rows.append((round(rng.uniform(-50, 9000), 2), closed, starts, starts + dt.timedelta(rng.randrange(900))))
    # A later contract leaves months without any change.
    rows.append((70.0, None, D(2027, 5, 31), D(2027, 5, 31)))
    booked, earned = defaultdict(float), defaultdict(float)
    for price, closed, first, last in rows[3:]:
        b, days = month(min(closed or first, first)), (last - first).days + 1
        booked[b] += price
        for k in range(days):
            earned[b, month(first + dt.timedelta(k))] += price / days
    got = contract_backlog(spark.createDataFrame(rows, LINES)).orderBy("month").collect()
    assert got[0]["month"] == min(booked) and got[-1]["month"] == D(2027, 5, 1) and got[-1]["backlog"] == 0
    assert [r["month"] for r in got] == [month(got[0]["month"], k) for k in range(len(got))]
    for r in got:
        m = r["month"]
        want = (booked[m], sum(x for (b, e), x in earned.items() if e == m),
                sum(x for (b, e), x in earned.items() if b <= m < e),
                sum(x for (b, e), x in earned.items() if b <= m < e <= month(m, 12)))
        assert tuple(r)[1:] == pytest.approx(want, abs=1e-3)


def test_bridge_cases(spark):
    rows = [("s1", "Chat", D(2024, 1, 31), 100.0, 2, 100.0),
            # Twice the seats, 10 % dearer, then half off.
            ("s1", "Chat", D(2024, 2, 29), 110.0, 4, 220.0),
            ("s2", None, D(2024, 2, 1), 30.0, 0, 30.0), ("s2", None, D(2024, 3, 1), 45.0, 3, 45.0),
            ("s1", "Chat", D(2024, 6, 1), 7.0, 1, 7.0)]
    got = [tuple(r) for r in mrr_price_volume_bridge(spark.createDataFrame(rows, ROWS)).orderBy("month").collect()]
    assert got == [(D(2024, 2, 1), 100.0, 30.0, 0.0, 100.0, 20.0, -110.0, 140.0),
                   (D(2024, 3, 1), 140.0, 0.0, 110.0, 0.0, 15.0, 0.0, 45.0),
                   (D(2024, 4, 1), 45.0, 0.0, 45.0, 0.0, 0.0, 0.0, 0.0),
                   (D(2024, 5, 1), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
                   (D(2024, 6, 1), 0.0, 7.0, 0.0, 0.0, 0.0, 0.0, 7.0)]
    assert mrr_price_volume_bridge(spark.createDataFrame(rows[:1], ROWS)).count() == 0
    assert mrr_price_volume_bridge(spark.createDataFrame([], ROWS)).count() == 0


def test_bridge_adds_up(spark, sf001):
    rows = revenue.mrr_price_volume_bridge(spark, sf001).orderBy("month").collect()
    assert len(rows) > 12
    for before, r in zip([None, *rows], rows):
        assert r.starting_mrr + r.new_mrr - r.lost_mrr + r.quantity_change + r.price_change + r.discount_change == pytest.approx(r.ending_mrr, abs=1e-4)
        assert before is None or r.starting_mrr == pytest.approx(before.ending_mrr, abs=1e-5)


def test_backlog_adds_up(spark, sf001):
    rows = crm.contract_backlog(spark, sf001).orderBy("month").collect()
    assert len(rows) > 12 and rows[-1].backlog == 0
    for before, r in zip(rows, rows[1:]):
        assert before.backlog + r.booked - r.earned == pytest.approx(r.backlog, abs=1e-3)
        assert -1e-3 <= r.next_12_months <= r.backlog + 1e-3


def test_reconciliation_cases(spark):
    contracted = spark.createDataFrame([("a", "2024-01-01", 10.0), ("a", "2024-01-01", 5.0), ("a", "2024-02-01", 10.0),
                                        ("a", "2024-03-01", 0.0), ("b", "2024-01-01", 0.0)], CONTRACTED)
    billed = spark.createDataFrame([("a", D(2024, 1, 31), 12.0), ("a", D(2024, 1, 1), 1.0), ("a", D(2024, 3, 5), 4.0),
                                    (None, D(2024, 1, 5), 1.0), (None, D(2024, 1, 6), 2.0), ("a", D(2024, 4, 1), 9.0)], BILLED)
    got = {tuple(r) for r in contract_billing_reconciliation(contracted, billed, "2024-03-31").collect()}
    assert got == {("a", D(2024, 1, 1), 15.0, 13.0, "both"), ("a", D(2024, 2, 1), 10.0, 0.0, "not_billed"),
                   ("a", D(2024, 3, 1), 0.0, 4.0, "not_contracted"), (None, D(2024, 1, 1), 0.0, 3.0, "not_contracted")}


def test_reconciliation_covers_all_contracted_revenue(spark, sf001):
    got = revenue.contract_billing_reconciliation(spark, sf001, "2024-12-31").collect()
    want = crm.contracted_mrr_active_only(spark, sf001, "2024-12-31").groupBy().sum("mrr").first()[0]
    assert sum(r.contracted_mrr for r in got) == pytest.approx(want)
    assert {r.finding for r in got} == {"both", "not_billed", "not_contracted"}
