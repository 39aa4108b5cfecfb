"""Overlapping contracts and restated months: worked cases and plain versions. All
ids and amounts are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from test_self_serve_cases import billing_world
from world import D, ts

from mrrkit.operators import period_counts
from mrrkit.operators.overlap import peak_contract_overlap
from mrrkit.plans import billing, builders, revenue
from mrrkit.sources.tables import Sources

SUMMARY = "account_id string, product_type string, contract_id string, effective_date date, end_date date, product_mrr double"


def test_peak_of_overlapping_contracts(spark):
    rows = [("a", "Chat", "c1", D(2024, 1, 1), D(2024, 12, 31), 10.0), ("a", "Chat", "c2", D(2024, 7, 1), D(2025, 6, 30), 5.0),
            # One contract ends the day before the next begins.
            ("b", "Chat", "c3", D(2024, 1, 1), D(2024, 1, 31), 1.0), ("b", "Chat", "c4", D(2024, 2, 1), D(2024, 2, 29), 1.0),
            # Two rows of one contract count once; the peak goes on as contracts change.
            ("c", None, "c5", D(2024, 1, 1), D(2024, 1, 20), 1.0), ("c", None, "c5", D(2024, 1, 5), D(2024, 1, 31), None),
            ("c", None, "c6", D(2024, 1, 10), D(2024, 1, 15), 2.0), ("c", None, "c7", D(2024, 1, 16), D(2024, 2, 5), 4.0),
            ("c", None, "c8", None, D(2024, 1, 31), 1.0), ("c", None, "c9", D(2024, 1, 12), None, 1.0)]
    got = {tuple(r[c] for c in ("account_id", "peak_contracts", "peak_start", "peak_end", "overlap_days", "peak_mrr"))
           for r in peak_contract_overlap(spark.createDataFrame(rows, SUMMARY)).collect()}
    assert got == {("a", 2, D(2024, 7, 1), D(2024, 12, 31), 184, 15.0), ("c", 2, D(2024, 1, 10), D(2024, 1, 31), 22, 3.0)}


def test_peak_equals_counting_days(spark):
    rng = random.Random(1)
    day = D(2024, 1, 1)
    rows = []
    for i in range(300):
        first = day + dt.timedelta(rng.randrange(60))
        rows.append((f"a{i % 12}", "Chat", f"c{i % 12}_{rng.randrange(8)}", first, first + dt.timedelta(rng.randrange(-2, 20)), float(i)))
    want = set()
    for a in {r[0] for r in rows}:
        mine = [r for r in rows if r[0] == a]
        days = [day + dt.timedelta(k) for k in range(100)]
        count = [len({r[2] for r in mine if r[3] <= d <= r[4]}) for d in days]
        if max(count) > 1:
            first = last = count.index(max(count))
            while count[last + 1] == count[first]:
                last += 1
            want.add((a, "Chat", max(count), days[first], days[last], sum(n > 1 for n in count), sum(r[5] for r in mine if r[3] <= days[first] <= r[4])))
    assert {tuple(r) for r in peak_contract_overlap(spark.createDataFrame(rows, SUMMARY)).collect()} == want and want


def closed_months(spark, source, close_days):
    """Self-serve MRR run anew for each month, with what had arrived by its close."""
    src = Sources(spark, source)
    out = {}
    months = [r[0] for r in builders.self_serve_rows_of(src).select(F.trunc("month_of", "month")).distinct().collect()]
    for month in months:
        following = (month.replace(day=28) + dt.timedelta(4)).replace(day=1)
        close = dt.datetime.combine(following, dt.time(), dt.timezone.utc) + dt.timedelta(close_days)
        known = {t: src[t].filter(F.col("synced_at") < F.lit(close)) for t in ("invoices", "invoice_lines")}
        rows = builders.self_serve_rows_of(src.with_tables(**known)).filter(F.trunc("month_of", "month") == F.lit(month))
        out[month] = rows.agg(F.count("mrr"), F.coalesce(F.sum("mrr"), F.lit(0.0))).first()
    return out


def test_months_as_they_were_closed(spark, scratch_dir):
    late = dt.datetime(2024, 2, 6, 0, 0)
    w = billing_world(spark, coupons=[("off", None, 3000)], lines=[
        {"price_id": "year", "synced_at": ts(2024, 4, 20), "period_end": ts(2025, 1, 15)}, {}, {"synced_at": late},
        {"synced_at": late - dt.timedelta(seconds=1)}, {"period_start": ts(2024, 3, 1), "period_end": ts(2024, 4, 1), "amount": 500}])
    w.add("prices", price_id="year", unit_amount=1, recurring_interval="year", recurring_interval_count=1, livemode=True)
    source = w.write(f"{scratch_dir}/in")
    got = {r["month"]: r for r in billing.self_serve_mrr_restatements(spark, source).collect()}
    want = closed_months(spark, source, 5)
    assert {m: (r["closed_rows"], round(r["closed_mrr"], 6)) for m, r in got.items()} == {m: (n, round(v, 6)) for m, (n, v) in want.items()}
    assert got[D(2024, 1, 1)]["closed_rows"] == 2 and got[D(2024, 1, 1)]["current_rows"] == 4
    current = {r[0]: r[1] for r in builders.self_serve_rows_of(Sources(spark, source)).groupBy(F.trunc("month_of", "month")).sum("mrr").collect()}
    assert {m: r["current_mrr"] for m, r in got.items()} == pytest.approx(current)


def test_customers_of_any_range(spark, sf001, scratch_dir):
    asked = [(D(2023, 1, 1), D(2023, 1, 31)), (D(2023, 1, 1), D(2023, 1, 31)), (D(1990, 1, 1), D(1990, 2, 1)), (D(2020, 5, 7), D(2023, 3, 3))]
    rows = builders.self_serve_rows_of(Sources(spark, sf001)).select("month_of", "customer_id").distinct().collect()

    def right(result):
        for r in result:
            exact = len({x["customer_id"] for x in rows if r["range_start"] <= x["month_of"] <= r["range_end"]} - {None})
            assert r["customers_estimate"] == pytest.approx(exact, rel=0.05)

    usual = revenue.paying_customers_any_period(spark, sf001, output_root=scratch_dir).collect()
    quarters = {(x["month_of"].year, (x["month_of"].month - 1) // 3) for x in rows}
    assert len(usual) == len(quarters) + len({y for y, _ in quarters})
    right(usual)
    some = revenue.paying_customers_any_period(spark, sf001, asked, output_root=scratch_dir).collect()
    assert {(r["range_start"], r["range_end"]) for r in some} == set(asked)
    right(some)
    empty = period_counts.daily_customers(spark.createDataFrame([], "month_of date, customer_id string"))
    assert [r["customers_estimate"] for r in period_counts.customers_in_ranges(empty, asked[:1]).collect()] == [0.0]
