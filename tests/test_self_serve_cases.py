"""Worked cases of self-serve MRR. All ids, names and emails are made up for
the tests."""

import pytest
from pyspark.sql import functions as F
from world import D, World, ts

from mrrkit.functions.products import product_type
from mrrkit.plans import builders


def billing_world(spark, lines=None, price=None, plan=None, coupons=(), statuses=("paid",), emails=("x@customer.example",),
                  accounts=("acc_1",), contracts=()):
    """One customer / subscription / invoice per status; default line 10000
    cents, monthly, 2024-01-15 to 2024-02-15."""
    w = World(spark)
    for a in accounts:
        w.add("crm_accounts", account_id=a, account_name=f"Name {a}", is_deleted=False, synced_at=ts(2024, 1, 1))
        w.add("crm_subscription_links", account_id=a, subscription_id="sub_0", record_id=f"r_{a}",
              synced_at=ts(2024, 1, 1))
    price = {"unit_amount": 10000, "recurring_interval": "month", "recurring_interval_count": 1,
             **(price or {})}
    w.add("prices", price_id="price_1", product={"product_id": "prod_1", "name": "Chat Pro", "livemode": True},
          currency="usd", type="recurring", livemode=True, created=ts(2020, 1, 1), **price)
    for i, (cid, pct, off) in enumerate(coupons):
        w.add("coupons", coupon_id=cid, percent_off=pct, amount_off=off, duration="once", livemode=True,
              created=ts(2020, 1, 1))
    lines = lines or [{}]
    for n, status in enumerate(statuses):
        email = emails[n % len(emails)]
        w.add("billing_customers", customer_id=f"cus_{n}", customer_name=f"Customer {n}", email=email,
              created=ts(2020, 1, 1), livemode=True, delinquent=False)
        w.add("subscription_history", subscription_id=f"sub_{n}", customer_id=f"cus_{n}", status="active",
              created=ts(2020, 1, 1), livemode=True, is_current=True, valid_from=ts(2020, 1, 1))
        w.add("invoices", invoice_id=f"inv_{n}", subscription_id=f"sub_{n}", customer_id=f"cus_{n}", status=status,
              currency="usd", created_at=ts(2024, 1, 1), period_start_at=ts(2024, 1, 1), period_end_at=ts(2024, 2, 1),
              coupon_ids=[c[0] for c in coupons] or None, synced_at=ts(2024, 1, 1))
        for k, ln in enumerate(lines):
            row = {"line_id": f"li_{n}_{k}", "invoice_id": f"inv_{n}", "subscription_id": f"sub_{n}",
                   "type": "subscription", "amount": 10000, "currency": "usd", "quantity": 1, "price_id": "price_1",
                   "plan": plan, "period_start": ts(2024, 1, 15), "period_end": ts(2024, 2, 15), "livemode": True,
                   "proration": False, "synced_at": ts(2024, 1, 1)}
            row.update(ln)
            w.add("invoice_lines", **row)
    for c in contracts:
        w.add("contracts", account_id="acc_1", status="activated", contract_number="n", synced_at=ts(2024, 1, 1), **c)
        w.add("contract_records", contract_id=c["contract_id"], is_deleted=False, synced_at=ts(2024, 1, 1))
    return w


def mrr_rows(w, grace_days=3):
    rows = builders.self_serve_rows_of(w.sources(), grace_days).collect()
    return sorted((r["month_of"], r["mrr"]) for r in rows)


def test_default_line(spark):
    assert mrr_rows(billing_world(spark)) == [(D(2024, 1, 15), 100.0)]


def test_yearly_line_spreads_over_twelve_months(spark):
    w = billing_world(spark, lines=[{"amount": 120000, "period_start": ts(2024, 1, 1), "period_end": ts(2025, 1, 1)}],
                      price={"recurring_interval": "year"})
    rows = mrr_rows(w)
    assert [m for m, _ in rows] == [D(2024, k, 1) for k in range(1, 13)]
    assert {v for _, v in rows} == {100.0}


def test_month_ends_are_counted_from_the_start(spark):
    w = billing_world(spark, lines=[{"amount": 30000, "period_start": ts(2024, 1, 31), "period_end": ts(2024, 4, 30)}],
                      price={"recurring_interval_count": 3})
    assert mrr_rows(w) == [(D(2024, 1, 31), 100.0), (D(2024, 2, 29), 100.0), (D(2024, 3, 31), 100.0)]


def test_months_clipped_to_period_end(spark):
    w = billing_world(spark, lines=[{"amount": 120000, "period_start": ts(2024, 1, 1), "period_end": ts(2024, 3, 1)}],
                      price={"recurring_interval": "year"})
    assert mrr_rows(w) == [(D(2024, 1, 1), 100.0), (D(2024, 2, 1), 100.0)]


@pytest.mark.parametrize("coupon, expected", [
    (("cp", 25.0, None), [75.0]),
    (("cp", 10.0, 5000), [90.0]),
    (("cp", None, 20000), []),
    (("cp", 100.0, None), []),
])
def test_coupons(spark, coupon, expected):
    rows = mrr_rows(billing_world(spark, coupons=[coupon]))
    assert [v for _, v in rows] == expected


def test_amount_off_shared_by_line_share(spark):
    w = billing_world(spark, lines=[{"amount": 6000}, {"amount": 4000}], coupons=[("cp", None, 1000)])
    assert sorted(v for _, v in mrr_rows(w)) == [36.0, 54.0]


def test_two_coupons_duplicate_lines_and_double_the_total(spark):
    w = billing_world(spark, coupons=[("cp1", None, 1000), ("cp2", None, 2000)])
    lines = builders.line_mrr_of(w.sources()).collect()
    assert {r["invoice_total"] for r in lines} == {20000}
    assert sorted(r["mrr"] for r in lines) == [90.0, 95.0]


def test_two_accounts_duplicate_rows(spark):
    w = billing_world(spark, accounts=("acc_1", "acc_2"))
    rows = builders.self_serve_rows_of(w.sources()).collect()
    assert sorted((r["account_id"], r["mrr"]) for r in rows) == [("acc_1", 100.0), ("acc_2", 100.0)]


@pytest.mark.parametrize("price, plan", [
    ({"recurring_interval": "week"}, None),
    ({"recurring_interval_count": 0}, None),
    ({"recurring_interval_count": None}, {"plan_id": "pl", "amount": 1, "interval": "month", "interval_count": None,
                                          "livemode": True}),
])
def test_unusable_intervals_drop(spark, price, plan):
    assert mrr_rows(billing_world(spark, price=price, plan=plan)) == []


def test_plan_only_line_has_no_product(spark):
    w = billing_world(spark, lines=[{"price_id": None}],
                      plan={"plan_id": "pl", "amount": 10000, "interval": "month", "interval_count": 1,
                            "livemode": True})
    rows = builders.self_serve_rows_of(w.sources()).collect()
    assert [(r["mrr"], r["product_type"], r["product_name"]) for r in rows] == [(100.0, None, None)]


def test_cent_rounding_half_away_from_zero(spark):
    w = billing_world(spark, lines=[{"amount": 1206, "period_start": ts(2024, 1, 1), "period_end": ts(2025, 1, 1)}],
                      price={"recurring_interval": "year"})
    assert {v for _, v in mrr_rows(w)} == {1.01}


@pytest.mark.parametrize("start, end, kept", [
    (ts(2024, 1, 27), ts(2024, 2, 27), True),
    (ts(2024, 1, 28), ts(2024, 2, 28), False),
    (ts(2025, 1, 2), ts(2025, 2, 2), False),
    (ts(2025, 1, 3), ts(2025, 2, 3), True),
])
def test_grace_period_boundaries(spark, start, end, kept):
    w = billing_world(spark, lines=[{"period_start": start, "period_end": end}],
                      contracts=[{"contract_id": "c1", "subscription_id": "sub_0",
                                  "contract_effective_date": D(2024, 3, 1), "contract_term": 10.0}])
    assert bool(mrr_rows(w)) == kept


def test_one_day_of_overlap_drops_the_whole_annual_line(spark):
    w = billing_world(spark, lines=[{"amount": 120000, "period_start": ts(2024, 1, 1), "period_end": ts(2025, 1, 1)}],
                      price={"recurring_interval": "year"},
                      contracts=[{"contract_id": "c1", "subscription_id": "sub_0",
                                  "contract_effective_date": D(2024, 12, 31), "contract_term": 12.0}])
    assert mrr_rows(w) == []


def test_removed_contracted_line_still_counts_in_invoice_total(spark):
    w = billing_world(spark, lines=[{"amount": 6000, "period_start": ts(2024, 5, 1), "period_end": ts(2024, 6, 1)},
                                    {"amount": 4000}],
                      coupons=[("cp", None, 1000)],
                      contracts=[{"contract_id": "c1", "subscription_id": "sub_0",
                                  "contract_effective_date": D(2024, 4, 1), "contract_term": 3.0}])
    assert [v for _, v in mrr_rows(w)] == [36.0]


def test_misspelt_status_counts_and_correct_spelling_does_not(spark):
    w = billing_world(spark, statuses=("uncollectible", "uncollecible"))
    rows = builders.self_serve_rows_of(w.sources()).collect()
    assert [r["subscription_id"] for r in rows] == ["sub_1"]


def test_internal_emails(spark):
    w = billing_world(spark, statuses=("paid", "paid", "paid"),
                      emails=("A@INTERNAL.EXAMPLE", "a@sub.internal.example", None))
    rows = builders.self_serve_rows_of(w.sources()).collect()
    assert sorted(r["customer_id"] for r in rows) == ["cus_1", "cus_2"]


def test_product_type_rules(spark):
    names = ["Video Chat", "FEEDS", "v2x", "v2", None, "Live Video Chat", "v2-starter", "Moderation API", "Other"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r[0] for r in df.select(product_type(F.col("name"))).collect()]
    assert got == ["Chat", "Feed", "Feed", "Other", "Other", "Chat", "Feed", "Moderation", "Other"]


def test_larger_grace_never_adds_rows(spark, sf001):
    from mrrkit.sources.tables import Sources

    src = Sources(spark, sf001)
    counts = [builders.self_serve_rows_of(src, g).count() for g in (0, 3, 30)]
    assert counts[0] >= counts[1] >= counts[2]
