"""Audit, currency conversion, source checks and account groups, against
hand-worked cases and brute-force Python versions. Ids are made up."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from world import D, make

from mrrkit.operators import audit, fx, graph, quality, reports
from mrrkit.sources.fx_rates import fx_rate_rows, fx_rates_table
from mrrkit.sources.tables import Sources

MRR_SCHEMA = ("account_id string, customer_id string, subscription_id string, product_type string, "
              "product_name string, month_of date, mrr double")


def test_audit_peak_and_month_range(spark):
    mrr = spark.createDataFrame([
        ("acc_1", "cus_1", "sub_1", "Chat", "Chat Pro", D(2019, 12, 1), 900.0),
        ("acc_1", "cus_1", "sub_1", "Chat", "Chat Pro", D(2020, 1, 1), 100.0),
        ("acc_1", "cus_1", "sub_1", "Chat", "Chat Pro", D(2020, 2, 1), 150.0),
        ("acc_1", "cus_1", "sub_1", "Chat", "Chat Pro", D(2020, 2, 1), 50.0),
        (None, "cus_2", "sub_2", "Feed", "Feed", D(2021, 1, 1), 10.0),
    ], MRR_SCHEMA)
    accounts = make(spark, "crm_accounts", [{"account_id": "acc_1", "account_name": "Acme"}])
    customers = make(spark, "billing_customers", [{"customer_id": "cus_1", "customer_name": "Acme Billing"}])
    links = make(spark, "crm_subscription_links", [{"account_id": "acc_1", "subscription_id": "sub_1"},
                                                   {"account_id": "acc_1", "subscription_id": "sub_1"}])
    rows = audit.sort_by_peak(audit.subscription_audit(mrr, accounts, customers, links, "2020-01-01",
                                                       "https://crm.example/", "/view")).collect()
    assert [tuple(r) for r in rows] == [
        ("Acme", "Acme Billing", "cus_1", "sub_1", "Chat", "Chat Pro", 150.0, D(2020, 1, 1), D(2020, 2, 1), "sub_1",
         "https://crm.example/acc_1/view"),
        (None, None, "cus_2", "sub_2", "Feed", "Feed", 10.0, D(2021, 1, 1), D(2021, 1, 1), None, None),
    ]


def test_rate_table(spark):
    rows = fx_rate_rows()
    assert len(rows) == 192 and len({(d, t) for d, t, _ in rows}) == 192
    eur = [float(r) for _, t, r in rows if t == "EUR to USD"]
    inr = [float(r) for _, t, r in rows if t == "INR to USD"]
    assert (min(eur), max(eur)) == (0.9802, 1.2417)
    assert (min(inr), max(inr)) == (0.01172, 0.0157)
    assert fx_rates_table(spark).count() == 192


def test_usd_conversion(spark):
    mrr = spark.createDataFrame([
        ("a", "c", "s", "Chat", "n", D(2024, 1, 15), 100.0, cur) for cur in ("EUR", "USD", "GBP")
    ], MRR_SCHEMA + ", currency string")
    got = {r["currency"]: r["mrr_usd"] for r in fx.mrr_in_usd(mrr, fx_rates_table(spark)).collect()}
    assert got["EUR"] == pytest.approx(108.23)
    assert got["USD"] == 100.0 and got["GBP"] is None


def test_dedup_keeps_latest_and_is_idempotent(spark, sf001):
    lines = Sources(spark, sf001)["invoice_lines"]
    once = quality.latest_delivery(lines)
    twice = quality.latest_delivery(once)
    assert once.count() == lines.select("line_id").distinct().count()
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    latest = {r["line_id"]: r["m"] for r in lines.groupBy("line_id").agg({"synced_at": "max"})
              .withColumnRenamed("max(synced_at)", "m").collect()}
    assert all(latest[r["line_id"]] == r["synced_at"] for r in once.select("line_id", "synced_at").collect())


def test_duplicates_match_brute_force(spark, sf001):
    lines = Sources(spark, sf001)["invoice_lines"]
    rows = [tuple(r) for r in lines.collect()]
    ids = Counter(r[0] for r in rows)
    distinct = defaultdict(set)
    for r in rows:
        distinct[r[0]].add(repr(r))
    expected = {k: (n, len(distinct[k])) for k, n in ids.items() if n > 1}
    got = {r["line_id"]: (r["copies"], r["distinct_rows"])
           for r in quality.duplicate_invoice_lines(lines).collect()}
    assert got == expected


def test_source_quality_matches_brute_force(spark, sf001):
    src = Sources(spark, sf001)
    got = {(r["table_name"], r["check_name"]): r["violations"]
           for r in quality.source_quality_report({t: src[t] for t in ("invoice_lines", "invoices")}
                                                  | {t: src[t] for t in (
                                                      "subscription_history", "prices", "billing_customers",
                                                      "contracts", "crm_accounts", "opportunities",
                                                      "crm_subscription_links", "opportunity_lines")}).collect()}
    lines = [tuple(r) for r in src["invoice_lines"].collect()]
    keys = [r[0] for r in lines if r[0] is not None]
    assert got[("invoice_lines", "duplicate_row")] == len(lines) - len({repr(r) for r in lines})
    assert got[("invoice_lines", "duplicate_key")] == len(keys) - len(set(keys))
    assert got[("invoice_lines", "null_key")] == sum(r[0] is None for r in lines)
    invoice_ids = {r[0] for r in src["invoices"].select("invoice_id").collect()}
    dangling = sum(1 for r in src["invoice_lines"].select("invoice_id").collect()
                   if r[0] is not None and r[0] not in invoice_ids)
    assert got[("invoice_lines", "dangling:invoice_id")] == dangling


def test_account_groups_match_union_find(spark, sf001):
    src = Sources(spark, sf001)
    edges = [(r[0], r[1]) for r in graph.account_subscription_edges(
        src["crm_subscription_links"], src["contracts"]).collect()]
    accounts = {r[0] for r in src["crm_accounts"].select("account_id").collect()} | {a for a, _ in edges}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, s in edges:
        parent[find(("a", a))] = find(("s", s))
    members = defaultdict(list)
    for a in accounts:
        members[find(("a", a))].append(a)
    expected = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r["account_id"]: (r["group_id"], r["group_size"])
           for r in graph.linked_account_groups(src["crm_accounts"], src["crm_subscription_links"],
                                                src["contracts"]).collect()}
    assert got == expected


def test_account_groups_follow_long_chains(spark):
    # The smallest id sits at one end and the rest descend, so its label has the
    # whole chain to travel.
    n = 200
    chain = ["a000"] + [f"a{i:03d}" for i in range(n - 1, 0, -1)]
    accounts = make(spark, "crm_accounts", [{"account_id": a} for a in chain])
    links = make(spark, "crm_subscription_links",
                 [{"account_id": a, "subscription_id": f"s{i}"} for i, a in enumerate(chain)]
                 + [{"account_id": a, "subscription_id": f"s{i}"} for i, a in enumerate(chain[1:])])
    contracts = make(spark, "contracts", [])
    rows = graph.linked_account_groups(accounts, links, contracts).collect()
    assert {(r["group_id"], r["group_size"]) for r in rows} == {("a000", n)}


def test_approximate_counts_and_quantiles_are_close(spark, sf001):
    from mrrkit.plans import builders

    src = Sources(spark, sf001)
    ss = builders.self_serve_rows_of(src)
    approx = {r["month"]: r["customers_estimate"] for r in reports.approx_paying_customers_by_month(ss).collect()}
    exact = {r["month"]: r["n"] for r in reports.self_serve_by_month(ss).groupBy("month")
             .agg(F.countDistinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[m] - exact[m]) <= 0.05 * exact[m] for m in exact)

    acct = builders.account_mrr_of(src, D(2024, 12, 31))
    q = {r["month"]: r for r in reports.approx_mrr_quantiles(acct).collect()}
    values = defaultdict(list)
    for r in acct.filter("account_id is not null and total_mrr > 0").collect():
        values[r["month"]].append(r["total_mrr"])
    assert set(q) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vs) if v == q[m][col]]
            assert ranks and min(abs(r - p * n) for r in ranks) <= max(1.0, 0.01 * n) + 1


def test_review_flags(spark):
    rows = spark.createDataFrame([
        ("l1", "s", "c", 6000.0, "Chat", "month", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
        ("l2", "s", "c", 10.0, "Other", "year", 1, dt.datetime(2024, 1, 1), dt.datetime(2025, 1, 1)),
        ("l3", "s", "c", 10.0, "Chat", "month", 2, dt.datetime(2024, 1, 1), dt.datetime(2024, 3, 1)),
        ("l4", "s", "c", 10.0, "Chat", "month", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 15)),
        ("l5", "s", "c", 10.0, "Chat", "month", 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)),
    ], "line_id string, subscription_id string, customer_id string, mrr double, product_type string, "
       "recurring_interval string, interval_count bigint, period_start timestamp, period_end timestamp")
    got = sorted((r["line_id"], r["flag"]) for r in audit.self_serve_review_flags(rows).collect())
    assert got == [("l1", "high_mrr"), ("l2", "other_product"), ("l3", "unusual_period"), ("l4", "unusual_period")]
