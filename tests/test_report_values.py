"""Worked cases of billing checks and reports. All ids and names are made up
for the tests."""

from test_self_serve_cases import billing_world, mrr_rows
from world import D, contract_world, make, ts

from mrrkit.operators import quality, reports
from mrrkit.plans import billing, crm
from mrrkit.plans.quality import invoice_lines_quarantine


def plan(amount, interval, count, live=True):
    return {"plan_id": "plan_1", "amount": amount, "interval": interval, "interval_count": count, "livemode": live}


def test_quarantine_without_unusable_lines_is_empty(spark, scratch_dir):
    source = billing_world(spark).write(f"{scratch_dir}/in")
    assert invoice_lines_quarantine(spark, source, output_root=f"{scratch_dir}/out").collect() == []


def test_line_pricing_falls_back_value_by_value(spark, scratch_dir):
    w = billing_world(spark, lines=[
        {"plan": plan(1, "year", 9)}, {"price_id": None, "plan": plan(500, "year", 2)},
        {"price_id": None, "plan": plan(500, "year", 2, live=False)}, {"price_id": "partial", "plan": plan(700, "month", 3)},
        {"price_id": "test", "plan": plan(800, "day", 1)}])
    w.add("prices", price_id="partial", recurring_interval="week", livemode=True)
    w.add("prices", price_id="test", unit_amount=1, recurring_interval="year", recurring_interval_count=1, livemode=False,
          product={"product_id": "prod_2", "name": "Feed", "livemode": True})
    rows = billing.resolved_line_pricing(spark, w.write(f"{scratch_dir}/in")).orderBy("line_id").collect()
    assert [tuple(r)[2:7] for r in rows] == [
        (10000, "month", 1, "prod_1", "Chat Pro"), (500, "year", 2, None, None), (None, None, None, None, None),
        (700, "week", 3, None, None), (800, "day", 1, None, None)]
    assert [r["product_type"] is None for r in rows] == [False, True, True, True, True]


def test_plan_price_disagreements(spark, scratch_dir):
    w = billing_world(spark, lines=[
        {"plan": plan(10000, "month", 1)}, {"plan": plan(9000, "month", None)}, {"plan": plan(10000, "year", 1)},
        {"plan": plan(1, "year", 2, live=False)}, {"price_id": None, "plan": plan(1, "year", 2)},
        {"price_id": "free", "plan": plan(None, "month", 1)}])
    w.add("prices", price_id="free", recurring_interval="month", recurring_interval_count=1, livemode=True)
    got = billing.plan_price_disagreements(spark, w.write(f"{scratch_dir}/in"))
    assert {r["line_id"]: r["mismatch"] for r in got.collect()} == {"li_0_1": "amount,interval_count",
                                                                  "li_0_2": "interval"}


def test_renewals_due_within_the_horizon(spark, scratch_dir):
    def contract(name, start, **more):
        return {"contract_id": name, "contract_effective_date": start, "contract_term": 12.0, **more}

    contracts = [
        contract("ends_today", D(2023, 2, 1)), contract("ends_tomorrow", D(2023, 2, 2)),
        contract("last_day", D(2023, 3, 2), account_id="acc_unknown"), contract("too_late", D(2023, 3, 3)),
        contract("other_status", D(2023, 2, 10), status="Activated"), contract("deleted", D(2023, 2, 10)),
        contract("no_record", D(2023, 2, 10)), contract("no_term", D(2023, 2, 10)) | {"contract_term": None}]
    records = [{"contract_id": c["contract_id"], "is_deleted": c["contract_id"] == "deleted"}
               for c in contracts if c["contract_id"] != "no_record"]
    source = contract_world(spark, contracts, records=records).write(f"{scratch_dir}/in")
    got = crm.contract_renewals_due(spark, source, as_of=D(2024, 1, 31), horizon_days=30)
    assert {tuple(r) for r in got.collect()} == {
        ("ends_tomorrow", "acc_1", "Name acc_1", D(2024, 2, 1), 1),
        ("last_day", "acc_unknown", None, D(2024, 3, 1), 30)}


def test_grace_periods_match_separate_runs(spark, scratch_dir):
    term = {"contract_id": "con_1", "subscription_id": "sub_0", "contract_effective_date": D(2023, 1, 11),
            "contract_term": 12.0}
    w = billing_world(spark, lines=[{}, {"period_start": ts(2024, 3, 1), "period_end": ts(2024, 4, 1)}], contracts=[term])
    settings = (0, 4, 5, 7, 90)
    got = billing.grace_period_sensitivity(spark, w.write(f"{scratch_dir}/in"), settings).collect()
    found = {r["grace_days"]: (r["rows"], r["total_mrr"], r["lines_excluded"]) for r in got}
    assert found[0] == (2, 200.0, 0) and found[7] == (1, 100.0, 1) and found[90] == (0, 0.0, 2)
    for days in settings:
        assert found[days][0] == len(mrr_rows(w, days))


def test_usd_totals_and_missing_rates(spark):
    rows = spark.createDataFrame(
        [(D(2024, 1, 5), "EUR", 10.0, 1.5, 15.0), (D(2024, 1, 31), "EUR", 4.0, 1.5, 6.0),
         (D(2024, 1, 9), "XXX", 7.0, None, None), (D(2024, 2, 1), "XXX", 1.0, None, None),
         (D(2024, 2, 29), "XXX", 2.0, None, None), (D(2024, 2, 2), None, 3.0, None, None)],
        "month_of date, currency string, mrr double, exchange_rate double, mrr_usd double")
    assert {tuple(r) for r in reports.mrr_usd_by_month(rows).collect()} == {
        (D(2024, 1, 1), "EUR", 14.0, 21.0, 0), (D(2024, 1, 1), "XXX", 7.0, None, 1),
        (D(2024, 2, 1), "XXX", 3.0, None, 2), (D(2024, 2, 1), None, 3.0, None, 1)}
    assert {tuple(r) for r in reports.missing_fx_rates(rows).collect()} == {
        ("XXX", D(2024, 1, 31), 1), ("XXX", D(2024, 2, 29), 2), (None, D(2024, 2, 29), 1)}


def test_mrr_by_product_type(spark):
    contracted = spark.createDataFrame([("2024-01-01", "Chat", 5.0), ("2024-01-01", "Chat", 6.0),
                                        ("2024-01-01", None, 1.0)], "month_of string, product_type string, mrr double")
    self_serve = spark.createDataFrame([(D(2024, 1, 31), "Chat", 2.0), (D(2024, 1, 1), "Chat", 3.0),
                                        (D(2024, 2, 1), None, 4.0)], "month_of date, product_type string, mrr double")
    assert {tuple(r) for r in reports.mrr_by_product_type_month(contracted, self_serve).collect()} == {
        (D(2024, 1, 1), "contracted", "Chat", 11.0), (D(2024, 1, 1), "contracted", None, 1.0),
        (D(2024, 1, 1), "self_serve", "Chat", 5.0), (D(2024, 2, 1), "self_serve", None, 4.0)}


def test_repeated_keys_and_rows_are_counted(spark):
    rows = make(spark, "crm_subscription_links", [
        {"account_id": a, "subscription_id": s} for a, s in
        [("a", "s1"), ("a", "s1"), ("a", "s2"), ("b", None), (None, "s3"), (None, "s3"), (None, "s4")]])
    got = {r["check_name"]: r["violations"] for r in quality.table_checks("links", rows).collect()}
    assert got == {"null_key": 3, "duplicate_key": 2, "duplicate_row": 2}
    empty = {r["check_name"]: r["violations"] for r in quality.table_checks("links", rows.limit(0)).collect()}
    assert empty == {"null_key": 0, "duplicate_key": 0, "duplicate_row": 0}
