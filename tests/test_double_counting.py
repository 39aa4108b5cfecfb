"""Self-serve MRR counted more than once, against the MRR job run anew on tables
without the repeats. All ids and amounts are made up."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from test_self_serve_cases import billing_world
from world import ts

from mrrkit.operators.billing import current_subscriptions, invoice_coupons
from mrrkit.plans import billing, builders
from mrrkit.sources.tables import Sources


def first_of(df, keys, order):
    return df.withColumn("nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).filter("nth = 1").drop("nth")


def without_repeats(src, cause):
    """The source table that a cause sits in, without its repeats."""
    if cause == "redelivery":
        lines = src["invoice_lines"]
        return {"invoice_lines": lines.dropDuplicates([c for c in lines.columns if c != "synced_at"])}
    if cause == "version":
        return {"subscription_history": first_of(current_subscriptions(src["subscription_history"]), ["subscription_id"],
                                                 [F.desc("valid_from")])}
    if cause == "coupon":
        first = invoice_coupons(src["invoices"], src["coupons"]).groupBy("invoice_id").agg(F.array(F.min("coupon_id")).alias("first"))
        invoices = src["invoices"].join(first, "invoice_id", "left").withColumn("coupon_ids", F.col("first")).drop("first")
        return {"invoices": invoices.select(src["invoices"].columns)}
    return {"crm_subscription_links": first_of(src["crm_subscription_links"].filter("subscription_id is not null"),
                                               ["subscription_id"], ["account_id"])}


def check(spark, source):
    src = Sources(spark, source)
    spans = builders.periods_of(src)

    def by_month(changed):
        rows = builders.self_serve_rows_of(src.with_tables(**changed), periods_df=spans)
        return {r[0]: (r[1], r[2]) for r in rows.groupBy(F.trunc("month_of", "month")).agg(F.count("mrr"), F.sum("mrr")).collect()}

    fixed = {cause: without_repeats(src, cause) for cause in ("redelivery", "version", "coupon", "account")}
    fixed["all"] = {table: df for tables in fixed.values() for table, df in tables.items()}
    published = by_month({})
    got = {(r["month"], r["cause"]): r for r in billing.self_serve_double_counting(spark, source).collect()}
    assert set(got) == {(month, cause) for month in published for cause in fixed} and got
    for cause, changed in fixed.items():
        corrected = by_month(changed)
        for month in published:
            r = got[month, cause]
            assert (r["published_rows"], r["published_mrr"]) == pytest.approx(published[month])
            assert (r["corrected_rows"], r["corrected_mrr"]) == pytest.approx(corrected.get(month, (0, 0.0)))
    return got


def test_every_cause_equals_the_job_without_repeats(spark, scratch_dir):
    w = billing_world(spark, coupons=[("b_off", None, 3000), ("a_half", 50.0, None), ("c_off", None, 12000)], accounts=("acc_1", "acc_2"),
                      statuses=("paid", "open", "paid"), emails=("x@customer.example", None),
                      lines=[{}, {"line_id": "twice"}, {"line_id": "twice", "synced_at": ts(2024, 3, 1)},
                             {"line_id": "twice", "amount": 500}, {"period_start": ts(2024, 3, 1), "period_end": ts(2024, 4, 1)}])
    # The latest version of sub_0 belongs to an internal customer, that of sub_1 does not.
    w.add("billing_customers", customer_id="cus_in", email="x@internal.example", created=ts(2020, 1, 1), livemode=True, delinquent=False)
    for subscription, customer in (("sub_0", "cus_in"), ("sub_1", "cus_2"), ("sub_2", "cus_2")):
        w.add("subscription_history", subscription_id=subscription, customer_id=customer, status="active", created=ts(2020, 1, 1),
              livemode=True, is_current=True, valid_from=ts(2023, 1, 1))
    got = check(spark, w.write(f"{scratch_dir}/in"))
    assert all(r["corrected_rows"] < r["published_rows"] for (_, cause), r in got.items() if cause in ("version", "coupon", "account", "all"))


def test_nothing_repeated_changes_nothing(spark, scratch_dir):
    got = check(spark, billing_world(spark, coupons=[("off", None, 3000)], lines=[{}, {}]).write(f"{scratch_dir}/in"))
    assert all((r["published_rows"], r["published_mrr"]) == (r["corrected_rows"], r["corrected_mrr"]) for r in got.values())


def test_whole_tables(spark, sf001):
    check(spark, sf001)
