"""The maintained self-serve table equals a full run after any change of its sources."""

import os

import pytest
from pyspark.sql import functions as F

from mrrkit.plans import builders
from mrrkit.sources.tables import Sources
from mrrkit.streaming.self_serve_stream import self_serve_mrr_stream
from mrrkit.streaming.subscription_snapshot import current_subscriptions_stream


def same_bag(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def src(spark):
    return Sources(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))


def some(column, n, k=0):
    return F.pmod(F.xxhash64(column), F.lit(n)) == k


def earlier_states(src):
    """Sources as an earlier run may have seen them."""
    lines, contracts, invoices, customers = (src[t] for t in ("invoice_lines", "contracts", "invoices", "billing_customers"))
    other = contracts.filter("subscription_id is not null").agg(F.min("subscription_id")).collect()[0][0]
    middle = lines.agg(F.percentile_approx("synced_at", 0.6)).collect()[0][0]
    billed = invoices.filter("subscription_id is not null").agg(F.max("subscription_id")).collect()[0][0]
    prices = src["prices"]
    return {
        "lines lag behind all other tables": {"invoice_lines": lines.filter(F.col("synced_at") <= F.lit(middle))},
        "contracts named another subscription": {"contracts": contracts.withColumn(
            "subscription_id", F.when(some("contract_id", 3), F.lit(other)).otherwise(F.col("subscription_id")))},
        "invoices named another subscription": {"invoices": invoices.withColumn(
            "subscription_id", F.when(some("invoice_id", 20), F.lit(billed)).otherwise(F.col("subscription_id")))},
        "customers and prices came late": {"billing_customers": customers.filter(~some("customer_id", 5)),
                                           "prices": prices.filter(~some("price_id", 20))},
    }


def test_streams_read_tables_written_as_folders(spark, src, scratch_dir):
    for table in ("invoice_lines", "subscription_history"):
        src[table].repartition(3).write.parquet(f"{scratch_dir}/landing/{table}.parquet")
    got = self_serve_mrr_stream(spark, src.source_dir, output_root=f"{scratch_dir}/store", lines_dir=f"{scratch_dir}/landing")
    assert same_bag(got, builders.self_serve_rows_of(src))
    snapshot = current_subscriptions_stream(spark, src.source_dir, output_root=f"{scratch_dir}/store",
                                            history_dir=f"{scratch_dir}/landing")
    assert snapshot.count() == src["subscription_history"].select("subscription_id").distinct().count()
