"""Incremental maintenance of the stored self-serve MRR table.

Nothing in the computation crosses subscriptions, so only subscriptions whose
inputs changed are computed again. Two kinds of input are told apart:

- Invoice lines, the large table, only ever arrive. Those synced after the
  newest line of the last commit mark their subscriptions.
- Everything else (invoices, versions, customers, links, coupons, contracts)
  can change in place, arrive in any order or move to another subscription. A
  digest of each subscription's invoice context is stored with every commit and
  compared with the current one, so a change marks both the subscription that
  lost a row and the one that gained it. The price catalog is compared in full.

The commit record of the merged table names the digests, the catalog and the
newest line it was made from, so these only advance together with the table and
a stopped run starts again from the last commit.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.operators.billing import invoice_context
from mrrkit.operators.self_serve import SELF_SERVE_MRR_COLUMNS
from mrrkit.plans import builders
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.store import TableStore
from mrrkit.sources.tables import Sources

INCREMENTAL_TABLE = "self_serve_mrr_incremental"
CONTEXT_TABLE = "self_serve_mrr_incremental_context"
PRICES_TABLE = "self_serve_mrr_incremental_prices"
# The stored table is partitioned by a hash bucket of the subscription, so a run
# rewrites only the buckets of the subscriptions it computes again.
SUBSCRIPTIONS_PER_BUCKET = 2_000
BUCKET_COLUMN = "subscription_bucket"


def context_digests(src: Sources, periods: DataFrame, internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """One row per billed subscription: a digest of all that its MRR depends on
    besides the lines and their prices. ``periods`` are the contracted periods of ``src``."""
    context = invoice_context(src["invoices"], src["subscription_history"], src["billing_customers"], src["coupons"],
                              src["crm_subscription_links"], internal_domain, periods)
    # JSON keeps the column names, so a value can't pass for another column's.
    row = F.xxhash64(F.to_json(F.struct(*context.columns)))
    return context.groupBy("subscription_id").agg(F.sum(row.cast("decimal(20,0)")).alias("digest"), F.count(F.lit(1)).alias("context_rows"))


def changed_contexts(now: DataFrame, before: DataFrame) -> DataFrame:
    """Subscriptions whose digest changed, appeared or went."""
    old = before.select(F.col("subscription_id").alias("old_id"), F.col("digest").alias("old_digest"), F.col("context_rows").alias("old_rows"))
    same = F.col("digest").eqNullSafe(F.col("old_digest")) & F.col("context_rows").eqNullSafe(F.col("old_rows"))
    return (now.join(old, F.col("subscription_id") == F.col("old_id"), "full_outer").filter(~same)
            .select(F.coalesce("subscription_id", "old_id").alias("subscription_id")))


def affected_subscriptions(src: Sources, contexts: DataFrame, old_contexts: DataFrame, old_prices: DataFrame,
                           newest_line: int | None) -> DataFrame:
    """Subscriptions whose stored rows may no longer be right."""
    lines, prices = src["invoice_lines"], src["prices"]
    arrived = F.col("synced_at").isNull()
    arrived = arrived | (F.col("synced_at") > F.timestamp_micros(F.lit(newest_line)) if newest_line is not None else F.lit(True))
    repriced = prices.exceptAll(old_prices).unionByName(old_prices.exceptAll(prices)).select("price_id").distinct()
    if not repriced.isEmpty():
        lines = lines.join(repriced.withColumn("repriced", F.lit(True)), "price_id", "left")
        arrived = arrived | F.col("repriced").isNotNull()
    touched = lines.filter(arrived).select("invoice_id")
    billed = src["invoices"].join(touched.distinct(), "invoice_id", "left_semi").select("subscription_id")
    return changed_contexts(contexts, old_contexts).unionByName(billed).filter(F.col("subscription_id").isNotNull()).distinct()


def subscription_bucket(buckets: int) -> F.Column:
    """Storage partition of a subscription's rows."""
    return F.pmod(F.xxhash64("subscription_id"), F.lit(buckets)).cast("int")


def bring_up_to_date(store: TableStore, src: Sources, grace_days: int = P.GRACE_DAYS,
                     internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Make the stored table equal to self-serve MRR over ``src``.

    Everything is computed when there is no stored table, when it was made with
    other parameters, or when it has outgrown its buckets fourfold."""
    rules = {"grace_days": grace_days, "internal_domain": internal_domain}
    commit = store.latest_commit(INCREMENTAL_TABLE)
    last = json.loads(commit["params"]) if commit else {}
    # What the next run compares with is read before the rows are computed: a
    # source that changes in between is then seen as changed again.
    newest_line = src["invoice_lines"].agg(F.max(F.unix_micros("synced_at"))).collect()[0][0]
    # The digests and the rows below both need the contracted periods.
    periods = store.publish(f"{INCREMENTAL_TABLE}_periods", builders.periods_of(src))
    contexts = store.publish(CONTEXT_TABLE, context_digests(src, periods, internal_domain))
    store.publish(PRICES_TABLE, src["prices"])
    stored = store.latest_commit(CONTEXT_TABLE)
    state = {"newest_line": newest_line, "contexts": stored["version_path"],
             "prices": store.latest_commit(PRICES_TABLE)["version_path"]}
    wanted = stored["row_count"] // SUBSCRIPTIONS_PER_BUCKET + 1
    buckets = last.get("buckets", wanted)
    if "contexts" not in last or any(last[k] != v for k, v in rules.items()) or wanted > 4 * buckets:
        rows = builders.self_serve_rows_of(src, grace_days, internal_domain, periods_df=periods)
        touched, buckets = list(commit["parts"]) if commit else [], wanted
    else:
        read = store.spark.read
        affected = store.publish(f"{INCREMENTAL_TABLE}_affected", affected_subscriptions(
            src, contexts, read.schema(contexts.schema).parquet(last["contexts"]),
            read.schema(src["prices"].schema).parquet(last["prices"]), last["newest_line"]))
        touched = [r[0] for r in affected.select(subscription_bucket(buckets)).distinct().collect()]
        invoices = src["invoices"].join(affected, "subscription_id", "left_semi")
        # Stored, the ids have a known size: when few, Spark finds their lines without a shuffle of all lines.
        billed = store.publish(f"{INCREMENTAL_TABLE}_invoices", invoices.select("invoice_id"))
        lines = src["invoice_lines"].join(billed, "invoice_id", "left_semi")
        fresh = builders.self_serve_rows_of(src.with_tables(invoices=invoices, invoice_lines=lines), grace_days, internal_domain,
                                            periods_df=periods)
        rows = (store.read_parts(INCREMENTAL_TABLE, touched).join(affected, "subscription_id", "left_anti")
                .select(*SELF_SERVE_MRR_COLUMNS).unionByName(fresh.select(*SELF_SERVE_MRR_COLUMNS)))
    merged = store.publish_parts(INCREMENTAL_TABLE, rows.withColumn(BUCKET_COLUMN, subscription_bucket(buckets)), BUCKET_COLUMN,
                                 touched, rules | state | {"buckets": buckets})
    return merged.select(*SELF_SERVE_MRR_COLUMNS)


def self_serve_mrr_incremental(spark: SparkSession, source_dir: str, output_root: str | None = None,
                               grace_days: int = P.GRACE_DAYS,
                               internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Bring the stored self-serve MRR table up to date with the sources and
    return it. The first run computes and stores all of it."""
    return bring_up_to_date(store_for(spark, source_dir, output_root), Sources(spark, source_dir), grace_days, internal_domain)
