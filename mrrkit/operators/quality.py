"""Source checks run before the revenue jobs: re-deliveries, sync lag,
quarantine of unusable lines and key / reference violations."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import inclusive_term_end, month_start, utc_date
from mrrkit.operators.billing import current_subscriptions


def latest_delivery(df: DataFrame, key: str = "line_id", order: str = "synced_at") -> DataFrame:
    """One row per key: the copy with the greatest ``order`` value.

    ``max_by`` over a struct of all columns reduces each key with a partial
    aggregate before the shuffle, so a key delivered many times never has its
    copies gathered in one task. Idempotent on its own output."""
    cols = df.columns
    others = [c for c in cols if c != key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(order))
    return df.groupBy(key).agg(best.alias("_row")).select(key, *[F.col("_row")[c].alias(c) for c in others]
                                                        ).select(*cols)


def duplicate_invoice_lines(invoice_lines: DataFrame) -> DataFrame:
    """Line ids that arrived more than once: copies, distinct full rows and the
    first and last sync time.

    Few ids repeat, so a first pass over the ids alone finds them, and only
    their rows are compared in full."""
    per_row = repeated_rows(invoice_lines, "line_id")
    return per_row.groupBy("line_id").agg(
        F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("distinct_rows"),
        F.min("synced_at").alias("first_synced_at"), F.max("synced_at").alias("last_synced_at"))


def repeated_rows(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows whose ``key`` (NULL included) stands in several rows of
    ``df``, each with its number of ``copies``. NULLs are equal."""
    repeated = df.groupBy(F.col(key).alias("_key")).count().filter("count > 1")
    return (df.join(repeated, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")))


def invoice_sync_lag(invoice_lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per billing month: lines, lines synced more than ``late_days`` after
    their period began, and the largest lag in whole days (toward zero)."""
    lag_micros = F.unix_micros(F.col("synced_at")) - F.unix_micros(F.col("period_start"))
    lag_days = (lag_micros / F.lit(86_400_000_000)).cast("long")
    late = lag_micros > F.lit(late_days * 86_400_000_000)
    return (invoice_lines.withColumn("period_month", month_start(utc_date(F.col("period_start"))))
            .groupBy("period_month")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count(F.when(late, 1)).alias("late_lines"),
                 F.max(lag_days).alias("max_lag_days")))


def quarantine_reason(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Add ``reason``: the first check an invoice line fails, NULL when usable.

    The invoice existence test is a left join to the distinct invoice ids.
    Lines without an invoice id skip the join (they would all hash to one
    partition), and get their reason directly."""
    ids = invoices.select(F.col("invoice_id").alias("_known")).distinct()
    keyed = invoice_lines.filter(F.col("invoice_id").isNotNull())
    unkeyed = invoice_lines.filter(F.col("invoice_id").isNull()).withColumn("_known", F.lit(None).cast("string"))
    joined = keyed.join(ids, F.col("invoice_id") == F.col("_known"), "left").unionByName(unkeyed)
    reason = (F.when(F.col("invoice_id").isNull(), "no_invoice")
              .when(F.col("_known").isNull(), "unknown_invoice")
              .when(F.col("amount").isNull(), "no_amount")
              .when(F.col("period_end").isNull(), "no_period_end")
              .when(~(F.col("period_end") > F.col("period_start")), "bad_period"))
    return joined.withColumn("reason", reason).drop("_known")


def contracts_without_billing(contracts: DataFrame, contract_records: DataFrame,
                              subscription_history: DataFrame) -> DataFrame:
    """Accepted, undeleted contracts naming a subscription billing does not know."""
    from mrrkit.operators.periods import accepted_undeleted_contracts
    known = subscription_history.select("subscription_id")
    return (accepted_undeleted_contracts(contracts, contract_records)
            .filter(F.col("subscription_id").isNotNull())
            .join(known, "subscription_id", "left_anti")
            .select("contract_id", "account_id", "subscription_id"))


def subscription_churn_by_month(subscription_history: DataFrame) -> DataFrame:
    """Subscriptions started and ended per month, from the latest current
    version of each subscription."""
    latest = latest_delivery(
        current_subscriptions(subscription_history).select(
            "subscription_id", "valid_from", "created", "ended_at"),
        key="subscription_id", order="valid_from")
    events = latest.select(month_start(utc_date(F.col("created"))).alias("month"),
                           F.lit(1).alias("s"), F.lit(0).alias("e")).unionByName(
        latest.filter(F.col("ended_at").isNotNull())
        .select(month_start(utc_date(F.col("ended_at"))).alias("month"), F.lit(0).alias("s"),
                F.lit(1).alias("e")))
    return (events.filter(F.col("month").isNotNull()).groupBy("month")
            .agg(F.sum("s").cast("long").alias("started"), F.sum("e").cast("long").alias("ended")))


def bookings_by_month(won: DataFrame, opportunity_lines: DataFrame) -> DataFrame:
    """Won bookings per close month and deal type: deals, lines and value."""
    lines = opportunity_lines.select(F.col("opportunity_id").alias("l_opportunity_id"), "total_price")
    return (won.filter(F.col("close_date").isNotNull())
            .join(lines, F.col("opportunity_id") == F.col("l_opportunity_id"), "inner")
            .groupBy(month_start(F.col("close_date")).alias("month"), "type")
            .agg(F.countDistinct("opportunity_id").alias("deals"), F.count(F.lit(1)).alias("lines"),
                 F.sum("total_price").alias("bookings")))


def contract_renewals_due(contracts: DataFrame, contract_records: DataFrame, accounts: DataFrame,
                          as_of, horizon_days: int = 90) -> DataFrame:
    """Activated, undeleted contracts ending within ``horizon_days`` after as_of."""
    from mrrkit.operators.periods import accepted_undeleted_contracts
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    day = F.lit(as_of)
    effective = F.coalesce(F.col("contract_effective_date"), F.col("start_date"))
    con = (accepted_undeleted_contracts(contracts, contract_records, ("activated",))
           .withColumn("end_date", inclusive_term_end(effective, F.col("contract_term")))
           .filter((F.col("end_date") > day) & (F.col("end_date") <= F.date_add(day, horizon_days))))
    acc = accounts.select(F.col("account_id").alias("a_account_id"), "account_name")
    return (con.join(acc, F.col("account_id") == F.col("a_account_id"), "left")
            .select("contract_id", "account_id", "account_name", "end_date",
                    F.datediff(F.col("end_date"), day).cast("int").alias("days_left")))


# Reference checks between source tables: (referring table, column, target
# table, target column).
SOURCE_LINKS = (
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoices", "subscription_id", "subscription_history", "subscription_id"),
    ("invoice_lines", "subscription_id", "subscription_history", "subscription_id"),
    ("invoice_lines", "price_id", "prices", "price_id"),
    ("subscription_history", "customer_id", "billing_customers", "customer_id"),
    ("contracts", "account_id", "crm_accounts", "account_id"),
    ("opportunities", "account_id", "crm_accounts", "account_id"),
    ("crm_subscription_links", "account_id", "crm_accounts", "account_id"),
    ("contracts", "opportunity_id", "opportunities", "opportunity_id"),
    ("opportunity_lines", "opportunity_id", "opportunities", "opportunity_id"),
)


def table_checks(name: str, df: DataFrame) -> DataFrame:
    """null_key, duplicate_row and duplicate_key counts of one table.

    The key checks read the key column alone. Equal rows have equal keys, so
    whole rows are compared only where a key repeats."""
    by_key = df.groupBy(F.col(df.columns[0]).alias("key")).count().agg(
        F.sum(F.when(F.col("key").isNull(), F.col("count"))).alias("null_key"),
        F.sum(F.when(F.col("key").isNotNull(), F.col("count") - 1)).alias("duplicate_key"))
    by_row = repeated_rows(df, df.columns[0]).agg(F.sum(F.col("copies") - 1).alias("duplicate_row"))
    return (by_key.unpivot([], ["null_key", "duplicate_key"], "check_name", "violations")
            .unionByName(by_row.unpivot([], ["duplicate_row"], "check_name", "violations"))
            .select(F.lit(name).alias("table_name"), "check_name",
                    F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def dangling_references(name: str, df: DataFrame, column: str, target: DataFrame, target_column: str) -> DataFrame:
    """Rows of ``df`` whose non-NULL ``column`` matches no ``target`` row. Rows
    are counted per value first, so a value that many share is looked up once."""
    keys = target.select(F.col(target_column).alias("_t"))
    missing = (df.filter(F.col(column).isNotNull()).groupBy(column).count()
               .join(keys, F.col(column) == F.col("_t"), "left_anti"))
    return missing.agg(F.coalesce(F.sum("count"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("table_name"), F.lit("dangling:" + column).alias("check_name"), "violations")


def source_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Key, duplicate and dangling-reference violation counts for the sources,
    zeros included."""
    parts = [table_checks(name, df) for name, df in tables.items()]
    for src, col, tgt, tgt_col in SOURCE_LINKS:
        parts.append(dangling_references(src, tables[src], col, tables[tgt], tgt_col))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
