"""Review lists over self-serve revenue: peak-MRR audit, review flags and
channel overlap checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import utc_date

AUDIT_KEYS = ("account_name", "customer_name", "customer_id", "subscription_id", "product_type",
              "product_name", "crm_subscription_id", "account_url")
AUDIT_COLUMNS = ("account_name", "customer_name", "customer_id", "subscription_id", "product_type",
                 "product_name", "max_mrr", "min_month", "max_month", "crm_subscription_id",
                 "account_url")


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def subscription_audit(mrr: DataFrame, accounts: DataFrame, customers: DataFrame, links: DataFrame,
                       since="2020-01-01", url_prefix: str = "", url_suffix: str = "") -> DataFrame:
    """Peak single-row MRR and month range per subscription and product, with
    account and customer names, whether the CRM knows the subscription, and a
    link to the CRM account.

    Rows are reduced to their ids before any lookup, so that names are joined to
    one row per subscription and product, not per line and month. Ids of one
    name are then merged. The CRM link lookup is de-duplicated, as the peak and
    month range do not depend on how many link records exist."""
    acc = accounts.select(F.col("account_id").alias("m_account_id"), "account_name")
    cus = customers.select(F.col("customer_id").alias("m_customer_id"), "customer_name")
    known = (links.filter(F.col("subscription_id").isNotNull())
             .select(F.col("subscription_id").alias("crm_subscription_id")).distinct())
    peaks = (mrr.filter(F.col("month_of") >= F.lit(_date(since)))
             .groupBy("account_id", "customer_id", "subscription_id", "product_type", "product_name")
             .agg(F.max("mrr").alias("max_mrr"), F.min("month_of").alias("min_month"),
                  F.max("month_of").alias("max_month")))
    rows = (peaks.join(acc, F.col("account_id") == F.col("m_account_id"), "left")
            .join(cus, F.col("customer_id") == F.col("m_customer_id"), "left")
            .join(known, F.col("subscription_id") == F.col("crm_subscription_id"), "left")
            .withColumn("account_url",
                        F.concat(F.lit(url_prefix), F.col("m_account_id"), F.lit(url_suffix))))
    return (rows.groupBy(*AUDIT_KEYS)
            .agg(F.max("max_mrr").alias("max_mrr"), F.min("min_month").alias("min_month"),
                 F.max("max_month").alias("max_month"))
            .select(*AUDIT_COLUMNS))


def sort_by_peak(audit: DataFrame) -> DataFrame:
    return audit.orderBy(F.col("max_mrr").desc_nulls_last())


def self_serve_review_flags(line_mrr: DataFrame, high_mrr: float = 5000.0) -> DataFrame:
    """One row per review flag a self-serve line raises: very high MRR,
    product type Other, or an unusual billing period."""
    days = F.datediff(utc_date(F.col("period_end")), utc_date(F.col("period_start")))
    month_ok = (F.col("recurring_interval") == "month") & days.between(28, 31)
    year_ok = (F.col("recurring_interval") == "year") & days.between(365, 366)
    unusual = (F.coalesce(F.col("interval_count") != 1, F.lit(True))
               | ~F.coalesce(month_ok | year_ok, F.lit(False)))
    flags = F.array(
        F.when(F.col("mrr") >= high_mrr, F.lit("high_mrr")),
        F.when(F.col("product_type") == "Other", F.lit("other_product")),
        F.when(unusual, F.lit("unusual_period")),
    )
    return (line_mrr.select("line_id", "subscription_id", "customer_id", "mrr",
                            F.explode(F.filter(flags, lambda f: f.isNotNull())).alias("flag")))


def channel_overlap_audit(mrr: DataFrame, periods: DataFrame) -> DataFrame:
    """Self-serve MRR rows whose month falls inside their subscription's
    contracted span. Expected to be empty."""
    p = periods.select(F.col("subscription_id").alias("p_subscription_id"),
                       "first_contracted_date", "last_contracted_date")
    cond = ((F.col("subscription_id") == F.col("p_subscription_id"))
            & (F.col("first_contracted_date") <= F.col("month_of"))
            & (F.col("month_of") <= F.col("last_contracted_date")))
    return (mrr.join(p, cond, "inner")
            .select("subscription_id", "month_of", "mrr", "first_contracted_date",
                    "last_contracted_date"))
