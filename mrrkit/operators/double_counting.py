"""Self-serve MRR that counts one charge more than once, by cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start
from mrrkit.operators import billing
from mrrkit.operators.periods import drop_contracted
from mrrkit.operators.self_serve import covered_months, with_line_mrr

CAUSES = ("redelivery", "version", "coupon", "account")


def _distinct_charges(invoice_lines: DataFrame) -> DataFrame:
    """Subscription charges without their re-deliveries, which are equal in all
    columns but ``synced_at``, and the number of deliveries."""
    charges = billing.subscription_lines(invoice_lines)
    return charges.groupBy(*[c for c in charges.columns if c != "synced_at"]).agg(F.count(F.lit(1)).alias("deliveries"))


def _matches(invoices: DataFrame, subscription_history: DataFrame, customers: DataFrame, coupons: DataFrame,
             links: DataFrame, periods: DataFrame, internal_domain: str) -> DataFrame:
    """Per countable invoice and coupon on it: how many subscription versions and
    accounts its lines are joined with, and whether the latest version counts."""
    external = billing.external_customers(customers, internal_domain).select("customer_id", F.lit(1).alias("external"))
    versions = (billing.current_subscriptions(subscription_history).join(external, "customer_id", "left")
                .groupBy("subscription_id")
                .agg(F.count("external").alias("versions"),
                     F.max_by(F.coalesce("external", F.lit(0)), F.struct("valid_from", "customer_id")).alias("latest_version"))
                .filter(F.col("versions") > 0))
    accounts = billing.account_map(links).groupBy("subscription_id").agg(F.count(F.lit(1)).alias("accounts"))
    invoices = billing.countable_invoices(invoices)
    on_invoice = Window.partitionBy("invoice_id")
    applied = billing.invoice_coupons(invoices, coupons).select(
        "invoice_id", "percent_off", "amount_off", F.row_number().over(on_invoice.orderBy("coupon_id")).alias("coupon_rank"),
        F.count(F.lit(1)).over(on_invoice).alias("coupons"))
    return (invoices.select("invoice_id", "subscription_id").join(versions, "subscription_id")
            .join(accounts, "subscription_id", "left").join(periods, "subscription_id", "left")
            .join(applied, "invoice_id", "left").fillna(1, ["accounts", "coupon_rank", "coupons"]))


def self_serve_double_counting(invoice_lines: DataFrame, invoices: DataFrame, subscription_history: DataFrame,
                               customers: DataFrame, prices: DataFrame, coupons: DataFrame, links: DataFrame,
                               periods: DataFrame, grace_days: int, internal_domain: str) -> DataFrame:
    """Per month and cause, self-serve MRR as published and with only one row of
    what repeats: one delivery of a line, the latest version of a subscription, the
    first coupon of an invoice, the first account of a subscription, or ``all``.

    A line's MRR rows differ only in what they were joined with. So each distinct
    charge is joined once, and the rows it stands for, before and after each
    correction, are numbers beside it. A coupon of a fixed amount is shared by the
    invoice total, which every correction changes, so MRR is worked out for each.
    """
    charges = _distinct_charges(invoice_lines)
    totals = (charges.join(billing.shared_discounts(invoices, coupons), "invoice_id", "left_semi").groupBy("invoice_id")
              .agg(F.sum(F.col("amount") * F.col("deliveries")).alias("delivered"), F.sum("amount").alias("charged")))
    context = _matches(invoices, subscription_history, customers, coupons, links, periods, internal_domain).join(totals, "invoice_id", "left")
    lines = billing.resolved_line_pricing(
        charges.select("invoice_id", "amount", "deliveries", "price_id", "plan", "period_start", "period_end"), prices)
    lines = drop_contracted(lines.join(context, "invoice_id"), grace_days)

    def counted(label: str, corrected: tuple[str, ...]):
        joined = (F.col("latest_version" if "version" in corrected else "versions")
                  * (F.lit(1) if "account" in corrected else F.col("accounts")))
        one_coupon, one_delivery = "coupon" in corrected, "redelivery" in corrected
        rows = joined * (F.lit(1) if one_delivery else F.col("deliveries"))
        total = (joined * F.col("charged" if one_delivery else "delivered") * (F.lit(1) if one_coupon else F.col("coupons")))
        return F.struct(F.lit(label).alias("cause"), total.cast("long").alias("invoice_total"),
                        (F.when(F.col("coupon_rank") == 1, rows).otherwise(0) if one_coupon else rows).cast("long").alias("rows"))

    corrections = {**{cause: (cause,) for cause in CAUSES}, "all": CAUSES}
    variants = F.array(counted("published", ()), *[counted(*c) for c in corrections.items()])
    priced = with_line_mrr(lines.select("*", F.inline(F.filter(variants, lambda v: v["rows"] > 0))))
    months = covered_months(priced, ("cause", "rows", "mrr")).withColumn("month", month_start("month_of"))

    def sums(label: str):
        of_label = F.col("cause") == label
        return F.struct(F.coalesce(F.sum(F.when(of_label, F.col("rows"))), F.lit(0)).alias("rows"),
                        F.coalesce(F.sum(F.when(of_label, F.col("rows") * F.col("mrr"))), F.lit(0.0)).alias("mrr"))

    by_month = months.groupBy("month").agg(*[sums(label).alias(label) for label in ("published", *corrections)])
    compared = F.array(*[F.struct(F.lit(c).alias("cause"), F.col("published.rows").alias("published_rows"),
                                  F.col("published.mrr").alias("published_mrr"), F.col(f"{c}.rows").alias("corrected_rows"),
                                  F.col(f"{c}.mrr").alias("corrected_mrr")) for c in corrections])
    return by_month.filter(F.col("published.rows") > 0).select("month", F.inline(compared))
