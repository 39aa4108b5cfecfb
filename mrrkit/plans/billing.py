"""Billing jobs: self-serve lines, self-serve MRR, currency conversion and
self-serve review reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mrrkit.functions.dates import utc_date
from mrrkit.functions.money import billed_months
from mrrkit.operators import (audit, billing, double_counting, fx, lifecycle, name_matching, periods, quality, reports,
                              restatements, self_serve)
from mrrkit.plans import builders
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.fx_rates import fx_rates_table
from mrrkit.sources.tables import Sources


def current_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription versions in force."""
    return billing.current_subscriptions(Sources(spark, source_dir)["subscription_history"])


def external_customers(spark: SparkSession, source_dir: str,
                       internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Billing customers that are not internal accounts."""
    return billing.external_customers(Sources(spark, source_dir)["billing_customers"], internal_domain)


def countable_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscription invoices in a counting status."""
    return billing.countable_invoices(Sources(spark, source_dir)["invoices"]).select(
        "invoice_id", "subscription_id", "customer_id", "status", "currency", "created_at")


def subscription_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Positive, live subscription charges."""
    return billing.subscription_lines(Sources(spark, source_dir)["invoice_lines"]).select(
        "line_id", "invoice_id", "amount", "currency", "price_id", "plan", "period_start", "period_end")


def product_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live products with their revenue product type."""
    return billing.product_types(Sources(spark, source_dir)["prices"])


def resolved_line_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unit amount, interval and product of every invoice line."""
    src = Sources(spark, source_dir)
    return billing.resolved_line_pricing(src["invoice_lines"], src["prices"]).select(
        "line_id", "price_id", "unit_amount", "recurring_interval", "interval_count", "product_id",
        "product_name", "product_type")


def invoice_coupons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Live coupon applications per invoice."""
    src = Sources(spark, source_dir)
    return billing.invoice_coupons(src["invoices"], src["coupons"])


def account_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct CRM account to billing subscription pairs."""
    return billing.account_map(Sources(spark, source_dir)["crm_subscription_links"])


def self_serve_billing_lines(spark: SparkSession, source_dir: str,
                             internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Joined self-serve billing lines with their invoice total."""
    return builders.billing_lines_of(Sources(spark, source_dir), internal_domain).drop("currency")


def contract_overlap_flags(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS) -> DataFrame:
    """Billing lines flagged when they overlap a contracted span."""
    src = Sources(spark, source_dir)
    lines = builders.billing_lines_of(src, periods_df=builders.periods_of(src), every_total=False)
    hit = periods.overlaps_span(grace_days)
    return lines.select("line_id", "invoice_id", "subscription_id", "period_start", "period_end",
                        hit.alias("is_contracted"),
                        F.when(hit, F.col("first_contracted_date")).alias("first_contracted_date"),
                        F.when(hit, F.col("last_contracted_date")).alias("last_contracted_date"))


def self_serve_line_mrr(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS,
                        internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Self-serve lines outside contracted spans with net amount and MRR."""
    src = Sources(spark, source_dir)
    return builders.line_mrr_of(src, grace_days, internal_domain, every_total=True).drop("currency")


def _stored_or_fresh_periods(spark: SparkSession, source_dir: str, output_root: str | None) -> DataFrame:
    store = store_for(spark, source_dir, output_root)
    if store.exists("contracted_periods"):
        return store.read("contracted_periods")
    return store.publish("contracted_periods", builders.periods_of(Sources(spark, source_dir)),
                         {"source_dir": source_dir})


def self_serve_mrr(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS,
                   internal_domain: str = P.INTERNAL_DOMAIN, output_root: str | None = None,
                   publish: bool = True) -> DataFrame:
    """Net self-serve MRR per line and covered month, outside contracted spans.

    With ``publish`` (the default) the contracted periods come from the stored
    periods table (published first if the store has none) and the result is
    published as the self-serve MRR table, replacing the previous version."""
    src = Sources(spark, source_dir)
    if not publish:
        return builders.self_serve_rows_of(src, grace_days, internal_domain)
    stored_periods = _stored_or_fresh_periods(spark, source_dir, output_root)
    rows = builders.self_serve_rows_of(src, grace_days, internal_domain, periods_df=stored_periods)
    return store_for(spark, source_dir, output_root).publish(
        "self_serve_mrr", rows, {"grace_days": grace_days, "internal_domain": internal_domain,
                                 "source_dir": source_dir})


def self_serve_mrr_usd(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS,
                       internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Self-serve MRR rows with the line currency and US-dollar value."""
    rows = builders.with_upper_currency(
        builders.self_serve_rows_of(Sources(spark, source_dir), grace_days, internal_domain,
                                    keep=("currency",)))
    return fx.mrr_in_usd(rows, fx_rates_table(spark))


def mrr_usd_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-serve MRR per month and currency, original and in US dollars."""
    return reports.mrr_usd_by_month(self_serve_mrr_usd(spark, source_dir))


def missing_fx_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency and month-end pairs that revenue needs but the rate table lacks."""
    return reports.missing_fx_rates(self_serve_mrr_usd(spark, source_dir))


def fx_rates(spark: SparkSession, source_dir: str | None = None) -> DataFrame:
    """The month-end exchange-rate table."""
    return fx_rates_table(spark)


def subscription_audit(spark: SparkSession, source_dir: str, since=P.AUDIT_SINCE,
                       url_prefix: str = P.ACCOUNT_URL_PREFIX, url_suffix: str = P.ACCOUNT_URL_SUFFIX,
                       grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Review list of self-serve subscriptions by peak MRR, highest first."""
    src = Sources(spark, source_dir)
    mrr = builders.self_serve_rows_of(src, grace_days, internal_domain)
    rows = audit.subscription_audit(mrr, src["crm_accounts"], src["billing_customers"],
                                    src["crm_subscription_links"], since, url_prefix, url_suffix)
    return audit.sort_by_peak(rows)


def self_serve_review_flags(spark: SparkSession, source_dir: str, high_mrr: float = P.HIGH_MRR) -> DataFrame:
    """Review flags raised by self-serve lines."""
    return audit.self_serve_review_flags(builders.line_mrr_of(Sources(spark, source_dir)), high_mrr)


def channel_overlap_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-serve MRR months inside a contracted span (expected empty)."""
    src = Sources(spark, source_dir)
    return audit.channel_overlap_audit(builders.self_serve_rows_of(src), builders.periods_of(src))


def coupon_discount_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross and net self-serve amounts per coupon."""
    return reports.coupon_discount_impact(builders.line_mrr_of(Sources(spark, source_dir)))


def self_serve_mrr_by_interval(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-serve MRR per month and billing interval."""
    rows = builders.self_serve_rows_of(Sources(spark, source_dir),
                                       keep=("recurring_interval", "interval_count"))
    return reports.self_serve_mrr_by_interval(rows)


def subscription_lifetimes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billing history summary per subscription."""
    return reports.subscription_lifetimes(builders.self_serve_rows_of(Sources(spark, source_dir)))


def unlinked_billing_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Self-serve revenue without a CRM account link."""
    return reports.unlinked_billing_subscriptions(builders.self_serve_rows_of(Sources(spark, source_dir)))


def subscription_churn_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions started and ended per month."""
    return quality.subscription_churn_by_month(Sources(spark, source_dir)["subscription_history"])


def plan_price_disagreements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines whose live price and live legacy plan disagree."""
    src = Sources(spark, source_dir)
    price = billing.live_prices(src["prices"]).select(
        F.col("price_id").alias("p_price_id"), "unit_amount", "recurring_interval",
        "recurring_interval_count")
    lines = src["invoice_lines"].filter(F.col("plan").isNotNull() & F.col("plan.livemode"))
    joined = lines.join(price, F.col("price_id") == F.col("p_price_id"), "inner")
    differs = {
        "amount": ~F.col("unit_amount").eqNullSafe(F.col("plan.amount")),
        "interval": ~F.col("recurring_interval").eqNullSafe(F.col("plan.interval")),
        "interval_count": ~F.col("recurring_interval_count").eqNullSafe(F.col("plan.interval_count")),
    }
    mismatch = F.concat_ws(",", *[F.when(cond, F.lit(name)) for name, cond in differs.items()])
    any_diff = differs["amount"] | differs["interval"] | differs["interval_count"]
    return joined.filter(any_diff).select("line_id", "price_id", F.col("plan.plan_id").alias("plan_id"),
                                          mismatch.alias("mismatch"))


def grace_period_sensitivity(spark: SparkSession, source_dir: str, settings=P.GRACE_SETTINGS,
                             internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Self-serve rows and MRR kept, and lines removed, for several grace periods.

    All settings are evaluated in one pass: each positive-MRR billing line
    carries its subscription's span from the invoice context, gets one overlap flag per
    setting and its number of covered months (array functions, no explode),
    and a single aggregation sums every setting side by side."""
    src = Sources(spark, source_dir)
    joined = self_serve.with_line_mrr(
        builders.billing_lines_of(src, internal_domain, builders.periods_of(src), every_total=False))
    start, end = utc_date(F.col("period_start")), utc_date(F.col("period_end"))
    n = billed_months(F.col("recurring_interval"), F.col("interval_count"))
    span = F.floor(F.months_between(end, start)).cast("long") + F.lit(2)
    n_capped = F.least(n, F.coalesce(span, n))
    offsets = F.when(n_capped >= 1, F.sequence(F.lit(0).cast("long"), n_capped - 1)).otherwise(
        F.array().cast("array<bigint>"))
    months = F.size(F.filter(offsets, lambda k: F.add_months(start, k.cast("int")) < end)).cast("long")
    aggs = []
    for g in settings:
        hit = periods.overlaps_span(g)
        aggs += [F.sum(F.when(~hit, F.col("_m")).otherwise(0)).alias(f"rows_{g}"),
                 F.sum(F.when(~hit, F.col("_m") * F.col("mrr")).otherwise(0.0)).alias(f"mrr_{g}"),
                 F.count(F.when(hit, 1)).alias(f"excl_{g}")]
    wide = joined.withColumn("_m", months).agg(*aggs)
    entries = F.array(*[F.struct(F.lit(g).alias("grace_days"),
                                 F.coalesce(F.col(f"rows_{g}"), F.lit(0)).cast("long").alias("rows"),
                                 F.coalesce(F.col(f"mrr_{g}"), F.lit(0.0)).alias("total_mrr"),
                                 F.col(f"excl_{g}").cast("long").alias("lines_excluded"))
                        for g in settings])
    return wide.select(F.explode(entries).alias("e")).select("e.*")


def churn_risk_scores(spark: SparkSession, source_dir: str, as_of,
                      internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Three-month churn probability of each external subscription active at as_of."""
    from mrrkit.operators.churn import churn_risk_scores as score

    src = Sources(spark, source_dir)
    return score(src["subscription_history"], src["invoices"], src["invoice_lines"], src["prices"],
                 src["billing_customers"], as_of, internal_domain)


def crm_link_suggestions(spark: SparkSession, source_dir: str, min_similarity: float = P.MIN_SIMILARITY,
                         grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """CRM accounts with similar names for paying customers without an account."""
    src = Sources(spark, source_dir)
    unlinked = reports.unlinked_billing_subscriptions(builders.self_serve_rows_of(src, grace_days, internal_domain))
    return name_matching.crm_link_suggestions(unlinked, src["billing_customers"], src["crm_accounts"], min_similarity)


def self_serve_mrr_restatements(spark: SparkSession, source_dir: str, close_days: int = P.CLOSE_DAYS,
                                grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Self-serve MRR of every month at its close and now."""
    src = Sources(spark, source_dir)
    lines = builders.line_mrr_of(src, grace_days, internal_domain, keep=restatements.LINE_COLUMNS,
                                 keep_invoice=restatements.INVOICE_COLUMNS)
    return restatements.self_serve_mrr_restatements(lines, src["invoice_lines"], src["invoices"], src["coupons"], close_days)


def self_serve_double_counting(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS,
                               internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Self-serve MRR counted more than once, per month and cause."""
    src = Sources(spark, source_dir)
    return double_counting.self_serve_double_counting(
        src["invoice_lines"], src["invoices"], src["subscription_history"], src["billing_customers"], src["prices"],
        src["coupons"], src["crm_subscription_links"], builders.periods_of(src), grace_days, internal_domain)


def subscription_status_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    """Status changes of billing subscriptions per month."""
    return lifecycle.subscription_status_flow(Sources(spark, source_dir)["subscription_history"])


def subscription_survival(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Survival of billing subscriptions by age, per calendar year."""
    return lifecycle.subscription_survival(Sources(spark, source_dir)["subscription_history"], as_of)
