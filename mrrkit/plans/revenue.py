"""Revenue reporting jobs over both channels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import bridge, levels, period_counts, periods, reports, self_serve, upgrades
from mrrkit.plans import builders
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.tables import Sources


def _both(spark: SparkSession, source_dir: str, as_of, grace_days: int, internal_domain: str):
    src = Sources(spark, source_dir)
    return (builders.contracted_rows_of(src, as_of),
            builders.self_serve_rows_of(src, grace_days, internal_domain))


def mrr_by_month_channel(spark: SparkSession, source_dir: str, as_of, grace_days: int = P.GRACE_DAYS,
                         internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Total MRR per month for the contracted and self-serve channels."""
    return reports.mrr_by_month_channel(*_both(spark, source_dir, as_of, grace_days, internal_domain))


def mrr_by_product_type_month(spark: SparkSession, source_dir: str, as_of,
                              grace_days: int = P.GRACE_DAYS,
                              internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """MRR per month, channel and product type."""
    return reports.mrr_by_product_type_month(*_both(spark, source_dir, as_of, grace_days, internal_domain))


def account_monthly_mrr(spark: SparkSession, source_dir: str, as_of, grace_days: int = P.GRACE_DAYS,
                        internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Contracted, self-serve and total MRR per account and month."""
    return reports.account_monthly_mrr(*_both(spark, source_dir, as_of, grace_days, internal_domain))


def _account_mrr(spark, source_dir, as_of):
    return builders.account_mrr_of(Sources(spark, source_dir), as_of)


def arr_by_account(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Annual run rate per account in the as_of month."""
    return reports.arr_by_account(_account_mrr(spark, source_dir, as_of), as_of)


def paying_customers_by_month(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Paying self-serve customers and contracted accounts per month."""
    return reports.paying_customers_by_month(*_both(spark, source_dir, as_of, P.GRACE_DAYS, P.INTERNAL_DOMAIN))


def approx_paying_customers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sketch-based count of paying self-serve customers per month."""
    return reports.approx_paying_customers_by_month(builders.self_serve_rows_of(Sources(spark, source_dir)))


def approx_mrr_quantiles(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Approximate median, p90 and p99 of account total MRR per month."""
    return reports.approx_mrr_quantiles(_account_mrr(spark, source_dir, as_of))


def top_accounts_by_month(spark: SparkSession, source_dir: str, as_of, k: int = P.TOP_K) -> DataFrame:
    """The largest accounts by total MRR per month."""
    return reports.top_accounts_by_month(_account_mrr(spark, source_dir, as_of), k)


def mrr_waterfall(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Monthly MRR movement by kind."""
    return reports.mrr_waterfall(_account_mrr(spark, source_dir, as_of))


def net_revenue_retention(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Twelve-month net revenue retention per month."""
    return reports.net_revenue_retention(_account_mrr(spark, source_dir, as_of))


def revenue_retention_cohorts(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """MRR and active accounts per starting-month cohort over time."""
    return reports.revenue_retention_cohorts(_account_mrr(spark, source_dir, as_of))


def self_serve_to_contracted_moves(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Accounts that moved from self-serve to a contract."""
    return reports.self_serve_to_contracted_moves(_account_mrr(spark, source_dir, as_of))


def mrr_forecast(spark: SparkSession, source_dir: str, as_of, horizon: int = 12) -> DataFrame:
    """Twelve-month linear-trend forecast of MRR per channel from the monthly series."""
    monthly = reports.mrr_by_month_channel(*_both(spark, source_dir, as_of, P.GRACE_DAYS, P.INTERNAL_DOMAIN))
    return reports.mrr_forecast(monthly, as_of, horizon)


def mrr_level_shifts(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Lasting changes of each account's MRR, without one-off spikes."""
    return levels.mrr_level_shifts(_account_mrr(spark, source_dir, as_of), as_of)


def paying_customers_any_period(spark: SparkSession, source_dir: str, ranges=None, grace_days: int = P.GRACE_DAYS,
                                internal_domain: str = P.INTERNAL_DOMAIN, output_root: str | None = None) -> DataFrame:
    """Distinct paying self-serve customers in ranges of days, by default every
    quarter and year. Publishes a summary per day and answers from those alone;
    later questions can go to the published table ``daily_customers`` directly
    (``period_counts.customers_in_ranges``)."""
    rows = builders.self_serve_rows_of(Sources(spark, source_dir), grace_days, internal_domain)
    daily = store_for(spark, source_dir, output_root).publish(
        "daily_customers", period_counts.daily_customers(rows), {"grace_days": grace_days, "internal_domain": internal_domain})
    return period_counts.customers_in_ranges(daily, ranges)


def mrr_price_volume_bridge(spark: SparkSession, source_dir: str, grace_days: int = P.GRACE_DAYS,
                            internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Monthly changes in self-serve MRR by quantity, price and discount."""
    lines = builders.line_mrr_of(Sources(spark, source_dir), grace_days, internal_domain, keep=("quantity",))
    rows = self_serve.expand_months(bridge.with_gross_mrr(lines), ("quantity", "gross_mrr"))
    return bridge.mrr_price_volume_bridge(rows)


def contract_billing_reconciliation(spark: SparkSession, source_dir: str, as_of, grace_days: int = P.GRACE_DAYS,
                                    internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Contracts that were not billed, and contract charges without a contract."""
    src = Sources(spark, source_dir)
    lines = builders.billing_lines_of(src, internal_domain, builders.periods_of(src), every_total=False)
    billed = self_serve.expand_months(self_serve.with_line_mrr(lines.filter(periods.overlaps_span(grace_days))))
    return bridge.contract_billing_reconciliation(builders.contracted_rows_of(src, as_of, zero_inactive=True), billed, as_of)


def contract_upgrade_scores(spark: SparkSession, source_dir: str, as_of, grace_days: int = P.GRACE_DAYS,
                            internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    """Chance that each self-serve account moves to a contract within six months."""
    src = Sources(spark, source_dir)
    lines = builders.billing_lines_of(src, internal_domain, builders.periods_of(src), every_total=False)
    contracted = reports.contracted_by_month(builders.contracted_rows_of(src, as_of))
    return upgrades.contract_upgrade_scores(upgrades.account_months(lines, contracted, grace_days), as_of)
