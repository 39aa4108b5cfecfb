"""Shared plan fragments: the intermediate relations several jobs start from.

Each builder returns a lazy DataFrame over a ``Sources``; nothing is cached,
so a job's plan is optimised as a whole (filters and column pruning reach the
scans of every source it reads).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.operators import billing, contracted, periods, self_serve
from mrrkit.plans import params as P
from mrrkit.sources.tables import Sources


def periods_of(src: Sources) -> DataFrame:
    return periods.contracted_periods(src["crm_accounts"], src["contracts"], src["contract_records"],
                                      src["crm_subscription_links"], src["subscription_history"])


def capped_terms_of(src: Sources, keep: tuple[str, ...] = ()) -> DataFrame:
    return periods.churn_capped_terms(src["crm_accounts"], src["contracts"], src["contract_records"],
                                      src["crm_subscription_links"], src["subscription_history"], keep)


def billing_lines_of(src: Sources, internal_domain: str = P.INTERNAL_DOMAIN,
                     periods_df: DataFrame | None = None, every_total: bool = True, keep: tuple[str, ...] = (),
                     keep_invoice: tuple[str, ...] = ()) -> DataFrame:
    return billing.self_serve_billing_lines(
        src["invoice_lines"], src["invoices"], src["subscription_history"], src["billing_customers"],
        src["prices"], src["coupons"], src["crm_subscription_links"], internal_domain, periods_df, every_total, keep,
        keep_invoice)


def line_mrr_of(src: Sources, grace_days: int = P.GRACE_DAYS, internal_domain: str = P.INTERNAL_DOMAIN,
                periods_df: DataFrame | None = None, every_total: bool = False, keep: tuple[str, ...] = (),
                keep_invoice: tuple[str, ...] = ()) -> DataFrame:
    """Self-serve lines with MRR. The contracted spans ride along with the
    invoice context, so the overlap test is a filter, not a second join."""
    p = periods_df if periods_df is not None else periods_of(src)
    lines = billing_lines_of(src, internal_domain, p, every_total, keep, keep_invoice)
    return self_serve.with_line_mrr(periods.drop_contracted(lines, grace_days))


def self_serve_rows_of(src: Sources, grace_days: int = P.GRACE_DAYS,
                       internal_domain: str = P.INTERNAL_DOMAIN, keep: tuple[str, ...] = (),
                       periods_df: DataFrame | None = None) -> DataFrame:
    """Self-serve MRR rows, optionally carrying extra line columns (``keep``)."""
    return self_serve.expand_months(line_mrr_of(src, grace_days, internal_domain, periods_df), keep)


def contract_lines_of(src: Sources, keep: tuple[str, ...] = ()) -> DataFrame:
    return contracted.contract_lines(src["crm_accounts"], src["opportunities"], src["opportunity_lines"],
                                     src["contracts"], src["contract_records"], keep)


def summary_of(src: Sources) -> DataFrame:
    return contracted.contract_summary(contracted.support_allocation(contract_lines_of(src)))


def contracted_rows_of(src: Sources, as_of, zero_inactive: bool = False) -> DataFrame:
    return contracted.contracted_mrr(summary_of(src), as_of, zero_inactive)


def account_mrr_of(src: Sources, as_of, grace_days: int = P.GRACE_DAYS,
                   internal_domain: str = P.INTERNAL_DOMAIN) -> DataFrame:
    from mrrkit.operators import reports
    return reports.account_monthly_mrr(contracted_rows_of(src, as_of),
                                       self_serve_rows_of(src, grace_days, internal_domain))


def with_upper_currency(df: DataFrame) -> DataFrame:
    return df.withColumn("currency", F.upper(F.col("currency")))
