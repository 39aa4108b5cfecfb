"""CRM jobs: contracted periods, contract lines and contracted MRR.

Every job takes the Spark session and the folder holding the source tables,
plus keyword parameters, and returns a lazy DataFrame (jobs that publish a
table return the committed version read back).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import contracted as C
from mrrkit.operators import backlog, graph, overlap, periods, quality
from mrrkit.plans import builders
from mrrkit.plans import params as P
from mrrkit.plans.publish import store_for
from mrrkit.sources.tables import Sources


def won_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Closed-won deals of recurring-revenue types."""
    return C.won_opportunities(Sources(spark, source_dir)["opportunities"])


def valid_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted contracts present in the raw contract records, with their delete flag."""
    src = Sources(spark, source_dir)
    return C.valid_contracts(src["contracts"], src["contract_records"])


def contract_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Effective and inclusive end date of every contract from its own term."""
    return periods.contract_dates(Sources(spark, source_dir)["contracts"])


def contract_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Priced deal lines of won deals attached to each valid contract."""
    return builders.contract_lines_of(Sources(spark, source_dir))


def contract_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract revenue signed but not yet delivered at each month's end."""
    return backlog.contract_backlog(builders.contract_lines_of(Sources(spark, source_dir), keep=("total_price", "close_date")))


def support_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract lines with support MRR spread over the other products."""
    return C.support_allocation(builders.contract_lines_of(Sources(spark, source_dir)))


def contract_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocated MRR per account, contract, deal, dates and product."""
    return builders.summary_of(Sources(spark, source_dir))


def peak_contract_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts with several contracts for one product in force at once."""
    return overlap.peak_contract_overlap(builders.summary_of(Sources(spark, source_dir)))


def first_contract_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each account-product's contracted series starts."""
    return C.first_contract_dates(builders.summary_of(Sources(spark, source_dir)))


def contract_month_grid(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Dense account-product month grid through the as_of month."""
    summary = builders.summary_of(Sources(spark, source_dir))
    return C.contract_month_grid(C.first_contract_dates(summary), as_of)


def contracted_mrr(spark: SparkSession, source_dir: str, as_of, output_root: str | None = None,
                   publish: bool = True) -> DataFrame:
    """Contracted MRR per account, product and month; published as the
    contracted MRR table (replacing the previous version) and returned sorted
    by account name, product and month."""
    rows = builders.contracted_rows_of(Sources(spark, source_dir), as_of)
    if publish:
        rows = store_for(spark, source_dir, output_root).publish(
            "contracted_mrr", rows, {"as_of": as_of, "source_dir": source_dir})
    return C.sort_contracted(rows)


def contracted_mrr_active_only(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Contracted MRR that is zero in months whose winning contract is inactive."""
    return builders.contracted_rows_of(Sources(spark, source_dir), as_of, zero_inactive=True)


def contracted_mrr_stacked(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Contracted MRR where all active contracts of a month add up."""
    return C.contracted_mrr_stacked(builders.summary_of(Sources(spark, source_dir)), as_of)


def contract_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Subscriptions each undeleted accepted contract covers."""
    src = Sources(spark, source_dir)
    return periods.contract_subscriptions(src["crm_accounts"], src["contracts"], src["contract_records"],
                                          src["crm_subscription_links"])


def shortest_contract_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest end among contracts starting the same day, per subscription."""
    src = Sources(spark, source_dir)
    return periods.shortest_contract_terms(src["crm_accounts"], src["contracts"], src["contract_records"],
                                           src["crm_subscription_links"])


def churn_capped_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contract terms cut at the subscription's end."""
    return builders.capped_terms_of(Sources(spark, source_dir))


def contracted_periods(spark: SparkSession, source_dir: str, output_root: str | None = None,
                       publish: bool = True) -> DataFrame:
    """One contracted span per billing subscription; published as the periods
    table and returned sorted by subscription and first date."""
    rows = builders.periods_of(Sources(spark, source_dir))
    if publish:
        rows = store_for(spark, source_dir, output_root).publish(
            "contracted_periods", rows, {"source_dir": source_dir})
    return periods.sort_periods(rows)


def contracted_islands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gap-aware contracted periods: one row per merged island of terms."""
    return periods.contracted_islands(builders.capped_terms_of(Sources(spark, source_dir), periods.DEALT_BY))


def contracts_without_billing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted contracts naming a subscription that billing does not know."""
    src = Sources(spark, source_dir)
    return quality.contracts_without_billing(src["contracts"], src["contract_records"],
                                             src["subscription_history"])


def contract_renewals_due(spark: SparkSession, source_dir: str, as_of,
                          horizon_days: int = P.RENEWAL_HORIZON_DAYS) -> DataFrame:
    """Activated contracts ending within the horizon after as_of."""
    src = Sources(spark, source_dir)
    return quality.contract_renewals_due(src["contracts"], src["contract_records"], src["crm_accounts"],
                                         as_of, horizon_days)


def bookings_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Won bookings per close month and deal type."""
    src = Sources(spark, source_dir)
    return quality.bookings_by_month(C.won_opportunities(src["opportunities"]), src["opportunity_lines"])


def linked_account_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts grouped by shared billing subscriptions, directly or in chains."""
    src = Sources(spark, source_dir)
    return graph.linked_account_groups(src["crm_accounts"], src["crm_subscription_links"], src["contracts"])
