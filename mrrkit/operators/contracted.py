"""Contracted MRR from CRM deals and contracts.

Deal lines of won deals are priced per month, support revenue is spread over
each contract's other products, and every account and product gets a dense
monthly series in which one contract wins each month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import inclusive_term_end, month_sequence, month_start

# Deal types that create recurring contract revenue (compared lower-cased).
RECURRING_DEAL_TYPES = ("new business", "expansion", "cross-sell", "win back", "renewal", "poc")
SUPPORT_PRODUCT = "Support"
ACCEPTED_CONTRACT_STATUSES = ("activated", "expired")

SUMMARY_KEYS = ("account_id", "account_name", "contract_id", "opportunity_id", "opportunity_name",
                "subscription_id", "effective_date", "end_date", "product_type")
CONTRACTED_MRR_COLUMNS = ("account_name", "product_type", "month_of", "mrr", "account_id",
                          "contract_id", "subscription_id", "opportunity_id", "opportunity_name")


def won_opportunities(opportunities: DataFrame, types: tuple[str, ...] = RECURRING_DEAL_TYPES) -> DataFrame:
    """Deals whose stage contains 'won' and whose type is a recurring type,
    both case-insensitively and untrimmed."""
    return opportunities.filter(F.lower(F.col("stage_name")).contains("won")
                                & F.lower(F.col("type")).isin(*types))


def valid_contracts(contracts: DataFrame, contract_records: DataFrame,
                    statuses: tuple[str, ...] = ACCEPTED_CONTRACT_STATUSES) -> DataFrame:
    """Contracts in an accepted status (exact) that exist in the raw contract
    records; the delete flag is carried, not filtered on."""
    records = contract_records.select("contract_id", "is_deleted")
    return (contracts.filter(F.col("status").isin(*statuses))
            .join(records, "contract_id", "inner")
            .select("contract_id", "account_id", "opportunity_id", "subscription_id", "status",
                    "contract_effective_date", "start_date", "contract_term", "is_deleted"))


def _checked_divide(numerator, denominator):
    """numerator / denominator that fails the job on a zero denominator."""
    return F.when(denominator == 0, F.raise_error(F.lit("contract line with a zero subscription term"))
                  ).otherwise(numerator / denominator)


def contract_lines(accounts: DataFrame, opportunities: DataFrame, opportunity_lines: DataFrame,
                   contracts: DataFrame, contract_records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Priced lines of won deals, attached to each valid contract of the deal.

    A deal with two contracts gives its lines to both. Dates come from the
    line's own term; the account comes from the deal. ``keep`` may name
    close_date and total_price to carry them."""
    deals = won_opportunities(opportunities).select("opportunity_id", "opportunity_name", "close_date",
                                                    F.col("account_id").alias("deal_account_id"))
    acc = accounts.select("account_id", "account_name")
    con = valid_contracts(contracts, contract_records).select(
        "contract_id", F.col("opportunity_id").alias("c_opportunity_id"), "subscription_id",
        "contract_effective_date", "start_date")
    lines = opportunity_lines.select(F.col("opportunity_id").alias("l_opportunity_id"), "line_id",
                                     "product_family", "total_price", "subscription_term")
    joined = (deals.join(acc, F.col("deal_account_id") == F.col("account_id"), "inner")
              .join(con, F.col("opportunity_id") == F.col("c_opportunity_id"), "inner")
              .join(lines, F.col("opportunity_id") == F.col("l_opportunity_id"), "inner"))
    effective = F.coalesce(F.col("contract_effective_date"), F.col("start_date"))
    return joined.select(
        "account_id", "account_name", "opportunity_id", "opportunity_name", "contract_id",
        "subscription_id", "line_id", F.col("product_family").alias("product_type"),
        _checked_divide(F.col("total_price"), F.col("subscription_term")).alias("line_mrr"),
        effective.alias("effective_date"),
        inclusive_term_end(effective, F.col("subscription_term")).alias("end_date"), *keep,
    )


def support_allocation(lines: DataFrame, support_label: str = SUPPORT_PRODUCT) -> DataFrame:
    """Spread each contract's support MRR over its other lines in proportion to
    their MRR, then drop support and untyped lines.

    Contract lines are CRM-sized and a contract holds a handful of lines, so
    the per-contract sums are windowed rather than joined back."""
    is_support = F.col("product_type") == support_label
    is_other = F.col("product_type").isNotNull() & (F.col("product_type") != support_label)
    per_contract = Window.partitionBy("contract_id")
    support = F.sum(F.when(is_support, F.col("line_mrr"))).over(per_contract)
    other = F.sum(F.when(is_other, F.col("line_mrr"))).over(per_contract)
    with_sums = lines.withColumn("_support", F.coalesce(support, F.lit(0.0))).withColumn(
        "_other", F.coalesce(other, F.lit(0.0)))
    allocated = F.when(F.col("_other") > 0,
                       F.col("line_mrr") + F.col("_support") * F.col("line_mrr") / F.col("_other")
                       ).otherwise(F.col("line_mrr"))
    return (with_sums.filter(is_other).withColumn("allocated_mrr", allocated)
            .drop("_support", "_other"))


def contract_summary(allocated: DataFrame) -> DataFrame:
    """Allocated MRR summed per account, contract, deal, dates and product."""
    return allocated.groupBy(*SUMMARY_KEYS).agg(F.sum("allocated_mrr").alias("product_mrr"))


def first_contract_dates(summary: DataFrame) -> DataFrame:
    """Earliest effective date per account and product, and its month."""
    return (summary.groupBy("account_id", "account_name", "product_type")
            .agg(F.min("effective_date").alias("first_effective_date"))
            .withColumn("first_month", month_start(F.col("first_effective_date"))))


def _as_of_month(as_of) -> F.Column:
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.trunc(F.lit(as_of), "month")


def month_spine(summary: DataFrame, as_of) -> DataFrame:
    """First-of-month dates from the earliest contract month of all summary
    rows through the as_of month, inclusive (empty when there is none or it is
    later). One global minimum, computed as a partial aggregate, then a local
    explode: the spine has one row per calendar month."""
    first = summary.agg(F.min(month_start(F.col("effective_date"))).alias("first_month"))
    return (first.filter(F.col("first_month").isNotNull())
            .select(F.explode(month_sequence(F.col("first_month"), _as_of_month(as_of))).alias("month")))


def contract_month_grid(first_dates: DataFrame, as_of) -> DataFrame:
    """Dense first-of-month grid from each account-product's first contract
    month through the as_of month; nothing when the first month is later."""
    return (first_dates.filter(F.col("first_month").isNotNull())
            .select("account_id", "account_name", "product_type",
                    F.explode(month_sequence(F.col("first_month"), _as_of_month(as_of))).alias("month")))


def _rank_key() -> F.Column:
    """Ranking struct: later effective date, then later end, then contract id,
    then MRR, all descending with NULLs last (``max`` of a struct orders field
    by field with NULL lowest), followed by the carried attributes."""
    return F.struct(
        F.col("effective_date").alias("effective_date"), F.col("end_date").alias("end_date"),
        F.col("contract_id").alias("contract_id"), F.col("product_mrr").alias("product_mrr"),
        F.col("subscription_id").alias("subscription_id"),
        F.col("opportunity_id").alias("opportunity_id"),
        F.col("opportunity_name").alias("opportunity_name"),
    )


def active_contract_months(summary: DataFrame, as_of) -> DataFrame:
    """Summary rows exploded over the months they are active, up to as_of.

    Active means the month lies between the first-of-month of the effective
    date and of the end date; a NULL end is never active. The row count is the
    sum of contract terms, not months x contracts."""
    last = F.least(month_start(F.col("end_date")), _as_of_month(as_of))
    return (summary.filter(F.col("effective_date").isNotNull() & F.col("end_date").isNotNull())
            .withColumn("month", F.explode(month_sequence(month_start(F.col("effective_date")), last))))


def contracted_mrr(summary: DataFrame, as_of, zero_inactive: bool = False) -> DataFrame:
    """Contracted MRR per account, product and month up to ``as_of``.

    Each month of the account-product grid takes one summary row: an active
    one if any, preferring the later effective date, later end, larger
    contract id and larger MRR; otherwise the best row of the account-product
    under the same order, even if expired or not yet started. So MRR does not
    fall to zero after expiry and overlapping contracts replace each other.
    ``zero_inactive`` reports 0 in months whose winner is not active.

    The month-independent fallback winner and the first month come from one
    aggregation per account-product; active winners come from exploding each
    contract over its own active months and keeping the best per month. This
    gives the same winner as ranking every contract against every month, with
    work proportional to the grid plus the contract terms.
    """
    per_product = (summary.groupBy("account_id", "account_name", "product_type")
                   .agg(F.min("effective_date").alias("first_effective_date"),
                        F.max(_rank_key()).alias("fallback")))
    grid = (per_product.filter(F.col("first_effective_date").isNotNull())
            .select("account_id", "account_name", "product_type", "fallback",
                    F.explode(month_sequence(month_start(F.col("first_effective_date")),
                                             _as_of_month(as_of))).alias("month")))
    active = (active_contract_months(summary, as_of)
              .groupBy(F.col("account_id").alias("a_account_id"),
                       F.col("product_type").alias("a_product_type"),
                       F.col("month").alias("a_month"))
              .agg(F.max(_rank_key()).alias("active")))
    joined = grid.join(active, (F.col("account_id") == F.col("a_account_id"))
                       & (F.col("product_type") == F.col("a_product_type"))
                       & (F.col("month") == F.col("a_month")), "left")
    winner = F.coalesce(F.col("active"), F.col("fallback"))
    mrr = F.coalesce(winner["product_mrr"], F.lit(0.0))
    if zero_inactive:
        mrr = F.when(F.col("active").isNull(), F.lit(0.0)).otherwise(mrr)
    return joined.select(
        "account_name", "product_type",
        F.date_format(F.col("month"), "yyyy-MM-01").alias("month_of"),
        mrr.alias("mrr"), "account_id",
        winner["contract_id"].alias("contract_id"),
        winner["subscription_id"].alias("subscription_id"),
        winner["opportunity_id"].alias("opportunity_id"),
        winner["opportunity_name"].alias("opportunity_name"),
    )


def sort_contracted(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("account_name").asc_nulls_first(), F.col("product_type").asc_nulls_first(),
                      F.col("month_of").asc_nulls_first())


def contracted_mrr_stacked(summary: DataFrame, as_of) -> DataFrame:
    """Contracted MRR where every contract active in a month adds up.

    Same grid as ``contracted_mrr``; ``mrr`` sums the active rows' MRR (0 when
    none is active) and ``contracts`` counts them."""
    grid = contract_month_grid(first_contract_dates(summary), as_of)
    stacked = (active_contract_months(summary, as_of)
               .groupBy(F.col("account_id").alias("a_account_id"),
                        F.col("product_type").alias("a_product_type"),
                        F.col("month").alias("a_month"))
               .agg(F.sum("product_mrr").alias("a_mrr"), F.count(F.lit(1)).alias("a_contracts")))
    joined = grid.join(stacked, (F.col("account_id") == F.col("a_account_id"))
                       & (F.col("product_type") == F.col("a_product_type"))
                       & (F.col("month") == F.col("a_month")), "left")
    return joined.select(
        "account_id", "account_name", "product_type",
        F.date_format(F.col("month"), "yyyy-MM-01").alias("month_of"),
        F.coalesce(F.col("a_mrr"), F.lit(0.0)).alias("mrr"),
        F.coalesce(F.col("a_contracts"), F.lit(0)).cast("long").alias("contracts"),
    )
