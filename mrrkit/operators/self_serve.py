"""Self-serve MRR: discount, normalise and spread billing lines over months."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import utc_date
from mrrkit.functions.money import billed_months, discounted_amount, monthly_minor_units, mrr_major_units

SELF_SERVE_MRR_COLUMNS = (
    "account_id", "customer_id", "subscription_id", "product_type", "product_name", "month_of", "mrr",
)


def with_line_mrr(lines: DataFrame) -> DataFrame:
    """Add ``net_amount`` (after the coupon, minor units) and ``mrr`` (monthly,
    rounded to a whole cent, major units); keep rows with positive MRR. Weekly,
    daily, fully discounted and zero-count lines drop out here."""
    net = discounted_amount(F.col("amount"), F.col("percent_off"), F.col("amount_off"),
                            F.col("invoice_total"))
    monthly = monthly_minor_units(net, F.col("recurring_interval"), F.col("interval_count"))
    return (lines.withColumns({"net_amount": net, "mrr": mrr_major_units(monthly)})
            .filter(F.col("mrr") > 0))


def expand_months(line_mrr: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The MRR rows of each line, one per calendar month it covers."""
    carried = [c for c in SELF_SERVE_MRR_COLUMNS if c != "month_of"] + list(keep)
    return covered_months(line_mrr, carried).select(*SELF_SERVE_MRR_COLUMNS, *keep)


def covered_months(line_mrr: DataFrame, carried: Sequence[str]) -> DataFrame:
    """The columns ``carried`` and ``month_of``, one row per calendar month a line covers.

    Month k is the UTC start date plus k calendar months, always counted from
    the start (so Jan 31 -> Feb 29 -> Mar 31), kept while it is before the UTC
    end date. The line's MRR repeats unchanged. The candidate count is capped
    at the months the period can hold, which never changes the result but
    keeps a malformed interval count from generating huge arrays.
    """
    start = utc_date(F.col("period_start"))
    end = utc_date(F.col("period_end"))
    n = billed_months(F.col("recurring_interval"), F.col("interval_count"))
    span = F.floor(F.months_between(end, start)).cast("long") + F.lit(2)
    n_capped = F.least(n, F.coalesce(span, n))
    offsets = F.when(n_capped >= 1, F.sequence(F.lit(0).cast("long"), n_capped - 1)).otherwise(
        F.array().cast("array<bigint>"))
    exploded = line_mrr.select(*carried, start.alias("_start"), end.alias("_end"),
                               F.explode(offsets).alias("_k"))
    month_of = F.add_months(F.col("_start"), F.col("_k").cast("int"))
    return (exploded.select(*carried, month_of.alias("month_of"), "_end")
            .filter(F.col("month_of") < F.col("_end")).drop("_end"))
