"""Money expressions: coupon discounts and monthly normalisation.

Amounts are integer minor units (cents). Discounts and monthly amounts are
doubles in minor units until ``mrr_major_units`` rounds to whole cents and
converts to major units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def discounted_amount(amount: Column, percent_off: Column, amount_off: Column, invoice_total: Column) -> Column:
    """Net line amount after the invoice's coupon.

    A percentage coupon scales the line; otherwise an amount coupon is shared
    over the invoice in proportion to the line's share of the invoice total and
    never drives the line below zero; otherwise the amount is unchanged.
    """
    amount_d = amount.cast("double")
    share = F.try_divide(amount_d, F.nullif(invoice_total, F.lit(0)).cast("double"))
    after_amount_off = amount_d - amount_off.cast("double") * share
    return (
        F.when(percent_off.isNotNull(), amount_d * (F.lit(1.0) - percent_off / F.lit(100.0)))
        .when(amount_off.isNotNull(),
              F.when(after_amount_off.isNull(), F.lit(None).cast("double"))
              .otherwise(F.greatest(F.lit(0.0), after_amount_off)))
        .otherwise(amount_d)
    )


def monthly_minor_units(net_amount: Column, interval: Column, interval_count: Column) -> Column:
    """Net amount per month: per interval for monthly, per 12 for yearly billing.

    Any other interval gives 0; a zero or NULL interval count gives NULL.
    """
    count = F.nullif(interval_count, F.lit(0)).cast("double")
    return (
        F.when(interval == "month", F.try_divide(net_amount, count))
        .when(interval == "year", F.try_divide(net_amount / F.lit(12.0), count))
        .otherwise(F.lit(0.0))
    )


def mrr_major_units(monthly_cents: Column) -> Column:
    """Round to a whole cent (half away from zero), then convert to major units."""
    return F.round(monthly_cents, 0) / F.lit(100.0)


def billed_months(interval: Column, interval_count: Column) -> Column:
    """Number of calendar months a billing period covers: count, or 12 x count."""
    return (
        F.when(interval == "month", interval_count)
        .when(interval == "year", F.lit(12) * interval_count)
        .otherwise(F.lit(1))
    )
