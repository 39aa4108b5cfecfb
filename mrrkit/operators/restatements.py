"""Self-serve MRR as it stood when each month was closed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.functions.money import discounted_amount, monthly_minor_units, mrr_major_units
from mrrkit.operators.billing import shared_discounts, subscription_lines
from mrrkit.operators.self_serve import expand_months

# What a line must carry to be priced again: columns of the line and its invoice.
LINE_COLUMNS, INVOICE_COLUMNS = ("synced_at",), ("synced_at", "rows")


def closing_month(synced_at: Column | str, close_days: int) -> Column:
    """The first month that was still open at an instant. A month closes
    ``close_days`` days into the next one, at midnight UTC."""
    return month_start(F.date_sub(utc_date(synced_at), close_days))


def self_serve_mrr_restatements(line_mrr: DataFrame, invoice_lines: DataFrame, invoices: DataFrame, coupons: DataFrame,
                                close_days: int = 5) -> DataFrame:
    """Per month, self-serve MRR from what had been synced by its close and from
    all that is known now.

    ``line_mrr`` holds today's lines with MRR. A line counts at a month's close if
    the line and its invoice had arrived. A coupon of a fixed amount is shared over
    the lines of its invoice, so there a line's MRR at a close also depends on the
    other lines that had arrived. For those invoices the amounts that came in before
    each month's close are kept, at most one number per month, and all closes are
    worked out in one pass."""
    arrivals = (subscription_lines(invoice_lines).join(shared_discounts(invoices, coupons), "invoice_id", "left_semi")
                .groupBy("invoice_id", closing_month("synced_at", close_days).alias("known_from")).agg(F.sum("amount").alias("amount"))
                .groupBy(F.col("invoice_id").alias("a_invoice_id")).agg(F.collect_list(F.struct("known_from", "amount")).alias("arrivals")))
    carried = ("amount", "percent_off", "amount_off", "recurring_interval", "interval_count", "invoice_rows", "arrivals", "known_from")
    known = closing_month(F.greatest("synced_at", "invoice_synced_at"), close_days)
    lines = line_mrr.withColumn("known_from", known).join(arrivals, F.col("invoice_id") == F.col("a_invoice_id"), "left")
    rows = expand_months(lines, carried).withColumn("month", month_start("month_of"))
    arrived = F.aggregate(F.filter("arrivals", lambda a: a["known_from"] <= F.col("month")), F.lit(0).cast("long"), lambda n, a: n + a["amount"])
    net = discounted_amount(F.col("amount"), F.col("percent_off"), F.col("amount_off"), F.col("invoice_rows") * arrived)
    then = mrr_major_units(monthly_minor_units(net, F.col("recurring_interval"), F.col("interval_count")))
    # Fewer lines share a fixed discount: MRR at the close is never above today's.
    then = F.when(F.col("known_from") <= F.col("month"), then)
    return (rows.withColumn("then", F.when(then > 0, then)).groupBy("month")
            .agg(F.count("then").alias("closed_rows"), F.coalesce(F.sum("then"), F.lit(0.0)).alias("closed_mrr"),
                 F.count(F.lit(1)).alias("current_rows"), F.sum("mrr").alias("current_mrr")))
