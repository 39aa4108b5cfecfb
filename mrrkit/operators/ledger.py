"""Charges and credits as accounting sees them: what is billed, when it is
earned, which charges a credit reverses, and which days nobody was charged for.

Amounts are minor units before coupons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_sequence, month_start, utc_date
from mrrkit.operators.billing import countable_invoices, current_subscriptions

# Of several deliveries of a line, the latest counts; these columns decide
# between deliveries of one instant, the greatest value first and NULL last.
DELIVERY_ORDER = ("synced_at", "livemode", "invoice_id", "amount", "currency", "period_start", "period_end", "type")


def ledger_lines(invoice_lines: DataFrame, invoices: DataFrame) -> DataFrame:
    """Live lines with an amount on countable invoices, each line_id once:
    line_id, invoice_id, subscription_id and billed_at (the invoice's), type,
    amount, currency (upper case), first_day and days (the UTC dates it covers, at
    least one)."""
    latest = F.max(F.struct(*DELIVERY_ORDER)).alias("row")
    lines = (invoice_lines.groupBy("line_id").agg(latest).select("line_id", "row.*")
             .filter(F.col("livemode") & F.col("amount").isNotNull()))
    billed = countable_invoices(invoices).select(F.col("invoice_id").alias("i_invoice_id"), "subscription_id",
                                                 F.col("created_at").alias("billed_at"))
    first, end = utc_date("period_start"), utc_date("period_end")
    return (lines.join(billed, F.col("invoice_id") == F.col("i_invoice_id"))
            .select("line_id", "invoice_id", "subscription_id", "billed_at", "type", "amount", F.upper("currency").alias("currency"),
                    first.alias("first_day"), F.greatest(F.lit(1), F.coalesce(F.datediff(end, first), F.lit(1))).alias("days")))


def earned_by(day: Column) -> Column:
    """Whole units earned through ``day``: the amount's share of the days covered
    so far, rounded half away from zero."""
    covered = F.least(F.greatest(F.datediff(day, "first_day") + 1, F.lit(0)), F.col("days")).cast("decimal(38,0)")
    twice, days = 2 * F.abs(F.col("amount")).cast("decimal(38,0)") * covered, F.col("days").cast("decimal(38,0)")
    # (2ac + d) div 2d is a * c / d rounded half up, without fractions.
    units = F.call_function("div", twice + days, 2 * days)
    return F.when(F.col("amount") < 0, -units).otherwise(units)


def revenue_recognition_schedule(lines: DataFrame) -> DataFrame:
    """Billed, recognised and deferred revenue per currency and month.

    A line is earned in equal parts on the days it covers. By each month's end a
    whole number of units is recognised, so a line's months add up to its amount
    exactly and each currency's last deferred revenue is 0. Months between the
    first and the last of a currency are all there."""
    last_day = F.date_add("first_day", F.col("days") - 1)
    months = month_sequence(month_start("first_day"), month_start(last_day))
    earned = (lines.withColumn("month", F.explode(months))
              .select("currency", "month", F.lit(0).cast("long").alias("billed"),
                      (earned_by(F.last_day("month")) - earned_by(F.date_sub("month", 1))).alias("recognised")))
    billed = lines.select("currency", month_start(utc_date("billed_at")).alias("month"), F.col("amount").alias("billed"),
                          F.lit(0).cast("long").alias("recognised"))
    monthly = (earned.unionByName(billed).groupBy("currency", "month")
               .agg(F.sum("billed").alias("billed"), F.sum("recognised").alias("recognised")))
    # One row per currency and month from here on.
    ordered = Window.partitionBy("currency").orderBy("month")
    following = F.coalesce(F.add_months(F.lead("month").over(ordered), -1), F.col("month"))
    each = (monthly.withColumn("through", following)
            .withColumn("each", F.explode(month_sequence(F.col("month"), F.col("through")))))
    here = F.col("each") == F.col("month")
    return (each.select("currency", F.col("each").alias("month"), F.when(here, F.col("billed")).otherwise(0).alias("billed"),
                        F.when(here, F.col("recognised")).otherwise(0).alias("recognised"))
            .withColumn("deferred", F.sum(F.col("billed") - F.col("recognised")).over(ordered)))


def credit_application(lines: DataFrame) -> DataFrame:
    """Credits matched to the charges of their subscription and currency, first in,
    first out: one row per credit and charge that meet, and one with a NULL charge
    for what no charge is left for.

    Credits and charges are laid end to end, in order of billing. Where a piece of
    one and a piece of the other lie at the same place, they meet. The pieces come
    from one pass over the starts and ends in order, not from pairing them."""
    keys = ["subscription_id", "currency"]
    credited = lines.filter("amount < 0").select(*keys).distinct()
    rows = (lines.filter("amount <> 0").join(credited, keys, "left_semi")
            .withColumns({"is_credit": F.col("amount") < 0, "size": F.abs("amount")}))
    in_order = Window.partitionBy(*keys, "is_credit").orderBy("billed_at", "line_id")
    end = F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    placed = rows.withColumns({"end": end, "is_last": F.lead("line_id").over(in_order).isNull()})

    def mark(at: Column, line: Column) -> Column:
        """From ``at`` on, this line is next: a credit or a charge."""
        return F.struct(at.alias("at"), F.when(F.col("is_credit"), F.struct(line.alias("id"))).alias("credit"),
                        F.when(~F.col("is_credit"), F.struct(line.alias("id"))).alias("charge"))

    start = mark(F.col("end") - F.col("size"), F.col("line_id"))
    stop = mark(F.col("end"), F.lit(None).cast("string"))
    marks = placed.select(*keys, F.inline(F.when(F.col("is_last"), F.array(start, stop)).otherwise(F.array(start))))
    along = Window.partitionBy(*keys).orderBy("at", F.col("credit").isNull(), F.coalesce("credit.id", "charge.id"))
    so_far = along.rowsBetween(Window.unboundedPreceding, 0)
    return (marks.select(*keys, F.last("credit", ignorenulls=True).over(so_far)["id"].alias("credit_line_id"),
                         F.last("charge", ignorenulls=True).over(so_far)["id"].alias("charge_line_id"),
                         (F.lead("at").over(along) - F.col("at")).alias("applied"))
            .filter(F.col("credit_line_id").isNotNull() & (F.col("applied") > 0)))


def billing_gaps(lines: DataFrame, subscription_history: DataFrame, as_of) -> DataFrame:
    """Runs of days on which a running subscription was not billed.

    A subscription runs from the first day that a positive subscription charge
    covers, through ``as_of`` or the day before it ended. ``missed_amount`` is what
    the charges covering the day before the gap earn in as many days."""
    current = (current_subscriptions(subscription_history).groupBy("subscription_id")
               .agg(F.max(F.struct("valid_from", "customer_id", "ended_at")).alias("v"))
               .select(F.col("subscription_id").alias("s_id"), "v.customer_id",
                       F.least(F.lit(as_of).cast("date"), F.date_sub(utc_date("v.ended_at"), 1)).alias("last_running")))
    charges = lines.filter((F.col("type") == "subscription") & (F.col("amount") > 0))
    # The number of charges in force changes where one begins and on the day after
    # it ends; ``ended`` is what the ones ending there earned a day.
    changes = charges.select("subscription_id", F.inline(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(1).alias("more"), F.lit(0.0).alias("ended")),
        F.struct(F.date_add("first_day", F.col("days")).alias("day"), F.lit(-1).alias("more"), (F.col("amount") / F.col("days")).alias("ended")))))
    per_day = changes.groupBy("subscription_id", "day").agg(F.sum("more").alias("more"), F.sum("ended").alias("ended"))
    ordered = Window.partitionBy("subscription_id").orderBy("day")
    running = (per_day.withColumns({"in_force": F.sum("more").over(ordered), "next_day": F.lead("day").over(ordered)})
               .filter("in_force = 0")
               .join(current, F.col("subscription_id") == F.col("s_id")))
    gap_end = F.least(F.coalesce(F.date_sub("next_day", 1), F.col("last_running")), F.col("last_running"))
    # All charges of the day before the gap end with it.
    return (running.withColumn("gap_end", gap_end).filter(F.col("gap_end") >= F.col("day"))
            .withColumn("days", F.datediff("gap_end", "day") + 1)
            .select("subscription_id", "customer_id", F.col("day").alias("gap_start"), "gap_end", "days",
                    (F.col("days") * F.col("ended")).alias("missed_amount")))
