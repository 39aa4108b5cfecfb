"""What moved self-serve MRR from one month to the next, and how contracted MRR
compares with what was billed under contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start
from mrrkit.functions.money import monthly_minor_units
from mrrkit.operators.months import every_month

BRIDGE_COLUMNS = ("starting_mrr", "new_mrr", "lost_mrr", "quantity_change", "price_change", "discount_change", "ending_mrr")


def with_gross_mrr(line_mrr: DataFrame) -> DataFrame:
    """Add ``gross_mrr``: a line's amount per month before coupons, not rounded."""
    gross = monthly_minor_units(F.col("amount").cast("double"), F.col("recurring_interval"), F.col("interval_count"))
    return line_mrr.withColumn("gross_mrr", gross / 100)


def mrr_price_volume_bridge(rows: DataFrame) -> DataFrame:
    """Each month's change in MRR, split into new and lost products, quantities,
    prices and discounts.

    ``rows`` are self-serve MRR rows with quantity and gross_mrr. A subscription's
    product is compared with itself a month earlier: the change in quantity is valued
    at the old MRR, the rest of the change in gross MRR is price, and what gross MRR
    doesn't explain is discount. The parts add up to the whole change."""
    keys = ("subscription_id", "product_name")
    monthly = (rows.groupBy(*keys, month_start("month_of").alias("month"))
               .agg(F.sum("mrr").alias("m"), F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("q"),
                    F.sum("gross_mrr").alias("g")))
    ordered = Window.partitionBy(*keys).orderBy("month")
    before = F.lag(F.struct("month", "m", "q", "g")).over(ordered)
    following = F.lead("month").over(ordered)
    placed = (monthly.withColumns({"before": before, "next_month": F.add_months("month", 1), "following": following})
              .withColumn("before", F.when(F.add_months("before.month", 1) == F.col("month"), F.col("before"))))
    m0, known = F.col("before.m"), F.col("before").isNotNull()
    quantity = F.coalesce(F.try_divide(F.col("q"), F.nullif("before.q", F.lit(0.0))), F.lit(1.0))
    gross = F.col("g") / F.col("before.g")
    none = F.lit(0.0)

    def change(month, **parts):
        return F.struct(F.col(month).alias("month"), *[F.coalesce(parts.get(c, none), none).alias(c) for c in BRIDGE_COLUMNS],
                        F.lit("ending_mrr" in parts).cast("int").alias("present"))

    now = change("month", starting_mrr=m0, new_mrr=F.when(~known, F.col("m")), quantity_change=m0 * (quantity - 1),
                 price_change=m0 * (gross - quantity), discount_change=F.col("m") - m0 * gross, ending_mrr=F.col("m"))
    lost = change("next_month", starting_mrr=F.col("m"), lost_mrr=F.col("m"))
    goes_on = F.coalesce(F.col("following") == F.col("next_month"), F.lit(False))
    changes = placed.select(F.inline(F.when(goes_on, F.array(now)).otherwise(F.array(now, lost))))
    totals = changes.groupBy("month").agg(*[F.sum(c).alias(c) for c in (*BRIDGE_COLUMNS, "present")])
    # Nothing comes before the first month, and the last is followed by no data yet.
    held = F.when(F.col("present") > 0, F.col("month"))
    return (every_month(totals).withColumns({"first": F.min(held).over(Window.partitionBy()), "last": F.max(held).over(Window.partitionBy())})
            .filter((F.col("month") > F.col("first")) & (F.col("month") <= F.col("last")))
            .select("month", *[F.round(c, 6).alias(c) for c in BRIDGE_COLUMNS]))


def contract_billing_reconciliation(contracted: DataFrame, billed: DataFrame, as_of) -> DataFrame:
    """Contracted MRR beside what billing charged under contract, per account and
    month through ``as_of``'s.

    ``contracted`` is contracted MRR that is 0 where no contract is active; ``billed``
    are MRR rows of the billing lines that self-serve revenue leaves to contracts.
    Billed rows without an account form one group, whose account is NULL."""
    sides = (contracted.select("account_id", F.to_date("month_of").alias("month"), F.col("mrr").alias("contracted_mrr"),
                               F.lit(0.0).alias("billed_mrr"), F.lit(0).alias("billed_rows"))
             .unionByName(billed.select("account_id", month_start("month_of").alias("month"), F.lit(0.0).alias("contracted_mrr"),
                                        F.col("mrr").alias("billed_mrr"), F.lit(1).alias("billed_rows"))
                          .filter(F.col("month") <= F.lit(as_of).cast("date"))))
    finding = (F.when(F.col("billed_rows") == 0, "not_billed").when(F.col("contracted_mrr") == 0, "not_contracted")
               .otherwise("both"))
    return (sides.groupBy("account_id", "month")
            .agg(*[F.sum(c).alias(c) for c in ("contracted_mrr", "billed_mrr", "billed_rows")])
            .filter((F.col("contracted_mrr") != 0) | (F.col("billed_rows") > 0))
            .select("account_id", "month", "contracted_mrr", "billed_mrr", finding.alias("finding")))
