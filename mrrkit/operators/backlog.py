"""Contracted revenue that is signed but not yet delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_sequence, month_start
from mrrkit.operators.months import every_month

# Parts of a price are kept to ten decimals, so that they add up to it exactly.
MONEY = "decimal(38,10)"


def _earned_through(day: Column) -> Column:
    """What a contract line has earned by the end of ``day``, in equal parts per day."""
    days = F.datediff("end_date", "effective_date") + 1
    covered = F.least(F.greatest(F.datediff(day, "effective_date") + 1, F.lit(0)), days)
    return (F.col("total_price") * (covered / days)).cast(MONEY)


def contract_backlog(lines: DataFrame) -> DataFrame:
    """Booked, earned and outstanding contract revenue at each month's end, and the
    part of the latter that the next twelve months will earn.

    ``lines`` are contract lines with their total_price and the deal's close_date.
    A line is booked when the deal closed, at the latest when it takes effect, and
    earned from effective_date through end_date. Lines without a price or a date, or
    that end before they start, have no part in it.

    A month's revenue counts as due within twelve months from twelve months before
    it, or from its booking if that is later, until the month begins. So each month
    of a line adds to the sum once and leaves it once, and nothing is paired."""
    booked_on = month_start(F.least("close_date", "effective_date"))
    obligations = (lines.filter(F.col("total_price").isNotNull() & (F.col("effective_date") <= F.col("end_date")))
                   .select("total_price", "effective_date", "end_date", booked_on.alias("booked_month")))
    none = F.lit(0).cast(MONEY)

    def change(month: Column, booked: Column = none, earned: Column = none, due: Column = none) -> Column:
        return F.struct(month.alias("month"), booked.alias("booked"), earned.alias("earned"), due.alias("due"))

    bookings = obligations.select(F.inline(F.array(change(F.col("booked_month"), booked=F.col("total_price").cast(MONEY)))))
    months = month_sequence(month_start("effective_date"), month_start("end_date"))
    part = _earned_through(F.last_day("month")) - _earned_through(F.date_sub("month", 1))
    earnings = (obligations.withColumn("month", F.explode(months)).withColumn("part", part.cast(MONEY))
                .select(F.inline(F.array(
                    change(F.greatest("booked_month", F.add_months("month", -12)), due=F.col("part")),
                    change(F.col("month"), earned=F.col("part"), due=(-F.col("part")).cast(MONEY))))))
    monthly = (bookings.unionByName(earnings).groupBy("month")
               .agg(*[F.sum(c).cast(MONEY).alias(c) for c in ("booked", "earned", "due")]))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)

    def money(total: Column, name: str) -> Column:
        return F.round(total, 4).cast("double").alias(name)

    return every_month(monthly).select(
        "month", money(F.col("booked"), "booked"), money(F.col("earned"), "earned"),
        money(F.sum(F.col("booked") - F.col("earned")).over(so_far), "backlog"),
        money(F.sum("due").over(so_far), "next_12_months"))
