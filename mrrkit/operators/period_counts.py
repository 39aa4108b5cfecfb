"""Distinct customers of any range of days, from one stored summary per day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2**14 registers: a standard error of 0.8 %, and exact results for small sets.
PRECISION = 14


def daily_customers(self_serve: DataFrame) -> DataFrame:
    """(day, customers): a mergeable sketch of each day's paying customers. A day's
    customers are summarised where they lie and only sketches are shuffled."""
    return (self_serve.filter(F.col("customer_id").isNotNull()).groupBy(F.col("month_of").alias("day"))
            .agg(F.hll_sketch_agg("customer_id", F.lit(PRECISION)).alias("customers")))


def calendar_ranges(days: DataFrame) -> DataFrame:
    """Every calendar quarter and year that holds one of the days."""
    day = F.col("day")
    quarter, year = F.trunc(day, "quarter"), F.trunc(day, "year")
    return days.select(F.inline(F.array(
        F.struct(quarter.alias("range_start"), F.date_sub(F.add_months(quarter, 3), 1).alias("range_end")),
        F.struct(year.alias("range_start"), F.date_sub(F.add_months(year, 12), 1).alias("range_end"))))).distinct()


def customers_in_ranges(daily: DataFrame, ranges: list[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Estimated number of distinct customers per range, both days included.

    Reads only the daily sketches: each range merges those of its days."""
    if ranges is None:
        asked = calendar_ranges(daily)
    else:
        asked = daily.sparkSession.createDataFrame(sorted(set(ranges)), "range_start date, range_end date")
    # There is one row per day, so ranges can name their days one by one.
    bounds = daily.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first, last = F.greatest("range_start", "first"), F.least("range_end", "last")
    days = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<date>"))
    wanted = asked.join(F.broadcast(bounds), F.lit(True), "left").select("range_start", "range_end", F.explode_outer(days).alias("wanted"))
    return (wanted.join(daily, F.col("wanted") == F.col("day"), "left").groupBy("range_start", "range_end")
            .agg(F.hll_union_agg("customers").alias("merged"))
            .select("range_start", "range_end", F.coalesce(F.hll_sketch_estimate("merged"), F.lit(0)).cast("double").alias("customers_estimate")))
