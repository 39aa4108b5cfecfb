"""Contracts of one account and product that are in force at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def peak_contract_overlap(summary: DataFrame) -> DataFrame:
    """Per account and product with two or more contracts in force on some day: the
    largest number at once, the first unbroken run of days with it, all days with
    two or more, and the MRR of the rows in force when the peak begins.

    The count changes only where a contract starts or has ended, so a running sum
    over those days finds it. Rows of one contract that overlap or touch are merged
    first and count once."""
    keys = ["account_id", "product_type"]
    rows = (summary.filter(F.col("effective_date") <= F.col("end_date"))
            .select(*keys, "contract_id", F.col("effective_date").alias("day"), F.date_add("end_date", 1).alias("after"), "product_mrr"))
    # NULL products form a group of their own.
    of_contract = Window.partitionBy(*keys, "contract_id").orderBy("day", "after")
    reach = F.max("after").over(of_contract.rowsBetween(Window.unboundedPreceding, -1))
    spans = (rows.withColumn("new", (reach.isNull() | (F.col("day") > reach)).cast("int"))
             .withColumn("span", F.sum("new").over(of_contract.rowsBetween(Window.unboundedPreceding, 0)))
             .groupBy(*keys, "contract_id", "span").agg(F.min("day").alias("day"), F.max("after").alias("after")))
    steps = (spans.select(*keys, F.inline(F.array(F.struct(F.col("day"), F.lit(1).alias("more")),
                                                  F.struct(F.col("after").alias("day"), F.lit(-1).alias("more")))))
             .groupBy(*keys, "day").agg(F.sum("more").alias("more")).filter("more <> 0"))
    in_order = Window.partitionBy(*keys).orderBy("day")
    runs = steps.select(*keys, "day", F.sum("more").over(in_order).alias("contracts"), F.lead("day").over(in_order).alias("after"))
    several = runs.filter("contracts > 1").withColumn("days", F.datediff("after", "day"))
    # Of the runs with the largest count, the first.
    peak = F.max_by(F.struct("contracts", "day", "after"), F.struct("contracts", -F.unix_date("day")))
    peaks = (several.groupBy(*keys).agg(peak.alias("peak"), F.sum("days").alias("overlap_days"))
             .select(F.col("account_id").alias("p_account_id"), F.col("product_type").alias("p_product_type"), "overlap_days",
                     F.col("peak.contracts").alias("peak_contracts"), F.col("peak.day").alias("peak_start"),
                     F.date_sub("peak.after", 1).alias("peak_end")))
    here = (F.col("account_id").eqNullSafe(F.col("p_account_id")) & F.col("product_type").eqNullSafe(F.col("p_product_type"))
            & (F.col("day") <= F.col("peak_start")) & (F.col("after") > F.col("peak_start")))
    return (rows.join(peaks, here)
            .groupBy(*keys, "peak_contracts", "peak_start", "peak_end", "overlap_days")
            .agg(F.coalesce(F.sum("product_mrr"), F.lit(0.0)).alias("peak_mrr")))
