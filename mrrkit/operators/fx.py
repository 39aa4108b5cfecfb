"""Currency conversion of self-serve MRR rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mrr_in_usd(mrr: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Convert each row's ``mrr`` to US dollars at its month's month-end rate.

    ``currency`` must be present (upper-case ISO code). USD converts at 1; any
    other currency uses the rate whose type is '<CUR> to USD' at the last day
    of the row's month, and is NULL without one. The rate table has one row
    per month and currency pair; Spark's size check broadcasts it (the
    built-in table is a local relation of known size), and a caller's larger
    history falls back to a shuffle join."""
    rates = fx_rates.select(
        F.col("month_ending").alias("r_month_ending"), F.col("type").alias("r_type"),
        F.col("exchange_rate").cast("double").alias("r_rate"))
    cond = ((F.last_day(F.col("month_of")) == F.col("r_month_ending"))
            & (F.concat(F.col("currency"), F.lit(" to USD")) == F.col("r_type")))
    joined = mrr.join(rates, cond, "left")
    rate = F.when(F.col("currency") == "USD", F.lit(1.0)).otherwise(F.col("r_rate"))
    return (joined.withColumn("exchange_rate", rate)
            .withColumn("mrr_usd", F.col("mrr") * F.col("exchange_rate"))
            .drop("r_month_ending", "r_type", "r_rate"))
