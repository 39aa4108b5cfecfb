"""Monthly series without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_sequence


def every_month(monthly: DataFrame) -> DataFrame:
    """``monthly`` (one row per month, otherwise numbers) with a row of zeros for each
    calendar month missing between its first and last."""
    # One row per calendar month: small enough for one window.
    following = F.lead("month").over(Window.orderBy("month"))
    through = F.coalesce(F.add_months(following, -1), F.col("month"))
    here = F.col("each") == F.col("month")
    numbers = [F.when(here, F.col(name)).otherwise(F.lit(0).cast(kind)).alias(name)
               for name, kind in monthly.dtypes if name != "month"]
    return (monthly.withColumn("through", through)
            .withColumn("each", F.explode(month_sequence(F.col("month"), F.col("through"))))
            .select(F.col("each").alias("month"), *numbers))
