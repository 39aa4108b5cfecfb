"""How billing subscriptions move between statuses and how long they live."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start, utc_date
from mrrkit.operators.billing import current_subscriptions


def subscription_status_flow(subscription_history: DataFrame) -> DataFrame:
    """Status changes per month, with the mean days spent in the status before.

    Successive live versions with one status are one stay; NULL is a status."""
    ordered = Window.partitionBy("subscription_id").orderBy("valid_from")
    before = F.lag(F.struct("status")).over(ordered)
    stays = (subscription_history.filter("livemode").select("subscription_id", "status", "valid_from")
             .withColumn("before", before)
             .filter(F.col("before").isNull() | ~F.col("before.status").eqNullSafe(F.col("status"))))
    since = F.lag("valid_from").over(ordered)
    changes = stays.withColumn("since", since).filter(F.col("before").isNotNull())
    days = (F.unix_micros("valid_from") - F.unix_micros("since")) / F.lit(86_400_000_000)
    return (changes.groupBy(month_start(utc_date("valid_from")).alias("month"), F.col("before.status").alias("from_status"),
                            F.col("status").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("changes"), F.avg(days).alias("avg_days")))


def subscription_survival(subscription_history: DataFrame, as_of) -> DataFrame:
    """Share of subscriptions that outlive each month of age, per calendar year.

    A subscription is at risk at an age if it reached it in that year, alive, and
    the next month of age is over by ``as_of``; so those still running count as
    long as they are watched, and those that came before the year from the age they
    had. ``survival`` multiplies the shares of all ages up to this one."""
    born, ended = utc_date("v.created"), utc_date("v.ended_at")
    # Subscriptions of equal dates live alike: they are counted before ages unfold.
    lives = (current_subscriptions(subscription_history).groupBy("subscription_id")
             .agg(F.max(F.struct("valid_from", "created", "ended_at")).alias("v"))
             .groupBy(born.alias("born"), ended.alias("ended")).agg(F.count(F.lit(1)).alias("n")))
    last = F.floor(F.months_between(F.least(F.coalesce("ended", F.lit(as_of).cast("date")), F.lit(as_of).cast("date")), "born")).cast("int") + 1
    ages = lives.filter(last >= 0).withColumn("age_months", F.explode(F.sequence(F.lit(0), last)))
    turns, next_turn = F.add_months("born", F.col("age_months")), F.add_months("born", F.col("age_months") + 1)
    at_risk = ages.filter((F.col("ended").isNull() | (F.col("ended") >= turns)) & (next_turn <= F.lit(as_of).cast("date")))
    counts = (at_risk.groupBy(F.year(turns).alias("year"), "age_months")
              .agg(F.sum("n").alias("at_risk"), F.coalesce(F.sum(F.when(F.col("ended") < next_turn, F.col("n"))), F.lit(0)).alias("ended")))
    so_far = Window.partitionBy("year").orderBy("age_months")
    return counts.withColumn("survival", F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far))
