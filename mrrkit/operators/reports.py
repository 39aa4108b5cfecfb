"""Revenue reports built on the two published MRR tables.

Contracted MRR has one row per account, product and month (``month_of`` is a
'YYYY-MM-01' string); self-serve MRR has one row per line and covered month
(``month_of`` keeps the billing day). Reports first bring both to a
first-of-month date and then aggregate; every aggregation is a partial
(map-side) plus final aggregate, so no month or account is gathered in one
task before it is reduced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start


def contracted_by_month(contracted: DataFrame) -> DataFrame:
    return contracted.withColumn("month", F.to_date(F.col("month_of")))


def self_serve_by_month(self_serve: DataFrame) -> DataFrame:
    return self_serve.withColumn("month", month_start(F.col("month_of")))


def mrr_by_month_channel(contracted: DataFrame, self_serve: DataFrame) -> DataFrame:
    """Total MRR per month for each channel."""
    c = (contracted_by_month(contracted).groupBy("month").agg(F.sum("mrr").alias("mrr"))
         .withColumn("channel", F.lit("contracted")))
    s = (self_serve_by_month(self_serve).groupBy("month").agg(F.sum("mrr").alias("mrr"))
         .withColumn("channel", F.lit("self_serve")))
    return c.unionByName(s).select("month", "channel", "mrr")


def mrr_by_product_type_month(contracted: DataFrame, self_serve: DataFrame) -> DataFrame:
    c = (contracted_by_month(contracted).groupBy("month", "product_type")
         .agg(F.sum("mrr").alias("mrr")).withColumn("channel", F.lit("contracted")))
    s = (self_serve_by_month(self_serve).groupBy("month", "product_type")
         .agg(F.sum("mrr").alias("mrr")).withColumn("channel", F.lit("self_serve")))
    return c.unionByName(s).select("month", "channel", "product_type", "mrr")


def account_monthly_mrr(contracted: DataFrame, self_serve: DataFrame) -> DataFrame:
    """Contracted, self-serve and total MRR per account and month.

    Both sides are stacked and summed in one aggregation instead of a full
    outer join, so each (account, month) key is shuffled once. Self-serve rows
    without an account form one NULL-account group."""
    c = contracted_by_month(contracted).select(
        "account_id", "month", F.col("mrr").alias("c"), F.lit(None).cast("double").alias("s"))
    s = self_serve_by_month(self_serve).select(
        "account_id", "month", F.lit(None).cast("double").alias("c"), F.col("mrr").alias("s"))
    agg = (c.unionByName(s).groupBy("account_id", "month")
           .agg(F.coalesce(F.sum("c"), F.lit(0.0)).alias("contracted_mrr"),
                F.coalesce(F.sum("s"), F.lit(0.0)).alias("self_serve_mrr")))
    return agg.withColumn("total_mrr", F.col("contracted_mrr") + F.col("self_serve_mrr"))


def known_accounts(account_mrr: DataFrame) -> DataFrame:
    return account_mrr.filter(F.col("account_id").isNotNull())


def arr_by_account(account_mrr: DataFrame, as_of) -> DataFrame:
    """Annual run rate (12 x MRR) per account in the as_of month."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    month = F.trunc(F.lit(as_of), "month")
    return (known_accounts(account_mrr)
            .filter((F.col("month") == month) & (F.col("total_mrr") > 0))
            .select("account_id", (F.col("contracted_mrr") * 12).alias("contracted_arr"),
                    (F.col("self_serve_mrr") * 12).alias("self_serve_arr"),
                    (F.col("total_mrr") * 12).alias("arr")))


def paying_customers_by_month(contracted: DataFrame, self_serve: DataFrame) -> DataFrame:
    """Distinct paying self-serve customers and contracted accounts per month,
    for every month present in either table (a month whose contracted rows all
    have zero MRR counts 0 accounts)."""
    s = self_serve_by_month(self_serve).select(
        "month", F.col("customer_id").alias("s_id"), F.lit(None).cast("string").alias("c_id"))
    c = contracted_by_month(contracted).select(
        "month", F.lit(None).cast("string").alias("s_id"),
        F.when(F.col("mrr") > 0, F.col("account_id")).alias("c_id"))
    return (s.unionByName(c).groupBy("month")
            .agg(F.countDistinct("s_id").alias("self_serve_customers"),
                 F.countDistinct("c_id").alias("contracted_accounts")))


def approx_paying_customers_by_month(self_serve: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct paying self-serve customers per month.

    ``relative_sd`` of 1% keeps the estimate well inside 5% relative error;
    the sketch is merged map-side, so a month never needs its customers in
    one place."""
    return (self_serve_by_month(self_serve).groupBy("month")
            .agg(F.approx_count_distinct("customer_id", relative_sd).cast("double")
                 .alias("customers_estimate")))


def approx_mrr_quantiles(account_mrr: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of positive account total MRR per month.

    ``percentile_approx`` with accuracy 10000 bounds the rank error by 1/10000
    of the month's row count, inside the 1% tolerance."""
    q = F.percentile_approx("total_mrr", [0.5, 0.9, 0.99], accuracy)
    return (known_accounts(account_mrr).filter(F.col("total_mrr") > 0)
            .groupBy("month").agg(q.alias("q"))
            .select("month", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def top_accounts_by_month(account_mrr: DataFrame, k: int = 10) -> DataFrame:
    """The k accounts with the highest total MRR per month, ties by account id.

    Spark plans the rank filter as a group limit before the shuffle, so each
    task forwards at most k rows per month."""
    w = Window.partitionBy("month").orderBy(F.col("total_mrr").desc(), F.col("account_id").asc())
    return (known_accounts(account_mrr).withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("month", F.col("rank").cast("int").alias("rank"), "account_id", "total_mrr"))


def _dense_account_months(account_mrr: DataFrame) -> DataFrame:
    """Account totals with an explicit previous-month value (absent = 0).

    Each row also emits a zero-valued 'next month' row, so the month after an
    account's last month (where it churns) exists without a calendar grid.
    ``present`` marks (account, month) rows that exist in the input."""
    base = known_accounts(account_mrr).select("account_id", "month", "total_mrr")
    cur = base.select("account_id", "month", F.col("total_mrr").alias("cur"), F.lit(0.0).alias("prev"),
                      F.lit(1).alias("present"))
    nxt = base.select("account_id", F.add_months(F.col("month"), 1).alias("month"),
                      F.lit(0.0).alias("cur"), F.col("total_mrr").alias("prev"), F.lit(0).alias("present"))
    return (cur.unionByName(nxt).groupBy("account_id", "month")
            .agg(F.sum("cur").alias("cur"), F.sum("prev").alias("prev"), F.max("present").alias("present")))


# A window with no partition key over one row per calendar month: its input
# is bounded by the number of months in the history, never by the data size.
def _all_months():
    return Window.partitionBy()


def mrr_waterfall(account_mrr: DataFrame) -> DataFrame:
    """Monthly MRR movement from account totals: new, reactivated, expansion,
    contraction and churned MRR, with starting and ending MRR.

    One pass over the account totals: whether an account had an earlier
    positive month is a running flag over the account's own months, the
    movement sums are one aggregation per month, and the first month present
    is found over the per-month rows."""
    rows = _dense_account_months(account_mrr)
    w = Window.partitionBy("account_id").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("had_positive", F.coalesce(F.max((F.col("cur") > 0).cast("int")).over(w),
                                                      F.lit(0)) > 0)
    cur, prev = F.col("cur"), F.col("prev")
    starts = (prev <= 0) & (cur > 0)
    agg = rows.groupBy("month").agg(
        F.max("present").alias("present"),
        F.sum(F.when(prev > 0, prev).otherwise(0.0)).alias("starting_mrr"),
        F.sum(F.when(starts & ~F.col("had_positive"), cur).otherwise(0.0)).alias("new_mrr"),
        F.sum(F.when(starts & F.col("had_positive"), cur).otherwise(0.0)).alias("reactivation_mrr"),
        F.sum(F.when((prev > 0) & (cur > prev), cur - prev).otherwise(0.0)).alias("expansion_mrr"),
        F.sum(F.when((cur > 0) & (cur < prev), prev - cur).otherwise(0.0)).alias("contraction_mrr"),
        F.sum(F.when((prev > 0) & (cur <= 0), prev).otherwise(0.0)).alias("churned_mrr"),
        F.sum(F.when(cur > 0, cur).otherwise(0.0)).alias("ending_mrr"),
    )
    present = agg.filter(F.col("present") == 1)
    bounded = present.withColumn("_first", F.min("month").over(_all_months())).filter(
        F.col("month") > F.col("_first"))
    return bounded.select("month", "starting_mrr", "new_mrr", "reactivation_mrr", "expansion_mrr",
                          "contraction_mrr", "churned_mrr", "ending_mrr")


def net_revenue_retention(account_mrr: DataFrame) -> DataFrame:
    """Twelve-month net revenue retention per month.

    The base of month m is the accounts with positive total MRR in m - 12.
    Each positive row is also emitted twelve months later as a base row, and
    one aggregation per (account, month) pairs it with the account's total in
    m; a second aggregation per month sums the base."""
    known = known_accounts(account_mrr)
    cur = known.select("account_id", "month", F.col("total_mrr").alias("cur"),
                       F.lit(None).cast("double").alias("base"), F.lit(1).alias("present"))
    base = (known.filter(F.col("total_mrr") > 0)
            .select("account_id", F.add_months(F.col("month"), 12).alias("month"),
                    F.lit(None).cast("double").alias("cur"), F.col("total_mrr").alias("base"),
                    F.lit(0).alias("present")))
    per_account = (cur.unionByName(base).groupBy("account_id", "month")
                   .agg(F.sum("cur").alias("cur"), F.sum("base").alias("base"),
                        F.max("present").alias("present")))
    per_month = per_account.groupBy("month").agg(
        F.max("present").alias("present"),
        F.count("base").alias("base_accounts"), F.sum("base").alias("base_mrr"),
        F.sum(F.when(F.col("base").isNotNull(), F.coalesce(F.col("cur"), F.lit(0.0)))).alias("retained_mrr"))
    return (per_month.filter((F.col("present") == 1) & (F.col("base_accounts") > 0))
            .select("month", "base_accounts", "base_mrr", "retained_mrr",
                    (F.col("retained_mrr") / F.col("base_mrr")).alias("nrr")))


def revenue_retention_cohorts(account_mrr: DataFrame) -> DataFrame:
    """MRR and active accounts of each first-positive-month cohort in every
    later month up to the latest month present.

    The cohort month is a minimum over each account's own months (a window
    per account). Activity is aggregated per (cohort, months since) together
    with the latest month seen; the dense cohort x months_since frame is then
    generated per cohort from that small aggregate, so its size is the output
    size."""
    known = known_accounts(account_mrr)
    per_account = Window.partitionBy("account_id")
    rows = (known.withColumn("cohort_month", F.min(F.when(F.col("total_mrr") > 0, F.col("month")))
                             .over(per_account))
            .withColumn("months_since", F.months_between(F.col("month"), F.col("cohort_month")).cast("int")))
    positive = (F.col("total_mrr") > 0) & F.col("cohort_month").isNotNull()
    activity = (rows.groupBy("cohort_month", "months_since")
                .agg(F.count(F.when(positive, 1)).alias("active_accounts"),
                     F.sum(F.when(positive, F.col("total_mrr"))).alias("mrr"),
                     F.max("month").alias("_latest"))
                .withColumn("_latest", F.max("_latest").over(_all_months())))
    starts = (activity.filter(F.col("months_since") == 0)
              .select(F.col("cohort_month").alias("s_cohort"), F.col("mrr").alias("cohort_start_mrr"),
                      F.explode(F.sequence(F.lit(0), F.months_between(F.col("_latest"), F.col("cohort_month"))
                                           .cast("int"))).alias("k")))
    joined = starts.join(activity.filter(F.col("active_accounts") > 0),
                         (F.col("s_cohort") == F.col("cohort_month")) & (F.col("k") == F.col("months_since")),
                         "left")
    return joined.select(
        F.col("s_cohort").alias("cohort_month"), F.col("k").cast("int").alias("months_since"),
        F.coalesce(F.col("active_accounts"), F.lit(0)).cast("long").alias("active_accounts"),
        F.coalesce(F.col("mrr"), F.lit(0.0)).alias("mrr"), "cohort_start_mrr")


def self_serve_to_contracted_moves(account_mrr: DataFrame) -> DataFrame:
    """Accounts that paid self-serve before their first contracted month.

    First months are window minimums over each account's own months; one
    aggregation per account then picks the self-serve MRR of the month before
    the first contracted month."""
    per_account = Window.partitionBy("account_id")
    rows = (known_accounts(account_mrr)
            .withColumn("fc", F.min(F.when(F.col("contracted_mrr") > 0, F.col("month"))).over(per_account))
            .withColumn("fs", F.min(F.when(F.col("self_serve_mrr") > 0, F.col("month"))).over(per_account))
            .filter(F.col("fs") < F.col("fc")))
    prior = F.when(F.col("month") == F.add_months(F.col("fc"), -1), F.col("self_serve_mrr"))
    return (rows.groupBy("account_id")
            .agg(F.first("fs").alias("first_self_serve_month"), F.first("fc").alias("first_contracted_month"),
                 F.coalesce(F.sum(prior), F.lit(0.0)).alias("prior_self_serve_mrr")))


def coupon_discount_impact(line_mrr: DataFrame) -> DataFrame:
    """Gross and net self-serve line amounts per coupon."""
    return (line_mrr.filter(F.col("coupon_id").isNotNull()).groupBy("coupon_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("gross_amount"),
                 F.sum("net_amount").alias("net_amount"))
            .withColumn("discount_amount", F.col("gross_amount") - F.col("net_amount")))


def self_serve_mrr_by_interval(mrr_with_interval: DataFrame) -> DataFrame:
    """Self-serve MRR per month and billing interval, with subscriptions."""
    return (self_serve_by_month(mrr_with_interval)
            .groupBy("month", "recurring_interval", "interval_count")
            .agg(F.sum("mrr").alias("mrr"), F.countDistinct("subscription_id").alias("subscriptions")))


def subscription_lifetimes(self_serve: DataFrame) -> DataFrame:
    """First and last month, months billed, peak monthly and total MRR per
    subscription. Monthly sums are reduced first, then per subscription."""
    monthly = (self_serve_by_month(self_serve).filter(F.col("subscription_id").isNotNull())
               .groupBy("subscription_id", "month").agg(F.sum("mrr").alias("m")))
    return monthly.groupBy("subscription_id").agg(
        F.min("month").alias("first_month"), F.max("month").alias("last_month"),
        F.count(F.lit(1)).alias("months_billed"), F.max("m").alias("peak_month_mrr"),
        F.sum("m").alias("total_mrr"))


def unlinked_billing_subscriptions(self_serve: DataFrame) -> DataFrame:
    """Self-serve revenue with no CRM account link, per subscription and customer."""
    return (self_serve_by_month(self_serve).filter(F.col("account_id").isNull())
            .groupBy("subscription_id", "customer_id")
            .agg(F.sum("mrr").alias("total_mrr"), F.countDistinct("month").alias("months"),
                 F.max("month").alias("last_month")))


def mrr_usd_by_month(usd_rows: DataFrame) -> DataFrame:
    return (self_serve_by_month(usd_rows).groupBy("month", "currency")
            .agg(F.sum("mrr").alias("mrr"), F.sum("mrr_usd").alias("mrr_usd"),
                 F.count(F.when(F.col("mrr_usd").isNull(), 1)).alias("unconverted_rows")))


def missing_fx_rates(usd_rows: DataFrame) -> DataFrame:
    return (usd_rows.filter(F.col("exchange_rate").isNull())
            .groupBy("currency", F.last_day(F.col("month_of")).alias("month_ending"))
            .agg(F.count(F.lit(1)).alias("rows")))


def mrr_forecast(monthly: DataFrame, as_of, horizon: int = 12, half_life_months: float = 18.0) -> DataFrame:
    """Linear-trend forecast of monthly MRR per channel.

    For each channel, a least-squares line is fitted to all monthly totals up to
    the as_of month (months after it, such as pre-billed annual periods, are not
    history), and extended ``horizon`` months past it. A month counts half as
    much as one ``half_life_months`` later. The fit needs only six sums per
    channel, so it is one partial aggregation; forecasts below zero are
    reported as zero. ``monthly`` has columns month, channel, mrr."""
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    last = F.trunc(F.lit(as_of), "month")
    t = (F.year("month") * 12 + F.month("month")).cast("double")
    t_last = (F.year(last) * 12 + F.month(last)).cast("double")
    # Months are counted from the as_of month, which keeps the sums small.
    hist = (monthly.filter(F.col("month") <= last)
            .select("channel", (t - t_last).alias("t"), F.col("mrr").alias("y"))
            .withColumn("w", F.pow(F.lit(2.0), F.col("t") / half_life_months)))
    fit = hist.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n"), F.sum("w").alias("sw"), F.sum(F.col("w") * F.col("t")).alias("st"),
        F.sum(F.col("w") * F.col("y")).alias("sy"), F.sum(F.col("w") * F.col("t") * F.col("t")).alias("stt"),
        F.sum(F.col("w") * F.col("t") * F.col("y")).alias("sty"))
    denom = F.col("sw") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(F.col("n") > 1, (F.col("sw") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("st")) / F.col("sw"))
    ahead = fit.select("channel", "n", "slope", "intercept",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("k"))
    value = F.col("intercept") + F.col("slope") * F.col("k")
    return ahead.select(
        "channel", F.add_months(last, F.col("k")).alias("month"),
        F.greatest(value, F.lit(0.0)).alias("forecast_mrr"),
        F.col("n").cast("long").alias("fitted_months"), F.col("slope").alias("trend_per_month"))
