"""Contracted periods: when was each billing subscription under a CRM contract?

The chain is contract dates -> contract subscriptions -> shortest term per
start day -> cap at churn -> one envelope per subscription. Self-serve revenue
uses the envelope to drop billing lines that a contract already covers.

Contracts that name no subscription cover all of their account's. Large accounts
have many of both, so their terms are kept once per account and never paired
with each subscription before they have to be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import inclusive_term_end, utc_date
from mrrkit.operators.billing import account_map, current_subscriptions

# Contract statuses that count (exact, case-sensitive).
ACCEPTED_CONTRACT_STATUSES = ("activated", "expired")
# Groups that the subscriptions of one account are dealt over.
SLICES = 32
# Terms in rows are dealt out by these columns, all of a subscription to one partition.
DEALT_BY = ("account_id", "slice")


def contract_dates(contracts: DataFrame) -> DataFrame:
    """Effective date (falling back to the start date) and inclusive end date of
    every contract, from the contract's own term."""
    effective = F.coalesce(F.col("contract_effective_date"), F.col("start_date"))
    return contracts.select(
        "contract_id",
        effective.alias("effective_date"),
        inclusive_term_end(effective, F.col("contract_term")).alias("end_date"),
    )


def accepted_undeleted_contracts(contracts: DataFrame, contract_records: DataFrame,
                                 statuses: tuple[str, ...] = ACCEPTED_CONTRACT_STATUSES) -> DataFrame:
    """Contracts in an accepted status whose raw record exists with the delete
    flag exactly false (a missing record or a NULL flag excludes)."""
    live_records = contract_records.filter(F.col("is_deleted") == F.lit(False)).select("contract_id")
    return (contracts.filter(F.col("status").isin(*statuses))
            .join(live_records, "contract_id", "left_semi"))


def _dated_contracts(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame) -> DataFrame:
    """Undeleted accepted contracts of known accounts with their first and last day."""
    known = (accepted_undeleted_contracts(contracts, contract_records)
             .join(accounts.select("account_id"), "account_id", "left_semi"))
    effective = F.coalesce(F.col("contract_effective_date"), F.col("start_date"))
    return known.select("contract_id", "account_id", "subscription_id", effective.alias("effective_date"),
                        inclusive_term_end(effective, F.col("contract_term")).alias("end_date"))


def contract_subscriptions(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame,
                           links: DataFrame) -> DataFrame:
    """Billing subscriptions each undeleted accepted contract covers.

    A contract names its subscription, or else covers every subscription
    linked to its account. Contracts whose account is unknown, or that end up
    with no subscription, are dropped. One row per (contract, subscription).
    """
    dated = _dated_contracts(accounts, contracts, contract_records)
    named = dated.filter(F.col("subscription_id").isNotNull())
    # Fallback: every distinct subscription of the account. The pairs are
    # de-duplicated before the join, so repeated link records never multiply.
    fallback = (dated.filter(F.col("subscription_id").isNull()).drop("subscription_id")
                .join(account_map(links), "account_id", "inner"))
    cols = ["contract_id", "subscription_id", "effective_date", "end_date"]
    return named.select(*cols).unionByName(fallback.select(*cols))


def _shortest(terms: DataFrame, key: str) -> DataFrame:
    """The earliest end per ``key`` and effective date (NULL dates form their own group)."""
    return terms.groupBy(key, "effective_date").agg(F.min("end_date").alias("end_date"))


def _listed(terms: DataFrame, key: str, name: str) -> DataFrame:
    """One row per ``key`` with its terms, latest end first."""
    return terms.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct("end_date", "effective_date")), asc=False).alias(name),
        F.min("effective_date").alias(f"{name}_first"))


def subscription_terms(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame,
                       links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Contract terms of subscriptions and of accounts, one term per start day.

    The first table has one row per subscription: its ``own`` terms and the
    account whose terms (``shared``, in the second table) cover it as well. A
    subscription of several accounts has all its terms in ``own``.
    """
    dated = _dated_contracts(accounts, contracts, contract_records)
    unnamed = _shortest(dated.filter(F.col("subscription_id").isNull()), "account_id")
    owners = account_map(links).groupBy("subscription_id").agg(F.collect_set("account_id").alias("accounts"))
    single = owners.filter(F.size("accounts") == 1).select("subscription_id", F.col("accounts")[0].alias("account_id"))
    several = (owners.filter(F.size("accounts") > 1).select("subscription_id", F.explode("accounts").alias("account_id"))
               .join(unnamed, "account_id"))
    cols = ["subscription_id", "effective_date", "end_date"]
    own = _shortest(dated.filter(F.col("subscription_id").isNotNull()).select(*cols).unionByName(several.select(*cols)),
                    "subscription_id")
    return (_listed(own, "subscription_id", "own").join(single, "subscription_id", "full_outer"),
            _listed(unnamed, "account_id", "shared"))


def _shared_end(own_term: Column) -> Column:
    """End of the account's term that starts on the same day, if any."""
    place = F.array_position(F.col("shared.effective_date"), own_term["effective_date"])
    return F.get(F.col("shared.end_date"), (place - 1).cast("int"))


def _not_own(shared: Column) -> Column:
    """Terms of the account on whose start days the subscription has none of its own."""
    return F.filter(shared, lambda t: ~F.exists("own", lambda o: o["effective_date"].eqNullSafe(t["effective_date"])))


def _terms_in_rows(subscriptions: DataFrame, account_terms: DataFrame, *keep: str) -> DataFrame:
    """One row per subscription and start day, with the columns ``keep``.

    Nothing is shuffled after the terms are in rows. An account's subscriptions
    are dealt over ``SLICES`` groups, so a large one doesn't end in one task. Those
    without an account have no terms to meet and are dealt over all tasks."""
    tasks = int(subscriptions.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slices = F.when(F.col("account_id").isNull(), F.lit(tasks)).otherwise(F.lit(SLICES))
    dealt = (subscriptions.withColumn("slice", F.pmod(F.xxhash64("subscription_id"), slices).cast("int"))
             .repartition(tasks, *DEALT_BY))
    sliced = account_terms.withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))))
    both = F.concat(F.transform("own", lambda o: F.struct(F.least(o["end_date"], _shared_end(o)).alias("end_date"),
                                                          o["effective_date"].alias("effective_date"))),
                    _not_own(F.col("shared")))
    terms = F.when(F.col("own").isNull(), F.col("shared")).when(F.col("shared").isNull(), F.col("own")).otherwise(both)
    return (dealt.join(sliced, [*DEALT_BY], "left").select("subscription_id", *keep, F.explode(terms).alias("term"))
            .select("subscription_id", "term.effective_date", "term.end_date", *keep))


def shortest_contract_terms(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame,
                            links: DataFrame) -> DataFrame:
    """Per subscription and effective date, the earliest end among contracts
    starting that day (NULL effective dates form their own group)."""
    return _terms_in_rows(*subscription_terms(accounts, contracts, contract_records, links))


def _with_versions(subscriptions: DataFrame, subscription_history: DataFrame) -> DataFrame:
    """Each row with ``ended_at`` of every current version of its subscription
    (bag semantics), or alone when there is none."""
    return subscriptions.join(current_subscriptions(subscription_history).select("subscription_id", "ended_at"),
                              "subscription_id", "left")


def _capped_end() -> Column:
    """``end_date``, or the UTC date the subscription ended when that is earlier.
    An unknown end stays NULL."""
    return (F.when(F.col("ended_at").isNull(), F.col("end_date"))
            .when(F.col("end_date").isNull(), F.lit(None).cast("date"))
            .otherwise(F.least(F.col("end_date"), utc_date(F.col("ended_at")))))


def churn_capped_terms(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame,
                       links: DataFrame, subscription_history: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut each of the shortest terms at the UTC date its subscription ended, when
    earlier. Each term pairs with every current version of its subscription. With
    ``DEALT_BY`` as ``keep``, later steps can tell that a subscription's terms are together."""
    subscriptions, account_terms = subscription_terms(accounts, contracts, contract_records, links)
    terms = _terms_in_rows(_with_versions(subscriptions, subscription_history), account_terms, "ended_at", *keep)
    return terms.select("subscription_id", "effective_date", "end_date", _capped_end().alias("capped_end"), *keep)


def contracted_periods(accounts: DataFrame, contracts: DataFrame, contract_records: DataFrame,
                       links: DataFrame, subscription_history: DataFrame) -> DataFrame:
    """One contracted span per billing subscription: earliest effective date to
    latest churn-capped end. Gaps between contracts count as contracted, and
    the last date may precede the first when the subscription ended early.

    Capping the latest end gives the latest capped end, so terms stay in lists.
    Of the account's terms only the first ones are looked at: as many as the
    subscription's own can replace, and one more."""
    subscriptions, account_terms = subscription_terms(accounts, contracts, contract_records, links)
    replaced = F.transform("own", lambda o: F.least(o["end_date"], _shared_end(o)))
    others = _not_own(F.slice("shared", F.lit(1), F.size("own") + 1))["end_date"]
    latest = (F.when(F.col("own").isNull(), F.col("shared")[0]["end_date"])
              .when(F.col("shared").isNull(), F.col("own")[0]["end_date"])
              .otherwise(F.array_max(F.concat(replaced, others))))
    spans = (subscriptions.join(account_terms, "account_id", "left")
             .filter(F.col("own").isNotNull() | F.col("shared").isNotNull())
             .select("subscription_id", F.least("own_first", "shared_first").alias("effective_date"), latest.alias("end_date")))
    return (_with_versions(spans, subscription_history).groupBy("subscription_id")
            .agg(F.min("effective_date").alias("first_contracted_date"),
                 F.max(_capped_end()).alias("last_contracted_date")))


def sort_periods(periods: DataFrame) -> DataFrame:
    return periods.orderBy(F.col("subscription_id").asc_nulls_first(),
                           F.col("first_contracted_date").asc_nulls_first())


def contracted_islands(capped_terms: DataFrame) -> DataFrame:
    """Merge each subscription's capped terms into gap-aware islands.

    Terms that overlap or touch (one ends the day before the next starts)
    merge. A running maximum of the end date over the terms sorted by start
    marks where a new island begins.

    Terms that share a day always merge. So that few are left to shuffle and sort,
    each is first grouped by a day it covers: the last of the year it starts in, or
    its own last day when that is earlier. Terms that carry ``DEALT_BY`` are grouped
    where they are.
    """
    together = ["subscription_id", *[c for c in DEALT_BY if c in capped_terms.columns]]
    intervals = (capped_terms
                 .filter(F.col("effective_date").isNotNull() & F.col("capped_end").isNotNull()
                         & (F.col("capped_end") >= F.col("effective_date")))
                 .select(*together, F.col("effective_date").alias("s"),
                         F.col("capped_end").alias("e")))
    covered_day = F.least("e", F.make_date(F.year("s"), F.lit(12), F.lit(31)))
    spans = (intervals.groupBy(*together, covered_day.alias("covered_day"))
             .agg(F.min("s").alias("s"), F.max("e").alias("e")))
    ordered = Window.partitionBy("subscription_id").orderBy("s", "e")
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    flagged = spans.withColumn("reach", F.max("e").over(before)).withColumn(
        "starts", F.when(F.col("reach").isNull() | (F.col("s") > F.date_add(F.col("reach"), 1)), 1)
        .otherwise(0))
    numbered = flagged.withColumn(
        "island", F.sum("starts").over(ordered.rowsBetween(Window.unboundedPreceding, 0)))
    return (numbered.groupBy("subscription_id", "island")
            .agg(F.min("s").alias("island_start"), F.max("e").alias("island_end"))
            .drop("island"))


def _overlap(lines: DataFrame, periods: DataFrame, grace_days: int):
    start = utc_date(lines["period_start"])
    end = utc_date(lines["period_end"])
    return ((lines["subscription_id"] == periods["subscription_id"])
            & (start < F.date_add(periods["last_contracted_date"], grace_days))
            & (end > F.date_sub(periods["first_contracted_date"], grace_days)))


def overlaps_span(grace_days: int) -> F.Column:
    """Whether a line (with its subscription's span attached as
    ``first_contracted_date`` / ``last_contracted_date``) overlaps the span
    widened by ``grace_days``; false when there is no span or a date is NULL."""
    start = utc_date(F.col("period_start"))
    end = utc_date(F.col("period_end"))
    return F.coalesce((start < F.date_add(F.col("last_contracted_date"), grace_days))
                      & (end > F.date_sub(F.col("first_contracted_date"), grace_days)), F.lit(False))


def drop_contracted(lines_with_span: DataFrame, grace_days: int = 3) -> DataFrame:
    """Lines whose attached span does not overlap them; the span columns are
    dropped. Equal to ``exclude_contracted`` when the span came from a periods
    table with one row per subscription."""
    return (lines_with_span.filter(~overlaps_span(grace_days))
            .drop("first_contracted_date", "last_contracted_date"))


def exclude_contracted(lines: DataFrame, periods: DataFrame, grace_days: int = 3) -> DataFrame:
    """Billing lines with no overlap with a contracted span: an anti join on the
    subscription with the widened range test as its residual condition. One day
    of overlap removes the whole line."""
    p = periods.select("subscription_id", "first_contracted_date", "last_contracted_date")
    return lines.join(p, _overlap(lines, p, grace_days), "left_anti")
