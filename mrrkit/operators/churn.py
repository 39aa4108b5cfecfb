"""Churn risk of billing subscriptions, learned from their own history.

Every external subscription is observed every three months, counted back from
the day after the scoring date, while it is active. A snapshot's label says
whether the subscription ended within the next three months; its features
summarise the twelve months before it from invoices and invoice lines. A
logistic regression (Spark ML, trained distributed) is fitted on snapshots whose
outcome is known, checked on the most recent fifteen months of them, and applied
to the subscriptions active at the scoring date.

Lines and invoices are summed per subscription and quarter first; a snapshot adds
up its last four quarters. Nothing later than a snapshot enters its features.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.functions.dates import utc_date
from mrrkit.operators.billing import current_subscriptions, external_customers, resolved_line_pricing
from mrrkit.operators.quality import latest_delivery
from mrrkit.session import cut_lineage

FEATURES = ("tenure_months", "charges_12m", "amount_12m_log", "credits_12m", "months_since_charge",
            "yearly_share", "unpaid_invoices_12m", "void_invoices_12m", "coupon_invoices_12m")
HORIZON_MONTHS = 3
LOOKBACK_MONTHS = 12
HOLDOUT_MONTHS = 15


def _date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def subscription_spans(subscription_history: DataFrame) -> DataFrame:
    """Start and end date (UTC) of each subscription from its latest current
    version. A canceled subscription without an end ended when it was canceled;
    one without either date is left out, since its end is unknown."""
    latest = latest_delivery(
        current_subscriptions(subscription_history).select(
            "subscription_id", "valid_from", "customer_id", "status", "created", "canceled_at", "ended_at"),
        key="subscription_id", order="valid_from")
    canceled = F.col("status") == "canceled"
    end = F.coalesce("ended_at", F.when(canceled, F.col("canceled_at")))
    return (latest.filter(~(canceled & end.isNull()) | F.col("status").isNull())
            .select("subscription_id", "customer_id", utc_date(F.col("created")).alias("start"), utc_date(end).alias("end")))


def _quarters_before(score_at: dt.date, day: F.Column) -> F.Column:
    """Number of the first snapshot after ``day``: 0 is ``score_at``, 1 three
    months earlier and so on; negative from ``score_at`` on."""
    return (F.ceil(F.months_between(F.lit(score_at), day) / 3) - 1).cast("int")


def _last_year(rows: DataFrame, sums: list[str], last: str | None = None) -> DataFrame:
    """Adds up the four quarters before each snapshot from rows per subscription
    and quarter."""
    spread = rows.withColumn("quarter", F.explode(F.sequence(F.col("quarter"), F.greatest(F.col("quarter") - 3, F.lit(0)), F.lit(-1))))
    return spread.groupBy("subscription_id", "quarter").agg(*[F.sum(c).alias(c) for c in sums],
                                                            *([F.max(last).alias(last)] if last else []))


def snapshot_features(spans: DataFrame, invoices: DataFrame, invoice_lines: DataFrame, prices: DataFrame,
                      score_at: dt.date) -> DataFrame:
    """One row per subscription and snapshot it is active on, with features and
    the label."""
    first = _quarters_before(score_at, F.col("start"))
    snapshot = F.add_months(F.lit(score_at), -3 * F.col("quarter"))
    active = (spans.withColumn("first", first).filter(F.col("first") >= 0)
              .select("subscription_id", "customer_id", "start", "end",
                      F.explode(F.sequence(F.col("first"), F.lit(0), F.lit(-1))).alias("quarter"))
              .withColumn("snapshot", snapshot)
              .filter(F.col("end").isNull() | (F.col("end") >= F.col("snapshot"))))

    inv_sub = invoices.select(F.col("invoice_id").alias("i_id"), F.col("subscription_id").alias("i_sub"))
    charges = invoice_lines.filter((F.col("type") == "subscription") & F.col("amount").isNotNull())
    lines = resolved_line_pricing(charges.select("invoice_id", "amount", "price_id", "plan", "period_start"), prices)
    charged = F.col("amount") > 0
    per_quarter = (lines.join(inv_sub, F.col("invoice_id") == F.col("i_id"))
                   .withColumn("day", utc_date(F.col("period_start")))
                   .withColumn("quarter", _quarters_before(score_at, F.col("day"))).filter(F.col("quarter") >= 0)
                   .groupBy(F.col("i_sub").alias("subscription_id"), "quarter").agg(
                       F.count_if(charged).alias("charges"), F.sum(F.when(charged, F.col("amount"))).alias("amount"),
                       F.count_if(F.col("amount") < 0).alias("credits"), F.max(F.when(charged, F.col("day"))).alias("last_charge"),
                       F.count_if(F.col("recurring_interval") == "year").alias("yearly"), F.count("recurring_interval").alias("priced")))
    per_invoice = (invoices.filter(F.col("subscription_id").isNotNull())
                   .withColumn("quarter", _quarters_before(score_at, utc_date(F.col("created_at")))).filter(F.col("quarter") >= 0)
                   .groupBy("subscription_id", "quarter").agg(
                       F.count_if(F.col("status").isin("open", "uncollectible")).alias("unpaid"),
                       F.count_if(F.col("status") == "void").alias("void"),
                       F.count_if(F.size(F.coalesce(F.col("coupon_ids"), F.array())) > 0).alias("coupons")))
    rows = (active.join(_last_year(per_quarter, ["charges", "amount", "credits", "yearly", "priced"], "last_charge"),
                        ["subscription_id", "quarter"], "left")
            .join(_last_year(per_invoice, ["unpaid", "void", "coupons"]), ["subscription_id", "quarter"], "left"))

    def number(column: str) -> F.Column:
        return F.coalesce(F.col(column), F.lit(0)).cast("double")

    horizon_end = F.add_months(F.col("snapshot"), HORIZON_MONTHS)
    return rows.select(
        "subscription_id", "customer_id", "quarter", "snapshot",
        F.months_between(F.col("snapshot"), F.col("start")).alias("tenure_months"),
        number("charges").alias("charges_12m"), F.log1p(number("amount") / 100.0).alias("amount_12m_log"),
        number("credits").alias("credits_12m"),
        F.coalesce(F.months_between(F.col("snapshot"), F.col("last_charge")), F.lit(float(LOOKBACK_MONTHS))).alias("months_since_charge"),
        F.when(F.col("priced") > 0, F.col("yearly") / F.col("priced")).otherwise(0.0).alias("yearly_share"),
        number("unpaid").alias("unpaid_invoices_12m"), number("void").alias("void_invoices_12m"),
        number("coupons").alias("coupon_invoices_12m"),
        F.when(F.col("end") <= horizon_end, 1.0).otherwise(0.0).alias("label"), horizon_end.alias("outcome_date"))


def churn_risk_scores(subscription_history: DataFrame, invoices: DataFrame, invoice_lines: DataFrame,
                      prices: DataFrame, customers: DataFrame, as_of, internal_domain: str) -> DataFrame:
    """Probability that each external subscription active at ``as_of`` ends within three
    months, with its features and the model's AUC on held-out recent snapshots."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    as_of = _date(as_of)
    score_at = as_of + dt.timedelta(days=1)
    external = external_customers(customers, internal_domain).select("customer_id").distinct()
    spans = subscription_spans(subscription_history).join(external, "customer_id", "left_semi")
    # The fit, the check and the scores read the same stored snapshots.
    snaps = cut_lineage(snapshot_features(spans, invoices, invoice_lines, prices, score_at))
    known = snaps.filter(F.col("outcome_date") <= F.lit(as_of))
    cutoff = F.add_months(F.lit(as_of), -HOLDOUT_MONTHS)
    train = known.filter(F.col("outcome_date") <= cutoff)
    holdout = known.filter(F.col("outcome_date") > cutoff)

    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(holdout))

    scoring = snaps.filter(F.col("quarter") == 0).drop("label", "outcome_date")
    scored = model.transform(scoring)
    return scored.select(
        "subscription_id", "customer_id", F.lit(score_at).alias("scored_at"),
        vector_to_array(F.col("probability"))[1].alias("churn_probability"),
        *FEATURES, F.lit(float(auc)).alias("holdout_auc"))
