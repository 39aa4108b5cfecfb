"""Chance that a self-serve account moves to a contract within six months.

Every month in which an account paid self-serve and had never had contracted MRR is
one observation. A logistic regression learns from all months whose following six
are over. Features come from what the account was billed up to that month, contract
or not: self-serve MRR itself leaves out lines that a later contract overlaps, which
would give the outcome away.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mrrkit.functions.dates import month_start
from mrrkit.operators.periods import overlaps_span
from mrrkit.operators.self_serve import covered_months, with_line_mrr
from mrrkit.session import cut_lineage

FEATURES = ("billed_log", "tenure_months", "months_billed_12m", "growth_6m", "yearly_share", "lines_log")
HORIZON_MONTHS = 6
HOLDOUT_MONTHS = 12


def account_months(lines_with_span: DataFrame, contracted_by_month: DataFrame, grace_days: int) -> DataFrame:
    """One row per account and month with self-serve MRR before its first contracted
    month, with features. ``lines_with_span`` has all self-serve billing lines, those
    under contract too, and ``contracted_by_month`` has account_id, month and mrr."""
    lines = with_line_mrr(lines_with_span.filter(F.col("account_id").isNotNull())).withColumns(
        {"self_serve": F.when(~overlaps_span(grace_days), F.col("mrr")),
         "yearly": F.when(F.col("recurring_interval") == "year", F.col("mrr"))})
    months = (covered_months(lines, ("account_id", "mrr", "self_serve", "yearly")).groupBy("account_id", month_start("month_of").alias("month"))
              .agg(F.sum("self_serve").alias("self_serve_mrr"), F.sum("mrr").alias("billed"),
                   F.coalesce(F.sum("yearly"), F.lit(0.0)).alias("yearly"), F.count(F.lit(1)).alias("lines")))
    by_month = Window.partitionBy("account_id").orderBy(F.year("month") * 12 + F.month("month"))
    before = F.coalesce(F.sum("billed").over(by_month.rangeBetween(-6, -1)), F.lit(0.0)) / 6
    features = months.select(
        "account_id", "month", "self_serve_mrr", F.log1p("billed").alias("billed_log"),
        F.months_between("month", F.min("month").over(by_month)).alias("tenure_months"),
        F.count(F.lit(1)).over(by_month.rangeBetween(-11, 0)).cast("double").alias("months_billed_12m"),
        (F.log1p("billed") - F.log1p(before)).alias("growth_6m"), (F.col("yearly") / F.col("billed")).alias("yearly_share"),
        F.log1p("lines").alias("lines_log"))
    first = (contracted_by_month.groupBy("account_id", "month").agg(F.sum("mrr").alias("mrr")).filter(F.col("mrr") > 0)
             .groupBy("account_id").agg(F.min("month").alias("first_contracted")))
    return (features.join(first, "account_id", "left")
            .filter((F.col("self_serve_mrr") > 0) & (F.col("first_contracted").isNull() | (F.col("first_contracted") > F.col("month"))))
            .withColumn("label", F.coalesce(F.col("first_contracted") <= F.add_months("month", HORIZON_MONTHS), F.lit(False)).cast("double"))
            .drop("first_contracted"))


def _with_probability(train: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``upgrade_probability``. Where all outcomes seen are alike there is
    nothing to tell accounts apart by, and everyone gets the share of upgrades, counted
    with one upgrade and one other added."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    seen = train.agg(F.count("label").alias("n"), F.count_if(F.col("label") == 1).alias("upgrades")).first()
    if seen["upgrades"] in (0, seen["n"]):
        return rows.withColumn("upgrade_probability", F.lit((seen["upgrades"] + 1) / (seen["n"] + 2)))
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                             LogisticRegression(maxIter=50, regParam=0.001)]).fit(train)
    # Sums in another order change the last digits only.
    return model.transform(rows).withColumn("upgrade_probability", F.round(vector_to_array("probability")[1], 6))


def holdout_auc(known: DataFrame) -> float | None:
    """How well later months are ranked by a model that saw only outcomes from before
    them: the chance that an upgrade scores above another account. None if the later
    months lack either."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    last = known.agg(F.max("month")).first()[0]
    begin = F.add_months(F.lit(last), 1 - HOLDOUT_MONTHS)
    later = known.filter(F.col("month") >= begin)
    if later.select("label").distinct().count() < 2:
        return None
    scored = _with_probability(known.filter(F.add_months("month", HORIZON_MONTHS) < begin), later)
    return BinaryClassificationEvaluator(rawPredictionCol="upgrade_probability").evaluate(scored.select("label", "upgrade_probability"))


def contract_upgrade_scores(months: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Upgrade probability of each account in ``account_months`` in the month of ``as_of``.

    The quality on later months is in the metadata of ``upgrade_probability``, as
    ``holdout_auc``."""
    day = F.lit(as_of).cast("date")
    months = cut_lineage(months.filter(F.col("month") <= day))
    known = months.filter(F.last_day(F.add_months("month", HORIZON_MONTHS)) <= day)
    scored = _with_probability(known, months.filter(F.col("month") == F.trunc(day, "month")))
    return scored.select("account_id", "self_serve_mrr",
                         F.col("upgrade_probability").alias("upgrade_probability", metadata={"holdout_auc": holdout_auc(known)}))
