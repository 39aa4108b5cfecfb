"""Accounting jobs over invoice lines: recognition, credits and gaps in billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mrrkit.operators import ledger
from mrrkit.sources.tables import Sources


def _lines(src: Sources) -> DataFrame:
    return ledger.ledger_lines(src["invoice_lines"], src["invoices"])


def revenue_recognition_schedule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, recognised and deferred revenue per currency and month."""
    return ledger.revenue_recognition_schedule(_lines(Sources(spark, source_dir)))


def credit_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credits matched to the charges they reverse, oldest first."""
    return ledger.credit_application(_lines(Sources(spark, source_dir)))


def billing_gaps(spark: SparkSession, source_dir: str, as_of) -> DataFrame:
    """Days on which a running subscription was not billed, up to ``as_of``."""
    src = Sources(spark, source_dir)
    return ledger.billing_gaps(_lines(src), src["subscription_history"], as_of)
